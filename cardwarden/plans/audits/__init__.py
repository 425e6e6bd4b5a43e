"""Plans that check the quality of the stored data."""
