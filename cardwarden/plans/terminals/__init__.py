"""Plans that maintain and query the terminal history."""
