"""Plans that replay recorded deliveries through the streaming jobs."""
