"""Plans that ingest files from the landing folder."""
