"""Data sources: text files and workbooks in the landing folder, and Parquet extracts of the feeds."""
