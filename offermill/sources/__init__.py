"""Event ingestion from Parquet, JSON Lines and CSV, including log files with malformed lines."""
