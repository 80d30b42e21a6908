"""Reading landing tables and raw CSV lines; writing and maintaining Parquet tables."""
