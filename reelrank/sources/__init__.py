"""I/O for Parquet tables, delivered CSV files and the shared workspace."""
