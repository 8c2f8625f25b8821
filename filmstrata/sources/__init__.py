"""I/O for Parquet tables, JSON and CSV directories, and the remote film service."""
