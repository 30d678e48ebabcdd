"""Readers: Parquet table folders, CSV lines, paginated API pages, JDBC."""
