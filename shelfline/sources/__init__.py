"""Readers and writers: named tables, CSV files and received CSV lines, Parquet datasets."""
