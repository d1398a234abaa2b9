"""Readers and writers: invoice-line CSV files and Parquet tables."""
