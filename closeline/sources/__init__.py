"""Readers and writers: landed Parquet tables, base CSV files, table replacement."""
