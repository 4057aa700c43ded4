"""Readers and writers: Parquet and catalog tables, text files, SQL databases and streams."""
