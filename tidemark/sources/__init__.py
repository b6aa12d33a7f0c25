"""Inputs: Parquet tables, file-backed topics and access-log text files."""
