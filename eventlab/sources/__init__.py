"""Readers and writers: framed record tables and files, Parquet, metrics JSON."""
