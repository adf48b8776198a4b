"""Readers: Parquet tables and archives, CSV, text, log topics and SQL stores."""
