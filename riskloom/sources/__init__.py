"""Readers for the statement tables and analyst uploads, and the JSON/text/parquet sinks."""
