"""Readers for the raw marketplace tables (Parquet and CSV exports)."""
