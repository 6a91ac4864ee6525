"""Readers for Parquet tables, delimited extracts and published JSON, using explicit schemas."""
