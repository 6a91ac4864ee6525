"""Idempotent writers for partitioned tables, text files and published JSON."""
