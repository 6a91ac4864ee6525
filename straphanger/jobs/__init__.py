"""Batch entry points that read from one folder and write to another."""
