"""Structured Streaming jobs that incrementally update stored tables as extract rows arrive."""
