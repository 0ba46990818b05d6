"""Streaming jobs that incrementally update stored tables from events."""
