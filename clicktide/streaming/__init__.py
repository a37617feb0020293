"""Streaming jobs that incrementally update stored tables from a click stream."""
