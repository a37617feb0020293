"""Batch jobs that write tables: backfills, exports and table maintenance."""
