"""Sinks: CSV export and per-batch table writers."""
