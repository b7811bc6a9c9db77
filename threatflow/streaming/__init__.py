"""Structured Streaming jobs and their supervision."""
