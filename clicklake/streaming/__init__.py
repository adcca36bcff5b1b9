"""Structured Streaming jobs over the event log and the CSV drop files."""
