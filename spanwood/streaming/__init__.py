"""Structured Streaming jobs over delivered runs and arriving graph entries."""
