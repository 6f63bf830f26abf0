"""Structured Streaming jobs over the ride message log."""
