"""Structured Streaming jobs that can be stopped and restarted without losing or duplicating results."""
