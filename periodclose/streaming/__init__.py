"""Structured Streaming jobs that keep the history and first premiums current."""
