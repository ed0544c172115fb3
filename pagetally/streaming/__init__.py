"""Structured Streaming jobs that keep daily activity and uploads up to date."""
