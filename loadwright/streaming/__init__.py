"""Structured Streaming jobs: running audit totals and continuous landing loads."""
