"""Structured Streaming jobs for extracts and goods issues that arrive over time."""
