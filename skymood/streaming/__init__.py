"""Structured Streaming jobs that keep the scored table and the summaries current."""
