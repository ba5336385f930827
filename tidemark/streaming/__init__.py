"""Structured Streaming jobs: the click stream in, labelled exactly-once outputs out."""
