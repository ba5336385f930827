"""Readers for the inputs: Parquet tables, message-queue topics and text lines."""
