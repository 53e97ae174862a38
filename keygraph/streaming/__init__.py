"""Structured Streaming jobs that keep keyword tables and listing statistics current."""
