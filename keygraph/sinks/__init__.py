"""Keyword sinks: a table, or one text file per document."""
