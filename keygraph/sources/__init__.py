"""Corpus sources: folders of text files and file listings kept as tables."""
