"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any other columns) and the query that applies it to a whole data folder.
"""
