"""Small tables of documents for the tests of the corpus operators."""

from __future__ import annotations

# Texts with odd content: nothing, white space, signs above U+FFFF, zero bytes and one very long word.
ODD_TEXTS = [None, "", " \t\n", "a", "A b \U0001f600 \x00c", "x" * 30_000, "one two  three\n\nfour\r\nfive"]


def documents(spark, texts, ids=None):
    """Documents with other columns whose names could clash with those inside the operators."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(doc_id, text, "en", "web", None, 1, "x") for doc_id, text in zip(ids, texts, strict=True)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, shard int, hash string"
    ).repartition(3)


def collected(df):
    return sorted((tuple(row) for row in df.collect()), key=lambda row: tuple((x is not None, x) for x in row))
