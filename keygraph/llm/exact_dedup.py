"""Exact deduplication by grace hashing: partition by hash, then compare complete content in tables.

Texts are equal when they are identical without white space.  The work has
two levels of partitions:

1. Each scan task folds the copies it meets in a hash table, so that a text
   with very many copies sends a few rows onward, not all of them.
2. What is left is dealt out by content hash.  Spark's shuffle and its
   external sort write the partition files.  Each partition is ordered by
   hash, and a task cuts it, wherever its table is full, into buckets that
   fit.  Equal hashes never part, so equal texts always meet in one table.

The tables are keyed by the complete content (a Python dictionary: an
open-addressing table), so two texts that only share a hash stay apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.llm.common import map_batches, read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Bytes of content a table holds before it is emptied.
TABLE_BYTES = 32 << 20


def _normalised(text: str | None) -> bytes:
    return (text or "").encode().translate(None, WHITE_SPACE)


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (length, doc_id): the longer text, then the smaller id; a null id comes last."""
    return min(a, b, key=lambda x: (-x[0], x[1] is None, x[1] or 0))


def _hash(content: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "little", signed=True)


def fold_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row per distinct content that a scan task holds: its count and its best copy so far."""
    table: dict[bytes, list] = {}
    held = 0
    for batch in batches:
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            content, copy = _normalised(text), (len(text or ""), doc_id)
            entry = table.get(content)
            if entry is None:
                table[content] = [1, copy]
                held += len(content) + 100
            else:
                entry[0] += 1
                entry[1] = _better(entry[1], copy)
            if held > TABLE_BYTES:
                yield _folded(table)
                table, held = {}, 0
    if table:
        yield _folded(table)


def _folded(table: dict[bytes, list]) -> dict:
    return {
        "hash": [_hash(content) for content in table],
        "content": list(table),
        "copies": [count for count, _ in table.values()],
        "length": [best[0] for _, best in table.values()],
        "doc_id": [best[1] for _, best in table.values()],
    }


def merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row per distinct content of a partition ordered by hash."""
    table: dict[bytes, list] = {}
    held, last = 0, None
    for batch in batches:
        for key, content, copies, length, doc_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held > TABLE_BYTES and key != last:
                yield _groups(table)
                table, held = {}, 0
            last = key
            entry = table.get(content)
            if entry is None:
                table[content] = [copies, (length, doc_id)]
                held += len(content) + 100
            else:
                entry[0] += copies
                entry[1] = _better(entry[1], (length, doc_id))
    if table:
        yield _groups(table)


def _groups(table: dict[bytes, list]) -> dict:
    return {
        "text_sha256": [hashlib.sha256(content).hexdigest() for content in table],
        "keep_id": [best[1] for _, best in table.values()],
        "group_size": [count for count, _ in table.values()],
    }


def content_names(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each document with the digest that names its normalised content."""
    for batch in batches:
        ids, texts = (column.to_pylist() for column in batch.columns)
        yield {"doc_id": ids, "text_sha256": [hashlib.sha256(_normalised(text)).hexdigest() for text in texts]}


def exact_groups(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every document, and which row of the group stays.

    Reads ``doc_id`` and ``text``; other columns do not matter.  Returns one
    row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    - The longest original text stays, then the smallest ``doc_id``.
    - A null text counts as empty.  Empty texts and texts of white space only
      form one group.
    - A null ``doc_id`` stays only where all ids of its group are null.
    - Rows that repeat both id and text count as copies and all carry the
      same result, since nothing tells them apart.
    - An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    folded = map_batches(texts, fold_copies, "hash long, content binary, copies long, length long, doc_id long")
    groups = map_batches(
        folded.repartition("hash").sortWithinPartitions("hash"),
        merge_buckets,
        "text_sha256 string, keep_id long, group_size long",
    )
    named = map_batches(texts, content_names, "doc_id long, text_sha256 string")
    return named.join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole documents table."""
    return exact_groups(read_table(spark, data_dir, "documents"))
