"""Exact deduplication against a dictionary over all texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from keygraph.llm import exact_dedup
from keygraph.llm.exact_dedup import exact_groups
from tests.llm.rows import ODD_TEXTS, collected, documents


def expected(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), min(group)[1] == doc_id, hashlib.sha256(content.encode()).hexdigest())
        for content, group in groups.items()
        for _, doc_id in group
    )


def test_groups_match_brute_force(spark):
    texts = [*ODD_TEXTS, *ODD_TEXTS, "a b c", "ab c", "a  b  c", "abc ", "A b c"] + ["same text"] * 50
    assert collected(exact_groups(documents(spark, texts))) == expected(texts)


def test_tables_emptied_early_lose_no_copy(spark, monkeypatch):
    texts = [f"text {number % 40}" + " " * (number % 3) for number in range(400)]
    docs = documents(spark, texts)
    assert collected(exact_groups(docs)) == expected(texts)
    folded = []
    monkeypatch.setattr(exact_dedup, "TABLE_BYTES", 300)
    for batch in docs.select("doc_id", "text").toArrow().to_batches():
        for columns in exact_dedup.fold_copies(iter([batch])):
            folded += zip(columns["hash"], columns["content"], columns["copies"], columns["length"], columns["doc_id"])
    assert len(folded) > 40
    import pyarrow as pa

    folded.sort()
    ordered = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*folded)], names=list("abcde"))
    merged = [row for columns in exact_dedup.merge_buckets(iter([ordered])) for row in zip(columns["keep_id"], columns["group_size"])]
    assert sorted(merged) == sorted({(keep, size) for _, keep, size, _, _ in expected(texts)})


def test_null_and_repeated_ids(spark):
    docs = documents(spark, ["a", "a", "b", "b", "b"], [None, 7, None, 3, 3])
    rows = [row[:4] for row in collected(exact_groups(docs))]
    assert rows == [(None, 3, 3, False), (None, 7, 2, False), (3, 3, 3, True), (3, 3, 3, True), (7, 7, 2, True)]


def test_empty_table(spark):
    assert exact_groups(documents(spark, [])).count() == 0
