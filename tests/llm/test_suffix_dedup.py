"""Repeated strings against a walk over all strings in order, and the suffix arrays they are found with."""

from __future__ import annotations

import random

import numpy as np
import pytest

from keygraph.llm import suffix_dedup
from keygraph.llm.suffix_arrays import common_prefixes, leading_words, suffix_array
from keygraph.llm.suffix_dedup import remove_repeats
from tests.llm.rows import ODD_TEXTS, documents


def expected(texts):
    seen, rows = set(), {}
    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        removed = np.zeros(len(content) + 1, bool)
        for at in range(len(content) - 99):
            string = content[at : at + 100]
            removed[at : at + 100] |= string in seen
            seen.add(string)
        spans = int((removed[1:] > removed[:-1]).sum()) + bool(removed[0])
        left = np.frombuffer(content, np.uint8)[~removed[:-1]].tobytes()
        rows[doc_id] = (len(content), int(removed.sum()), spans, left)
    return rows


def cut(docs):
    return {row.doc_id: tuple(row)[1:] for row in remove_repeats(docs).collect()}


@pytest.fixture(scope="module")
def texts():
    chosen = random.Random(8)
    passages = ["".join(chosen.choice("abcdeé \n") for _ in range(chosen.randint(60, 500))) for _ in range(12)]
    made = [*ODD_TEXTS, "ab" * 700, "ab" * 300, "zab" * 900, "x" * 20_000]
    for _ in range(150):
        parts = []
        for _ in range(chosen.randint(1, 5)):
            passage = chosen.choice(passages)
            at = chosen.randint(0, 80)
            parts += [passage[at : at + chosen.randint(90, 400)], "".join(chosen.choice("fgh") for _ in range(chosen.randint(0, 30)))]
        made.append("".join(parts))
    return made + [made[20]] * 3


def test_repeats_match_brute_force(spark, texts):
    assert cut(documents(spark, texts)) == expected(texts)


@pytest.mark.parametrize(
    "periodic",
    [["-" * 150], ["zab" * 715], ["zab" * 60, "zab" * 60], ["Heer " * 240 + "end", "a" * 99], [("0123456789" * 11 + "x") * 3]],
)
def test_texts_that_repeat_only_within_themselves(spark, periodic):
    assert cut(documents(spark, periodic)) == expected(periodic)


def test_anchors_spread_over_many_shards(spark, texts):
    """All steps in this process, with shards so small that strings must be merged across them."""
    import pyarrow as pa

    def step(function, rows, order, schema):
        rows = sorted(rows, key=lambda row: [row[name] for name in order])
        columns = {name: pa.array([row[name] for row in rows], kind) for name, kind in schema.items()}
        batches = [pa.RecordBatch.from_pydict(columns).slice(at, 700) for at in range(0, len(rows), 700)]
        return [dict(zip(part, row, strict=True)) for part in function(iter(batches)) for row in zip(*part.values(), strict=True)]

    whole, size = pa.int64(), suffix_dedup.SHARD_BYTES
    suffix_dedup.SHARD_BYTES = 2000
    try:
        docs = [{"doc": at, "tie": 0, "text": (text or "").encode()} for at, text in enumerate(texts)]
        segments = step(suffix_dedup.document_segments, docs, ["doc"], {"doc": whole, "tie": whole, "text": pa.binary()})
        names = ["anchor", "content", "doc", "tie", "place"]
        # Marks between chunks of rows are tested too: nothing is known beforehand.
        known = [row for row in segments if row["known"]]
        found = step(suffix_dedup.repeated_segments, segments, names, dict.fromkeys(names, whole) | {"known": pa.bool_(), "twice": pa.bool_()})
        assert known and max(row["shard"] for row in found) > 1
        for doc in docs:
            doc["segments"] = [{n: row[n] for n in ("place", "anchor", "shard")} for row in found if row["doc"] == doc["doc"]]
        inner = pa.list_(pa.struct([(name, whole) for name in ("place", "anchor", "shard")]))
        asked = step(suffix_dedup.segment_texts, docs, ["doc"], {"doc": whole, "tie": whole, "text": pa.binary(), "segments": inner})
        names = ["anchor", "shard", "doc", "tie", "first", "count"]
        compared = step(suffix_dedup.compare_shards, asked, names[:5], dict.fromkeys(names, whole) | {"text": pa.binary()})
        assert any(row["named"] for row in compared)
        names = ["string", "string_b", "doc", "tie", "first", "count"]
        marks = step(suffix_dedup.merge_shards, compared, names[:5], dict.fromkeys(names, whole) | {"named": pa.bool_()})
    finally:
        suffix_dedup.SHARD_BYTES = size
    removed = {doc["doc"]: set() for doc in docs}
    for row in marks:
        removed[row["doc"]].update(range(row["first"], row["first"] + row["count"] + 99))
    assert {doc: len(places) for doc, places in removed.items()} == {doc: row[1] for doc, row in expected(texts).items()}


def test_repeated_rows_and_ids(spark):
    long, other = "".join(map(str, range(100))), "".join(map(str, range(500, 600)))
    rows = remove_repeats(documents(spark, [long, long, long, other], [None, 4, 4, 4])).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in rows) == [(0, 0), (4, 0), (4, 190), (4, 190)]
    assert remove_repeats(documents(spark, [])).count() == 0


def test_rows_that_repeat_are_no_repeats_of_each_other(spark, texts):
    rows = remove_repeats(documents(spark, texts * 2, [*range(len(texts))] * 2)).collect()
    assert sorted(map(tuple, rows)) == sorted((doc_id, *row) for doc_id, row in expected(texts).items() for _ in range(2))


@pytest.mark.parametrize("count", [1, 2, 8, 9, 150, 2000])
@pytest.mark.parametrize("signs", [1, 2, 250])
def test_suffix_arrays(count, signs):
    text = np.random.default_rng(count).integers(1, signs + 1, count).astype(np.uint8)
    text[count // 2 :] = text[: count - count // 2]
    words = leading_words(text)
    order, group = suffix_array(words, 100)
    suffixes = [text[at : at + 100].tobytes().ljust(100, b"\0") for at in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(range(count))
    shared = [next((at for at in range(100) if a[at] != b[at]), 100) for a, b in zip(suffixes, suffixes[1:])]
    assert common_prefixes(words, order, group, 100)[1:].tolist() == shared
