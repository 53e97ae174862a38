"""Line deduplication against a walk over all windows in order."""

from __future__ import annotations

import random

from keygraph.llm.line_dedup import drop_repeated_lines
from tests.llm.rows import ODD_TEXTS, documents


def expected(texts):
    seen, kept = set(), {}
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        filled = [at for at, line in enumerate(lines) if line.strip()]
        covered = set()
        for a, b, c in zip(filled, filled[1:], filled[2:]):
            window = tuple(lines[at].strip() for at in (a, b, c))
            if window in seen:
                covered.update(range(a, c + 1))
            seen.add(window)
        left = "\n".join(line for at, line in enumerate(lines) if at not in covered)
        kept[doc_id] = (text if not covered else left, len(covered))
    return kept


def cleaned(docs):
    return {row.row.doc_id: (row.row.text, row.n_removed) for row in drop_repeated_lines(docs).collect()}


def test_later_passages_go_and_first_ones_stay(spark):
    chosen = random.Random(3)
    texts = ODD_TEXTS + [
        "\n".join(chosen.choice(["a", "b", " c ", "", "d"]) for _ in range(chosen.randint(0, 12))) for _ in range(150)
    ]
    texts += ["same\n" * 40, "x\ny\nz\nown line", "before\nx\n\ny\nz\nafter"]
    result = cleaned(documents(spark, texts))
    assert result == expected(texts)
    assert result[len(texts) - 1] == ("before\nafter", 4)


def test_white_space_around_lines_does_not_count(spark):
    texts = ["a b\nc\nd", "a b\r\nc\r\nd\r", "\ta b\n\t\n\r\n c\t\n\u00a0\u3000d\x0b", "a\tb\nc\nd"]
    assert cleaned(documents(spark, texts)) == {0: (texts[0], 0), 1: ("", 3), 2: ("", 5), 3: (texts[3], 0)}


def test_other_columns_stay(spark):
    rows = drop_repeated_lines(documents(spark, ["a\nb\nc"] * 2)).select("row.*")
    assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "hash"]
    assert {row.hash for row in rows.collect()} == {"x"}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["a\nb\nc", "a\nb\nc", "a\nb\nc"], [None, 4, 4])
    rows = sorted((row.row.doc_id or 0, row.row.text) for row in drop_repeated_lines(docs).collect())
    assert rows == [(0, "a\nb\nc"), (4, ""), (4, "")]
    assert drop_repeated_lines(documents(spark, [])).count() == 0
