"""Periodic runs against a plain search through all periods, and the convolutions that find them."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from keygraph.llm.block_matches import next_occurrences, transform, transform_back
from keygraph.llm.periodic_runs import collapse_runs, described_runs, find_runs
from tests.llm.rows import ODD_TEXTS, documents


def plain_runs(words):
    """Every stretch of each period, unless a smaller period has the same stretch."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def made_texts():
    chosen = random.Random(5)
    texts = [*ODD_TEXTS, "a " * 3000, "a b " * 1000 + "a", " x\x0b" * 5, "x " * 6, "a b c d " * 3 + "a b c", "a b c d " * 4, ("a " * 9 + "b ") * 60]
    for _ in range(120):
        words = []
        for _ in range(chosen.randint(1, 6)):
            unit = [chosen.choice("abcdeé") for _ in range(chosen.choice([1, 2, 3, 5, 8, 13, 40]))]
            words += unit * chosen.randint(1, 6) + unit[: chosen.randint(0, len(unit))]
        texts.append(chosen.choice([" ", "\n", "\t "]).join(words))
    return texts


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    texts = made_texts()
    rows = {row.doc_id: row for row in collapse_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        words, dropped = split(text), set()
        runs = plain_runs(words)
        for start, length, period in runs:
            dropped.update(range(start + period, start + length))
        assert [tuple(run) for run in rows[doc_id].runs] == runs
        assert rows[doc_id].collapsed == " ".join(word for at, word in enumerate(words) if at not in dropped)


def test_most_repetitive_run(spark):
    texts = ["a a a a a a b c d b c d b c d b c d b c d b c d", "a b a b a b a b x c d c d c d c d", None]
    rows = {row.doc_id: row for row in described_runs(documents(spark, texts)).collect()}
    assert tuple(rows[0])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(rows[1])[1:6] == (2, 0, 8, 2, 4000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,8,2\n9,8,2\n").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[2])[1:] == (0, None, None, None, None, nothing, nothing)


def test_repeated_and_missing_rows(spark):
    rows = described_runs(documents(spark, ["a " * 8, "a " * 8, "b"], [None, 3, 3])).collect()
    assert sorted((row.doc_id or 0, row.n_runs) for row in rows) == [(0, 1), (3, 0), (3, 1)]
    assert described_runs(documents(spark, [])).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_long_lines(seed):
    chosen = np.random.default_rng(seed)
    parts = []
    for _ in range(6):
        unit = chosen.integers(0, chosen.choice([2, 50, 10**6]), chosen.integers(1, 300))
        parts += [np.resize(unit, int(len(unit) * chosen.uniform(0.5, 9))), chosen.integers(0, 3, 5)]
    line = np.concatenate(parts)
    assert find_runs(line, len(line)) == plain_runs(line.tolist())


@pytest.mark.parametrize("length", [1, 2, 8, 64])
def test_block_matches(length):
    chosen = np.random.default_rng(length)
    values = np.concatenate((chosen.integers(0, 2, 40 * length), 10 + np.arange(4 * length)))
    blocks = np.arange(40)
    found = set(zip(*(column.tolist() for column in next_occurrences(values, blocks, length)), strict=True))
    assert found == {
        (block, distance)
        for block in blocks.tolist()
        for distance in range(length, 2 * length)
        if (values[block * length :][:length] == values[block * length + distance :][:length]).all()
    }


def test_transform_and_back():
    rows = np.random.default_rng(1).integers(0, 2**30, (3, 64))
    assert (transform_back(transform(rows)) == rows).all()
