"""Benchmark contamination against a walk over all windows of all items."""

from __future__ import annotations

import random
import re

from keygraph.llm.decontamination import find_contamination
from tests.llm.rows import ODD_TEXTS, collected, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def expected(texts, items):
    rows = []
    for doc_id, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            length = min(13, len(item))
            windows = {tuple(item[at : at + length]) for at in range(len(item) - length + 1)} if item else set()
            for at in range(len(own) - length + 1):
                if tuple(own[at : at + length]) in windows:
                    hit.update(range(at, at + length))
                    found.add(str(item_id))
        rows.append((doc_id, len(own), len(hit), len(found), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    return rows


def benchmark(spark, items):
    return spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, hash int")


def test_hits_match_brute_force(spark):
    chosen = random.Random(5)
    vocabulary = ["Éa", "éa", "one", "Two", "three", "4", "five-six", "x\U0001f600", "the", "of"]
    text = lambda most: " ".join(chosen.choice(vocabulary) for _ in range(chosen.randint(0, most)))
    items = [(number, text(40)) for number in range(20)] + [(20, None), (21, "..."), (22, "rare"), (23, "a b"), (24, "a B")]
    items += [(100 + n, " ".join(f"w{n}x{at}" for at in range(n))) for n in (1, 5, 7, 8, 9, 12, 13, 14, 30)]
    texts = [*ODD_TEXTS, "A rare, B thing"]
    for _ in range(60):
        parts = [text(30)]
        for _ in range(chosen.randint(0, 3)):
            own = words(chosen.choice(items)[1])
            at = chosen.randint(0, max(0, len(own) - 13))
            parts += [" ".join(own[at : at + chosen.randint(5, 20)]), text(20)]
        texts.append(", ".join(parts))
    assert collected(find_contamination(documents(spark, texts), benchmark(spark, items))) == expected(texts, items)


def test_long_items_alone(spark):
    passage = " ".join(f"w{at}" for at in range(50))
    items = [(1, passage), (2, passage + " more"), (None, "other words " * 10)]
    texts = [f"before {passage} after", passage[:40], "other words " * 10, None, f"{passage} {'long ' * 2000}"]
    rows = collected(find_contamination(documents(spark, texts), benchmark(spark, items)))
    assert rows == expected(texts, items[:2])
    assert [row[5] for row in rows] == [True, False, False, False, False]


def test_repeated_rows_and_empty_tables(spark):
    passage = " ".join(f"w{at}" for at in range(20))
    items = benchmark(spark, [(1, passage), (2, passage)])
    rows = collected(find_contamination(documents(spark, [passage, passage, passage, "a"], [None, 4, 4, 4]), items))
    assert [row[:4] for row in rows] == [(None, 20, 20, 2), (4, 1, 0, 0), (4, 20, 20, 2), (4, 20, 20, 2)]
    assert find_contamination(documents(spark, []), items).count() == 0
    assert [row.n_hit for row in find_contamination(documents(spark, [passage]), benchmark(spark, [])).collect()] == [0]
