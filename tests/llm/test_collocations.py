"""Phrase counts and scores against plain counting, and the trie that counts them."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from keygraph.llm import collocations, phrase_trie
from keygraph.llm.collocations import PhraseCounter, count_phrases, document_collocations, find_collocations
from tests.llm.rows import ODD_TEXTS, documents


def counted(texts, longest=5):
    counts = Counter()
    for text in texts:
        lowered = "".join(sign.lower() if "A" <= sign <= "Z" else sign for sign in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            counts[()] += len(words)
            counts.update(words[at : at + size] for size in range(1, longest + 1) for at in range(len(words) - size + 1))
    return counts


def expected(texts, least, best):
    counts = counted(texts)
    total, rows = counts[()], []
    chosen = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
    inside = {
        longer[at : at + size]
        for longer, count in chosen.items()
        for size in range(2, len(longer))
        for at in range(len(longer) - size + 1)
        if count >= counts[longer[at : at + size]]
    }
    for phrase, a in chosen.items():
        if phrase not in inside:
            cuts = [(counts[phrase[:cut]], counts[phrase[cut:]]) for cut in range(1, len(phrase))]
            l, r = min(cuts, key=lambda cut: 1000 * a * total // (cut[0] * cut[1]))
            rows.append((" ".join(phrase), a, l, r, total, 1000 * a * total // (l * r)))
    rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
    return rows[:best]


@pytest.fixture(scope="module")
def texts():
    chosen = random.Random(3)
    words = ["a", "B", "c\x1c", "dé", "\U0001f600", "ｚ", "fun", "Gg", "hi", "it"]
    made = list(ODD_TEXTS)
    for _ in range(150):
        picked = chosen.choices(words, weights=range(10, 0, -1), k=chosen.randint(1, 60))
        made.append("".join(word + chosen.choice([" ", " ", "  ", "\t", " ", ", ", ".\n", "\r\n", "!"]) for word in picked))
    return made + ["of the same old story"] * 30


def by_language(rows):
    found = {}
    for row in sorted(rows, key=lambda row: (row.lang, row.rank)):
        found.setdefault(row.lang, []).append(tuple(row)[2:])
    return found


def test_phrases_match_plain_counting(spark, texts):
    docs = documents(spark, texts).drop("lang").selectExpr("*", "nullif(if(doc_id % 3 = 0, 'xx', ''), '') AS lang")
    found = by_language(find_collocations(docs, least=12, best=40).collect())
    assert found == {
        "xx": expected(texts[::3], 12, 40),
        "und": expected([text for at, text in enumerate(texts) if at % 3], 12, 40),
    }


def test_counts_beyond_64_bits_stay_exact(spark, texts, monkeypatch):
    """All counts times a large number, as if the texts came that often."""
    times, count = 10**11 + 7, collocations.count_phrases
    monkeypatch.setattr(
        collocations, "count_phrases", lambda *given: count(*given).selectExpr("lang", "phrase", f"n * {times} AS n")
    )
    found = by_language(find_collocations(documents(spark, texts), least=12 * times, best=50).collect())["en"]
    assert found == [(phrase, *(times * x for x in numbers), score) for phrase, *numbers, score in expected(texts, 12, 50)]


def test_counts_with_little_memory(texts, monkeypatch):
    monkeypatch.setattr(phrase_trie, "TABLE_LIMIT", 20)
    monkeypatch.setattr(phrase_trie, "OWN_LIMIT", 2)
    monkeypatch.setattr(collocations, "WINDOWS_HELD", 40)
    for words_held in (8, 1000):
        monkeypatch.setattr(collocations, "WORDS_HELD", words_held)
        counter, counts = PhraseCounter(0, 5, None), Counter()
        parts = [part for text in texts for part in counter.add("en", [(text or "").encode()])]
        for part in [*parts, *counter.rest()]:
            phrases, numbers = (part[name].flatten().to_pylist() for name in ("phrases", "counts"))
            counts.update({tuple(phrase.split(" ")) if phrase else (): n for phrase, n in zip(phrases, numbers, strict=True)})
        assert len(parts) > 50 and counts == counted(texts)


def test_pair_filter_keeps_phrases_of_its_pairs(spark, texts):
    docs = documents(spark, texts)
    counts = counted(texts)
    pairs = {phrase for phrase, n in counts.items() if len(phrase) == 2 and n >= 30}
    bits = collocations.pair_filter(spark.createDataFrame([("en", " ".join(pair)) for pair in pairs], "lang string, phrase string"))
    assert int(np.unpackbits(bits).sum()) == len(pairs)
    found = {tuple(row.phrase.split(" ")): row.n for row in count_phrases(docs, 3, 5, bits).collect()}
    assert found == {
        phrase: n for phrase, n in counts.items() if len(phrase) > 2 and all(pair in pairs for pair in zip(phrase, phrase[1:]))
    }


def test_no_phrases(spark):
    assert find_collocations(documents(spark, [])).count() == 0
    assert find_collocations(documents(spark, [None, "", "one"]), least=1).count() == 0


def test_whole_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "text").collect()
    found = by_language(document_collocations(spark, small_dir).collect())
    for language in {row.lang for row in rows}:
        assert found.get(language, []) == expected([row.text for row in rows if row.lang == language], 100, 2000)
