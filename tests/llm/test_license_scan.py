"""License phrases against a plain search through all words; all texts here are made up."""

from __future__ import annotations

import re

import pytest

from keygraph.llm.license_scan import FURTHER, NAMED, document_licenses, scan_licenses
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

TEXTS = [
    *ODD_TEXTS,
    "Released under the MIT license.",
    "mit license",
    "MIT-License\x00apache,LICENSE; general\npublic license general public LICENSE",
    "license mit, the license of mit; public general license",
    "mit mit license license",
    "General Public License and general public license",
    "Kelvin's mit license \U0001f600 apache license",
    "word " * 5000 + "GNU general public license" + " word" * 5000,
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files",
    "Licensed under CC BY-NC 4.0.",
    "GNU Lesser General Public License",
    *["Licensed under the Apache License, Version 2.0."] * 3,
]


def expected(text):
    words = WORD.findall("".join(sign.lower() if "A" <= sign <= "Z" else sign for sign in text or ""))

    def places(phrase):
        return [at for at in range(len(words)) if words[at : at + len(phrase)] == phrase]

    named = [(at, known.label) for known in NAMED for at in places(known.phrase.split())]
    further = {known.label for known in FURTHER if places(known.phrase.split())}
    labels = {label for _, label in named}
    return len(words), sorted(at for at, _ in named), sorted(labels), sorted(labels | further)


def test_places_and_labels_match_a_plain_search(spark):
    rows = {row.doc_id: row for row in scan_licenses(documents(spark, TEXTS)).collect()}
    assert {i: tuple(row)[1:5] for i, row in rows.items()} == {i: expected(text) for i, text in enumerate(TEXTS)}
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in rows.values())


def test_score_is_the_share_of_the_notice_in_place(spark):
    texts = ["Released under the MIT license", "under a MIT license", "the MIT license", "MIT license", "none"]
    scores = {row.doc_id: row.score for row in scan_licenses(documents(spark, texts)).collect()}
    assert scores == pytest.approx({0: 1.0, 1: 0.6, 2: 0.6, 3: 0.4, 4: 0.0})


def test_repeated_and_missing_rows(spark):
    rows = scan_licenses(documents(spark, ["mit license", "mit license", "x"], [None, 3, 3])).collect()
    assert sorted((row.doc_id or 0, row.named_at) for row in rows) == [(0, [0]), (3, []), (3, [0])]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_whole_table(spark, tiny_dir):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect()}
    rows = document_licenses(spark, tiny_dir).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        n_words, named, labels, _ = expected(texts[row.doc_id])
        first, last = (named[0], named[-1]) if named else (None, None)
        assert tuple(row)[1:6] == (n_words, len(named), first, last, ",".join(labels))
