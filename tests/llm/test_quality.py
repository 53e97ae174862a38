"""The quality classifier: held-out accuracy, site rates, and rows with little to judge.  All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keygraph.llm.quality import document_quality, fit_text_model, judge_documents, shape_signs, site_rates, source_site
from tests.llm.rows import ODD_TEXTS, documents

LABELS = "doc_id long, quality int, toxic int, text int"


def made_up(number, chosen):
    words = [chosen.choice(["river", "stone", "cloud", "garden", "letter", "window"]) + str(chosen.randint(0, 30)) for _ in range(60)]
    toxic, poor = number % 7 == 0, number % 5 == 0
    if toxic:
        words[10:12] = [chosen.choice(["grumbleton", "snarkfish"])] * 2
    return " ".join(f"{word}$$$!!" if poor else word for word in words), int(not poor), int(toxic)


def test_held_out_documents(spark):
    chosen = random.Random(1)
    rows = [made_up(number, chosen) for number in range(1500)]
    docs = documents(spark, [text for text, _, _ in rows])
    labels = spark.createDataFrame([(n, q, t, 0) for n, (_, q, t) in enumerate(rows) if n % 2], LABELS)
    judged = {row.doc_id: row for row in judge_documents(docs, labels, F.col("source"), F.col("lang")).collect()}
    held_out = [(judged[n].accepted, q == 1 and t == 0) for n, (_, q, t) in enumerate(rows) if not n % 2]
    assert len(judged) == len(rows)
    assert sum(accepted == good for accepted, good in held_out) > 0.98 * len(held_out)


def test_accuracy_on_the_documents_table(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    rows = document_quality(spark, small_dir).join(labels, "doc_id").collect()
    good = [row.accepted for row in rows if row.quality == 1 and row.toxic == 0]
    bad = [row.accepted for row in rows if row.quality == 0 or row.toxic == 1]
    assert sum(good) > 0.98 * len(good)
    assert sum(bad) < 0.2 * len(bad)


def test_sparse_sites_shrink_toward_their_hosts(spark):
    rows = [("a", "x", 4.0)] * 400 + [("a", "y", 4.0)] * 2 + [("b", "x", -4.0)] * 400 + [("b", "y", 4.0)]
    evidence = spark.createDataFrame([(h, p, e, 0.0) for h, p, e in rows], "host string, path string, low_quality double, toxic double")
    rates = {(row.host, row.path): row for row in site_rates(evidence, (0.5, 0.5)).collect()}
    assert rates["a", "y"].rate_low_quality > 0.9
    assert rates["b", "y"].rate_low_quality < 0.1
    assert rates["a", "x"].rate_toxic == pytest.approx(0.5)


def test_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, "same", "same"], [None, 1, 2, 3, 4, 5, 6, 7, 7])
    odd = spark.createDataFrame([(None, 1, 0, 0), (1, None, None, 0), (3, 0, None, 0), (4, None, 1, 0), (99, 1, 1, 0)], LABELS)
    for labels in (odd, odd.limit(0)):
        rows = judge_documents(docs, labels, F.lit(None), F.col("lang")).collect()
        assert len(rows) == 9
        assert all(0 <= row.p_toxic <= 1 and 0 <= row.p_low_quality <= 1 for row in rows)
    assert all(row.accepted for row in rows)
    assert judge_documents(documents(spark, []), odd, F.lit("a"), F.lit("b")).count() == 0


def test_addresses(spark):
    rows = spark.createDataFrame(
        [("https://News.example/world/a.html", "en"), ("site7", "de"), ("news.example/", "fr"), (None, None)], "source string, lang string"
    )
    host, path = source_site()
    assert [tuple(row) for row in rows.select(host, path).collect()] == [
        ("news.example", "world"), ("site7", "de"), ("news.example", ""), (None, None)
    ]


def test_model_without_both_classes():
    import numpy as np

    model = fit_text_model(["a b", None], np.array([[1.0, np.nan], [1.0, np.nan]]))
    assert model.weights == {} and model.rates[1] == 0.5


@pytest.mark.parametrize("text", ["A" * 1050 + "a" * 1950, "Aaaa" * 2500 + "A" * 1000, "A" * 35 + "é" * 65])
def test_capitals_of_the_whole_text(text):
    assert f"capitals {int(10 * sum(map(str.isupper, text)) / len(text))}" in shape_signs(text, 1, 1)
