"""The stages of the training-data pipeline, each on its predecessor's result.  All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS


def passage(seed, words=60):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice("aeioulnrst") for _ in range(7)) for _ in range(words))


@pytest.fixture
def folder(spark, tmp_path):
    shared = "\n".join(passage(seed, 12) for seed in range(3))
    texts = {number: passage(1000 + number) for number in range(300)}
    for number in range(0, 300, 4):
        texts[number] += " grumbleton snarkfish"
    texts |= {301: texts[1], 303: f"{passage(1)}\n{shared}", 305: f"{passage(2)}\n{shared}", 307: f"{passage(3)} {passage(9)}"}
    texts |= {401 + 2 * at: text for at, text in enumerate(ODD_TEXTS)}
    rows = [(doc_id, text, "en", "site", len(text or ""), "x") for doc_id, text in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, hash string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(number, 1, int(number % 4 == 0)) for number in range(300) if number % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage(9))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), texts


def test_each_stage_takes_effect(spark, folder, tmp_path):
    folder, texts = folder
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, columns = [set(texts)], docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/stage{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage{number}")
        ids.append({row.doc_id for row in docs.collect()})
        if number < 4:
            assert docs.columns == columns
        if number == 1:
            assert {row.doc_id: row.text for row in docs.collect()}[305] == passage(2)
            assert all(row.n_chars == len(row.text or "") for row in docs.collect())
    toxic = {number for number in range(0, 300, 4)}
    assert ids[0] - ids[1] == toxic
    assert ids[2] == ids[1]
    assert ids[2] - ids[3] == {301, 403, 405}  # the copy, and two of the three documents without words
    assert ids[3] - ids[4] == {307}
    assert ids[5] == ids[4]
    assert corpus_pipeline.run(spark, folder).count() == len(ids[5])


def test_rows_without_an_id_or_with_a_shared_one_are_told_apart(spark, folder):
    folder, _ = folder
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows, clean = [], []
    for at, doc_id in enumerate([None, 601]):
        good = [passage(2000 + 10 * at + number) for number in range(3)]
        bad = [f"{passage(2005 + 10 * at)} grumbleton snarkfish", f"{passage(2006 + 10 * at)} {passage(9)}"]
        rows += [(doc_id, text, "en", "site", len(text), "x") for text in [*good, good[0], *bad]]
        clean += [(doc_id, text) for text in good]
    more = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    for _, stage in corpus_pipeline.STAGES[:4]:
        more = spark.createDataFrame(stage(spark, more, folder).collect(), docs.schema)
    added = {(row[0], row[1]) for row in rows}
    kept = [(row.doc_id, row.text) for row in more.collect() if (row.doc_id, row.text) in added]
    assert sorted(kept, key=str) == sorted(clean, key=str)


def test_empty_documents(spark, folder):
    folder, _ = folder
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
