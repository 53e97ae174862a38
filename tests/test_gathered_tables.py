"""Jobs over stored tokens, words and documents read and shuffle their rows once."""

import re

import pytest
from pyspark.sql import functions as F

from keygraph.operators import graph
from keygraph.operators.sequence_tagging import train_sequence_tagger
from keygraph.plans import candidate_queries, corpus_queries, keyword_job
from keygraph.plans.files_job import run_files_job

WORDS = "red fox den old oak log".split()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _most_partitions(df):
    return max(map(int, re.findall(r"hashpartitioning\(doc_id#\d+L?, (\d+)\)", _plan(df))), default=0)


def _counting(spark, column):
    """``column`` passed through a function that counts its rows, and the counter."""
    seen = spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    return F.udf(count, "string").asNondeterministic()(column), seen


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(doc, at // 4, at % 4, WORDS[(at * (doc + 1)) % 6], "NN" if at % 3 else "JJ") for doc in range(6) for at in range(12)]
    tokens = spark.createDataFrame(rows, "doc_id long, line_no int, tok_no int, token string, tag string")
    tokens.union(tokens.limit(5)).write.parquet(f"{folder}/tagged_tokens.parquet")
    words = tokens.select("doc_id", (F.col("line_no") * 4 + F.col("tok_no")).alias("pos"), F.col("token").alias("word"))
    words.write.parquet(f"{folder}/candidate_words.parquet")
    spark.createDataFrame([(1, "red fox")], "doc_id long, keyword string").write.parquet(f"{folder}/gold_keywords.parquet")
    spark.createDataFrame([("fox", "NN")], "word string, tag string").write.parquet(f"{folder}/lexicon.parquet")
    files = spark.createDataFrame([(f"file:/data/corpus/{i}.txt", f"red fox {i}\n" * 20) for i in range(9)], "path string, text string")
    files = files.select("path", F.lit("2026-01-01").cast("timestamp").alias("modificationTime"), F.length("text").cast("long").alias("length"), F.col("text").cast("binary").alias("content"))
    files.write.parquet(f"{folder}/corpus_files.parquet")
    return folder


def test_a_sweep_over_windows_works_in_small_partitions(spark, tables, monkeypatch):
    monkeypatch.setattr(candidate_queries, "SWEPT_ROWS", 2)
    assert _most_partitions(candidate_queries.keywords_window_sweep(spark, tables)) == 36


def test_scores_of_every_step_are_those_of_separate_runs(spark, tables):
    edges = keyword_job.edges_from_candidates(candidate_queries.cleaned(spark, tables))
    for small in (True, False):
        every = graph.pagerank_every_step(edges, 3, small=small)
        assert {row.iterations for row in every.collect()} == {0, 1, 2, 3}
        for step in range(4):
            got = {(r.doc_id, r.word): r.score for r in every.where(F.col("iterations") == step).collect()}
            assert got == pytest.approx({(r.doc_id, r.word): r.score for r in graph.pagerank(edges, step).collect()})


def test_document_stats_sizes_partitions_by_text(spark, tables, monkeypatch):
    monkeypatch.setattr(keyword_job, "GATHERED_CHARS", 20)
    assert _most_partitions(corpus_queries.document_stats(spark, tables)) == 90


def test_training_a_sequence_tagger_reads_the_tokens_once(spark, tables):
    tokens = spark.read.parquet(f"{tables}/tagged_tokens.parquet")
    token, seen = _counting(spark, F.col("token"))
    assert train_sequence_tagger(tokens.withColumn("token", token)).count() > 0
    assert seen.value == tokens.count()


def test_a_job_in_chunks_reads_each_document_once(spark, tmp_path):
    text, seen = _counting(spark, F.lit("red fox"))
    documents = spark.range(8).select(F.col("id").cast("string").alias("doc_id"), text.alias("text"))

    def first_word(part):
        return part.select("doc_id", F.lit(1).alias("rank"), F.substring_index("text", " ", 1).alias("word"), F.lit(1.0).alias("score"))

    rows = run_files_job(documents, first_word, str(tmp_path / "out"), progress_dir=str(tmp_path / "progress"), chunks=3)
    assert sorted((row.doc_id, row.word) for row in rows.collect()) == [(str(i), "red") for i in range(8)]
    assert seen.value == 8
