"""Window pairs, edges and the rank recursion against hand-computed and brute-force results."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keygraph.operators import graph
from keygraph.operators.ordinal import gather_groups
from keygraph.operators.ranking import order_by_score, score_margin, top_k
from keygraph.plans import keyword_job
from tests import exact_model as model

SCHEMA = "doc_id long, pos int, word string"


def candidates(spark, docs: dict[int, list[str]]):
    rows = [(d, p, w) for d, words in docs.items() for p, w in enumerate(words)]
    return spark.createDataFrame(rows, SCHEMA)


# Candidates, window, iterations -> pairs, edges, scores best first.
GRAPH_CASES = [
    ("a b c d", 3, 0, 5, 5, [("a", 1.0), ("b", 1.0), ("c", 1.0)]),
    ("a b c d", 3, 1, 5, 5, [("d", 1.425), ("c", 1.0), ("b", 0.575)]),
    ("a b c d", 3, 2, 5, 5, [("d", 1.244375), ("c", 0.394375)]),
    ("a b c d", 3, 3, 5, 5, [("d", 0.48521875)]),
    ("a b c d", 3, 4, 5, 5, []),
    ("a b a b a c", 2, 2, 5, 3, [("a", 0.63875), ("b", 0.575), ("c", 0.575)]),
    ("a b c a", 2, 3, 3, 3, [("a", 1.0), ("b", 1.0), ("c", 1.0)]),
    ("x x", 2, 5, 1, 1, [("x", 1.0)]),
    ("Data data Data", 2, 2, 2, 2, [("Data", 1.0), ("data", 1.0)]),
    ("x", 4, 2, 0, 0, []),
    ("a b c", 1, 2, 0, 0, []),
]


@pytest.mark.parametrize("text,window,iterations,n_pairs,n_edges,expected", GRAPH_CASES)
def test_graph_cases(spark, text, window, iterations, n_pairs, n_edges, expected):
    cands = candidates(spark, {1: text.split()})
    pairs = graph.window_pairs(cands, window)
    edges = graph.distinct_edges(pairs)
    assert pairs.count() == n_pairs
    assert edges.count() == n_edges
    got = top_k(graph.pagerank(edges, iterations), 10).orderBy("rank").collect()
    assert [r.word for r in got] == [w for w, _ in expected]
    for row, (_, score) in zip(got, expected):
        assert row.score == pytest.approx(score, abs=1e-9)


def test_long_window_uses_join_and_matches(spark):
    words = [f"w{i % 7}" for i in range(200)]
    cands = candidates(spark, {1: words})
    wide = graph.window_pairs(cands, graph.MAX_LEAD_REACH + 10)
    expected = model.pairs(words, graph.MAX_LEAD_REACH + 10)
    assert sorted((r.src, r.dst) for r in wide.collect()) == sorted(expected)


def test_pairs_cross_bucket_edges(spark):
    # Positions on both sides of a pairing bucket boundary.
    n = (1 << graph.PAIR_BUCKET_BITS) + 10
    words = [f"t{i}" for i in range(n)]
    got = graph.window_pairs(candidates(spark, {5: words}), 4)
    assert got.count() == sum(max(n - d, 0) for d in range(1, 4))
    boundary = (1 << graph.PAIR_BUCKET_BITS) - 1
    assert got.where(F.col("pos") == boundary).count() == 3


words_strategy = st.lists(st.sampled_from(["a", "b", "c", "d", "E", "e"]), min_size=0, max_size=14)


@settings(max_examples=25, deadline=None)
@given(docs=st.lists(words_strategy, min_size=1, max_size=4), window=st.integers(1, 5), iterations=st.integers(0, 4))
def test_scores_match_exact_model(spark, docs, window, iterations):
    cands = candidates(spark, dict(enumerate(docs)))
    ranks = keyword_job.scores_from_candidates(cands, window, iterations).collect()
    got = {(r.doc_id, r.word): r.score for r in ranks}
    expected = {
        (d, w): float(s)
        for d, words in enumerate(docs)
        for w, s in model.scores(set(model.pairs(words, window)), iterations).items()
    }
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=1e-9)
        assert got[key] > 0.15 or iterations == 0


@settings(max_examples=15, deadline=None)
@given(docs=st.lists(words_strategy, min_size=2, max_size=4), k=st.integers(0, 4))
def test_documents_are_independent_and_topk_is_a_prefix(spark, docs, k):
    cands = candidates(spark, dict(enumerate(docs)))
    alone = candidates(spark, {0: docs[0]})
    def rows(df):
        return sorted((r.doc_id, r.rank, r.word) for r in df.collect())

    all_k = rows(keyword_job.keywords_from_candidates(cands, 3, 2, k))
    all_k1 = rows(keyword_job.keywords_from_candidates(cands.repartition(3), 3, 2, k + 1))
    assert [r for r in all_k if r[0] == 0] == rows(keyword_job.keywords_from_candidates(alone, 3, 2, k))
    assert set(all_k) <= set(all_k1)
    for d, words in enumerate(docs):
        expected = [w for w, _ in model.keywords(words, 3, 2, k)]
        assert [r[2] for r in all_k if r[0] == d] == expected


def test_order_by_score_ranks_every_word(spark):
    cands = candidates(spark, {1: "a b a b a c".split(), 2: "q r s q".split()})
    ranks = keyword_job.scores_from_candidates(cands, 2, 2)
    ordered = order_by_score(ranks).orderBy("doc_id", "rank").collect()
    assert [(r.doc_id, r.rank, r.word) for r in ordered if r.doc_id == 1] == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c")]
    assert ordered and all(r.rank >= 1 for r in ordered)


def test_one_graph_without_keys(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c"), ("a", "b")], "src string, dst string")
    ranks = graph.pagerank(graph.distinct_edges(edges, keys=()), 1, keys=())
    got = {r.word: r.score for r in ranks.collect()}
    assert got == pytest.approx({"b": 0.15 + 0.85 * 0.5, "c": 0.15 + 0.85 * 1.5})
    best = top_k(ranks, 1, keys=()).collect()
    assert [(r.rank, r.word) for r in best] == [(1, "c")]


@pytest.mark.parametrize("iterations", [0, 1, 2, 4])
def test_edges_of_one_word_fill_several_tasks_and_change_no_score(spark, iterations):
    pairs = {("hub", f"w{at}") for at in range(300)} | {(f"w{at}", f"w{at * 7 % 300}") for at in range(300)} | {("w5", "hub")}
    edges = spark.createDataFrame(sorted(pairs), "src string, dst string")
    dealt = graph.deal_edges(edges, keys=(), parts=32).edges
    holding = dealt.where("src = 'hub'").select(F.spark_partition_id().alias("task")).distinct().count()
    assert holding > 4 and dealt.select("src", "dst").distinct().count() == len(pairs)
    expected = {word: float(score) for word, score in model.scores(pairs, iterations).items()}
    for parts in (1, 32):
        got = {row.word: row.score for row in graph.pagerank(edges, iterations, keys=(), parts=parts).collect()}
        assert got == pytest.approx(expected)


def test_until_stable_stops_each_document(spark):
    cands = candidates(spark, {1: "a b c a".split(), 2: "a b c d".split()})
    edges = keyword_job.edges_from_candidates(cands, 2)
    rows = graph.pagerank_until_stable(edges, max_iterations=100).collect()
    cycle = {r.word: (r.score, r.iterations) for r in rows if r.doc_id == 1}
    assert cycle == {"a": (1.0, 1), "b": (1.0, 1), "c": (1.0, 1)}
    assert not [r for r in rows if r.doc_id == 2]


def test_score_margin_marks_ties_and_missing_next_words(spark):
    # Window 2, 2 steps: a 0.63875, b 0.575, c 0.575 (see GRAPH_CASES).
    ranks = keyword_job.scores_from_candidates(candidates(spark, {1: "a b a b a c".split()}), 2, 2)

    def margin(k):
        return [r.asDict() for r in score_margin(ranks, k).collect()]

    first = margin(1)[0]
    assert (first["kth_word"], first["next_word"], first["tie"]) == ("a", "b", False)
    assert first["margin"] == pytest.approx(0.06375, abs=1e-9)
    second = margin(2)[0]
    assert (second["kth_word"], second["next_word"], second["tie"]) == ("b", "c", True)
    assert second["margin"] == pytest.approx(0.0, abs=1e-9)
    third = margin(3)[0]
    assert (third["kth_word"], third["next_word"], third["margin"], third["tie"]) == ("c", None, None, False)
    assert margin(4) == [] and margin(0) == []


@settings(max_examples=15, deadline=None)
@given(docs=st.lists(words_strategy, min_size=1, max_size=4), k=st.integers(1, 4))
def test_score_margin_matches_exact_model(spark, docs, k):
    cands = candidates(spark, dict(enumerate(docs)))
    got = {r.doc_id: r for r in score_margin(keyword_job.scores_from_candidates(cands, 3, 2), k).collect()}
    for d, words in enumerate(docs):
        ranked = model.keywords(words, 3, 2, k + 1)
        if len(ranked) < k:
            assert d not in got
            continue
        row = got[d]
        assert (row.kth_word, row.kth_score) == (ranked[k - 1][0], pytest.approx(ranked[k - 1][1], abs=1e-9))
        if len(ranked) == k:
            assert row.next_word is None and row.margin is None and not row.tie
        else:
            assert row.next_word == ranked[k][0]
            assert row.margin == pytest.approx(ranked[k - 1][1] - ranked[k][1], abs=1e-9)
            six_places = [math.floor(s * 1e6 + 0.5001) for _, s in ranked[k - 1 : k + 1]]
            assert row.tie == (six_places[0] == six_places[1])


def test_graphs_stop_alike_whether_ranked_in_one_task_or_step_by_step(spark):
    docs = {1: "a b c a".split(), 2: "a b c d".split(), 3: "a b a c b d a c c".split(), 4: "x x y x z y".split()}
    edges = keyword_job.edges_from_candidates(candidates(spark, docs), 3)
    whole, stepwise = (
        {(r.doc_id, r.word): (r.score, r.iterations) for r in graph.pagerank_until_stable(edges, max_iterations=12, small_edges=limit).collect()}
        for limit in (100, 1)
    )
    assert whole.keys() == stepwise.keys() and {key[0] for key in whole} == {1, 3, 4}
    for key, (score, iterations) in stepwise.items():
        assert whole[key] == (pytest.approx(score, abs=1e-12), iterations)


@pytest.mark.parametrize("small", [False, True])
@pytest.mark.parametrize("iterations", [1, 2, 5])
def test_ranking_gathered_documents_shuffles_no_edges(spark, small, iterations):
    docs = {d: [f"w{i * (d + 3) % 7}" for i in range(20 + d)] for d in range(6)}
    gathered, done = gather_groups(candidates(spark, docs), ["doc_id"])
    edges = keyword_job.edges_from_candidates(gathered, 4)
    ranks = graph.pagerank(edges, iterations, small=small)
    plan = ranks._jdf.queryExecution().executedPlan().toString()
    assert done and plan.count("Exchange hashpartitioning") == 1
    expected = {
        (d, w): pytest.approx(float(s))
        for d, words in docs.items()
        for w, s in model.scores(set(model.pairs(words, 4)), iterations).items()
    }
    assert {(r.doc_id, r.word): r.score for r in ranks.collect()} == expected


@pytest.mark.parametrize("window,iterations,k", [(1, 2, 5), (2, 0, 3), (4, 2, 5), (9, 3, 100)])
def test_keywords_of_small_graphs_are_those_of_any_graphs(spark, window, iterations, k):
    docs = {d: [f"w{i * (d + 3) % 7}é" if i % 3 else "W" for i in range(d * d)] for d in range(9)}
    words = candidates(spark, docs)
    # Positions of small graphs can have gaps, and their rows any order.
    spread = words.withColumn("pos", F.col("pos").cast("long") * 5 + 1).orderBy(F.xxhash64("pos"))
    found = keyword_job.keywords_from_candidates(spread, window, iterations, k, small=True)
    expected = keyword_job.keywords_from_candidates(words, window, iterations, k)
    assert found.columns == expected.columns
    rows = [(r.doc_id, r.rank, r.word, pytest.approx(r.score)) for r in expected.orderBy("doc_id", "rank").collect()]
    assert [tuple(r) for r in found.orderBy("doc_id", "rank").collect()] == rows


def test_the_keyword_job_neither_sorts_nor_explodes_pairs(spark):
    docs = spark.createDataFrame([(1, "a fast graph engine"), (2, None)], "doc_id long, text string")
    lexicon = spark.createDataFrame([("fast", "JJ")], "word string, tag string")
    plan = keyword_job.extract_keywords(docs, lexicon=lexicon)._jdf.queryExecution().executedPlan().toString()
    # What follows the broadcast is the lexicon.
    steps = plan.split("BroadcastExchange")[0]
    assert "Window" not in steps and "Sort " not in steps
    assert steps.count("ArrowEvalPython") == 1
