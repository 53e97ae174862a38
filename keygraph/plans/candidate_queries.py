"""Queries over stored candidate sequences: ``candidate_words(doc_id, pos, word)``.

Sequences are cleaned first: repeated ``(doc_id, pos)`` rows once, words
trimmed, null and blank words dropped, case kept, renumbered in ``pos`` order.
Defaults: window 4, 2 iterations, k 5.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keygraph.functions.text import trim_space
from keygraph.operators import graph
from keygraph.operators.ranking import order_by_score as rank_all
from keygraph.operators.ranking import score_margin
from keygraph.operators.ranking import top_k as top_k_words
from keygraph.plans import keyword_job
from keygraph.plans.tables import load
from keygraph.session import materialize

WINDOW = keyword_job.WINDOW
ITERATIONS = keyword_job.ITERATIONS
K = keyword_job.K
# Keyword lists sharing at least this many words mark related documents.
MIN_SHARED = 3
# Candidate words that one partition should hold when each has the edges of many windows or the scores of many steps.
SWEPT_ROWS = 10_000


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, densely numbered candidate sequences."""
    return keyword_job.clean_candidate_words(load(spark, data_dir, "candidate_words"))


def _scores(spark: SparkSession, data_dir: str, window: int = WINDOW, iterations: int = ITERATIONS):
    return keyword_job.scores_from_candidates(cleaned(spark, data_dir), window, iterations)


def window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate paired with each of the next three candidates of its document."""
    return graph.window_pairs(cleaned(spark, data_dir), WINDOW)


def pagerank_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document's candidate words."""
    return _scores(spark, data_dir)


def order_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scored words of each document, ranked best first."""
    return rank_all(_scores(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-scoring words of each document."""
    return top_k_words(_scores(spark, data_dir), K)


def keyword_score_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the score gap at the cut between its five keywords and the rest."""
    return score_margin(_scores(spark, data_dir), K)


def keywords_from_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best keywords of each document from its ordered candidate words."""
    return keyword_job.keywords_from_candidates(cleaned(spark, data_dir))


def keywords_window_sweep(spark: SparkSession, data_dir: str, windows=range(2, 11)) -> DataFrame:
    """Keywords for every window size in ``windows``, computed as one plan.

    Pairs are built once for the largest window; a pair whose least distance
    is d is an edge of every window larger than d.  The rank recursion then
    runs once with ``(window, doc_id)`` as the graph key.
    """
    windows = sorted(int(w) for w in windows)
    largest = windows[-1]
    words, _ = keyword_job.gather_candidate_words(load(spark, data_dir, "candidate_words"), part_size=SWEPT_ROWS)
    pairs = graph.window_pairs(words, largest)
    allowed = F.filter(F.array(*[F.lit(w) for w in windows]), lambda w: w > F.col("distance"))
    nearest = pairs.groupBy("doc_id", "src", "dst").agg(F.min("distance").alias("distance"))
    edges = nearest.select("doc_id", "src", "dst", F.explode(allowed).alias("window"))
    ranks = graph.pagerank(edges, ITERATIONS, keys=("window", "doc_id"))
    return top_k_words(ranks, K, keys=("window", "doc_id")).select(
        F.col("window").cast("int").alias("window"), "doc_id", "rank", "word", "score"
    )


def keywords_iteration_sweep(spark: SparkSession, data_dir: str, most: int = 5) -> DataFrame:
    """Keywords after 0, 1, ..., ``most`` steps, from one shared sequence of steps."""
    words, small = keyword_job.gather_candidate_words(load(spark, data_dir, "candidate_words"), window=WINDOW, part_size=SWEPT_ROWS)
    every = graph.pagerank_every_step(keyword_job.edges_from_candidates(words), most, small=small)
    return top_k_words(every, K, keys=("iterations", "doc_id")).select(
        "iterations", "doc_id", "rank", "word", "score"
    )


def pagerank_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores per document once they stop changing (1e-9), or after 100 steps."""
    edges = keyword_job.edges_from_candidates(cleaned(spark, data_dir))
    return graph.pagerank_until_stable(edges, max_iterations=100, tolerance=1e-9)


def _keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_job.keywords_from_candidates(cleaned(spark, data_dir))


def keyword_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word: in how many documents it is a keyword, and how often it ranks first."""
    return _document_frequency(_keywords(spark, data_dir))


def _document_frequency(keywords: DataFrame) -> DataFrame:
    return keywords.groupBy("word").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum((F.col("rank") == 1).cast("long")).alias("best_rank_count"),
    )


def corpus_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty words that are keywords of the most documents."""
    freq = keyword_document_frequency(spark, data_dir)
    order = [F.col("documents").desc(), F.col("word").asc()]
    best = freq.orderBy(*order).limit(20)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "documents")


def documents_sharing_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents whose keyword lists share at least three words.

    Two lists share three or more words exactly when they share a three-word
    subset.  Each distinct list emits the C(k, 3) subsets of its sorted words
    (10 for k = 5) and lists meet only under a common subset.  Documents with
    equal lists take part once, and come back only as rows of the result.
    """
    return pairs_sharing_words(_keywords(spark, data_dir))


def pairs_sharing_words(keywords: DataFrame) -> DataFrame:
    """``(doc_a, doc_b, shared, words)`` of documents that share at least three of their up to five ``keywords``."""
    lists = keywords.groupBy("doc_id").agg(F.array_sort(F.collect_list("word")).alias("words"))
    alike = Window.partitionBy("words")
    members = materialize(lists.where(F.size("words") >= MIN_SHARED).withColumn("list", F.min("doc_id").over(alike)))
    distinct = members.where(F.col("doc_id") == F.col("list")).select("list", "words")
    subsets = F.array(
        *[F.array(*[F.lit(i) for i in combo]) for combo in combinations(range(K), MIN_SHARED)]
    )
    present = F.filter(subsets, lambda idx: idx[MIN_SHARED - 1] < F.size("words"))
    subset = F.explode(F.transform(present, lambda idx: F.transform(idx, lambda i: F.get(F.col("words"), i))))
    keyed = distinct.select("list", "words", subset.alias("subset"))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = (
        a.join(b, (F.col("a.subset") == F.col("b.subset")) & (F.col("a.list") < F.col("b.list")))
        .select(
            F.col("a.list").alias("list_a"),
            F.col("b.list").alias("list_b"),
            F.array_sort(F.array_intersect("a.words", "b.words")).alias("words"),
        )
        .distinct()
    )
    same = distinct.select(F.col("list").alias("list_a"), F.col("list").alias("list_b"), "words")
    pairs = near.unionByName(same)
    for side in "ab":
        own = members.select(F.col("list").alias(f"list_{side}"), F.col("doc_id").alias(f"_{side}"))
        pairs = pairs.join(own, f"list_{side}")
    return pairs.where((F.col("list_a") < F.col("list_b")) | (F.col("_a") < F.col("_b"))).select(
        F.least("_a", "_b").alias("doc_a"),
        F.greatest("_a", "_b").alias("doc_b"),
        F.size("words").cast("int").alias("shared"),
        "words",
    )


def unscored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate words that the fixed-step recursion drops from their document's scores.

    One row per (doc_id, word) with the word's occurrences in the sequence.
    A word is dropped when no scored word sends it
    anything in the last step (or it never had a neighbour).
    """
    seq = cleaned(spark, data_dir)
    words = seq.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    scores = keyword_job.scores_from_candidates(seq)
    return words.join(scores.select("doc_id", "word"), ["doc_id", "word"], "left_anti")


def candidate_stats_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: candidate words, distinct words, window pairs, edges and self-loops."""
    docs = load(spark, data_dir, "candidate_words").select("doc_id").distinct()
    seq = materialize(cleaned(spark, data_dir))
    words = seq.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_distinct("word").alias("distinct_words")
    )
    pairs = graph.window_pairs(seq, WINDOW)
    pair_counts = pairs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("pairs"))
    edge_counts = (
        graph.distinct_edges(pairs)
        .groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("edges"),
            F.sum((F.col("src") == F.col("dst")).cast("long")).alias("self_loops"),
        )
    )
    out = docs.join(words, "doc_id", "left").join(pair_counts, "doc_id", "left").join(edge_counts, "doc_id", "left")
    return out.select(
        "doc_id",
        *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c)
            for c in ("candidates", "distinct_words", "pairs", "edges", "self_loops")
        ],
    )


def approx_distinct_words_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct candidate words per document (HyperLogLog++, 1% standard error)."""
    docs = load(spark, data_dir, "candidate_words").select("doc_id").distinct()
    raw = load(spark, data_dir, "candidate_words")
    words = raw.select("doc_id", trim_space(F.col("word")).alias("word")).where(
        F.col("word").isNotNull() & (F.length("word") > 0)
    )
    est = words.groupBy("doc_id").agg(F.approx_count_distinct("word", rsd=0.01).alias("_est"))
    return docs.join(est, "doc_id", "left").select(
        "doc_id", F.coalesce(F.col("_est"), F.lit(0)).cast("double").alias("distinct_words")
    )


def approx_keyword_document_frequency(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Frequent keywords with their document counts: every word in at least ``share`` of documents.

    Keyword rows are only k per document, so a partially aggregated exact
    count is cheaper than any sketch; its counts have no error.
    """
    kw = materialize(_keywords(spark, data_dir))
    documents = kw.select("doc_id").distinct().count()
    freq = _document_frequency(kw)
    return freq.where(F.col("documents") >= F.lit(share * documents)).select(
        "word", F.col("documents").cast("double").alias("documents")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of all word scores (rank error at most 1/10000 of the rows)."""
    scores = _scores(spark, data_dir)
    qs = [float(q) for q in quantiles]
    values = scores.agg(F.percentile_approx("score", qs, 10000).alias("_v"))
    return values.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("score")))
    )
