"""Queries over stored word graphs: ``word_edges(doc_id, src, dst)``, a bag of word pairs.

Each document is its own graph.  Edges are the distinct pairs without null
ends, self-loops kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keygraph.operators import graph
from keygraph.operators.ranking import top_k as top_k_words
from keygraph.plans.tables import load

ITERATIONS = 2
K = 5


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.distinct_edges(load(spark, data_dir, "word_edges"))


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's bag of word pairs reduced to its set of directed edges."""
    return _edges(spark, data_dir)


def build_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word with outgoing edges: its sorted distinct targets and their count."""
    return graph.build_adjacency(_edges(spark, data_dir))


def init_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting score 1.0 for every word with an outgoing edge in its document."""
    return graph.init_ranks(_edges(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each word sends along each of its edges from the starting scores."""
    edges = _edges(spark, data_dir)
    return graph.rank_contributions(edges, graph.init_ranks(edges))


def update_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores after one damped update from the starting scores."""
    edges = _edges(spark, data_dir)
    return graph.update_ranks(graph.rank_contributions(edges, graph.init_ranks(edges)))


def pagerank_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document graph after the fixed number of steps."""
    return graph.pagerank(_edges(spark, data_dir), ITERATIONS)


def keywords_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best words of each document graph."""
    return top_k_words(graph.pagerank(_edges(spark, data_dir), ITERATIONS), K)


def _merged_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.distinct_edges(load(spark, data_dir, "word_edges"), keys=())


def _merged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(_merged_edges(spark, data_dir), ITERATIONS, keys=(), parts=graph.MERGED_PARTS)


def pagerank_one_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of one corpus-wide graph: the distinct edges of all documents merged."""
    return _merged_scores(spark, data_dir)


def top_k_one_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best words of the corpus-wide merged graph."""
    return top_k_words(_merged_scores(spark, data_dir), 20, keys=())


def frequent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty directed word pairs that are edges in the most documents."""
    per_pair = _edges(spark, data_dir).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("documents"))
    order = [F.col("documents").desc(), F.col("src").asc(), F.col("dst").asc()]
    best = per_pair.orderBy(*order).limit(50)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "src", "dst", "documents")


def graph_stats_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of every document graph: vertices, edges, self-loops, largest out-degree, scored words."""
    raw = load(spark, data_dir, "word_edges")
    docs = raw.select("doc_id").distinct()
    edges = graph.distinct_edges(raw)
    vertices = (
        edges.select("doc_id", F.explode(F.array("src", "dst")).alias("word"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("vertices"))
    )
    shape = edges.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("edges"),
        F.sum((F.col("src") == F.col("dst")).cast("long")).alias("self_loops"),
    )
    degree = graph.out_degrees(edges).groupBy("doc_id").agg(F.max("out_degree").alias("max_out_degree"))
    scored = (
        graph.pagerank(edges, ITERATIONS).groupBy("doc_id").agg(F.count(F.lit(1)).alias("scored_words"))
    )
    out = docs
    for part in (vertices, shape, degree, scored):
        out = out.join(part, "doc_id", "left")
    return out.select(
        "doc_id",
        F.coalesce("vertices", F.lit(0)).cast("long").alias("vertices"),
        F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
        F.coalesce("self_loops", F.lit(0)).cast("long").alias("self_loops"),
        F.coalesce("max_out_degree", F.lit(0)).cast("int").alias("max_out_degree"),
        F.coalesce("scored_words", F.lit(0)).cast("long").alias("scored_words"),
    )
