"""Ordering scored words: full ranking, top-k per graph, and a two-column numeric sort.

Scores are compared to six decimals (``score_key``) and ties go to the word
that is smaller by code point, so results do not depend on summation order or
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keygraph.functions.text import score_key
from keygraph.operators.ordinal import dense_ordinal
from keygraph.operators.small_graphs import list_best
from keygraph.session import shared_dir

_LONG_MAX = (1 << 63) - 1
# Rows generated per task when expanding a counted value back into rows.
EXPAND_CHUNK = 1 << 20


def order_by_score(ranks: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``(*keys, rank, word, score)`` for every scored word, rank 1 = best.

    Numbered with ``dense_ordinal``, so a graph with a huge vocabulary is not
    sorted in a single task.
    """
    keys = list(keys)
    inverted = ranks.withColumn("_inv", F.lit(_LONG_MAX) - score_key(F.col("score")))
    ranked = dense_ordinal(inverted, keys, ["_inv"], out="rank", ties=[F.col("word")], start=1)
    return ranked.select(*keys, "rank", "word", "score")


def top_k(ranks: DataFrame, k: int, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``(*keys, rank, word, score)`` for the ``k`` best words of each graph.

    Per graph, Spark plans this as a ``WindowGroupLimit`` that keeps at most k
    rows per graph on the map side before the shuffle, so a large graph sends
    only k rows per input partition.  With ``keys=()`` it is a single ordered
    limit.  ``k <= 0`` gives no rows.  Listed scores are ranked where they are.
    """
    keys = list(keys)
    k = int(k)
    if "scores" in ranks.columns:
        return list_best(ranks, k, keys)
    order = [score_key(F.col("score")).desc(), F.col("word").asc()]
    if k <= 0:
        return ranks.select(*keys, F.lit(0).alias("rank"), "word", "score").where(F.lit(False))
    if not keys:
        best = ranks.orderBy(*order).limit(k)
        return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "score")
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        ranks.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*keys, "rank", "word", "score")
    )


def score_margin(ranks: DataFrame, k: int, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """How clearly each graph's k-th best word beats the best word left out.

    Returns ``(*keys, kth_word, kth_score, next_word, next_score, margin, tie)``
    for every graph with at least ``k`` scored words.  ``next_*`` is the
    (k+1)-th word, null when there is none; ``margin`` is ``kth_score -
    next_score``; ``tie`` is true when the two scores are equal to six
    decimals, so only the word order decided which one became a keyword.
    ``k <= 0`` gives no rows.
    Only the k+1 best rows of each graph are kept before the shuffle.
    """
    keys = list(keys)
    k = int(k)
    cut = top_k(ranks, k + 1, keys).where(F.col("rank") >= k)

    def at(rank: int, column: str):
        return F.max(F.when(F.col("rank") == rank, F.col(column)))

    per_graph = cut.groupBy(*keys).agg(
        at(k, "word").alias("kth_word"),
        at(k, "score").alias("kth_score"),
        at(k + 1, "word").alias("next_word"),
        at(k + 1, "score").alias("next_score"),
    )
    return per_graph.where(F.col("kth_word").isNotNull()).select(
        *keys,
        "kth_word",
        "kth_score",
        "next_word",
        "next_score",
        (F.col("kth_score") - F.col("next_score")).alias("margin"),
        (
            F.col("next_score").isNotNull()
            & (score_key(F.col("kth_score")) == score_key(F.col("next_score")))
        ).alias("tie"),
    )


def sort_by_pair(df: DataFrame, first: str, second: str, out: str = "ordinal") -> DataFrame:
    """``(out, first, second)``: every row numbered from 1 by ``first``, then ``second``.

    True numeric order, ascending; nulls before all numbers and NaN after them
    (Spark's ascending order).  Rows equal in both columns are interchangeable,
    so the operator counts each distinct pair, numbers the pairs by a range
    partitioned sort plus per-partition offsets, and expands every pair back
    into its rows in bounded chunks.  No step holds all rows, or all rows of
    one value, in a single task.
    """
    spark = df.sparkSession
    counted = df.groupBy(first, second).agg(F.count(F.lit(1)).alias("_n"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    # Checkpointed so both uses below see the same range partition of each pair.
    ranged = (
        counted.repartitionByRange(parts, F.col(first).asc_nulls_first(), F.col(second).asc_nulls_first())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_t"))
    # One row per range partition, so this window is small by construction.
    part_base = totals.select(
        "_part",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_base"),
    )
    within = Window.partitionBy("_part").orderBy(
        F.col(first).asc_nulls_first(), F.col(second).asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
        .join(F.broadcast(part_base), "_part")
        .select(first, second, "_n", (F.col("_base") + F.col("_before") + 1).alias("_start"))
    )
    chunks = starts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / F.lit(EXPAND_CHUNK)).cast("long")))
    ).repartition(parts)
    lo = F.col("_start") + F.col("_chunk") * F.lit(EXPAND_CHUNK)
    hi = F.least(F.col("_start") + F.col("_n") - 1, lo + F.lit(EXPAND_CHUNK - 1))
    return chunks.select(F.explode(F.sequence(lo, hi)).alias(out), first, second)
