"""Queries over the tagger inputs: ``lexicon(word, tag)`` and ``tag_weights(feature, tag, weight)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.operators import tagging
from keygraph.plans.tables import load


def lexicon_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean tag per word, as the lookup tagger uses it."""
    return tagging.clean_lexicon(load(spark, data_dir, "lexicon"))


def weight_problems(weights: DataFrame) -> DataFrame:
    """``(feature, tag, problem, rows)`` for every (feature, tag) with a problem.

    Problems, first that applies: ``null_weight`` (a row has no weight),
    ``no_bias`` (the tag has no ``bias`` row with a weight), ``conflict``
    (two or more distinct weights), ``repeat`` (one weight on several rows).
    Tags are compared as stored.
    """
    per_pair = weights.groupBy("feature", "tag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("weight").isNull()).alias("_nulls"),
        F.count_distinct("weight").alias("_weights"),
    )
    biased = (
        weights.where((F.col("feature") == "bias") & F.col("weight").isNotNull())
        .select("tag")
        .distinct()
        .withColumn("_bias", F.lit(True))
    )
    problem = (
        F.when(F.col("_nulls") > 0, F.lit("null_weight"))
        .when(F.col("_bias").isNull(), F.lit("no_bias"))
        .when(F.col("_weights") >= 2, F.lit("conflict"))
        .when(F.col("rows") >= 2, F.lit("repeat"))
    )
    return (
        per_pair.join(biased, "tag", "left")
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("feature", "tag", "problem", "rows")
    )


def tags_without_bias(weights: DataFrame) -> DataFrame:
    """Tags that have usable weights but no usable ``bias`` row."""
    usable = weights.where(F.col("weight").isNotNull())
    return (
        usable.select("tag")
        .distinct()
        .join(usable.where(F.col("feature") == "bias").select("tag"), "tag", "left_anti")
    )


def tag_weights_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the weight table; fails when a tag in use lacks a bias row."""
    weights = load(spark, data_dir, "tag_weights")
    missing = [row.tag for row in tags_without_bias(weights).limit(20).collect()]
    if missing:
        raise ValueError(f"tags without a bias weight: {sorted(missing)}")
    return weight_problems(weights)
