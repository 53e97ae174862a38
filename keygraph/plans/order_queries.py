"""Two-column numeric ordering over ``lineitem``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keygraph.operators.ranking import sort_by_pair as sort_pairs
from keygraph.plans.tables import load


def sort_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lineitem row numbered by discount, then tax, ascending."""
    return sort_pairs(load(spark, data_dir, "lineitem").select("l_discount", "l_tax"), "l_discount", "l_tax")
