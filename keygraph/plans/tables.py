"""Loading the Parquet tables a query reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Root of the paths in a corpus listing table; ``doc_id`` is the path below it.
LISTING_ROOT = "file:/data/corpus/"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir`` (stored as ``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
