"""A stored keyword table that is brought up to date in place.

Each document has one row with the time of the version it was read from and
its keywords.  Rows are dealt by a hash of ``doc_id`` to a fixed number of
partitions.  A refresh rewrites only partitions with changed documents; Spark
swaps them in when all are written, and the files of others stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.session import materialize
from keygraph.storage import exists, full_path, read_text, write_text

KeywordFn = Callable[[DataFrame], DataFrame]

SCHEMA = "doc_id string, modificationTime timestamp, keywords array<struct<rank: int, word: string, score: double>>, part int"

# Partitions of a new table, and the file that keeps their number.
PARTITIONS = 256
_PARTITIONS_FILE = "_partitions"


class KeywordStore:
    """The keywords of a changing set of documents, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, partitions: int = PARTITIONS):
        self.spark, self.path = spark, full_path(spark, path)
        kept = f"{self.path}/{_PARTITIONS_FILE}"
        if not exists(spark, kept):
            write_text(spark, kept, str(partitions))
        self.partitions = int(read_text(spark, kept))

    def documents(self) -> DataFrame:
        """``doc_id, modificationTime, keywords, part``: one row per document that was ever stored.

        Documents that are gone have no time and no keywords.
        """
        return self.spark.read.schema(SCHEMA).option("basePath", self.path).parquet(self.path)

    def rows(self) -> DataFrame:
        """``(doc_id, rank, word, score)`` of all documents."""
        return self.documents().select("doc_id", F.inline("keywords"))

    def refresh(self, versions: DataFrame, keywords_of: KeywordFn) -> DataFrame:
        """Brings the table in line with ``versions``; returns the documents it changed, as ``documents`` does.

        ``versions`` has ``doc_id, modificationTime, text`` of the latest
        version of every document.  New documents, and those stored with
        another time, get the keywords of their text.  Documents that are no
        longer listed lose theirs.
        """
        stored = self.documents()
        known = stored.where("modificationTime IS NOT NULL").select("doc_id", "modificationTime")
        changed = materialize(versions.select("doc_id", "modificationTime", "text").join(known, ["doc_id", "modificationTime"], "left_anti"))
        keywords = keywords_of(changed.select("doc_id", "text"))
        listed = keywords.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "score"))).alias("found"))
        nothing = F.array().cast("array<struct<rank: int, word: string, score: double>>")
        part = F.pmod(F.xxhash64("doc_id"), F.lit(self.partitions)).cast("int").alias("part")
        new = changed.join(listed, "doc_id", "left").select(
            "doc_id", "modificationTime", F.coalesce("found", nothing).alias("keywords"), part
        )
        gone = known.join(versions.select("doc_id"), "doc_id", "left_anti").select(
            "doc_id", F.lit(None).cast("timestamp").alias("modificationTime"), nothing.alias("keywords"), part
        )
        updates = materialize(new.unionByName(gone))

        # At most as many numbers as the table has partitions.
        touched = [row.part for row in updates.select("part").distinct().collect()]
        kept = stored.where(F.col("part").isin(touched)).join(updates.select("doc_id"), "doc_id", "left_anti")
        merged = kept.unionByName(updates).repartition("part")
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path)
        return updates
