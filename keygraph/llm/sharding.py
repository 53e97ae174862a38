"""Sharding by a hierarchical weighted hash tree of regions, racks and shards.

Each document descends the tree.  At every level each child makes a weighted
hash draw for the document, and the least draw wins, so a child gets a share
in proportion to its weight.  A draw depends only on the document's id and on
the child's own name and weight: when a weight changes, documents move only
into or out of the subtree whose weight changed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.llm.common import read_table

# Documents are numbered in blocks of about this many rows.
ROWS_PER_BLOCK = 50_000


class Shard(NamedTuple):
    """A leaf of the tree; racks and regions weigh what their shards weigh together."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_fleet(regions: int, racks: int, shards: int) -> list[Shard]:
    """Equal shards: ``shards`` in each of ``racks`` racks in each of ``regions`` regions."""
    return [
        Shard(f"region{number // (racks * shards)}", f"rack{number // shards}", number)
        for number in range(regions * racks * shards)
    ]


def with_new_shard(fleet: list[Shard]) -> list[Shard]:
    """The fleet with one more shard, in a region of its own.

    No other subtree changes its weight, so documents move only into the new shard.
    """
    number = max((leaf.shard for leaf in fleet), default=-1) + 1
    return [*fleet, Shard(f"region of shard {number}", f"rack of shard {number}", number)]


def _draw(key: Column, children: dict[str | int, float]) -> Column:
    """The child with the least weighted draw: -ln(u) / weight, u uniform in (0, 1) by hash."""
    if len(children) == 1:
        return F.lit(next(iter(children)))
    draws = []
    for name, weight in children.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def assign_shards(docs: DataFrame, fleet: list[Shard], name: str = "shard", key: str = "doc_id") -> DataFrame:
    """``docs`` with the column ``name``: the shard of each row, decided by ``key`` and the fleet alone."""
    fleet = [leaf for leaf in fleet if leaf.weight > 0]
    if not fleet:
        raise ValueError("a fleet needs a shard with a weight above 0")
    regions: dict = {}
    racks: dict = {}
    shards: dict = {}
    for region, rack, shard, weight in fleet:
        regions[region] = regions.get(region, 0) + weight
        racks.setdefault(region, {})[rack] = racks.get(region, {}).get(rack, 0) + weight
        shards.setdefault((region, rack), {})[shard] = weight

    at, row = F.col(key), F.struct(*[F.col(f"`{column}`") for column in docs.columns]).alias("row")
    placed = docs.select(row, at.alias("key")).withColumn("region", _draw(F.col("key"), regions))
    rack = F.coalesce(*[F.when(F.col("region") == r, _draw(F.col("key"), below)) for r, below in racks.items()])
    placed = placed.withColumn("rack", rack)
    shard = F.coalesce(
        *[
            F.when((F.col("region") == r) & (F.col("rack") == k), _draw(F.col("key"), below))
            for (r, k), below in shards.items()
        ]
    )
    return placed.select(*[F.col("row")[column].alias(column) for column in docs.columns], shard.cast("int").alias(name))


def number_in_shards(placed: DataFrame, rows: int) -> DataFrame:
    """``placed`` with ``slot``: a gapless number from 0 within each shard.

    Rows are numbered within blocks of each shard, dealt by a hash of the id,
    and each block starts where the one before it ends, so no task has to
    hold a whole shard.
    """
    from pyspark.sql import Window

    blocks = max(1, -(-rows // ROWS_PER_BLOCK))
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(blocks)).cast("int")
    counts = placed.groupBy("shard", block.alias("block")).agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("block", block).withColumn("place", F.row_number().over(within))
    return numbered.join(starts, ["shard", "block"]).withColumn("slot", F.col("first") + F.col("place") - 1)


def shard_documents(docs: DataFrame, fleet: list[Shard]) -> DataFrame:
    """The place of every document in the fleet, and where it goes when the fleet grows by one shard.

    Returns one row per input row: ``doc_id, size, text_crc32, law, shard,
    slot, grown_shard``.  Only ``doc_id`` and ``text`` are read.  A null text
    has no bytes.  Rows that repeat an id go to one shard and get slots of
    their own; so do rows with a null id.  An empty table gives no rows.
    """
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    placed = assign_shards(assign_shards(sized, fleet), with_new_shard(fleet), "grown_shard")
    return number_in_shards(placed, docs.count()).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 24 shards: 3 regions of 2 racks of 4 shards."""
    return shard_documents(read_table(spark, data_dir, "documents"), even_fleet(3, 2, 4))
