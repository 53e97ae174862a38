"""Skew-safe dense numbering of ordered rows within groups.

``row_number()`` over ``Window.partitionBy(doc_id)`` sorts a whole document in
one task.  When one document holds a large share of the corpus that task is
the whole job.  ``dense_ordinal`` gives the same numbers without ever placing
more than 2**16 block entries, or one block's rows, in one window partition.

The order key is split into 16-bit digits, most significant first.  Row counts
are aggregated per digit prefix (map-side partial aggregation keeps these
tables small), prefix sums are taken level by level, each level's window
partitioned by the group keys plus the higher digits, and the block offsets are
joined back to the rows.  The rows themselves are shuffled once, on
(keys, all digits but the last), and that same partitioning serves the final
``row_number`` inside each block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIGIT_BITS = 16
_DIGIT_MASK = (1 << DIGIT_BITS) - 1
_SIGN_BIT = 1 << (DIGIT_BITS - 1)
# Groups with more rows than this are numbered block-wise; smaller groups are
# numbered by one window per group, which a single task handles easily.
GROUP_ROW_LIMIT = 2_000_000
# At most this many hot groups are shipped to every task to split the rows;
# the bound holds by construction (rows / GROUP_ROW_LIMIT) and is checked.
HOT_GROUP_BROADCAST_LIMIT = 1_000_000
# Rows that one partition should hold when groups are gathered.
GATHERED_ROWS = 100_000


def gather_groups(
    df: DataFrame,
    keys: Sequence[str],
    size=None,
    part_size: int = GATHERED_ROWS,
    group_limit: int = GROUP_ROW_LIMIT,
) -> tuple[DataFrame, bool]:
    """``df`` with each ``keys`` group in one partition, and whether that was done.

    Steps that work within a group then need no further shuffle.  ``size`` is
    what a row counts for (1 by default); partitions hold about ``part_size``
    of it, so that what is made of their rows fits in memory.  If any group
    is above ``group_limit``, the rows are left where they are.
    """
    keys = list(keys)
    sizes = df.groupBy(*keys).agg(F.sum(F.lit(1) if size is None else size).alias("_size"))
    largest, total = sizes.agg(F.max("_size"), F.sum("_size")).first()
    if (largest or 0) > group_limit:
        return df, False
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-(total or 0) // part_size))
    return df.repartition(int(parts), *keys), True


def _digit_count(dtype: T.DataType) -> int:
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return 1
    if isinstance(dtype, T.IntegerType):
        return 2
    if isinstance(dtype, T.LongType):
        return 4
    raise TypeError(f"order column must be an integral type, not {dtype.simpleString()}")


def dense_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "pos",
    ties: Sequence = (),
    start: int = 0,
    out_type: str = "int",
    group_limit: int | None = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Number the rows of each ``keys`` group ``start, start+1, ...`` by ``order``.

    ``order`` names integral columns, most significant first, null before any number;
    ``ties`` orders rows equal in all of them.  Groups of at most
    ``group_limit`` rows are numbered with one window per group; larger
    ("hot") groups are found with one partially aggregated count and numbered
    block-wise (``blocked_ordinal``), so no task ever sorts more than
    ``group_limit`` rows of one group.  With ``None`` all groups are known to
    be small (see ``gather_groups``), and nothing is counted.
    """
    keys = list(keys)
    if not keys:
        return blocked_ordinal(df, keys, order, out, ties, start, out_type)
    whole = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order], *ties)
    numbered = (F.row_number().over(whole) - F.lit(1 - start)).cast(out_type)
    if group_limit is None:
        return df.withColumn(out, numbered)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    hot = sizes.where(F.col("_size") > group_limit).select(*keys)
    hot_groups = hot.limit(HOT_GROUP_BROADCAST_LIMIT + 1).count()
    if hot_groups == 0:
        return df.withColumn(out, numbered)
    if hot_groups > HOT_GROUP_BROADCAST_LIMIT:
        return blocked_ordinal(df, keys, order, out, ties, start, out_type)
    hot = F.broadcast(hot)
    cold_rows = df.join(hot, keys, "left_anti").withColumn(out, numbered)
    hot_rows = blocked_ordinal(df.join(hot, keys, "left_semi"), keys, order, out, ties, start, out_type)
    return cold_rows.unionByName(hot_rows)


def blocked_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "pos",
    ties: Sequence = (),
    start: int = 0,
    out_type: str = "int",
) -> DataFrame:
    """``dense_ordinal`` for groups of any size: numbering by blocks of the order key."""
    keys = list(keys)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    # With several order columns the last one orders rows inside a block (for
    # tokens, a block is one line); a single order column is split entirely
    # and its lowest digit orders rows inside a block.
    split = list(order) if len(order) == 1 else list(order[:-1])
    digit_exprs = []
    for name in split:
        n = _digit_count(types[name])
        col = F.col(name).cast("long")
        for i in range(n - 1, -1, -1):
            digit = F.shiftright(col, DIGIT_BITS * i).bitwiseAND(_DIGIT_MASK)
            # The highest digit holds the sign; turned round, negative keys come first.
            digit = digit.bitwiseXOR(F.lit(_SIGN_BIT)) if i == n - 1 else digit
            digit_exprs.append(F.coalesce(digit, F.lit(-1)).cast("int"))
    digits = [f"_od{i}" for i in range(len(digit_exprs))]
    rows = df.withColumns(dict(zip(digits, digit_exprs)))
    if len(order) == 1:
        depth, inside = len(digits) - 1, [F.col(digits[-1])]
    else:
        depth, inside = len(digits), [F.col(order[-1])]

    # Row counts per block (the first ``depth`` digits), then per shorter prefix.
    counts = {depth: rows.groupBy(*keys, *digits[:depth]).agg(F.count(F.lit(1)).alias("_n"))}
    for level in range(depth - 1, 0, -1):
        counts[level] = counts[level + 1].groupBy(*keys, *digits[:level]).agg(F.sum("_n").alias("_n"))

    # Offsets top-down: a block starts after all rows of the earlier blocks.
    # Each window holds at most 2**16 entries: one per value of one digit.
    offsets = None
    for level in range(1, depth + 1):
        parent = [*keys, *digits[: level - 1]]
        before = Window.partitionBy(*parent).orderBy(digits[level - 1]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        within = F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long")
        table = counts[level].withColumn("_within", within)
        if offsets is None:
            offsets = table.select(*keys, *digits[:level], F.col("_within").alias("_off"))
        else:
            offsets = table.join(offsets, parent).select(
                *keys, *digits[:level], (F.col("_off") + F.col("_within")).alias("_off")
            )

    block = [*keys, *digits[:depth]]
    inner = Window.partitionBy(*block).orderBy(*inside, *ties)
    numbered = rows if offsets is None else rows.join(offsets, block)
    base = F.lit(0).cast("long") if offsets is None else F.col("_off")
    return numbered.withColumn(
        out, (base + F.row_number().over(inner) - F.lit(1 - start)).cast(out_type)
    ).drop(*digits, "_off")
