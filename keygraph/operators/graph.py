"""Word co-occurrence graphs and the fixed-step rank recursion.

For a candidate sequence ``w[0..m-1]`` of one graph, window ``N`` and ``T`` steps:

    E        = {(w[i], w[i+d]) : 1 <= d < N, i + d < m}        a set; self-loops stay
    R0(u)    = 1.0                                             for u with an outgoing edge
    Rt+1(v)  = 0.15 + 0.85 * sum of Rt(u) / outdeg(u)          over (u, v) in E with u in Rt

A word that receives nothing in a step is absent from the next vector and stops
sending; a word without outgoing edges is scored but passes nothing on; scores
are not normalised.  Library PageRank implementations keep every vertex and
normalise, so the recursion is written out here as joins and aggregations.

``keys`` names the columns that identify one graph (``("doc_id",)`` by
default).  Every join and aggregation is keyed by ``keys`` plus a word, so a
graph that holds a large share of all edges is still spread over many tasks.
In a document's graph a word has at most as many edges as the document has
distinct words.  In a graph of many documents one word can have most of the
edges; these are dealt to ``parts`` per word.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keygraph.operators.ordinal import gather_groups
from keygraph.operators.small_graphs import list_distinct_edges, list_scores, list_window_pairs, rank_small_graphs
from keygraph.session import materialize

# Positions per bucket when pairing neighbours: a window partition never holds
# more than this many rows plus the window's reach.
PAIR_BUCKET_BITS = 12
# Up to this reach, pairs come from ``lead`` inside bucketed windows; beyond it
# from an equi-join on the target position, which needs no per-offset column.
MAX_LEAD_REACH = 64
# Parts to which the edges of one word are dealt in graphs that many documents form together.
MERGED_PARTS = 64
# Edges of the largest graph that one task ranks alone, and of all graphs that a partition should hold.
SMALL_GRAPH_EDGES = 5_000_000
GATHERED_EDGES = 1_000_000
DEFAULT_DAMPING = 0.85


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def window_pairs(
    candidates: DataFrame,
    window: int,
    keys: Sequence[str] = ("doc_id",),
    pos: str = "pos",
    word: str = "word",
    small: bool = False,
) -> DataFrame:
    """Pair each candidate with each of the next ``window - 1`` candidates of its graph.

    ``pos`` must number each graph's candidates 0, 1, 2, ... without gaps (see
    ``filter_candidates`` and ``dense_ordinal``).  Returns
    ``(*keys, pos, distance, src, dst)``; ``window <= 1`` gives no rows.
    ``small`` says that each graph fits in one task, and gives the pairs as a
    listed table (see ``small_graphs``), which the next steps take as it is.
    """
    keys = _keys(keys)
    reach = int(window) - 1
    base = candidates.select(*keys, F.col(pos).alias("pos"), F.col(word).alias("src"))
    if small:
        return list_window_pairs(base.withColumnRenamed("src", "word"), max(reach, 0) + 1, keys)
    if reach <= 0:
        return base.select(
            *keys, "pos", F.lit(0).alias("distance"), "src", F.col("src").alias("dst")
        ).where(F.lit(False))
    if reach > MAX_LEAD_REACH:
        targets = base.select(
            *keys, "pos", "src", F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("distance")
        ).withColumn("_tpos", F.col("pos") + F.col("distance"))
        dests = base.select(*keys, F.col("pos").alias("_tpos"), F.col("src").alias("dst"))
        return targets.join(dests, [*keys, "_tpos"]).select(*keys, "pos", "distance", "src", "dst")

    # A row belongs to the bucket of its position, and is copied into every
    # earlier bucket that holds a position within ``reach`` before it, so each
    # bucket's window sees all successors of its own rows.
    home = F.shiftright(F.col("pos"), PAIR_BUCKET_BITS)
    first = F.greatest(F.shiftright(F.col("pos") - F.lit(reach), PAIR_BUCKET_BITS), F.lit(0))
    spread = base.withColumn("_home", home).withColumn(
        "_bucket", F.explode(F.sequence(first, F.col("_home")))
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy("pos")
    nexts = F.array(*[F.lead("src", d).over(w) for d in range(1, reach + 1)])
    return (
        spread.withColumn("_next", nexts)
        .where(F.col("_bucket") == F.col("_home"))
        .select(*keys, "pos", "src", F.posexplode("_next").alias("_i", "dst"))
        .where(F.col("dst").isNotNull())
        .select(*keys, "pos", (F.col("_i") + 1).alias("distance"), "src", "dst")
    )


def distinct_edges(pairs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The set of directed edges ``(*keys, src, dst)`` of a bag of word pairs.

    Pairs with a null end are dropped; repeats collapse; self-loops stay.
    Listed pairs give listed edges.
    """
    keys = _keys(keys)
    if "pairs" in pairs.columns:
        return list_distinct_edges(pairs, keys)
    return (
        pairs.select(*keys, "src", "dst")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def out_degrees(edges: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``(*keys, src, out_degree)`` for every word with an outgoing edge (edges distinct)."""
    keys = _keys(keys)
    return edges.groupBy(*keys, "src").agg(F.count(F.lit(1)).cast("int").alias("out_degree"))


def build_adjacency(edges: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``(*keys, src, neighbors, out_degree)``: each source's distinct targets, sorted.

    This is a reporting shape; the rank recursion works on edge rows and
    degrees instead, so no single row has to hold a word's whole neighbourhood.
    """
    keys = _keys(keys)
    return (
        edges.groupBy(*keys, "src")
        .agg(F.array_sort(F.collect_set("dst")).alias("neighbors"))
        .withColumn("out_degree", F.size("neighbors").cast("int"))
    )


def init_ranks(edges: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``(*keys, word, score)``: 1.0 for every word with an outgoing edge."""
    keys = _keys(keys)
    return edges.select(*keys, F.col("src").alias("word")).distinct().withColumn("score", F.lit(1.0))


class DealtEdges(NamedTuple):
    """Edges stored by source word, ready for any number of steps.

    With several parts per word, ``edges`` ``(*keys, src, part, dst)`` lie
    together by source and part, so the edges of one word fill several tasks
    in every step.  ``sources`` ``(*keys, src, out_degree)`` then has a row
    for each ``part``, with the word's out-degree in all of them.
    """

    edges: DataFrame
    sources: DataFrame


def deal_edges(edges: DataFrame, keys: Sequence[str] = ("doc_id",), parts: int = 1, store: bool = True) -> DealtEdges:
    """Distinct ``edges`` dealt to ``parts`` parts per source; with ``store`` both tables are computed once and kept.

    Counts are taken per part first, so no task needs all edges of a word.
    """
    keys = _keys(keys)
    part = F.pmod(F.xxhash64("dst"), F.lit(int(parts))).cast("int") if parts > 1 else F.lit(0)
    split = ["part"] if parts > 1 else []
    dealt = edges.select(*keys, "src", part.alias("part"), "dst").repartition(*keys, "src", *split)
    dealt = dealt.sortWithinPartitions(*keys, "src", *split)
    dealt = materialize(dealt, keep_partitioning=True) if store else dealt
    sources = dealt.groupBy(*keys, "src", *split).agg(F.count(F.lit(1)).cast("int").alias("out_degree"))
    if parts > 1:
        total = sources.groupBy(*keys, "src").agg(F.sum("out_degree").cast("int").alias("out_degree"))
        sources = sources.drop("out_degree").join(total, [*keys, "src"])
    return DealtEdges(dealt, materialize(sources, keep_partitioning=parts == 1) if store else sources)


def _send(dealt: DealtEdges, scored: DataFrame, keys: list[str]) -> DataFrame:
    """What each edge carries, given ``dealt.sources`` with the ``score`` of their words.

    Stored edges are in the order a merge join needs.  Without the hint, Spark
    can take stored tables for small ones and send them to every task.
    """
    split = ["part"] if "part" in scored.columns else []
    sent = scored.select(*keys, "src", *split, (F.col("score") / F.col("out_degree")).alias("contribution"))
    return dealt.edges.join(sent.hint("merge"), [*keys, "src", *split]).select(*keys, "src", "dst", "contribution")


def rank_contributions(
    edges: DataFrame, ranks: DataFrame, keys: Sequence[str] = ("doc_id",), dealt: DealtEdges | None = None
) -> DataFrame:
    """``(*keys, src, dst, contribution)``: what each ranked word sends along each edge.

    A word with score ``s`` and out-degree ``n`` sends ``s / n`` to every
    target.  Words without a score send nothing.  Steps that follow each other
    share ``dealt``, the edges as ``deal_edges`` stores them.
    """
    keys = _keys(keys)
    dealt = dealt or deal_edges(edges, keys, store=False)
    return _send(dealt, dealt.sources.hint("merge").join(ranks.withColumnRenamed("word", "src"), [*keys, "src"]), keys)


def _teleport(damping: float) -> float:
    # 1 - 0.85 is 0.15000000000000002 in binary floating point; the recursion
    # adds exactly 0.15, so subtract in decimal.
    return float(Decimal(1) - Decimal(str(damping)))


def update_ranks(
    contributions: DataFrame, keys: Sequence[str] = ("doc_id",), damping: float = DEFAULT_DAMPING
) -> DataFrame:
    """``(*keys, word, score)``: ``0.15 + 0.85 * sum`` of the contributions each word receives."""
    keys = _keys(keys)
    return (
        contributions.groupBy(*keys, "dst")
        .agg(F.sum("contribution").alias("_received"))
        .select(
            *keys,
            F.col("dst").alias("word"),
            (F.lit(_teleport(damping)) + F.lit(damping) * F.col("_received")).alias("score"),
        )
    )


def pagerank(
    edges: DataFrame,
    iterations: int,
    keys: Sequence[str] = ("doc_id",),
    damping: float = DEFAULT_DAMPING,
    checkpoint_every: int = 10,
    parts: int = 1,
    small: bool = False,
) -> DataFrame:
    """Scores ``(*keys, word, score)`` after ``iterations`` steps of the recursion.

    ``edges`` must be distinct (see ``distinct_edges``).  The steps extend one
    lazy plan; every ``checkpoint_every`` steps its rows are checkpointed to
    the shared folder so long runs keep a short lineage.  ``parts`` deals the
    edges of each word to that many tasks, for graphs of many documents;
    these edges are stored once up front, since every step reads them.
    ``small`` says that each graph fits in one task, which then takes all steps.
    Listed edges give listed scores.
    """
    keys = _keys(keys)
    if "edges" in edges.columns:
        return list_scores(edges, keys, max(int(iterations), 0), damping, _teleport(damping))
    if int(iterations) <= 0:
        return init_ranks(edges, keys)
    if small:
        return rank_small_graphs(edges, keys, int(iterations), damping, _teleport(damping)).drop("iterations")
    if parts == 1:
        return _pagerank_in_place(edges, int(iterations), keys, damping, checkpoint_every)
    dealt = deal_edges(edges, keys, parts)
    # Every source starts at 1.0, so the first step needs no ranks.
    ranks = update_ranks(_send(dealt, dealt.sources.withColumn("score", F.lit(1.0)), keys), keys, damping)
    for step in range(1, int(iterations)):
        if checkpoint_every and step % checkpoint_every == 0:
            ranks = materialize(ranks)
        ranks = update_ranks(rank_contributions(edges, ranks, keys, dealt), keys, damping)
    return ranks


def _of_word(keys: list[str], word: str):
    """The rows of one word of one graph.  They are sorted by a hash first, since comparing numbers is faster."""
    return Window.partitionBy(F.xxhash64(*keys, word), *keys, word)


def _pagerank_in_place(
    edges: DataFrame, iterations: int, keys: list[str], damping: float, checkpoint_every: int
) -> DataFrame:
    """``pagerank`` by windows instead of joins: edges that lie together by graph are never shuffled or stored.

    For the next step each edge becomes two rows: what its target receives,
    and the edge itself.  A window over the rows of a word brings both together.
    """
    degree = F.count(F.lit(1)).over(_of_word(keys, "src"))
    sent = edges.select(*keys, "src", "dst", degree.alias("out_degree"))
    sent = sent.withColumn("contribution", F.lit(1.0) / F.col("out_degree"))
    for step in range(1, iterations):
        if checkpoint_every and step % checkpoint_every == 0:
            sent = materialize(sent)
        received = F.struct(F.col("dst").alias("src"), F.lit(None).cast("string").alias("dst"), "out_degree", "contribution")
        edge = F.struct("src", "dst", "out_degree", F.lit(None).cast("double").alias("contribution"))
        rows = sent.select(*keys, F.inline(F.array(received, edge)))
        total = F.sum("contribution").over(_of_word(keys, "src"))
        score = F.lit(_teleport(damping)) + F.lit(damping) * F.col("_received")
        sent = (
            rows.withColumn("_received", total)
            .where(F.col("dst").isNotNull() & F.col("_received").isNotNull())
            .select(*keys, "src", "dst", "out_degree", (score / F.col("out_degree")).alias("contribution"))
        )
    return update_ranks(sent, keys, damping)


def pagerank_every_step(
    edges: DataFrame,
    most: int,
    keys: Sequence[str] = ("doc_id",),
    damping: float = DEFAULT_DAMPING,
    small: bool = False,
) -> DataFrame:
    """Scores ``(*keys, word, score, iterations)`` after 0, 1, ..., ``most`` steps, from one shared sequence of steps.

    ``small`` is as in ``pagerank``; otherwise each step's scores are stored.
    """
    keys = _keys(keys)
    if small:
        return rank_small_graphs(edges, keys, most, damping, _teleport(damping), every=True)
    edges = materialize(edges)
    dealt = deal_edges(edges, keys)
    ranks = init_ranks(edges, keys)
    every = ranks.withColumn("iterations", F.lit(0))
    for step in range(1, most + 1):
        ranks = materialize(update_ranks(rank_contributions(edges, ranks, keys, dealt), keys, damping))
        every = every.unionByName(ranks.withColumn("iterations", F.lit(step)))
    return every


def pagerank_until_stable(
    edges: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    max_iterations: int = 100,
    tolerance: float = 1e-9,
    damping: float = DEFAULT_DAMPING,
    small_edges: int = SMALL_GRAPH_EDGES,
) -> DataFrame:
    """Run the recursion per graph until it stops changing, or ``max_iterations`` steps.

    A graph stops after step t+1 when that step has the same words as step t
    and no score moved by more than ``tolerance``, or when its vector becomes
    empty.  Graphs stop independently; only the still-active graphs take part
    in later steps.  Returns ``(*keys, word, score, iterations)``.  Graphs are
    ranked whole, many in each task, unless one has more than ``small_edges``
    edges.  Then all take their steps together, and each step's result is
    checkpointed, which keeps the lineage one step deep.
    """
    keys = _keys(keys)
    if keys and max_iterations > 0:
        gathered, small = gather_groups(edges, keys, None, GATHERED_EDGES, small_edges)
        if small:
            return rank_small_graphs(gathered, keys, max_iterations, damping, _teleport(damping), tolerance)
    dealt = deal_edges(edges, keys)
    active = materialize(init_ranks(dealt.sources, keys))
    finished: list[DataFrame] = []
    steps = 0
    while steps < max_iterations and not active.isEmpty():
        steps += 1
        nxt = update_ranks(rank_contributions(edges, active, keys, dealt), keys, damping)
        compared = active.alias("a").join(nxt.alias("b"), [*keys, "word"], "full_outer")
        moved = (
            F.col("a.score").isNull()
            | F.col("b.score").isNull()
            | (F.abs(F.col("a.score") - F.col("b.score")) > F.lit(tolerance))
        )
        status = compared.groupBy(*keys).agg(F.max(moved.cast("int")).alias("_moved"))
        state = materialize(nxt.join(status, keys))
        finished.append(
            state.where(F.col("_moved") == 0).drop("_moved").withColumn("iterations", F.lit(steps))
        )
        active = state.where(F.col("_moved") == 1).drop("_moved")
    finished.append(active.withColumn("iterations", F.lit(steps)))
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result
