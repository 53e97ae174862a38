"""The rank recursion on graphs of which each fits in one task.

A graph becomes one row, and a task ranks all graphs of an Arrow batch at once:
no step needs a shuffle, a sort, a join or a job of its own.  The steps are
those of ``graph`` and ``ranking``, which have the forms for graphs of any size.

In a listed table each graph is one row with one array: its window ``pairs``,
its distinct ``edges`` (both of ``src, dst``), or the ``scores`` of its words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keygraph.functions.text import SCORE_BIAS, SCORE_SCALE
from keygraph.session import ship_package

EDGES = "array<struct<src: string, dst: string>>"
SCORES = "array<struct<word: string, score: double, iterations: int>>"
BEST = "array<struct<rank: int, word: string, score: double>>"


def _rows(lists: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """The entries of all lists: which list each is in, and the fields."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()), lists.flatten().flatten()


def _lists(n: int, of: np.ndarray, columns: list[pa.Array], names: list[str]) -> pa.Array:
    """``n`` lists of entries that are in the order of the lists ``of`` which they are part."""
    starts = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.StructArray.from_arrays(columns, names))


def pair_batch(sequences: pa.Array, window: int) -> pa.Array:
    """The ``(src, dst)`` pairs of words less than ``window`` apart in each sequence of ``(pos, word)``."""
    graph, (pos, word) = _rows(sequences)
    word = word.take(pa.array(np.lexsort((pos.to_numpy(), graph))))
    src = np.repeat(np.arange(len(graph)), window - 1)
    dst = src + np.tile(np.arange(1, window), len(graph))
    known = np.append(word.is_valid().to_numpy(zero_copy_only=False), False)
    dst = np.minimum(dst, len(graph))
    kept = known[src] & known[dst] & (graph[src] == np.append(graph, -1)[dst])
    src, dst = src[kept], dst[kept]
    return _lists(len(sequences), graph[src], [word.take(pa.array(src)), word.take(pa.array(dst))], ["src", "dst"])


def distinct_batch(pairs: pa.Array) -> pa.Array:
    """The distinct pairs of each graph."""
    graph, ends = _rows(pairs)
    words = pa.chunked_array(ends).combine_chunks().dictionary_encode()
    src, dst = np.split(words.indices.to_numpy().astype(np.int64), 2)
    size = len(words.dictionary)
    kept = np.sort(np.unique((graph * size + src) * size + dst, return_index=True)[1])
    return _lists(len(pairs), graph[kept], [end.take(pa.array(kept)) for end in ends], ["src", "dst"])


def best_batch(scores: pa.Array, k: int) -> pa.Array:
    """The ``k`` best ``(rank, word, score)`` of each graph, in the order that ``top_k`` describes."""
    graph, (word, score, _) = _rows(scores)
    words = word.dictionary_encode()
    place = np.empty(len(words.dictionary), np.int64)
    place[pc.sort_indices(words.dictionary.cast(pa.binary())).to_numpy()] = np.arange(len(place))
    key = np.floor(score.to_numpy() * SCORE_SCALE + SCORE_BIAS)
    order = np.lexsort((place[words.indices.to_numpy()], -key, graph))
    rank = np.arange(len(graph)) - np.searchsorted(graph, graph) + 1
    kept = pa.array(order[rank <= k])
    columns = [pa.array(rank[rank <= k].astype(np.int32)), word.take(kept), score.take(kept)]
    return _lists(len(scores), graph[rank <= k], columns, ["rank", "word", "score"])


def rank_batch(
    graphs: pa.Array, steps: int, tolerance: float | None, damping: float, teleport: float, every: bool = False
) -> pa.Array:
    """The ``(word, score, iterations)`` of each graph's scored words, given its ``(src, dst)`` edges.

    With a ``tolerance`` a graph stops once it keeps its words and no score
    moves by more; without one every graph takes all ``steps``.  ``every``
    gives the scores after each step too, from the starting ones on.
    """
    n = len(graphs)
    edge_graph, ends = _rows(graphs)
    ends = pa.chunked_array(ends).combine_chunks().dictionary_encode()
    words = len(ends.dictionary) or 1
    nodes, at = np.unique(np.tile(edge_graph, 2) * words + ends.indices.to_numpy(), return_inverse=True)
    src, dst = np.split(at, 2)
    node_graph = nodes // words
    degree = np.bincount(src, minlength=len(nodes))
    scored, score = degree > 0, (degree > 0).astype(float)
    taken, active = np.zeros(n, np.int32), np.ones(n, bool)
    results = []
    for _ in range(steps):
        if every:
            results.append((np.flatnonzero(scored), score[scored], taken[node_graph[scored]]))
        taken[active] += 1
        sending = scored[src]
        sent = score[src[sending]] / degree[src[sending]]
        now = np.bincount(dst[sending], minlength=len(nodes)) > 0
        new = np.where(now, teleport + damping * np.bincount(dst[sending], sent, len(nodes)), 0.0)
        running = active[node_graph]
        moved = running & ((now != scored) | (np.abs(new - score) > (tolerance or 0.0)))
        scored, score = np.where(running, now, scored), np.where(running, new, score)
        if tolerance is not None:
            active = np.bincount(node_graph[moved], minlength=n) > 0
            going = active[node_graph[src]]
            src, dst = src[going], dst[going]
            if not active.any():
                break
    results.append((np.flatnonzero(scored), score[scored], taken[node_graph[scored]]))
    node, score, taken = map(np.concatenate, zip(*results, strict=True))
    order = np.argsort(node_graph[node], kind="stable")
    columns = [ends.dictionary.take(pa.array(nodes[node[order]] % words)), pa.array(score[order]), pa.array(taken[order])]
    return _lists(n, node_graph[node[order]], columns, ["word", "score", "iterations"])


def list_window_pairs(candidates: DataFrame, window: int, keys: Sequence[str]) -> DataFrame:
    """``(*keys, pairs)`` of every graph of ``candidates`` ``(*keys, pos, word)``."""
    ship_package(candidates.sparkSession)

    def paired(sequences: pa.Array) -> pa.Array:
        return pair_batch(sequences, window)

    sequences = candidates.groupBy(*keys).agg(F.collect_list(F.struct("pos", "word")).alias("_words"))
    return sequences.select(*keys, F.arrow_udf(paired, EDGES)("_words").alias("pairs"))


def list_distinct_edges(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, edges)`` of every graph of listed ``pairs``."""

    def distinct(listed: pa.Array) -> pa.Array:
        return distinct_batch(listed)

    return pairs.select(*keys, F.arrow_udf(distinct, EDGES)("pairs").alias("edges"))


def list_best(scores: DataFrame, k: int, keys: Sequence[str]) -> DataFrame:
    """``(*keys, rank, word, score)`` of the ``k`` best words of every graph of listed ``scores``."""

    def best(listed: pa.Array) -> pa.Array:
        return best_batch(listed, k)

    # In a column of its own, so that a task passes its graphs to Python once for all steps.
    return scores.select(*keys, F.arrow_udf(best, BEST)("scores").alias("_best")).select(*keys, F.inline("_best"))


def _ranked(edges: str, steps: int, damping: float, teleport: float, tolerance: float | None, every: bool) -> Column:
    def ranked(graphs: pa.Array) -> pa.Array:
        return rank_batch(graphs, steps, tolerance, damping, teleport, every)

    return F.arrow_udf(ranked, SCORES)(edges)


def list_scores(edges: DataFrame, keys: Sequence[str], steps: int, damping: float, teleport: float) -> DataFrame:
    """``(*keys, scores)`` of every graph of listed ``edges``."""
    return edges.select(*keys, _ranked("edges", steps, damping, teleport, None, False).alias("scores"))


def rank_small_graphs(
    edges: DataFrame,
    keys: Sequence[str],
    steps: int,
    damping: float,
    teleport: float,
    tolerance: float | None = None,
    every: bool = False,
) -> DataFrame:
    """``(*keys, word, score, iterations)`` of every graph of distinct ``edges``; see ``rank_batch``."""
    ship_package(edges.sparkSession)
    graphs = edges.groupBy(*keys).agg(F.collect_list(F.struct("src", "dst")).alias("edges"))
    return graphs.select(*keys, F.inline(_ranked("edges", steps, damping, teleport, tolerance, every)))
