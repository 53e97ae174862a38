"""Periodic runs: stretches of a text that repeat the same words over and over.

Words are numbered and the documents of a slice of rows stand in one line,
with a number of its own between each two.  Periods are searched scale by
scale, from ``size`` to ``2 * size - 1`` words for every power of two:

1. The line is cut into blocks of ``size`` words.  A run of that scale holds
   two neighbouring blocks or more, each of which occurs again one period
   later.
2. A block with a word that does not come back within reach has no such
   occurrence.  This leaves few blocks.  Those deep inside a run of a shorter
   period are done with as well.
3. The distances at which the others occur again come from exact convolutions
   (see ``block_matches``).
4. Neighbouring blocks with one distance are extended word by word to both
   sides, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.llm.block_matches import next_occurrences
from keygraph.llm.common import bounded_slices, map_batches

# A run repeats its period at least four times and has at least six words.
LEAST_REPEATS, LEAST_WORDS = 4, 6

# Bytes of text searched at once (or one longer document).
BYTES_AT_ONCE = 8 << 20


def _gaps(words: np.ndarray) -> np.ndarray:
    """How many words later each word occurs again; the length of the line if never."""
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    gaps = np.full(len(words), len(words))
    gaps[order[:-1][again]] = np.diff(order)[again]
    return gaps


def _alike(words: np.ndarray, at: int, other: int, step: int) -> int:
    """How many words from ``at`` on equal those from ``other`` on, going up or down by ``step``."""
    room = len(words) - max(at, other) if step > 0 else min(at, other) + 1
    passed, reach = 0, 64
    while passed < room:
        size = min(reach, room - passed)
        one, two = (words[start + step * passed :: step][:size] for start in (at, other))
        differ = np.flatnonzero(one != two)
        if len(differ):
            return passed + int(differ[0])
        passed, reach = passed + size, 2 * reach
    return passed


def _chains(blocks: np.ndarray, distances: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """First block, last block and distance of neighbouring blocks that occur again at one distance, if enough for a run."""
    order = np.lexsort((blocks, distances))
    blocks, distances = blocks[order], distances[order]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(blocks) != 1) | (np.diff(distances) != 0)))) if len(blocks) else order
    count, period = np.diff(np.append(new, len(blocks))), distances[new]
    inside = (np.maximum(LEAST_WORDS, LEAST_REPEATS * period) - period - size + 1) // size
    enough = count >= inside
    first = blocks[new][enough]
    yield from zip(first.tolist(), (first + count[enough] - 1).tolist(), period[enough].tolist(), strict=True)


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a line of word numbers, in order of start and period.

    A run has the smallest period that fits it and cannot be extended.
    ``longest`` is the greatest number of words in one document.
    """
    found: dict[tuple[int, int], int] = {}
    gaps, size, top = _gaps(words), 1, int(words.max(initial=0)) + 1
    while LEAST_REPEATS * size <= longest:
        count = -(-len(words) // size)
        near = np.zeros(count * size, bool)
        near[: len(words)] = gaps < 2 * size
        open_blocks = near.reshape(count, size).all(axis=1)
        for start, end in found:
            # Of blocks whose following text lies in the run too, all distances are multiples of its period.
            open_blocks[-(-start // size) : max(0, end // size - 2)] = False
        beside = np.concatenate(([False], open_blocks, [False]))
        blocks = np.flatnonzero(open_blocks & (beside[:-2] | beside[2:]))
        # No other word has these numbers.
        padded = np.concatenate((words, top + np.arange(4 * size))) if len(blocks) else words
        for first, last, period in _chains(*next_occurrences(padded, blocks, size), size):
            at = first * size
            while at < (last + 1) * size:
                ahead = _alike(words, at, at + period, 1)
                if ahead:
                    back = _alike(words, at - 1, at + period - 1, -1)
                    length = back + ahead + period
                    if length >= max(LEAST_WORDS, LEAST_REPEATS * period):
                        found.setdefault((at - back, at + ahead + period), period)
                at += ahead + 1
        size *= 2
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for whole in batches:
        for batch in bounded_slices(whole, "text", BYTES_AT_ONCE):
            listed = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
            values, filled = listed.flatten(), pc.not_equal(listed.flatten(), "")
            values = values.filter(filled)
            row = np.repeat(np.arange(len(listed)), pc.list_value_length(listed).to_numpy())[filled.to_numpy(zero_copy_only=False)]
            sizes = np.bincount(row, minlength=len(listed))
            coded = values.dictionary_encode()
            # Each document is followed by a number of its own, so word i of document d stands at i + d in the line.
            line = np.empty(len(values) + len(listed), np.int64)
            place = np.arange(len(values)) + row
            line[place] = coded.indices.to_numpy()
            starts = np.cumsum(sizes + 1) - sizes - 1
            line[starts + sizes] = len(coded.dictionary) + np.arange(len(listed))

            runs: list[list[str]] = [[] for _ in range(len(listed))]
            dropped = np.zeros(len(line), bool)
            for start, length, period in find_runs(line, int(sizes.max(initial=0))):
                own = int(np.searchsorted(starts, start, side="right")) - 1
                runs[own].append(f"{start - starts[own]},{length},{period}")
                dropped[start + period : start + length] = True
            kept = ~dropped[place]
            ends = np.concatenate(([0], np.cumsum(np.bincount(row[kept], minlength=len(listed)))))
            words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.filter(pa.array(kept)))
            yield {
                "doc_id": batch.column("doc_id"),
                "runs": [" ".join(own) for own in runs],
                "collapsed": pc.binary_join(words, " "),
            }


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, and its text with one period left of each: ``doc_id, runs, collapsed``.

    Reads ``doc_id`` and ``text``; returns one row per input row, repeated
    rows included.  Words are what white space parts, numbered from 0.
    ``runs`` is an array of (start, length, period) by start and period.  A
    run has at least six words and four periods, has no smaller period, and
    no word beside it continues it.  ``collapsed`` joins the words that no
    run has after its first period by single spaces.

    A null or empty text has no runs and an empty collapsed text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    listed = F.filter(F.split("runs", " "), lambda run: run != "")

    def run(text):
        parts = F.split(text, ",")
        return F.struct(*[parts[at].cast("long").alias(name) for at, name in enumerate(("start", "length", "period"))])

    found = map_batches(texts, _collapse, "doc_id long, runs string, collapsed string")
    return found.select("doc_id", F.transform(listed, run).alias("runs"), "collapsed")


def described_runs(docs: DataFrame) -> DataFrame:
    """Per document, how many periodic runs it has, the most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length for its period, compared
    exactly; of equal ones the first, then the one with the smaller period.
    """
    found = collapse_runs(docs)
    best = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
