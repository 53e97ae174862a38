"""SimHash near-deduplication: fingerprints of word shingles, linked by a binary trie self-join.

Fingerprints of 64 bits are the leaves of a binary trie.  The self-join walks
down the trie with pairs of nodes, counts the bits in which a pair differs,
and drops a pair as soon as it differs in more bits than allowed.

To deal the walk out to tasks, the 64 bits are seen as four blocks.  Two
fingerprints that differ in at most two bits agree on at least two whole
blocks, so the join uses six tries, one for each two blocks, whose bits are
put first.  Fingerprints that agree on those 32 bits share a subtrie, and each
subtrie is walked by itself from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.llm.common import document_key, map_batches, read_table
from keygraph.llm.components import connected_components
from keygraph.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

BLOCKS = 4
BLOCK_BITS = 16
SHARED_BITS = 2 * BLOCK_BITS

# Shingles counted at once, leaves walked at once, and node pairs held at once.
SHINGLES_AT_ONCE = 1 << 16
LEAVES_AT_ONCE = 1 << 17
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the hashes of its word shingles.

    A-Z count as a-z, and words end at ASCII white space.  Shingles that occur
    again count again.  A text of fewer words is one shingle; one without
    words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    reach = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - reach], ends[reach:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([digest(joined[start:end], HASH_SEED) for start, end in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` (as a signed number) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ids, hashes, texts = (column.to_pylist() for column in batch.columns)
            prints = [_signed(fingerprint(text, shingle_words)) for text in texts]
            yield {"doc_id": ids, "text_hash": hashes, "fingerprint": prints}

    texts = docs.select(F.col("doc_id").cast("long"), document_key()["text_hash"].alias("text_hash"), F.col("text").cast("string"))
    return map_batches(texts, run, "doc_id long, text_hash long, fingerprint long")


def trie_links(leaves: np.ndarray, from_bit: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of ``leaves`` that agree on the first ``from_bit`` bits and differ in at most ``max_bits``.

    ``leaves`` are distinct and ascending, so every node of their trie is a
    range of places.  All node pairs of a level go down together; a level
    that grows too wide is walked in halves.
    """
    ones = {}
    for bit in range(from_bit, 64):
        set_here = (leaves >> np.uint64(63 - bit)) & np.uint64(1)
        ones[bit] = np.concatenate(([0], np.cumsum(set_here, dtype=np.int64)))
    top = leaves >> np.uint64(64 - from_bit) if from_bit else np.zeros(len(leaves), np.uint64)
    cuts = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1], [True])))
    low, high = cuts[:-1], cuts[1:]
    several = high - low > 1
    low, high = low[several], high[several]
    waiting = [(from_bit, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while waiting:
        bit, pairs = waiting.pop()
        if not pairs.shape[1]:
            continue
        if bit == 64:
            yield pairs[0], pairs[2]
            continue
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a_low, a_high, b_low, b_high, differing = pairs
        a_cut = a_high - (ones[bit][a_high] - ones[bit][a_low])
        b_cut = b_high - (ones[bit][b_high] - ones[bit][b_low])
        apart = a_low != b_low
        below = [
            np.stack([a_low, a_cut, b_low, b_cut, differing]),
            np.stack([a_cut, a_high, b_cut, b_high, differing]),
            np.stack([a_low, a_cut, b_cut, b_high, differing + 1]),
            np.stack([a_cut, a_high, b_low, b_cut, differing + 1])[:, apart],
        ]
        pairs = np.concatenate(below, axis=1)
        filled = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= max_bits)
        alone = (pairs[0] == pairs[2]) & (pairs[1] - pairs[0] == 1)
        waiting.append((bit + 1, pairs[:, filled & ~alone]))


def _roots(count: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest place each of ``count`` places is linked to, through others too."""
    root = np.arange(count)
    for a, b in links:
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            open_links = low != high
            if not open_links.any():
                break
            a, b = a[open_links], b[open_links]
            np.minimum.at(root, high[open_links], low[open_links])
            while (root[root] != root).any():
                root = root[root]
    return root


def _subtrie_links(max_bits: int):
    """Reads leaves ordered by trie and bits, and yields a forest of links between their nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            held.append(tuple(column.to_numpy(zero_copy_only=False) for column in batch.columns))
            if sum(len(columns[0]) for columns in held) >= LEAVES_AT_ONCE:
                trie, leaves, docs = (np.concatenate(parts) for parts in zip(*held, strict=True))
                subtrie = leaves >> (64 - SHARED_BITS)
                same = (trie == trie[-1]) & (subtrie == subtrie[-1])
                cut = int(np.argmax(same))
                yield from linked(trie[:cut], leaves[:cut], docs[:cut])
                held = [(trie[cut:], leaves[cut:], docs[cut:])]
        if held:
            yield from linked(*(np.concatenate(parts) for parts in zip(*held, strict=True)))

    def linked(trie: np.ndarray, leaves: np.ndarray, docs: np.ndarray) -> Iterator[dict]:
        for number in np.unique(trie):
            own = trie == number
            # Signed order has the upper half of the unsigned numbers first.
            bits, nodes = leaves[own].view(np.uint64), docs[own]
            order = np.argsort(bits)
            bits, nodes = bits[order], nodes[order]
            root = _roots(len(bits), trie_links(bits, SHARED_BITS, max_bits))
            tied = np.flatnonzero(root != np.arange(len(root)))
            yield {"a": nodes[tied], "b": nodes[root[tied]]}

    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``fingerprint, node`` within ``max_bits`` of each other.

    Fingerprints are distinct.  Of the links inside a subtrie only a forest is
    returned: it connects the same nodes.
    """
    if not 0 <= max_bits <= BLOCKS - 2:
        raise ValueError(f"two whole blocks agree only up to {BLOCKS - 2} differing bits")
    mask = F.lit((1 << BLOCK_BITS) - 1)
    blocks = [
        F.shiftrightunsigned("fingerprint", 64 - BLOCK_BITS * (place + 1)).bitwiseAND(mask) for place in range(BLOCKS)
    ]
    tries = []
    for number, first in enumerate(combinations(range(BLOCKS), 2)):
        order = [*first, *(place for place in range(BLOCKS) if place not in first)]
        leaf = F.lit(0)
        for at, place in enumerate(order):
            leaf = leaf.bitwiseOR(F.shiftleft(blocks[place], 64 - BLOCK_BITS * (at + 1)))
        tries.append(F.struct(F.lit(number).alias("trie"), leaf.alias("leaf")))
    leaves = distinct.select(F.explode(F.array(*tries)).alias("at"), "node").select("at.trie", "at.leaf", "node")
    subtrie = F.shiftrightunsigned("leaf", 64 - SHARED_BITS)
    dealt = leaves.repartition("trie", subtrie).sortWithinPartitions("trie", "leaf")
    return map_batches(dealt, _subtrie_links(max_bits), "a long, b long")


def fingerprint_groups(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``distinct`` fingerprints with their ``group``: the smallest fingerprint that can be reached over links."""
    distinct = materialize(distinct)
    links = fingerprint_links(distinct.select("fingerprint", F.col("fingerprint").alias("node")), max_bits)
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    return distinct.join(components, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint")).drop("component")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near-copies of every document: ``doc_id, fingerprint, component_id``.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits.  ``component_id`` is the smallest ``doc_id`` that can be reached
    over links, the document's own included.

    - Documents without words, null texts among them, have the fingerprint 0
      and link like any other.
    - Rows that repeat an id each get a row.  A null id can't name a group:
      such a row gets the smallest id of its group, or null if it has none.
    - An empty table gives an empty result.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    groups = fingerprint_groups(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), max_bits)
    named = groups.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return marked.join(groups.join(named, "group"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_near_copies(docs: DataFrame) -> DataFrame:
    """The ``document`` (a document key) that stands for each group of near-copies.

    It has the smallest id of the group, and the smallest hash among texts
    that share this id.  Documents without an id come last.
    """
    document = F.struct(F.col("doc_id").alias("id"), "text_hash")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), document.alias("document"))
    groups = fingerprint_groups(fingerprints(docs).groupBy("fingerprint").agg(F.min(place).alias("first")))
    return groups.groupBy("group").agg(F.min("first").alias("first")).select("first.document")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copies over the whole documents table, with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
