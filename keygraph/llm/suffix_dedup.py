"""Removal of repeated byte strings across documents, found with suffix arrays.

Every string of 100 bytes that also starts earlier in the collection has its
bytes removed.  Suffix arrays of all text would have to be compared shard with
shard, so strings that can be equal are first brought together:

1. Of the hashes of the 32-byte runs inside a string the least is its anchor.
   Equal strings have equal anchors.  Neighbouring strings with one anchor
   form a segment, known by a digest of its bytes.
2. Segments are dealt by anchor.  One whose digest occurs earlier is repeated
   as a whole.  Most anchors occur once and end here.  What is left are
   segments that share an anchor but differ, as at the ends of a passage, and
   segments that hold their anchor twice, as in periodic text: these can
   repeat a string within themselves.
3. These are dealt to shards by anchor.  Each shard sorts its text into a
   suffix array, and neighbours with 100 common bytes are the repeats.
4. An anchor with very much text is spread over several shards.  They hand on
   the first occurrence of each string, and these are merged across shards.
5. The marks of each document are put together and its bytes are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.llm.common import map_batches, read_table
from keygraph.llm.suffix_arrays import common_prefixes, leading_words, suffix_array

STRING_BYTES = 100
GRAM_BYTES = 32

# Bytes of documents hashed at once, and of segments in one suffix array (or one longer document or segment).
HASHED_BYTES = 4 << 20
SHARD_BYTES = 2 << 20
# A segment starts at most this many strings; it is packed into the low bits of its place.
MOST_STARTS, START_BITS = 1023, 10

# Stands for a null id, which thereby comes first.
NO_ID = -(1 << 63)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    values = a * np.uint64(0x9E3779B97F4A7C15)
    values ^= b
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _doubled(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` over each ``length`` neighbours, by doubling the reach; ``join`` of overlapping parts is allowed."""
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        values = join(values[:-step], values[step:])
        reach += step
    return values


def _hold_twice(grams: np.ndarray, least: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which segments hold their anchor at two places or more.

    A run of bytes serves as an anchor where its hash is the greatest of the
    least ones of all strings around it.  Between two places of a segment's
    anchor no other run can serve, so they follow each other in this list.
    """
    width = STRING_BYTES - GRAM_BYTES + 1
    edge = np.zeros(width - 1, np.uint64)
    serving = np.flatnonzero(grams == _doubled(np.concatenate((edge, least, edge)), width, np.maximum))
    at = np.searchsorted(serving, first)
    while (other := grams[serving[at]] != least[first]).any():
        at += other
    after = np.minimum(at + 1, len(serving) - 1)
    return (after > at) & (grams[serving[after]] == least[first]) & (serving[after] < first + count + width - 1)


def anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first start and number of starts of all segments of texts that end at ``ends``, and whether each holds its anchor twice."""
    if len(text) < STRING_BYTES:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    grams = _doubled(text.astype(np.uint64), GRAM_BYTES, _mixed)
    least = _doubled(grams, STRING_BYTES - GRAM_BYTES + 1, np.minimum)
    inside = np.ones(len(least) + 1, bool)
    inside[-1] = False
    for end in ends.tolist():
        inside[max(0, end - STRING_BYTES + 1) : end] = False
    changes = np.flatnonzero((least[1:] != least[:-1]) | (inside[1:-1] != inside[:-2])) + 1
    edges = np.concatenate(([0], changes, [len(least)]))
    first, count = edges[:-1], np.diff(edges)
    first, count = first[inside[first]], count[inside[first]]
    # Long runs of one anchor, as in periodic text, are cut.
    parts = -(-count // MOST_STARTS)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, count = np.repeat(first, parts) + part * MOST_STARTS, np.repeat(count, parts) - part * MOST_STARTS
    count = np.minimum(count, MOST_STARTS)
    return least[first], first, count, _hold_twice(grams, least, first, count)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with a bounded number of bytes."""
    first, held = 0, 0
    for at, size in enumerate(texts.to_pandas().str.len().fillna(0).astype(int).tolist()):
        if at > first and held + size > HASHED_BYTES:
            yield first, at
            first, held = at, 0
        held += size
    if len(texts):
        yield first, len(texts)


def _joined(texts: list[bytes | None]) -> tuple[bytes, np.ndarray]:
    """All texts as one, and where each ends."""
    return b"".join(text or b"" for text in texts), np.cumsum([len(text or b"") for text in texts], dtype=np.int64)


def document_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The segments of documents.  ``known`` says that one repeats an earlier one of the same chunk of rows."""
    for whole in batches:
        for start, end in _chunks(whole.column(2)):
            batch = whole.slice(start, end - start).sort_by([("doc", "ascending"), ("tie", "ascending")])
            docs, ties = (batch.column(at).to_numpy(zero_copy_only=False) for at in (0, 1))
            # A row that repeats a document adds nothing to it.
            new = np.append(0, np.flatnonzero((docs[1:] != docs[:-1]) | (ties[1:] != ties[:-1])) + 1)
            docs, ties, batch = docs[new], ties[new], batch.take(pa.array(new))
            joined, ends = _joined(batch.column(2).to_pylist())
            anchor, first, count, twice = anchors(np.frombuffer(joined, np.uint8), ends)
            if not len(anchor):
                continue
            digest = xxhash.xxh3_64_intdigest
            spans = zip(first.tolist(), (first + count + STRING_BYTES - 1).tolist(), strict=True)
            content = np.fromiter((digest(joined[a:b]) for a, b in spans), np.uint64, len(first))
            # Places ascend, and the sort keeps them so among equal segments.
            order = np.lexsort((content, anchor))
            again = np.concatenate(
                ([False], (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1]))
            )
            known = np.zeros(len(first), bool)
            known[order] = again
            row = np.searchsorted(ends, first, side="right")
            place = first - (ends[row] - np.diff(ends, prepend=0)[row])
            yield {
                # Known ones need not meet others of their anchor, and are dealt out evenly.
                "anchor": np.where(known, content + first.astype(np.uint64), anchor).view(np.int64),
                "content": content.view(np.int64),
                "doc": docs[row],
                "tie": ties[row],
                "place": place << START_BITS | count,
                "known": known,
                "twice": twice,
            }


def repeated_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Of segments ordered by anchor, content and place: those that repeat, and those to compare.

    ``shard`` is -1 for a whole repeat, and else numbers the shards an
    anchor's text fills.  An anchor's first segment waits for a second one
    that differs, unless it holds the anchor twice.  Rows of one place come
    from copies of a document, and count once.
    """
    # The last row; the anchor's first segment (until it is handed on); the bytes of its segments so far.
    last, waiting, held = None, None, 0
    names = ("anchor", "content", "doc", "tie", "place", "twice")
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in names}
        known = batch.column("known").to_numpy(zero_copy_only=False)
        found = {name: values[known] for name, values in rows.items()}
        rows = {name: values[~known] for name, values in rows.items()}
        if len(rows["anchor"]):
            if last is None:
                last = {name: ~values[0] for name, values in rows.items()}
            changed = {name: np.append(last[name], values[:-1]) != values for name, values in rows.items()}
            last = {name: values[-1] for name, values in rows.items()}
            new_anchor = changed["anchor"]
            new = new_anchor | changed["content"]
            later = ~new & (changed["doc"] | changed["tie"] | changed["place"])
            found = {name: np.concatenate((values, rows[name][later])) for name, values in found.items()}

            rows, new_anchor = {name: values[new] for name, values in rows.items()}, new_anchor[new]
            count = len(new_anchor)
            if count:
                size = (rows["place"] & MOST_STARTS) + STRING_BYTES - 1
                before = np.cumsum(size) - size
                group = np.maximum.accumulate(np.where(new_anchor, np.arange(count), -1))
                before = np.where(group < 0, held + before, before - before[group])
                held = int(before[-1] + size[-1])
                followed = np.append(~new_anchor[1:], False)
                asked = np.flatnonzero(~new_anchor | followed | rows["twice"])
                compared = {name: values[asked] for name, values in rows.items()} | {"shard": before[asked] // SHARD_BYTES}
                if waiting is not None and not new_anchor[0]:
                    compared = {name: np.append(values, waiting[name]) for name, values in compared.items()}
                waits = new_anchor[-1] and not rows["twice"][-1]
                waiting = {name: values[-1] for name, values in rows.items()} | {"shard": 0} if waits else None
                yield _without_content(compared)
        yield _without_content(found | {"shard": np.full(len(found["anchor"]), -1)})


def _without_content(rows: dict) -> dict:
    return {name: rows[name] for name in ("doc", "tie", "place", "anchor", "shard")}


def _runs(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending runs of starts, with adjoining ones joined."""
    if not len(starts):
        return starts, counts
    order = np.argsort(starts)
    starts, counts = starts[order], counts[order]
    ends = np.maximum.accumulate(starts + counts)
    opens = np.concatenate(([True], starts[1:] > ends[:-1]))
    return starts[opens], ends[np.append(opens[1:], True)] - starts[opens]


def segment_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Per document: runs of starts that are repeated, and the text of the segments to compare."""
    for batch in batches:
        out = {name: [] for name in ("anchor", "shard", "doc", "tie", "first", "count", "text")}
        held = 0
        for at in range(batch.num_rows):
            segments = batch.column("segments")[at].values
            if segments is None or not len(segments):
                continue
            doc, tie, text = (batch.column(name)[at].as_py() for name in ("doc", "tie", "text"))
            place, anchor, shard = (segments.field(n).to_numpy(zero_copy_only=False) for n in range(3))
            first, count = place >> START_BITS, place & MOST_STARTS
            whole = shard < 0
            starts, counts = (runs.tolist() for runs in _runs(first[whole], count[whole]))
            asked_first, asked_count = first[~whole].tolist(), count[~whole].tolist()
            out["anchor"] += [doc ^ start for start in starts] + anchor[~whole].tolist()
            out["shard"] += [-1] * len(starts) + shard[~whole].tolist()
            out["doc"] += [doc] * (len(starts) + len(asked_first))
            out["tie"] += [tie] * (len(starts) + len(asked_first))
            out["first"] += starts + asked_first
            out["count"] += counts + asked_count
            texts = [text[a : a + b + STRING_BYTES - 1] for a, b in zip(asked_first, asked_count, strict=True)]
            out["text"] += [None] * len(starts) + texts
            held += sum(map(len, texts))
            if held > HASHED_BYTES:
                yield out
                out, held = {name: [] for name in out}, 0
        yield out


def compare_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Repeated starts within each shard of segments, ordered by anchor, shard and place.

    Rows with ``string`` name the first occurrence of a string in one shard of
    several that its anchor fills.
    """
    names = ("anchor", "shard", "doc", "tie", "first", "count")
    parts: list[tuple] = []
    size, last = 0, None
    for batch in batches:
        columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in names]
        texts = batch.column("text").to_pylist()
        done = columns[1] < 0
        if done.any():
            yield _marks(*(column[done] for column in columns[2:]))
        for at in np.flatnonzero(~done).tolist():
            row = tuple(int(column[at]) for column in columns)
            # Copies of a document send the same segments.
            if parts and row == parts[-1][:-1]:
                continue
            # Places ascend within a shard of an anchor, but not from one to the next.
            if parts and row[:2] != last and (size > SHARD_BYTES // 2 or row[0] == last[0]):
                yield from _compared(parts)
                parts, size = [], 0
            last = row[:2]
            parts.append((*row, texts[at]))
            size += len(texts[at])
    if parts:
        yield from _compared(parts)


def _marks(doc, tie, first, count, strings=None) -> dict:
    a, b = (np.zeros((2, len(doc)), np.int64)) if strings is None else strings
    # Without a string to look up, a row is dealt out by its place.
    a = np.asarray(doc) * 1_000_003 + np.asarray(first) if strings is None else a
    named = np.full(len(doc), strings is not None)
    return {"string": a, "string_b": b, "named": named, "doc": doc, "tie": tie, "first": first, "count": count}


def _compared(parts: list[tuple]) -> Iterator[dict]:
    anchor, shard, doc, tie, first, count = (np.array(column, np.int64) for column in list(zip(*parts, strict=True))[:6])
    joined, ends = _joined([part[6] for part in parts])
    begins = np.concatenate(([0], ends[:-1]))
    words = leading_words(np.frombuffer(joined, np.uint8))
    order, equal = suffix_array(words, STRING_BYTES)
    alike = common_prefixes(words, order, equal, STRING_BYTES) >= STRING_BYTES
    # Positions where a string of the shard starts; the rest only completes the strings before it.
    segment = np.repeat(np.arange(len(parts)), np.diff(ends, prepend=0))
    starts = np.arange(len(joined)) - begins[segment] < count[segment]
    group = np.cumsum(~alike)
    # Of the starts of a group the least position is the earliest place.
    places, groups = order[starts[order]], group[starts[order]]
    new = np.concatenate(([True], groups[1:] != groups[:-1]))
    least = np.minimum.reduceat(places, np.flatnonzero(new))
    repeated = starts.copy()
    repeated[least] = False

    at = np.flatnonzero(repeated)
    opens = np.concatenate(([True], (np.diff(at) > 1) | (np.diff(segment[at]) > 0))) if len(at) else np.zeros(0, bool)
    runs = np.flatnonzero(opens)
    heads = at[runs]
    own = segment[heads]
    yield _marks(doc[own], tie[own], first[own] + heads - begins[own], np.diff(np.append(runs, len(at))))

    # An anchor goes on in another shard only if it fills this one, or if this is not its first.
    changes = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(shard) != 0))))
    filled = np.add.reduceat(np.diff(ends, prepend=0), changes) >= SHARD_BYTES
    spread = np.repeat(filled | (shard[changes] > 0), np.diff(np.append(changes, len(parts))))
    shared = np.sort(least[spread[segment[least]]])
    if len(shared):
        digests = [xxhash.xxh3_128_digest(joined[a : a + STRING_BYTES]) for a in shared.tolist()]
        pairs = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        own = segment[shared]
        yield _marks(doc[own], tie[own], first[own] + shared - begins[own], np.ones(len(own), np.int64), pairs.T)


def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """All repeated starts: the marks, and of each string that several shards name all but its first place.

    Rows are ordered by string and place, so a string's first place is found
    by binary search in the list of distinct strings, across batches too.
    """
    last = None
    for batch in batches:
        named = batch.column("named").to_numpy(zero_copy_only=False)
        rows = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("doc", "tie", "first", "count")]
        a, b = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("string", "string_b"))
        kept, at = ~named, np.flatnonzero(named)
        if len(at):
            new = np.concatenate(([(a[at[0]], b[at[0]]) != last], (np.diff(a[at]) != 0) | (np.diff(b[at]) != 0)))
            firsts = np.flatnonzero(new)
            owner = np.searchsorted(firsts, np.arange(len(at)), side="right") - 1
            kept[at] = (owner < 0) | (firsts[owner] != np.arange(len(at))) if len(firsts) else True
            last = (a[at[-1]], b[at[-1]])
        yield dict(zip(("doc", "tie", "first", "count"), (column[kept] for column in rows), strict=True))


def cut_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """What is left of each document, and the removed runs of bytes."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            rows = batch.slice(start, 256)
            out = {"doc": rows.column("doc").to_pylist(), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, marks in zip(rows.column("text").to_pylist(), rows.column("marks"), strict=True):
                text, marks = text or b"", marks.values
                first, size = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if marks is not None and len(marks):
                    starts, counts = (marks.field(n).to_numpy(zero_copy_only=False) for n in range(2))
                    first, size = _runs(starts, counts + STRING_BYTES - 1)
                edges = [0, *np.stack((first, first + size), axis=1).ravel().tolist(), len(text)]
                out["n_bytes"].append(len(text))
                out["n_removed"].append(int(size.sum()))
                out["n_spans"].append(len(first))
                out["kept"].append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without bytes of repeated strings: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Reads ``doc_id`` and ``text``; other columns do not matter.  Texts count
    as UTF-8 bytes, and no string reaches across documents.  A string is
    earlier in a document with a smaller ``doc_id`` (null first), or further
    up in the same text.  What counts is the input, not what is left of it.
    ``kept`` is binary, since a cut can part the bytes of one character.

    - Null and empty texts, and texts under 100 bytes, stay as they are.
    - Different texts under one id are ordered by their hash.  Rows that
      repeat both id and text count as one document and are cut alike.
    - An empty table gives an empty result.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc")
    repeated_ids = docs.groupBy(key).count().where("count > 1").limit(1).count()
    tie = (F.xxhash64("text") if repeated_ids else F.lit(0).cast("long")).alias("tie")
    # Both joins below take the same columns, so that Spark shuffles the texts once and reads them twice.
    texts = docs.select(key, tie, F.col("text").cast("string").cast("binary").alias("text"))
    segments = map_batches(
        texts,
        document_segments,
        "anchor long, content long, doc long, tie long, place long, known boolean, twice boolean",
    )
    found = map_batches(
        segments.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "tie", "place"),
        repeated_segments,
        "doc long, tie long, place long, anchor long, shard long",
    )
    asked = found.groupBy("doc", "tie").agg(F.collect_list(F.struct("place", "anchor", "shard")).alias("segments"))
    to_compare = map_batches(
        texts.join(asked, ["doc", "tie"], "left"),
        segment_texts,
        "anchor long, shard long, doc long, tie long, first long, count long, text binary",
    )
    compared = map_batches(
        to_compare.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", "doc", "tie", "first"),
        compare_shards,
        "string long, string_b long, named boolean, doc long, tie long, first long, count long",
    )
    merged = map_batches(
        compared.repartition("string").sortWithinPartitions("string", "string_b", "doc", "tie", "first"),
        merge_shards,
        "doc long, tie long, first long, count long",
    )
    marks = merged.groupBy("doc", "tie").agg(F.collect_list(F.struct("first", "count")).alias("marks"))
    cut = map_batches(
        texts.join(marks, ["doc", "tie"], "left"),
        cut_documents,
        "doc long, n_bytes long, n_removed long, n_spans long, kept binary",
    )
    return cut.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table without repeated strings of 100 bytes, with a digest of what is left."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
