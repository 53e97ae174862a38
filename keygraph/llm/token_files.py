"""Token files: the ids of all documents in order of doc_id, coded as Simple-8b words.

A token file is a Parquet table that Spark writes and commits, so it can lie
in any store.  Each row is a section of whole documents:

=========  ====================================================================
part       number of the file's range of ids; ranges ascend
section    number of the section within its part
doc_ids    ids of the section's documents (little-endian, 64 bits)
sizes      how many ids each of them has, its end id included (the same form)
words      all ids of the section as Simple-8b words
offsets    place of the first word of every block of 1,024 ids
tokens     how many ids the section has
=========  ====================================================================
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keygraph.llm import simple8b
from keygraph.llm.bpe import tokenizer_text
from keygraph.llm.common import bounded_slices, map_batches, read_table
from keygraph.session import scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# A space before a visible sign always begins a token, so a text can be cut there.
CUT = re.compile(r" (?=\S)")
# What the first sign of a piece is if its text cannot be cut there: no sign, or white space.
WHITE_SPACE = ["", *(chr(sign) for sign in range(0x3001) if chr(sign).isspace())]
# How byte-level vocabularies write a space.
SPACE_SIGN = "\u0120"

# Pieces encoded as one text, pieces remembered, and bytes of text in a section (or one longer document).
PIECES_AT_ONCE, PIECES_HELD = 128, 1_000_000
SECTION_BYTES = 4 << 20
MARKS = (".", ",")

LONG = np.dtype("<i8")


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, every distinct piece between spaces once.

    Pieces are numbered.  The ids of all numbered pieces lie in one array, from
    which those of whole texts are gathered.  Piece 0 is the end of a document.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end_id = Tokenizer.from_str(definition), end_id
        vocabulary = self.tokenizer.get_vocab()
        self.begins_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_with_space[[number for token, number in vocabulary.items() if token.startswith(SPACE_SIGN)]] = True
        self._forget()

    def _forget(self) -> None:
        # Texts begin with a piece that no space comes before; it is kept as a tuple.
        self.numbers: dict[str | tuple, int] = {}
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)
        self._hold([()], [np.array([self.end_id], "<u4")], [1])
        self._learn_texts([(mark,) for mark in MARKS])

    def _hold(self, pieces: list, ids: list[np.ndarray], sizes: np.ndarray | list[int]) -> None:
        self.numbers.update(zip(pieces, range(len(self.numbers), len(self.numbers) + len(pieces)), strict=True))
        self.ids = np.concatenate((self.ids, *ids))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64))

    def _gathered(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered pieces in a row, and how many each piece has."""
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        total = int(sizes.sum())
        return self.ids[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(total)], sizes

    def _learn_texts(self, pieces: list[str | tuple[str]]) -> None:
        """Encodes new pieces each on its own."""
        texts = [piece[0] if isinstance(piece, tuple) else " " + piece for piece in pieces]
        encoded = [np.array(one.ids, "<u4") for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self._hold(pieces, encoded, [len(ids) for ids in encoded])

    def _learn_words(self, pieces: list[str]) -> None:
        """Encodes new pieces without white space as one text, in which every token that begins with a space begins a piece."""
        texts = [" " + " ".join(pieces[at : at + PIECES_AT_ONCE]) for at in range(0, len(pieces), PIECES_AT_ONCE)]
        encoded = [np.array(one.ids, "<u4") for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if encoded:
            ids = np.concatenate(encoded)
            cuts = np.flatnonzero(self.begins_with_space[ids])
            self._hold(pieces, [ids], np.diff(np.append(cuts, len(ids))))

    def _number(self, pieces: list[str]) -> np.ndarray:
        """The numbers of distinct pieces that each follow a space."""
        new = set(pieces).difference(self.numbers)
        # A word with a mark at its end is that word and the mark.
        marked = [piece for piece in new if piece.endswith(MARKS) and piece[:-1].isalpha()]
        words = {piece[:-1] for piece in marked}.union(new).difference(marked, self.numbers)
        plain = [word for word in words if word.isalnum() or (word and " " not in word and word.strip() == word)]
        self._learn_words(plain)
        self._learn_texts(list(words.difference(plain)))
        if marked:
            parts = np.array([(self.numbers[piece[:-1]], self.numbers[(piece[-1],)]) for piece in marked])
            ids, sizes = self._gathered(parts.ravel())
            self._hold(marked, [ids], sizes.reshape(-1, 2).sum(axis=1))
        return np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with the end id behind it, and how many each text has."""
        if not len(texts):
            return self.ids[:0], self.ends[:0]
        if len(self.numbers) > PIECES_HELD:
            self._forget()
        cut = pc.split_pattern(texts, " ")
        sizes = pc.list_value_length(cut).to_numpy().astype(np.int64)
        coded = cut.flatten().dictionary_encode()
        pieces, index = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        first, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)

        # Texts with a space before other white space, or at the end, are cut anew: no token must begin there.
        odd = pc.is_in(pc.utf8_slice_codeunits(coded.dictionary, 0, 1), value_set=pa.array(WHITE_SPACE))
        uneven = odd.to_numpy(zero_copy_only=False)[index]
        uneven[first] = False
        anew = {at: CUT.split(texts[at].as_py()) for at in np.unique(row[uneven]).tolist()}
        numbers = self._number(list(dict.fromkeys(chain(pieces, *(own[1:] for own in anew.values())))))[: len(pieces)]
        heads = [(pieces[at],) for at in index[first].tolist()]
        for at, own in anew.items():
            heads[at], sizes[at] = (own[0],), len(own)
        self._learn_texts([head for head in set(heads) if head not in self.numbers])

        # One place more than a text has pieces: what stays 0 is its end.
        starts = np.cumsum(sizes + 1) - sizes - 1
        line = np.zeros(int(starts[-1] + sizes[-1] + 1), np.int64)
        even = ~np.isin(row, list(anew)) if anew else slice(None)
        line[(np.arange(len(row)) - first[row] + starts[row])[even]] = numbers[index][even]
        for at, own in anew.items():
            line[starts[at] + 1 : starts[at] + len(own)] = [self.numbers[piece] for piece in own[1:]]
        line[starts] = [self.numbers[head] for head in heads]
        ids, per_piece = self._gathered(line)
        return ids, np.add.reduceat(per_piece, starts)


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> PieceEncoder:
    return PieceEncoder(definition, end_id)


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Writes the ids of every row of ``docs`` to token files in the new folder ``path``.

    ``definition`` is the text of a byte-level tokenizer's file.  ``end_id``
    closes each document, also one with a null or empty text.  Documents are
    in ascending order of ``doc_id``, null first; rows that repeat an id
    follow each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder, part, section = _encoder(definition, end_id), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in bounded_slices(whole, "text", SECTION_BYTES):
                ids, sizes = encoder.encode(pc.fill_null(batch.column("text"), ""))
                words, offsets = simple8b.encode(ids)
                docs_here = batch.column("doc_id")
                yield {
                    "part": [part],
                    "section": [section],
                    "doc_ids": [docs_here.fill_null(0).to_numpy().astype(LONG).tobytes()],
                    "nulls": [docs_here.null_count],
                    "sizes": [sizes.astype(LONG).tobytes()],
                    "words": [words.astype("<u8").tobytes()],
                    "offsets": [offsets.astype(LONG).tobytes()],
                    "tokens": [len(ids)],
                }
                section += 1

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "part long, section long, doc_ids binary, nulls long, sizes binary, words binary, offsets binary, tokens long"
    map_batches(ordered, run, schema).write.parquet(path)


def read_section(section: dict) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a section's documents in a row, and how many each document has."""
    words, offsets = np.frombuffer(section["words"], "<u8"), np.frombuffer(section["offsets"], LONG)
    return simple8b.decode(words, offsets, section["tokens"]).astype("<u4"), np.frombuffer(section["sizes"], LONG)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for section in batch.to_pylist():
            ids, sizes = read_section(section)
            ends = np.cumsum(sizes)
            docs = np.frombuffer(section["doc_ids"], LONG).tolist()
            docs[: section["nulls"]] = [None] * section["nulls"]
            yield {
                "part": np.full(len(docs), section["part"]),
                "section": np.full(len(docs), section["section"]),
                "doc_id": docs,
                "before": ends - sizes,
                "n_tokens": sizes,
                "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - sizes, ends, strict=True)],
            }


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files in ``path``: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  The checksum is
    that of the decoded ids as little-endian unsigned numbers of 32 bits.
    """
    stored = spark.read.parquet(path)
    # Totals of the parts are summed up first, so no task sees more than one row per part or section.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    above = Window.partitionBy("part").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    sections = stored.select("part", "section", F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("section_start"))
    columns = "part long, section long, doc_id long, before long, n_tokens long, ids_crc32 long"
    return (
        map_batches(stored, _listed, columns)
        .join(sections, ["part", "section"])
        .join(parts, "part")
        .select("doc_id", (F.col("part_start") + F.col("section_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table written as token files, and what they hold when read back."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_text(BYTE_TOKENIZER), path)
    return list_token_files(spark, path)
