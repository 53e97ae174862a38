"""BPE encoding and decoding of documents with a public tokenizer's vocabulary and merges.

The tokenizer's file gives the vocabulary, the merges and how text is cleaned
and cut.  Merging is done here, by segment trees over pair ranks (see
``word_pairs_bpe``).  A text is cut at spaces and line ends, where no token
can reach across, and every distinct piece is merged once and remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keygraph.llm.common import PieceMemory, map_batches, read_table
from keygraph.llm.word_pairs_bpe import MergeTable, merge_words

WORD_TOKENIZER = "word_bpe_49k.json"

# Characters of text encoded together.
CHARACTERS_AT_ONCE = 1 << 20


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; ``folder`` is the setting TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes and decodes as a tokenizer file of kind BPE says, for models without an unknown token."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or parts["decoder"] or model["continuing_subword_prefix"]:
            raise ValueError("a BPE tokenizer without a decoder and without a subword prefix is needed")
        vocabulary, self.ending = model["vocab"], model["end_of_word_suffix"] or ""
        self.rules = Tokenizer.from_str(definition)
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.special = {content: np.array([number], "<u4").tobytes() for content, number in special.items()}
        listed = "|".join(re.escape(content) for content in sorted(special, key=len, reverse=True))
        self.special_pattern = re.compile(f"({listed or '(?!)'})")
        self.other_special = any(not content.startswith("<") for content in special)
        self.tokens = dict(enumerate(self.rules.id_to_token(i) for i in range(self.rules.get_vocab_size())))

        merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
        self.table = MergeTable(
            [(vocabulary[a], vocabulary[b]) for a, b in merges], [vocabulary[a + b] for a, b in merges], len(self.tokens)
        )
        signs = max((ord(token) for token in vocabulary if len(token) == 1), default=0) + 1
        self.inner = np.array([vocabulary.get(chr(sign), -1) for sign in range(signs)])
        self.last = np.array([vocabulary.get(chr(sign) + self.ending, -1) for sign in range(signs)])
        self.memory = PieceMemory(self._encode_new)
        # Whether a piece of ASCII letters is one word, in lower case.
        self.plain_letters = False
        self.plain_letters = self._words("Xylophone") == ["xylophone"]

    def _encode_new(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces of text, merged all at once."""
        words: list[str] = []
        # Per piece, its stretches of words and the special tokens between them.
        layout: list[list[bytes | tuple[int, int]]] = []
        for piece in pieces:
            parts: list[bytes | tuple[int, int]] = []
            for part in self.special_pattern.split(piece) if "<" in piece or self.other_special else (piece,):
                if part in self.special:
                    parts.append(self.special[part])
                elif part:
                    first = len(words)
                    words += self._words(part)
                    parts.append((first, len(words)))
            layout.append(parts)
        ids, lengths = self._merged(words)
        cuts, content = (4 * np.concatenate(([0], np.cumsum(lengths)))).tolist(), ids.astype("<u4").tobytes()
        return [
            b"".join([part if isinstance(part, bytes) else content[cuts[part[0]] : cuts[part[1]]] for part in parts])
            for parts in layout
        ]

    def _words(self, piece: str) -> list[str]:
        """The words of a piece, in the signs that stand for bytes."""
        if self.plain_letters and piece.isascii() and piece.isalpha():
            return [piece.lower()]
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(piece))]

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        signs = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.inner[signs]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[signs[ends]]
        return merge_words(symbols, lengths, self.table)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned numbers of 32 bits."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.memory.recall(set().union(*cut))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids joined by spaces, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def text_slices(texts: list[str | None]) -> Iterator[list[str]]:
    """Texts in order, in lists of a bounded number of characters (or one longer text)."""
    held, size = [], 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > CHARACTERS_AT_ONCE:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: token ids as little-endian unsigned numbers of 32 bits.

    ``definition`` is the text of the tokenizer's file.  Null and empty texts
    have no ids; repeated rows are encoded alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = _encoder(definition)
        for batch in batches:
            ids, at = batch.column(0).to_pylist(), 0
            for texts in text_slices(batch.column(1).to_pylist()):
                yield {"doc_id": ids[at : at + len(texts)], "ids": encoder.encode(texts)}
                at += len(texts)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(texts, run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids, text`` for every row of ``doc_id, ids``; null ids decode to an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = _encoder(definition)
        for batch in batches:
            docs, ids = (column.to_pylist() for column in batch.columns)
            for at in range(0, len(docs), 256):
                own = ids[at : at + 256]
                yield {"doc_id": docs[at : at + 256], "ids": own, "text": [encoder.decode(x or b"") for x in own]}

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, text string")


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids, text`` of every row: its token ids and the text they decode to.

    The same as encoding and then decoding, in one pass: a task then needs one
    Python process, and one copy of the vocabulary and of remembered pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = _encoder(definition)
        for batch in batches:
            docs_here, at = batch.column(0).to_pylist(), 0
            for texts in text_slices(batch.column(1).to_pylist()):
                ids = encoder.encode(texts)
                yield {"doc_id": docs_here[at : at + len(texts)], "ids": ids, "text": [encoder.decode(own) for own in ids]}
                at += len(texts)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(texts, run, "doc_id long, ids binary, text string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table encoded and decoded again, as counts and digests."""
    decoded = round_trip(read_table(spark, data_dir, "documents"), tokenizer_text(WORD_TOKENIZER))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
