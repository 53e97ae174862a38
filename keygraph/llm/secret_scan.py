"""Secret scanning: a keyword automaton first, anchored patterns near its hits, then embedded checksums.

One pass of an Aho-Corasick automaton finds every keyword that can begin a
secret.  Regular expressions run only from those places.  Runs of hexadecimal
digits have no keyword, so they are found the same way in a copy of the text
in which every such digit became one sign.  Tokens that carry a checksum of
their own count only when it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.llm.common import map_batches, read_table

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

# A keyword, an assignment sign and a value; an access key id; a token with a checksum.
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])")
HEX = re.compile(rb"[0-9a-f]+")

ASSIGNED_LENGTH, ACCESS_LENGTH, HEX_LENGTH = 12, 18, 16

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_SIGNS = bytes(ord("x") if chr(c) in "0123456789abcdef" else ord(" ") for c in range(256))


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_holds(body: str) -> bool:
    """Whether the last six characters are the CRC-32 of the rest, in base 62."""
    value, digits = zlib.crc32(body[:-6].encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == body[-6:]


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= ASSIGNED_LENGTH
    if kind == "access":
        return len(match[0]) >= ACCESS_LENGTH
    return checksum_holds(match[1])


def _hex_spans(text: str, raw: bytes) -> Iterator[tuple[int, int]]:
    """Runs of hexadecimal digits, as code points."""
    signs, run, one_byte_each = raw.translate(HEX_SIGNS), b"x" * HEX_LENGTH, text.isascii()
    at, passed, points = signs.find(run), 0, 0
    while at >= 0:
        end = HEX.match(raw, at).end()
        points += at - passed if one_byte_each else len(raw[passed:at].decode())
        yield points, points + end - at
        points, passed = points + end - at, end
        at = signs.find(run, end)


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Spans (start, place of the kind in ``KINDS``, end) in order; ends are exclusive.

    Per kind, matches are the leftmost ones that do not overlap.  A match
    that is too short or has a wrong checksum is dropped after it has taken
    its place.
    """
    raw = text.encode()
    lowered = text.lower() if text.isascii() else raw.lower().decode()
    hits: dict[str, list[int]] = {}
    for last, (kind, length) in automaton.iter(lowered):
        hits.setdefault(kind, []).append(last - length + 1)
    found = []
    for kind, starts in hits.items():
        pattern, taken = {"assign": ASSIGN, "access": ACCESS, "github": GITHUB, "npm": NPM}[kind], 0
        for start in sorted(starts):
            if start >= taken and (match := pattern.match(text, start)):
                taken = match.end()
                if _accepted(kind, match):
                    found.append((start, KINDS.index(kind), taken))
    found += [(start, KINDS.index("hex"), end) for start, end in _hex_spans(text, raw)]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    automaton = _automaton()
    for batch in batches:
        ids, texts = (column.to_pylist() for column in batch.columns)
        found = [find_secrets(text or "", automaton) for text in texts]
        yield {
            "doc_id": ids,
            "spans": [",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans) for spans in found],
        }


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every document: ``doc_id`` and ``spans``, an array of (kind, start, end).

    Reads ``doc_id`` and ``text``; returns one row per input row, repeated
    rows included.  Starts and ends count code points and ends are exclusive.
    A null or empty text has no spans.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    listed = F.filter(F.split("spans", ","), lambda span: span != "")
    return map_batches(texts, _scan, "doc_id long, spans string").select(
        "doc_id",
        F.transform(
            listed,
            lambda span: F.struct(
                F.split(span, ":")[0].alias("kind"),
                F.split(span, ":")[1].cast("long").alias("start"),
                F.split(span, ":")[2].cast("long").alias("end"),
            ),
        ).alias("spans"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of the whole documents table: counts per kind, all spans, and a digest of the base kinds."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda span: span["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *map(_count, BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
