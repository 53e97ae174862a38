"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.session import ship_package

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Names a document by its id and text, so rows that repeat an id stay apart.

    A struct, because structs with a null id still compare as equal in joins.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"))


def text_words(text: Column) -> Column:
    """The words of a text; only A-Z change to small letters."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))
    return F.array_remove(F.split(lowered, NOT_IN_WORDS, -1), "")


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions of this package that yield columns as lists, numpy arrays or Arrow arrays.

    ``function`` gets the Arrow batches of one partition and yields
    dictionaries from column name to values, in the order of ``schema``.
    """
    ship_package(df.sparkSession)
    kinds = {
        "long": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "binary": pa.binary(),
        "double": pa.float64(),
        "boolean": pa.bool_(),
        "array<string>": pa.list_(pa.string()),
        "array<long>": pa.list_(pa.int64()),
    }
    fields = [part.split() for part in schema.split(",")]
    target = pa.schema([(name, kinds[kind]) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            arrays = [columns[field.name] for field in target]
            yield pa.RecordBatch.from_arrays(
                [
                    column.cast(field.type) if isinstance(column, pa.Array) else pa.array(column, type=field.type)
                    for column, field in zip(arrays, target, strict=True)
                ],
                schema=target,
            )

    return df.mapInArrow(run, schema)


def bounded_slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in slices with at most ``limit`` bytes of the text column (or one longer text)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    first, held = 0, 0
    for at, size in enumerate(sizes):
        if at > first and held + size > limit:
            yield batch.slice(first, at - first)
            first, held = at, 0
        held += size
    if sizes:
        yield batch.slice(first)


class PieceMemory:
    """What pieces of text were encoded to, in two generations of bounded size.

    When the younger generation is full it becomes the older one, and pieces
    that are asked for again move back.  Common pieces stay, rare ones go.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable[bytes]], limit: int = 500_000):
        self.learn, self.limit = learn, limit
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def recall(self, pieces: set[str]) -> dict[str, bytes]:
        """A dictionary that holds at least ``pieces``; good until the next call."""
        missing = pieces.difference(self.young)
        if len(self.young) + len(missing) > self.limit:
            self.young, self.old, missing = {}, self.young, pieces
        again = missing.intersection(self.old)
        self.young.update((piece, self.old[piece]) for piece in again)
        new = list(missing.difference(again))
        self.young.update(zip(new, self.learn(new), strict=True))
        return self.young
