"""Reading a corpus of text files into ``documents(doc_id, text)``.

A corpus arrives as a file listing with the schema of Spark's ``binaryFile``
source: ``(path, modificationTime, length, content)``.  The listing may be
read live from a folder (``listing_from_folder``) or kept as a table; both go
through the same rules:

* exact repeats of a listing row count once;
* only the latest ``modificationTime`` of each path counts;
* entries whose file name starts with ``.`` or ``_``, and empty entries, are
  skipped;
* ``doc_id`` is the path below the corpus root, percent-escapes decoded as
  UTF-8 and ``+`` kept as ``+``;
* text is the content, gunzipped when the name ends in ``.gz``, decoded as
  UTF-8 with every invalid byte sequence replaced by U+FFFD, and without one
  leading byte-order mark.
"""

from __future__ import annotations

import gzip
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keygraph.session import ship_package
from keygraph.storage import full_path

# Statuses of listing entries, in the order they are tested.
STATUS_HIDDEN = "hidden"
STATUS_UNDERSCORE = "underscore"
STATUS_EMPTY = "empty"
STATUS_SUPERSEDED = "superseded"
STATUS_READ = "read"

LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@F.pandas_udf(T.BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompress gzip bytes (all members); bytes that are not gzip come back unchanged."""

    def one(data):
        if data is None:
            return None
        try:
            return gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return data

    return content.map(one)


def listing_root(spark: SparkSession, folder: str) -> str:
    """How the paths of a folder's files begin in its listing, however the folder is written.

    Listings hold encoded names, and Spark reports plain ones: a name's own percent sign must outlive the decoding.
    """
    return full_path(spark, folder).replace("%", "%25").rstrip("/") + "/"


def listing_from_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """The file listing of a folder: ``(path, modificationTime, length, content)``.

    Spark's file index already leaves out names starting with ``.`` or ``_``.
    With ``recursive=False`` only files lying directly in the folder are kept.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    listing = reader.load(full_path(spark, path))
    listing = listing.select(F.replace("path", F.lit("%"), F.lit("%25")).alias("path"), "modificationTime", "length", "content")
    if not recursive:
        listing = listing.where(~_relative(F.col("path"), listing_root(spark, path)).contains("/"))
    return listing


def require_files(listing: DataFrame, root: str) -> None:
    """Raises an error when a listing has nothing below ``root``, as when a folder was misspelt."""
    if listing.where(F.col("path").startswith(root)).select("path").isEmpty():
        raise FileNotFoundError(f"no files below {root}")


def read_listing(listing: DataFrame, folder: str) -> DataFrame:
    """``(file_name, file_text)`` of every file of a live listing, names relative to the folder."""
    name = decode_name(_relative(F.col("path"), listing_root(listing.sparkSession, folder)))
    return listing.select(name.alias("file_name"), decode_text(F.col("content")).alias("file_text"))


def _relative(path, root: str):
    return F.substring(path, len(root) + 1, 1 << 30)


def decode_name(relative) -> F.Column:
    """Percent-escapes decoded as UTF-8, ``+`` kept; an invalid escape leaves the name as is."""
    return F.coalesce(F.try_url_decode(F.replace(relative, F.lit("+"), F.lit("%2B"))), relative)


def file_name(path) -> F.Column:
    """The last part of a path."""
    return F.substring_index(path, "/", -1)


def classify_listing(listing: DataFrame, root: str) -> DataFrame:
    """Every distinct listing entry under ``root`` with its ``doc_id``, ``status`` and ``copies``.

    Columns: ``path, modificationTime, length, content, doc_id, status, copies``.
    """
    root = root if root.endswith("/") else root + "/"
    entries = (
        listing.where(F.col("path").startswith(root))
        .groupBy("path", "modificationTime")
        .agg(
            F.first("length").alias("length"),
            F.first("content").alias("content"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    latest = entries.groupBy("path").agg(F.max("modificationTime").alias("_latest"))
    name = file_name(F.col("path"))
    status = (
        F.when(name.startswith("."), F.lit(STATUS_HIDDEN))
        .when(name.startswith("_"), F.lit(STATUS_UNDERSCORE))
        .when(F.length("content") == 0, F.lit(STATUS_EMPTY))
        .when(F.col("modificationTime") < F.col("_latest"), F.lit(STATUS_SUPERSEDED))
        .otherwise(F.lit(STATUS_READ))
    )
    return (
        entries.join(latest, "path")
        .withColumn("doc_id", decode_name(_relative(F.col("path"), root)))
        .withColumn("status", status)
        .drop("_latest")
    )


def decompressed(entries: DataFrame) -> DataFrame:
    """``entries`` with ``_bytes``: the content, gunzipped for ``.gz`` names.

    Only the content of ``.gz`` rows is sent to Python, and the entries are read once.
    """
    ship_package(entries.sparkSession)
    unpacked = gunzip(F.when(F.col("path").endswith(".gz"), F.col("content")))
    return entries.withColumn("_bytes", F.coalesce(unpacked, F.col("content")))


def decode_text(data) -> F.Column:
    """UTF-8 bytes as text: invalid sequences become U+FFFD, one leading BOM is dropped."""
    text = F.make_valid_utf8(data.cast("string"))
    return F.regexp_replace(text, r"^\uFEFF", "")


def read_corpus_versions(listing: DataFrame, root: str) -> DataFrame:
    """``(doc_id, path, modificationTime, text)`` of the latest version of every readable file.

    These are the entries that ``classify_listing`` gives the status ``read``.
    Contents are shuffled once, and not at all where only names and times are used.
    """
    root = root if root.endswith("/") else root + "/"
    name = file_name(F.col("path"))
    readable = (
        listing.where(F.col("path").startswith(root) & ~name.startswith(".") & ~name.startswith("_"))
        .groupBy("path")
        .agg(
            F.max_by("content", "modificationTime").alias("content"),
            F.max_by(F.length("content"), "modificationTime").alias("_size"),
            F.max("modificationTime").alias("modificationTime"),
        )
        .where(F.col("_size") > 0)
    )
    return decompressed(readable).select(
        decode_name(_relative(F.col("path"), root)).alias("doc_id"),
        "path",
        "modificationTime",
        decode_text(F.col("_bytes")).alias("text"),
    )


def read_corpus(listing: DataFrame, root: str) -> DataFrame:
    """``documents(doc_id, text)``: the latest version of every readable file under ``root``."""
    return read_corpus_versions(listing, root).select("doc_id", "text")


def read_corpus_flat(listing: DataFrame, root: str, folder: str) -> DataFrame:
    """Like ``read_corpus``, for files lying directly in ``root/folder``; ``doc_id`` is the file name."""
    base = root.rstrip("/") + "/" + folder.strip("/") + "/"
    direct = listing.where(F.col("path").startswith(base) & ~_relative(F.col("path"), base).contains("/"))
    return read_corpus(direct, base)


def read_corpus_folder(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """``documents(doc_id, text)`` of a folder of text files, as the keyword job reads it.

    ``doc_id`` is the file name, or the path below ``path`` when recursive.
    A folder without any files is an error.
    """
    listing, root = listing_from_folder(spark, path, recursive), listing_root(spark, path)
    require_files(listing, root)
    return read_corpus(listing, root)


def corpus_file_report(listing: DataFrame, root: str) -> DataFrame:
    """One row per distinct listing entry: how it was handled and why.

    Columns: ``path, modificationTime, doc_id, status, invalid_utf8, copies``;
    ``invalid_utf8`` is true when the stored bytes (gunzipped for ``.gz``) are
    not valid UTF-8.
    """
    entries = decompressed(classify_listing(listing, root))
    return entries.select(
        "path",
        "modificationTime",
        "doc_id",
        "status",
        (~F.is_valid_utf8(F.col("_bytes").cast("string"))).alias("invalid_utf8"),
        "copies",
    )


def balanced(documents: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``documents`` spread over at least ``min_partitions`` partitions.

    A table stored as one large row group is read by one task; documents are
    then redistributed so tokenizing uses every core.  Inputs of enough files
    are left alone, so large inputs pay no shuffle.  Partitions are counted
    only for rows that come from no file: counting runs all shuffles before it.
    """
    spark = documents.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism * 2
    if (len(documents.inputFiles()) or documents.rdd.getNumPartitions()) >= want:
        return documents
    return documents.repartition(want)
