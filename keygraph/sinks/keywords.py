"""Writing keywords: as a table, or as one text file per document.

The file layout holds a document's keywords best first, each followed by a
line feed, in a UTF-8 file named by its ``doc_id`` under the output folder.  A
document without keywords gets an empty file.  Files are written by the
executors: each file is first written under a hidden name beside its place and
then renamed, so a reader never sees a partial file.  The hidden name is the
same in every run: a job started again after it was killed while writing
replaces what it had left, and ends without leftovers.  A file that already
holds exactly the wanted bytes is left untouched, and other files in the
output folder are never touched.
"""

from __future__ import annotations

import posixpath

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.session import ship_package
from keygraph.sources.corpus import decode_text
from keygraph.storage import path_uri

KEYWORD_COLUMNS = ("doc_id", "rank", "word", "score")


def write_keywords_table(keywords: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Store keyword rows as Parquet at ``path`` and return the stored table."""
    keywords.write.mode(mode).parquet(path)
    return keywords.sparkSession.read.parquet(path)


def _safe_name(doc_id: str) -> str:
    parts = [p for p in doc_id.split("/") if p not in ("", ".")]
    if not parts or ".." in parts:
        raise ValueError(f"document name cannot be used as a file name: {doc_id!r}")
    return "/".join(parts)


def _unfinished(target: str, attempt: int) -> str:
    """Where an attempt at a task writes a file before it is renamed to ``target``."""
    folder, name = posixpath.split(target)
    return posixpath.join(folder, f".{name}.{attempt}.part")


def _file_writer(out_uri: str):
    """Per-partition writer: write each file under a hidden name, then rename it."""

    def write(rows):
        filesystem, out_root = pafs.FileSystem.from_uri(out_uri)
        attempt = TaskContext.get().attemptNumber()
        folders = set()
        for row in rows:
            body = row["body"].encode("utf-8")
            target = posixpath.join(out_root, _safe_name(row["doc_id"]))
            # What earlier attempts at this task left when they were lost.
            left = [_unfinished(target, earlier) for earlier in range(attempt)]
            for info in filesystem.get_file_info(left):
                if info.type == pafs.FileType.File:
                    filesystem.delete_file(info.path)
            unfinished = _unfinished(target, attempt)
            found, begun = filesystem.get_file_info([target, unfinished])
            if found.type == pafs.FileType.File and found.size == len(body) and begun.type == pafs.FileType.NotFound:
                with filesystem.open_input_stream(target, compression=None) as existing:
                    if existing.read() == body:
                        continue
            folder = posixpath.dirname(target)
            if folder not in folders:
                filesystem.create_dir(folder, recursive=True)
                folders.add(folder)
            with filesystem.open_output_stream(unfinished) as out:
                out.write(body)
            filesystem.move(unfinished, target)

    return write


def keyword_file_bodies(keywords: DataFrame, documents: DataFrame) -> DataFrame:
    """``(doc_id, body)`` for every document: its words by rank, each ending in LF.

    Built with built-in expressions; documents without keywords get ``""``.
    """
    words = keywords.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("_kw")
    )
    return (
        documents.select("doc_id")
        .distinct()
        .join(words, "doc_id", "left")
        .select(
            "doc_id",
            F.concat_ws(
                "",
                F.transform(
                    F.coalesce(F.col("_kw"), F.array().cast("array<struct<rank:int,word:string>>")),
                    lambda e: F.concat(e.getField("word"), F.lit("\n")),
                ),
            ).alias("body"),
        )
    )


def write_keyword_files(keywords: DataFrame, documents: DataFrame, out_dir: str) -> int:
    """Write one keyword file per document of ``documents``; returns the number of documents."""
    spark = keywords.sparkSession
    ship_package(spark)
    bodies = keyword_file_bodies(keywords, documents).cache()
    try:
        bodies.foreachPartition(_file_writer(path_uri(spark, out_dir)))
        return bodies.count()
    finally:
        bodies.unpersist()


def read_keyword_files(documents: DataFrame, out_dir: str) -> DataFrame:
    """``(file_name, file_text)`` of the file of every document of ``documents``, read where the documents are.

    Files are opened by name: many small ones take longer to list than to read.
    A document whose file is missing is an error.
    """
    spark = documents.sparkSession
    ship_package(spark)
    out_uri = path_uri(spark, out_dir)

    def read(names: pa.Array) -> pa.Array:
        filesystem, out_root = pafs.FileSystem.from_uri(out_uri)
        bodies = []
        for name in names.to_pylist():
            # Keyword files are plain text, also those of documents whose names end in .gz.
            with filesystem.open_input_stream(posixpath.join(out_root, _safe_name(name)), compression=None) as file:
                bodies.append(file.read())
        return pa.array(bodies, pa.binary())

    return documents.select(F.col("doc_id").alias("file_name"), decode_text(F.arrow_udf(read, "binary")("doc_id")).alias("file_text"))
