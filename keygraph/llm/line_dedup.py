"""Line deduplication by overlapping windows of three lines.

Every three consecutive lines of a document are hashed.  A window that also
occurs earlier in the corpus marks its lines, the marks of overlapping
windows merge, and marked lines are removed.  The first occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.functions.text import trim_space
from keygraph.llm.common import document_key, read_table

WINDOW = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def _trimmed(line: Column) -> Column:
    """``line`` without outer white space; most lines have none, and are only looked at from both ends."""
    ends = F.concat(F.substring(line, 1, 1), F.substring(line, -1, 1))
    return F.when(ends.rlike(r"(?U)\s"), trim_space(line)).otherwise(line)


def line_windows(docs: DataFrame) -> DataFrame:
    """Every window of three lines: ``document, first, last, hash``.

    Lines count without outer white space, and blank lines are passed over.
    ``first`` and ``last`` are line numbers in the text, from 0.
    """
    filled = F.filter(
        F.transform(_lines(F.col("text")), lambda line, at: F.struct(at.alias("at"), _trimmed(line).alias("line"))),
        lambda entry: entry["line"] != "",
    )
    entries = docs.select(document_key().alias("document"), filled.alias("entries")).where(F.size("entries") >= WINDOW)

    def window(entry: Column, place: Column) -> Column:
        second, third = F.get("entries", place + 1), F.get("entries", place + 2)
        # Two independent hashes: at corpus scale one of 64 bits has chance matches.
        hashed = F.struct(
            F.xxhash64(entry["line"], second["line"], third["line"]).alias("a"),
            F.xxhash64(third["line"], F.lit(WINDOW), second["line"], entry["line"]).alias("b"),
        )
        return F.struct(entry["at"].alias("first"), third["at"].alias("last"), hashed.alias("hash"))

    starts = F.slice("entries", F.lit(1), F.size("entries") - (WINDOW - 1))
    return entries.select("document", F.explode(F.transform(starts, window)).alias("window")).select("document", "window.*")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document, the line spans that occur earlier: ``document, spans`` (an array of first, last)."""
    windows = line_windows(docs)
    place = F.struct("document", "first")
    repeated = windows.groupBy("hash").agg(F.min(place).alias("origin"), F.count("*").alias("times")).where("times > 1")
    later = windows.join(repeated, "hash").where(place > F.col("origin"))
    return later.groupBy("document").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, and ``n_lines``, ``n_removed`` of each row.

    The result has the structure ``row`` (all columns of ``docs``, ``text``
    changed) beside the two counts, so no column of ``docs`` can clash.

    - An occurrence is earlier in a document with a smaller ``doc_id`` (null
      first), or further up in the same text.
    - Documents of fewer than three filled lines stay as they are.  A null
      text stays null and has no lines.
    - Rows that repeat both id and text count as one document and stay alike.
    - A document whose lines are all repeated keeps its row with an empty text.
    - An empty table gives an empty result.
    """
    columns = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    rows = docs.select(document_key().alias("document"), columns.alias("row"))
    marked = rows.join(repeated_spans(docs), "document", "left")
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))
    split = marked.withColumn("lines", _lines(F.col("row")["text"])).withColumn("covered", covered)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("covered"))
    text = F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")
    no_text = F.col("row")["text"].isNull()
    return split.select(
        F.when(F.col("spans").isNull(), F.col("row"))
        .otherwise(F.col("row").withField("text", text))
        .alias("row"),
        F.when(no_text, F.lit(0)).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table without passages of lines that occur earlier."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("row.doc_id", "row.text", "n_lines", "n_removed")
