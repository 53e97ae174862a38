"""Prepares the documents table for training: judge, clean, deduplicate, decontaminate, tokenize.

Every stage takes the session, the documents its predecessor kept, and the
folder of tables, and returns documents with the columns they came with; the
last stage adds the token ids.  Each result is written as Parquet and read
again, so that a stage never computes its predecessors anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.llm import bpe, decontamination, line_dedup, quality, simhash
from keygraph.llm.common import document_key, read_table
from keygraph.session import scratch_dir


def keep_accepted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither of low quality nor toxic, judged by their text and their site.

    Rows are told apart by id, text and site.
    """
    host, path = quality.source_site()
    judged = quality.judge_rows(docs, read_table(spark, sf_dir, "labels"), host, path)
    document = F.struct(F.col("doc_id").alias("id"), "text_hash").alias("document")
    rejected = judged.where("NOT accepted").select(F.struct(document, "host", "path").alias("judged"))
    row = F.struct(document_key().alias("document"), host.alias("host"), path.alias("path"))
    return docs.withColumn("judged", row).join(rejected, "judged", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines of passages that stand in an earlier document; ``n_chars`` follows the text."""
    row = F.col("row")
    cleaned = line_dedup.drop_repeated_lines(docs)
    columns = {name: row[name] for name in docs.columns}
    if "n_chars" in columns:
        length = F.char_length(row["text"]).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(row["n_chars"])
    return cleaned.select([column.alias(name) for name, column in columns.items()])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Of rows that repeat both id and text one stays.  A document without an id
    stays only where its whole group has none.
    """
    kept = docs.withColumn("document", document_key()).join(simhash.first_of_near_copies(docs), "document", "left_semi")
    return kept.dropDuplicates(["document"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which no benchmark covers a twentieth or more."""
    found = decontamination.benchmark_cover(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated = found.where("contaminated").select("document")
    return docs.withColumn("document", document_key()).join(contaminated, "document", "left_anti").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids (little-endian unsigned numbers of 32 bits), their count, and the text they decode to."""
    tokens = bpe.round_trip(docs, bpe.tokenizer_text(bpe.WORD_TOKENIZER))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("text").alias("decoded"))


STAGES = [
    ("quality classifier", keep_accepted),
    ("line deduplication", drop_repeated_passages),
    ("near-copy deduplication", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table after all stages, each one's result stored in the session's shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
