"""The folder job: documents in, one keyword file per document out.

``run_files_job`` computes keywords for a set of documents, stores the rows as
a table and writes the output files from that stored table, so the job
runs once.  It can work in chunks (documents split by a hash of ``doc_id``)
and record each finished chunk in a progress folder; started again with the
same arguments it skips finished chunks, rewrites files of a chunk whose rows
were stored but whose files may be incomplete, and returns exactly the rows of
one uninterrupted run.

``refresh_files_job`` keeps a stored keyword table and the files current when
documents are delivered again, and works only on those that changed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.session import scratch_dir
from keygraph.sinks.keyword_store import KeywordFn, KeywordStore
from keygraph.sinks.keywords import write_keyword_files
from keygraph.storage import exists, read_text, write_text

_ROWS = "rows"
_DONE = "files-written"
_PLAN = "plan.json"


def run_files_job(
    documents: DataFrame,
    keywords_of: KeywordFn,
    out_dir: str,
    progress_dir: str | None = None,
    chunks: int = 1,
) -> DataFrame:
    """Keywords of ``documents`` written as files under ``out_dir``; returns the keyword rows.

    ``keywords_of`` maps documents ``(doc_id, text)`` to keyword rows
    ``(doc_id, rank, word, score)``.  Without ``progress_dir`` the rows are
    stored in a fresh folder under the shared folder.  A run that an error stops
    keeps its finished chunks, and a later call does the rest.
    """
    spark = documents.sparkSession
    progress = progress_dir or scratch_dir(spark, "keyword-job")
    plan_uri = f"{progress}/{_PLAN}"
    plan = json.dumps({"chunks": int(chunks), "out_dir": out_dir})
    if exists(spark, plan_uri):
        if json.loads(read_text(spark, plan_uri)) != json.loads(plan):
            raise ValueError(f"{progress} belongs to a run with other arguments")
    else:
        write_text(spark, plan_uri, plan)

    left = [chunk for chunk in range(int(chunks)) if not exists(spark, f"{progress}/{_DONE}/{chunk}")]
    if left:
        # The documents are read several times, and reading files anew each time takes longer than storing them.
        chunk_of = F.pmod(F.xxhash64("doc_id"), F.lit(int(chunks))).cast("int")
        stored_documents = scratch_dir(spark, "documents")
        chunked = documents.select("doc_id", "text", chunk_of.alias("chunk")).where(F.col("chunk").isin(left))
        chunked.write.partitionBy("chunk").parquet(stored_documents)
        documents = spark.read.schema(chunked.schema).parquet(stored_documents)
    for chunk in left:
        rows_uri = f"{progress}/{_ROWS}/chunk={chunk}"
        marker = f"{progress}/{_DONE}/{chunk}"
        part = documents.where(F.col("chunk") == chunk).drop("chunk")
        if not exists(spark, f"{rows_uri}/_SUCCESS"):
            keywords_of(part).select("doc_id", "rank", "word", "score").write.mode("overwrite").parquet(rows_uri)
        stored = spark.read.parquet(rows_uri)
        write_keyword_files(stored, part.select("doc_id"), out_dir)
        write_text(spark, marker, "done\n")
    return finished_rows(spark, progress)


def finished_rows(spark: SparkSession, progress_dir: str) -> DataFrame:
    """The keyword rows of every chunk a job has stored so far."""
    rows_root = f"{progress_dir}/{_ROWS}"
    if not exists(spark, rows_root):
        return spark.createDataFrame([], "doc_id string, rank int, word string, score double")
    return spark.read.option("basePath", rows_root).parquet(rows_root).drop("chunk")


def refresh_files_job(store: KeywordStore, versions: DataFrame, keywords_of: KeywordFn, out_dir: str) -> DataFrame:
    """Bring a stored keyword table and its files up to date with ``versions``; returns all keyword rows.

    ``versions`` has ``doc_id, modificationTime, text`` of the latest version
    of every document.  Only new and changed documents are read and written.
    The file of a document that is gone becomes empty.
    """
    changed = store.refresh(versions, keywords_of)
    write_keyword_files(changed.select("doc_id", F.inline("keywords")), changed, out_dir)
    return store.rows()
