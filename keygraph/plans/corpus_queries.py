"""Queries over a corpus file listing: ``corpus_files(path, modificationTime, length, content)``.

Documents are the latest readable version of every path below the listing
root (see ``keygraph.sources.corpus``).  Keywords use the lookup tagger with
the ``lexicon`` table unless a query says otherwise; window 4, 2 iterations,
k 5.  Output folders and tables are created fresh under the shared folder.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keygraph.functions.text import lines_of, tokens_of, utc_date
from keygraph.operators import graph, tagging
from keygraph.operators.text import split_lines as split_lines_op
from keygraph.operators.text import tokenize as tokenize_op
from keygraph.operators.word_endings import tag_new_words
from keygraph.plans import keyword_job
from keygraph.plans.files_job import refresh_files_job, run_files_job
from keygraph.plans.tables import LISTING_ROOT, load
from keygraph.session import materialize, scratch_dir
from keygraph.sinks.keyword_store import KeywordStore
from keygraph.sinks.keywords import read_keyword_files
from keygraph.sources import corpus

FLAT_FOLDER = "abstracts"


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "corpus_files")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "lexicon")


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tag_weights")


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text document per file path: the latest readable version."""
    return corpus.read_corpus(listing(spark, data_dir), LISTING_ROOT)


def read_corpus_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the files lying directly in one folder, named by file name."""
    return corpus.read_corpus_flat(listing(spark, data_dir), LISTING_ROOT, FLAT_FOLDER)


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's numbered lines."""
    return split_lines_op(corpus.balanced(read_corpus(spark, data_dir)))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's numbered tokens."""
    return tokenize_op(split_lines(spark, data_dir))


def pos_tag_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token tagged by the lookup tagger."""
    tagged = keyword_job.tag_documents(read_corpus(spark, data_dir), lexicon=_lexicon(spark, data_dir))
    return tagged.select("doc_id", "line_no", "tok_no", "token", "tag")


def pos_tag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token tagged by the weight model."""
    tagged = keyword_job.tag_documents(read_corpus(spark, data_dir), weights=_weights(spark, data_dir))
    return tagged.select("doc_id", "line_no", "tok_no", "token", "tag")


def _lexicon_keywords(spark: SparkSession, data_dir: str):
    lex = tagging.clean_lexicon(_lexicon(spark, data_dir))
    return lambda docs: keyword_job.extract_keywords(docs, lexicon=lex)


def _model_keywords(spark: SparkSession, data_dir: str):
    weights = tagging.clean_tag_weights(_weights(spark, data_dir))
    return lambda docs: keyword_job.extract_keywords(docs, weights=weights)


def _files_job(spark: SparkSession, docs: DataFrame, keywords_of, name: str) -> DataFrame:
    out_dir = scratch_dir(spark, name)
    return run_files_job(docs, keywords_of, out_dir)


def keywords_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder job: five keywords per document, written one file per document."""
    return _files_job(spark, read_corpus(spark, data_dir), _lexicon_keywords(spark, data_dir), "keywords")


def keyphrases_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyphrases of each file: keywords that stand side by side in its text, joined to terms."""
    return keyword_job.extract_keyphrases(read_corpus(spark, data_dir), lexicon=_lexicon(spark, data_dir))


def keywords_from_files_model_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder job with the weight-model tagger."""
    return _files_job(spark, read_corpus(spark, data_dir), _model_keywords(spark, data_dir), "keywords-model")


def keywords_from_flat_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder job on one folder, without its subfolders."""
    return _files_job(spark, read_corpus_flat(spark, data_dir), _lexicon_keywords(spark, data_dir), "keywords-flat")


def _file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lexicon_keywords(spark, data_dir)(read_corpus(spark, data_dir))


def _top_words_per_group(counts: DataFrame, group: str, n: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.col("documents").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(group, "rank", "word", "documents")
    )


def keywords_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that are keywords of the most documents in each folder."""
    kw = _file_keywords(spark, data_dir)
    folder = F.regexp_extract("doc_id", r"^(.*)/[^/]*$", 1)
    counts = kw.withColumn("folder", folder).groupBy("folder", "word").agg(
        F.count(F.lit(1)).alias("documents")
    )
    return _top_words_per_group(counts, "folder", 10)


def keyword_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten leading keywords of each month in which documents were last written."""
    versions = corpus.read_corpus_versions(listing(spark, data_dir), LISTING_ROOT)
    docs = materialize(versions)
    kw = _lexicon_keywords(spark, data_dir)(docs.select("doc_id", "text"))
    month = F.trunc(utc_date("modificationTime"), "month")
    dated = kw.join(docs.select("doc_id", month.alias("month")), "doc_id")
    counts = dated.groupBy("month", "word").agg(F.count(F.lit(1)).alias("documents"))
    return _top_words_per_group(counts, "month", 10)


def keyword_changes_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords gained or lost by the latest version of each re-delivered file."""
    entries = corpus.classify_listing(listing(spark, data_dir), LISTING_ROOT).where(
        F.col("status").isin(corpus.STATUS_READ, corpus.STATUS_SUPERSEDED)
    )
    # Versions per path are few, so numbering them per path is a small window.
    newest = Window.partitionBy("path").orderBy(F.col("modificationTime").desc())
    recent = (
        entries.withColumn("_v", F.row_number().over(newest))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("path")))
        .where((F.col("_n") >= 2) & (F.col("_v") <= 2))
    )
    docs = corpus.decompressed(recent).select(
        "doc_id", F.col("_v").alias("version"), corpus.decode_text(F.col("_bytes")).alias("text")
    )
    lex = tagging.clean_lexicon(_lexicon(spark, data_dir))
    kw = keyword_job.extract_keywords(docs, lexicon=lex, keys=("doc_id", "version"))
    per_word = kw.groupBy("doc_id", "word").agg(
        F.min("version").alias("_first"), F.count(F.lit(1)).alias("_in")
    )
    return per_word.where(F.col("_in") == 1).select(
        "doc_id",
        "word",
        F.when(F.col("_first") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


def lexicon_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent corpus words the lexicon lacks, with the tag the rules guess."""
    toks = tokenize(spark, data_dir).where(F.col("token").rlike(r"\p{L}"))
    lex = tagging.broadcast_if_small(tagging.clean_lexicon(_lexicon(spark, data_dir)).select("word"))
    lowered = toks.select("doc_id", F.lower("token").alias("word"))
    unknown = lowered.join(lex, "word", "left_anti")
    counts = unknown.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("doc_id").alias("documents")
    )
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    best = counts.orderBy(*order).limit(100)
    guess = tagging.fallback_tag(F.col("word"), F.lit(None).cast("string"), F.lit(True))
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "word",
        "occurrences",
        "documents",
        guess.alias("guessed_tag"),
    )


def document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document at each stage: characters, lines, tokens, candidates, edges."""
    docs, gathered = keyword_job.gather_documents(materialize(read_corpus(spark, data_dir)))
    line_arrays = F.transform(lines_of(F.col("text")), lambda line: F.size(tokens_of(line)))
    sizes = docs.select(
        "doc_id",
        F.length("text").cast("long").alias("chars"),
        F.size(lines_of(F.col("text"))).cast("long").alias("lines"),
        F.aggregate(line_arrays, F.lit(0).cast("long"), lambda acc, n: acc + n).alias("tokens"),
    )
    cands = keyword_job.candidates_from_documents(docs, lexicon=_lexicon(spark, data_dir), gathered=gathered)
    cands = materialize(cands, keep_partitioning=True) if gathered else cands
    cand_counts = cands.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_distinct("word").alias("distinct_candidates")
    )
    edge_counts = (
        keyword_job.edges_from_candidates(cands).groupBy("doc_id").agg(F.count(F.lit(1)).alias("edges"))
    )
    out = sizes.join(cand_counts, "doc_id", "left").join(edge_counts, "doc_id", "left")
    return out.select(
        "doc_id",
        "chars",
        "lines",
        "tokens",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("candidates", "distinct_candidates", "edges")],
    )


def corpus_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing entry with how it was handled; entries not read also go to a quarantine table."""
    report = materialize(corpus.corpus_file_report(listing(spark, data_dir), LISTING_ROOT))
    quarantine = scratch_dir(spark, "quarantine")
    report.where(F.col("status") != corpus.STATUS_READ).write.parquet(quarantine)
    return report


def keywords_submit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The command-line job with its example arguments (2 iterations, window 4, k 5)."""
    from keygraph.cli import run

    args = [LISTING_ROOT, scratch_dir(spark, "submitted"), "2", "4", "5"]
    return run(spark, args, listing=listing(spark, data_dir), lexicon=_lexicon(spark, data_dir))


REFRESH_CUTOFF = "2026-07-01 00:00:00 UTC"


def keywords_refresh_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored keyword table built from early deliveries, then brought up to date with all of them."""
    files, keywords_of = listing(spark, data_dir), _lexicon_keywords(spark, data_dir)
    store, out_dir = KeywordStore(spark, scratch_dir(spark, "refreshed-table")), scratch_dir(spark, "refreshed-files")
    early = files.where(F.col("modificationTime") < F.lit(REFRESH_CUTOFF).cast("timestamp"))
    refresh_files_job(store, corpus.read_corpus_versions(early, LISTING_ROOT), keywords_of, out_dir)
    return refresh_files_job(store, corpus.read_corpus_versions(files, LISTING_ROOT), keywords_of, out_dir)


def keywords_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder job stopped after part of its chunks, then started again to finish."""
    docs = read_corpus(spark, data_dir)
    keywords_of = _lexicon_keywords(spark, data_dir)
    out_dir = scratch_dir(spark, "resumed-files")
    progress = scratch_dir(spark, "resumed-progress")
    started = []

    def stopping(part: DataFrame) -> DataFrame:
        if started:
            raise InterruptedError("stopped after the first chunk")
        started.append(part)
        return keywords_of(part)

    with suppress(InterruptedError):
        run_files_job(docs, stopping, out_dir, progress_dir=progress, chunks=4)
    return run_files_job(docs, keywords_of, out_dir, progress_dir=progress, chunks=4)


def write_keywords_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output layout read back: ``(file_name, file_text)`` of every file the folder job writes."""
    out_dir = scratch_dir(spark, "keyword-files")
    docs = read_corpus(spark, data_dir)
    run_files_job(docs, _lexicon_keywords(spark, data_dir), out_dir)
    return read_keyword_files(corpus.balanced(docs.select("doc_id")), out_dir)


def lexicon_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus words that the lexicon lacks, each with a tag learned from the endings of known words.

    The extended lexicon is stored as a table of one row per word.
    """
    lexicon = materialize(tagging.clean_lexicon(_lexicon(spark, data_dir)).select("word", "tag"))
    new = materialize(tag_new_words(tokenize(spark, data_dir), lexicon))
    lexicon.unionByName(new.select("word", "tag")).write.parquet(scratch_dir(spark, "extended-lexicon"))
    return new
