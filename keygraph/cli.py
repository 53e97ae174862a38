"""Command-line job: ``python -m keygraph.cli IN OUT ITERATIONS WINDOW K --lexicon PATH``.

On a cluster: ``spark-submit --py-files keygraph.zip keygraph/cli.py IN OUT ...``.

Positional arguments, in this order: input folder, output folder, number of
rank iterations, co-occurrence window, number of keywords per document.  The
tagger is a Parquet word list ``(word, tag)`` given with ``--lexicon`` or a
Parquet weight table ``(feature, tag, weight)`` given with ``--weights``.
Every file below the input folder is a document; each gets an output file of
the same relative name holding its keywords, one per line, best first.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from keygraph.operators import tagging
from keygraph.plans import keyword_job
from keygraph.plans.files_job import run_files_job
from keygraph.sources import corpus


def parse_args(args: list[str]) -> argparse.Namespace:
    """The five positional arguments; a missing or non-integer number is an error."""
    parser = argparse.ArgumentParser(prog="keygraph", description="Top-k keywords of every text file in a folder.")
    parser.add_argument("input", help="folder of text files")
    parser.add_argument("output", help="folder for the keyword files")
    parser.add_argument("iterations", type=int, help="rank iterations")
    parser.add_argument("window", type=int, help="co-occurrence window (N-1 following words)")
    parser.add_argument("k", type=int, help="keywords per document")
    parser.add_argument("--lexicon", help="Parquet word list (word, tag) for the lookup tagger")
    parser.add_argument("--weights", help="Parquet weights (feature, tag, weight) for the model tagger")
    parser.add_argument("--progress", help="folder recording finished work, to resume a stopped run")
    return parser.parse_args(args)


def run(
    spark: SparkSession,
    args: list[str],
    listing: DataFrame | None = None,
    lexicon: DataFrame | None = None,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Run the job for ``args``; returns the keyword rows ``(doc_id, rank, word, score)``.

    ``listing`` may supply the input folder's file listing as a table (same
    schema as Spark's ``binaryFile`` source); otherwise the folder is listed.
    An input folder without any files is an error.
    """
    opts = parse_args(args)
    if lexicon is None and opts.lexicon:
        lexicon = spark.read.parquet(opts.lexicon)
    if weights is None and opts.weights:
        weights = spark.read.parquet(opts.weights)
    if lexicon is None and weights is None:
        raise ValueError("a tagger is needed: pass --lexicon or --weights")
    if listing is None:
        listing = corpus.listing_from_folder(spark, opts.input, recursive=True)
    root = corpus.listing_root(spark, opts.input)
    corpus.require_files(listing, root)
    docs = corpus.read_corpus(listing, root)
    lex = tagging.clean_lexicon(lexicon) if weights is None else None
    wts = tagging.clean_tag_weights(weights) if weights is not None else None

    def keywords_of(frame: DataFrame) -> DataFrame:
        return keyword_job.extract_keywords(
            frame, lexicon=lex, weights=wts, window=opts.window, iterations=opts.iterations, k=opts.k
        )

    return run_files_job(docs, keywords_of, opts.output, progress_dir=opts.progress)


def main(argv: list[str] | None = None) -> int:
    spark = SparkSession.builder.appName("keygraph").getOrCreate()
    rows = run(spark, list(sys.argv[1:] if argv is None else argv))
    print(f"keyword rows: {rows.count()}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
