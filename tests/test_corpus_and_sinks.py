"""Reading a file listing or a folder into documents, and writing keyword files."""

from __future__ import annotations

import datetime as dt
import gzip
import inspect
import os
import tempfile

import pytest

from keygraph.operators import tagging
from keygraph.plans import keyword_job
from keygraph.plans.files_job import finished_rows, run_files_job
from keygraph.sinks.keywords import read_keyword_files, write_keyword_files
from keygraph.sources import corpus

ROOT = "file:/corpus/"
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def listing(spark, entries):
    rows = [(ROOT + p, T0 + dt.timedelta(days=d), len(c), c) for p, d, c in entries]
    return spark.createDataFrame(rows, corpus.LISTING_SCHEMA)


def entries():
    # Invented files, including deliberately corrupted bytes, made up for the test.
    return [
        ("a.txt", 0, b"alpha beta"),
        ("sp%20ace+.txt", 0, "﻿space plus".encode("utf-8")),
        ("z.txt.gz", 0, gzip.compress(b"zipped text")),
        ("bad.txt", 0, b"a\xffb"),
        ("empty.txt", 0, b""),
        ("_h.txt", 0, b"hidden"),
        (".dot.txt", 0, b"dot"),
        ("sub/x.txt", 0, b"nested"),
        ("v.txt", 0, b"old version"),
        ("v.txt", 2, b"new version"),
        ("v.txt", 2, b"new version"),
        ("gone.txt", 0, b"was here"),
        ("gone.txt", 3, b""),
        ("caf%C3%A9.txt", 0, b"accent"),
    ]


def test_read_corpus_rules(spark):
    docs = {r.doc_id: r.text for r in corpus.read_corpus(listing(spark, entries()), ROOT).collect()}
    assert docs == {
        "a.txt": "alpha beta",
        "sp ace+.txt": "space plus",
        "z.txt.gz": "zipped text",
        "bad.txt": "a�b",
        "sub/x.txt": "nested",
        "v.txt": "new version",
        "café.txt": "accent",
    }


def test_read_corpus_flat(spark):
    flat = {r.doc_id for r in corpus.read_corpus_flat(listing(spark, entries()), ROOT, "sub").collect()}
    assert flat == {"x.txt"}


def test_file_report_accounts_for_every_entry(spark):
    report = {(r.doc_id, r.status, r.copies, r.invalid_utf8) for r in corpus.corpus_file_report(listing(spark, entries()), ROOT).collect()}
    assert ("_h.txt", "underscore", 1, False) in report
    assert (".dot.txt", "hidden", 1, False) in report
    assert ("empty.txt", "empty", 1, False) in report
    assert ("v.txt", "superseded", 1, False) in report
    assert ("v.txt", "read", 2, False) in report
    assert ("gone.txt", "superseded", 1, False) in report
    assert ("gone.txt", "empty", 1, False) in report
    assert ("bad.txt", "read", 1, True) in report
    assert len(report) == len(entries()) - 1


def test_folder_source_reads_like_the_listing(spark):
    folder = tempfile.mkdtemp(prefix="keygraph-folder-")
    os.makedirs(os.path.join(folder, "sub"))
    for name, data in [("a.txt", b"one two"), ("_skip.txt", b"x"), ("sub/b.txt", b"three"), ("c.txt.gz", gzip.compress(b"four"))]:
        with open(os.path.join(folder, name), "wb") as out:
            out.write(data)
    flat = {r.doc_id: r.text for r in corpus.read_corpus_folder(spark, folder, recursive=False).collect()}
    deep = {r.doc_id: r.text for r in corpus.read_corpus_folder(spark, folder, recursive=True).collect()}
    assert flat == {"a.txt": "one two", "c.txt.gz": "four"}
    assert deep == {"a.txt": "one two", "c.txt.gz": "four", "sub/b.txt": "three"}


def _lexicon(spark):
    return tagging.clean_lexicon(
        spark.createDataFrame(
            [("the", "DT"), ("a", "DT"), ("is", "VBZ"), ("of", "IN"), ("fast", "JJ"), ("large", "JJ"), ("sparse", "JJ")],
            "word string, tag string",
        )
    )


def test_documents_are_the_read_entries_and_shuffled_once(spark):
    # The last version of a file that was emptied counts, also if it was copied into the listing twice.
    files = listing(spark, [*entries(), ("gone.txt", 0, b"text"), ("gone.txt", 1, b""), ("gone.txt", 1, b"")])
    documents = corpus.read_corpus_versions(files, ROOT)
    status = corpus.classify_listing(files, ROOT).where(f"status = '{corpus.STATUS_READ}'")
    columns = ["doc_id", "path", "modificationTime"]
    assert sorted(documents.select(columns).collect()) == sorted(status.select(columns).collect())
    assert documents._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_keyword_files_layout_rerun_and_other_files(spark):
    out = tempfile.mkdtemp(prefix="keygraph-out-")
    with open(os.path.join(out, "keep.me"), "w") as other:
        other.write("untouched")
    docs = spark.createDataFrame(
        [("f1.txt", "the fast graph engine is a large graph\nthe graph model of sparse text."), ("nested/none.txt", "graph")],
        "doc_id string, text string",
    )
    lex = _lexicon(spark)
    kw = keyword_job.extract_keywords(docs, lexicon=lex)
    assert write_keyword_files(kw, docs, out) == 2
    with open(os.path.join(out, "f1.txt"), encoding="utf-8") as f:
        assert f.read() == "text\ngraph\nmodel\nsparse\nlarge\n"
    assert os.path.getsize(os.path.join(out, "nested/none.txt")) == 0
    with open(os.path.join(out, "f1.txt"), "w") as stale:
        stale.write("stale\n")
    write_keyword_files(kw, docs, out)
    with open(os.path.join(out, "f1.txt"), encoding="utf-8") as f:
        assert f.read() == "text\ngraph\nmodel\nsparse\nlarge\n"
    with open(os.path.join(out, "keep.me")) as other:
        assert other.read() == "untouched"
    assert sorted(os.listdir(out)) == ["f1.txt", "keep.me", "nested"]


def test_keyword_files_are_read_by_name(spark, tmp_path):
    docs = spark.createDataFrame([("sub/a b%.txt",), ("z.txt.gz",), ("none.txt",)], "doc_id string")
    kw = spark.createDataFrame(
        [("sub/a b%.txt", 2, "Baum", 1.0), ("sub/a b%.txt", 1, "été", 2.0), ("z.txt.gz", 1, "zip", 1.0)],
        "doc_id string, rank int, word string, score double",
    )
    for _ in range(2):
        write_keyword_files(kw, docs, str(tmp_path))
        got = {r.file_name: r.file_text for r in read_keyword_files(docs, str(tmp_path)).collect()}
        assert got == {"sub/a b%.txt": "été\nBaum\n", "z.txt.gz": "zip\n", "none.txt": ""}


def test_resumed_job_equals_one_run(spark):
    docs = spark.createDataFrame(
        [(f"d{i}.txt", f"graph model {i} of sparse text and fast graph engine number{i}") for i in range(12)],
        "doc_id string, text string",
    )
    lex = _lexicon(spark)

    def keywords_of(frame):
        return keyword_job.extract_keywords(frame, lexicon=lex)

    one_out, one_progress = tempfile.mkdtemp(), tempfile.mkdtemp()
    whole = sorted(tuple(r) for r in run_files_job(docs, keywords_of, one_out, one_progress, chunks=3).collect())
    out, progress = tempfile.mkdtemp(), tempfile.mkdtemp()
    started = []

    def stopping(frame):
        if started:
            raise InterruptedError
        started.append(frame)
        return keywords_of(frame)

    with pytest.raises(InterruptedError):
        run_files_job(docs, stopping, out, progress, chunks=3)
    assert 0 < finished_rows(spark, progress).count() < len(whole)
    resumed = sorted(tuple(r) for r in run_files_job(docs, keywords_of, out, progress, chunks=3).collect())
    assert resumed == whole
    assert sorted(os.listdir(out)) == sorted(os.listdir(one_out)) == sorted(f"d{i}.txt" for i in range(12))
    for name in os.listdir(out):
        with open(os.path.join(out, name)) as a, open(os.path.join(one_out, name)) as b:
            assert a.read() == b.read()


def test_no_argument_ends_a_job_early():
    names = set(inspect.signature(run_files_job).parameters)
    assert names == {"documents", "keywords_of", "out_dir", "progress_dir", "chunks"}


def test_names_of_a_live_folder_are_kept(spark, tmp_path):
    folder = tmp_path / "50% off"
    folder.mkdir()
    for name in ("p%41.txt", "pA.txt", "a b+c.txt"):
        (folder / name).write_text(name)
    for path in (str(folder), f"file://{folder}"):
        read = corpus.read_listing(corpus.listing_from_folder(spark, path), path)
        assert {row.file_name: row.file_text for row in read.collect()} == {n: n for n in ("p%41.txt", "pA.txt", "a b+c.txt")}


def test_dates_are_those_of_utc_in_any_session(spark):
    from keygraph.functions.text import utc_date

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.sql("SELECT timestamp'2026-05-01 00:30:00 UTC' AS t").select(utc_date("t").alias("day")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(row.day) == "2026-05-01"


def test_every_document_has_a_keyword_file(spark, small_dir):
    from keygraph.plans import corpus_queries

    files = {row.file_name: row.file_text for row in corpus_queries.write_keywords_files(spark, small_dir).collect()}
    assert set(files) == {row.doc_id for row in corpus_queries.read_corpus(spark, small_dir).collect()}
    assert "" in files.values()
    assert all(text == "" or text.endswith("\n") for text in files.values())
