"""Folders in any spelling, a stored keyword table refreshed in place, and jobs killed while writing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from keygraph import cli
from keygraph.plans import corpus_queries, keyword_job
from keygraph.plans.files_job import refresh_files_job
from keygraph.sinks.keyword_store import KeywordStore
from keygraph.sinks.keywords import write_keyword_files
from keygraph.sources import corpus

TEXT = "the fast graph engine is a large graph\nthe graph model of sparse text."


@pytest.fixture(scope="module")
def lexicon(spark):
    words = [("the", "DT"), ("a", "DT"), ("is", "VBZ"), ("of", "IN"), ("fast", "JJ"), ("large", "JJ"), ("sparse", "JJ")]
    return spark.createDataFrame(words, "word string, tag string")


@pytest.fixture
def folder(spark, tmp_path):
    """A folder of one file, relative to the working folder of Spark."""
    home = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    for name in ("in", "100%/in"):
        (tmp_path / name).mkdir(parents=True)
        (tmp_path / name / "a b.txt").write_text(TEXT)
    return {
        "plain": f"{tmp_path}/in",
        "final slash": f"{tmp_path}/in/",
        "relative": os.path.relpath(tmp_path / "in", home),
        "one slash": f"file:{tmp_path}/in",
        "three slashes": f"file://{tmp_path}/in",
        "percent": f"{tmp_path}/100%/in",
    }


def test_every_spelling_of_a_folder_gives_the_same_rows(spark, lexicon, folder, tmp_path):
    for name, path in folder.items():
        for recursive in (False, True):
            read = corpus.read_corpus_folder(spark, path, recursive)
            assert [tuple(row) for row in read.collect()] == [("a b.txt", TEXT)], name
        out = os.path.join(path.replace("/in", "/out") if name != "relative" else path + "-out")
        rows = cli.run(spark, [path, out, "2", "4", "5"], lexicon=lexicon).orderBy("rank").collect()
        assert [row.word for row in rows] == ["text", "graph", "model", "sparse", "large"], name
        written = corpus.read_listing(corpus.listing_from_folder(spark, out), out).collect()
        assert [tuple(row) for row in written] == [("a b.txt", "text\ngraph\nmodel\nsparse\nlarge\n")], name


def test_a_folder_without_files_is_an_error(spark, lexicon, tmp_path):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        corpus.read_corpus_folder(spark, str(tmp_path / "empty"))
    with pytest.raises(FileNotFoundError):
        cli.run(spark, [str(tmp_path / "empty"), str(tmp_path / "out"), "2", "4", "5"], lexicon=lexicon)


@pytest.mark.parametrize("numbers", [["2", "4"], ["2", "4", "x"], ["2.5", "4", "5"]])
def test_missing_or_wrong_numbers_are_errors(numbers):
    with pytest.raises(SystemExit):
        cli.parse_args(["in", "out", *numbers])


def _files(path):
    return {os.path.join(at, name) for at, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_refresh_rewrites_only_what_changed(spark, lexicon, tmp_path):
    day = dt.datetime(2026, 3, 1)

    def versions(texts):
        rows = [(name, day + dt.timedelta(days=days), text) for name, (days, text) in texts.items()]
        return spark.createDataFrame(rows, "doc_id string, modificationTime timestamp, text string")

    read = []

    def keywords_of(docs):
        read.append({row.doc_id for row in docs.collect()})
        return keyword_job.extract_keywords(docs, lexicon=lexicon)

    texts = {f"d{at}.txt": (0, f"{TEXT} number{'x' * at}") for at in range(12)}
    store, out = KeywordStore(spark, f"{tmp_path}/table", partitions=16), f"{tmp_path}/out"
    refresh_files_job(store, versions(texts), keywords_of, out)
    before = _files(f"{tmp_path}/table")

    # One document changed, one became short, one is gone and one is new.
    texts |= {"d3.txt": (1, "graph model"), "d4.txt": (2, "graph"), "new.txt": (0, "large graph")}
    del texts["d5.txt"]
    rows = refresh_files_job(store, versions(texts), keywords_of, out)
    assert read == [{f"d{at}.txt" for at in range(12)}, {"d3.txt", "d4.txt", "new.txt"}]
    whole = keyword_job.extract_keywords(versions(texts), lexicon=lexicon).select("doc_id", "rank", "word", "score")
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, whole.collect()))
    touched = {row.part for row in store.documents().where("doc_id IN ('d3.txt', 'd4.txt', 'd5.txt', 'new.txt')").collect()}
    after = _files(f"{tmp_path}/table")
    assert {path for path in before - after} == {path for path in before if int(path.split("part=")[1].split("/")[0]) in touched}
    assert len(before & after) > 3
    assert {name: os.path.getsize(f"{out}/{name}") for name in ("d4.txt", "d5.txt")} == {"d4.txt": 0, "d5.txt": 0}

    # Nothing changed: nothing is written.
    refresh_files_job(KeywordStore(spark, f"{tmp_path}/table"), versions(texts), keywords_of, out)
    assert read[2] == set() and _files(f"{tmp_path}/table") == after


def test_a_job_killed_while_writing_ends_without_leftovers(spark, tmp_path):
    docs = spark.createDataFrame([("a.txt",), ("sub/b.txt",)], "doc_id string")
    words = spark.createDataFrame([("a.txt", 1, "graph", 1.0)], "doc_id string, rank int, word string, score double")
    write_keyword_files(words, docs, str(tmp_path))
    # What a killed run leaves: half a file under its hidden name, beside a finished one and beside none.
    (tmp_path / ".a.txt.0.part").write_text("gra")
    (tmp_path / "sub" / "b.txt").unlink()
    (tmp_path / "sub" / ".b.txt.0.part").write_text("")
    write_keyword_files(words, docs, str(tmp_path))
    names = {name for _, _, names in os.walk(tmp_path) for name in names if not name.endswith(".crc")}
    assert names == {"a.txt", "b.txt"} and (tmp_path / "a.txt").read_text() == "graph\n"


def test_refreshed_and_resumed_jobs_equal_one_run(spark, tiny_dir):
    whole = sorted(map(tuple, corpus_queries.keywords_from_files(spark, tiny_dir).collect()))
    for query in (corpus_queries.keywords_refresh_changed_files, corpus_queries.keywords_resume_after_stop, corpus_queries.keywords_submit_job):
        assert sorted(map(tuple, query(spark, tiny_dir).select("doc_id", "rank", "word", "score").collect())) == whole
