"""Lines, tokens, both taggers, candidate selection and the whole job on a small text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keygraph.operators import tagging
from keygraph.operators.text import listed_tokens, split_lines, tokenize
from keygraph.plans import keyword_job

LINE_CASES = [
    ("one\r\ntwo\rthree\n", ["one", "two", "three"]),
    ("a\n\nb", ["a", "", "b"]),
    ("a\n\n", ["a", ""]),
    ("\n", [""]),
    ("", []),
    (None, []),
    ("no end", ["no end"]),
]


def test_split_lines(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(LINE_CASES)], "doc_id long, text string")
    got: dict[int, list[str]] = {}
    for r in split_lines(docs).orderBy("doc_id", "line_no").collect():
        got.setdefault(r.doc_id, []).append(r.line)
    for i, (_, lines) in enumerate(LINE_CASES):
        assert got.get(i, []) == lines


TOKEN_CASES = [
    ("state-of-the-art", "state - of - the - art"),
    ("don't", "don ' t"),
    ("mp3 3.14", "mp 3 3 . 14"),
    ("wait...?!", "wait ... ? !"),
    ("café größe", "café größe"),
    ("a_b", "a _ b"),
    ("x\U0001F600\U0001F600y", "x \U0001F600\U0001F600 y"),
    ("tab\there nbsp", "tab here nbsp"),
    ("", ""),
]


def test_tokenize(spark):
    lines = spark.createDataFrame([(i, 0, s) for i, (s, _) in enumerate(TOKEN_CASES)], "doc_id long, line_no int, line string")
    got: dict[int, list[str]] = {}
    for r in tokenize(lines).orderBy("doc_id", "tok_no").collect():
        got.setdefault(r.doc_id, []).append(r.token)
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got.get(i, []) == (expected.split(" ") if expected else [])


def test_tokenize_context_columns(spark):
    lines = spark.createDataFrame([(1, 0, "a b c")], "doc_id long, line_no int, line string")
    rows = tokenize(lines, context=True).orderBy("tok_no").collect()
    assert [(r.prev_token, r.token, r.next_token) for r in rows] == [(None, "a", "b"), ("a", "b", "c"), ("b", "c", None)]


def test_filter_candidates_crosses_lines(spark):
    rows = [
        (1, 0, 0, "big", "JJ"), (1, 0, 1, "dogs", "NNS"), (1, 0, 2, "chase", "VBP"), (1, 0, 3, "Rex", "NNP"),
        (1, 1, 0, "bigger", "JJR"), (1, 1, 1, "cat", "nn"), (1, 1, 2, ".", "."), (1, 2, 0, "odd", None),
        (1, 3, 0, "pad", " NN "),
    ]
    tagged = spark.createDataFrame(rows, "doc_id long, line_no int, tok_no int, token string, tag string")
    got = [(r.pos, r.word) for r in tagging.filter_candidates(tagged).orderBy("pos").collect()]
    assert got == [(0, "big"), (1, "cat"), (2, "pad")]
    wide = [r.word for r in tagging.filter_candidates(tagged, tagging.WIDE_TAGS).orderBy("pos").collect()]
    assert wide == ["big", "dogs", "Rex", "bigger", "cat", "pad"]


def test_clean_lexicon(spark):
    lex = spark.createDataFrame(
        [(" Run ", "vb"), ("run", "NN"), ("run", "NN"), ("run", "VB "), ("fly", "NN"), ("fly", "VB"), ("x", None), ("  ", "NN")],
        "word string, tag string",
    )
    got = {r.word: (r.tag, r.tags) for r in tagging.clean_lexicon(lex).collect()}
    assert got == {"run": ("NN", 2), "fly": ("NN", 2)} or got == {"run": ("VB", 2), "fly": ("NN", 2)}
    assert got["fly"] == ("NN", 2)


def test_lookup_tagger_rules(spark):
    lex = spark.createDataFrame([("the", "DT")], "word string, tag string")
    line = "The Data quickly running tested capable Graphs glass 42 ... Big . Fast"
    docs = spark.createDataFrame([(1, line)], "doc_id long, text string")
    got = [r.tag for r in keyword_job.tag_documents(docs, lexicon=lex).orderBy("tok_no").collect()]
    assert got == ["DT", "NNP", "RB", "VBG", "VBN", "JJ", "NNP", "NN", "CD", "SYM", "NNP", "SYM", "NN"]


def test_model_tagger(spark):
    weights = spark.createDataFrame(
        [("bias", "NN", 0.5), ("w=the", "DT", 5.0), ("w=to", "TO", 5.0), ("w=run", "NN", 1.0),
         ("w=run", "VB", 1.0), ("p=the", "NN", 2.0), ("p=to", "VB", 2.0), ("bias", "DT", 0.0),
         ("bias", "TO", 0.0), ("bias", "VB", 0.0)],
        "feature string, tag string, weight double",
    )
    docs = spark.createDataFrame([(1, "the run\nto run\nrun")], "doc_id long, text string")
    got = [(r.line_no, r.tag) for r in keyword_job.tag_documents(docs, weights=weights).orderBy("line_no", "tok_no").collect()]
    assert got == [(0, "DT"), (0, "NN"), (1, "TO"), (1, "VB"), (2, "NN")]


def plain_tag(weights, token, before, after):
    """The best tag by adding each tag's weights in the order of the features; NaN loses, ties go to the smallest tag."""
    low = token.lower()
    features = [f"w={low}", before and f"p={before.lower()}", after and f"n={after.lower()}", len(low) > 2 and f"s3={low[-3:]}"]

    def total(tag):
        value = -weights["bias", tag]
        for feature in features:
            value -= weights.get((feature, tag), 0.0)
        return (math.isnan(value), value, tag)

    return min((tag for feature, tag in weights if feature == "bias"), key=total, default=None)


def test_model_tagger_matches_plain_scoring(spark, tiny_dir):
    weights = tagging.clean_tag_weights(spark.read.parquet(f"{tiny_dir}/tag_weights.parquet"))
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text")
    rows = tagging.pos_tag_model(tokenize(split_lines(docs), context=True), weights).collect()
    table = {(row.feature, row.tag): row.weight for row in weights.collect()}
    assert len(rows) > 10_000
    assert [row.tag for row in rows] == [plain_tag(table, row.token, row.prev_token, row.next_token) for row in rows]


def test_model_tagger_ties_single_and_no_tags(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    tokens = tokenize(split_lines(docs), context=True)

    def tags(rows):
        weights = spark.createDataFrame(rows, "feature string, tag string, weight double")
        return [r.tag for r in tagging.pos_tag_model(tokens, weights).orderBy("tok_no").collect()]

    # Equal totals go to the smaller tag; a weight for a tag without bias never competes.
    assert tags([("bias", "VB", 1.0), ("bias", "NN", 0.0), ("w=a", "NN", 1.0), ("w=b", "XX", 9.0)]) == ["NN", "VB"]
    assert tags([("bias", "NN", 0.0)]) == ["NN", "NN"]
    assert tags([("w=a", "NN", 1.0)]) == [None, None]


def test_model_tagger_with_odd_weights(spark):
    docs = spark.createDataFrame([(1, "a b c the"), (2, "b a")], "doc_id long, text string")
    tokens = tokenize(split_lines(docs), context=True)
    nan, inf = float("nan"), float("inf")
    weights = spark.createDataFrame(
        [("bias", "NN", 0.0), ("bias", "VB", -0.0), ("bias", "JJ", nan), ("w=a", "NN", nan), ("w=b", "VB", 1.0),
         ("w=b", "NN", 1.0), ("p=a", "JJ", 5.0), ("w=c", "JJ", inf), ("w=c", "NN", inf)],
        "feature string, tag string, weight double",
    )
    key = ["doc_id", "line_no", "tok_no"]
    rows = tagging.pos_tag_model(tokens, weights).orderBy(*key).collect()
    table = {(row.feature, row.tag): row.weight for row in weights.collect()}
    assert [row.tag for row in rows] == [plain_tag(table, row.token, row.prev_token, row.next_token) for row in rows]
    assert [row.tag for row in rows] == ["VB", "NN", "NN", "NN", "NN", "VB"]


KEY = ["doc_id", "line_no", "tok_no"]


def test_model_tagger_scores_whole_lines_without_joins(spark, tiny_dir):
    weights = tagging.clean_tag_weights(spark.read.parquet(f"{tiny_dir}/tag_weights.parquet"))
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text")
    tagged = tagging.pos_tag_model(listed_tokens(split_lines(docs)), weights)
    assert "Join" not in tagged._jdf.queryExecution().executedPlan().toString()
    joined = tagging.pos_tag_model(tokenize(split_lines(docs), context=True), weights).select(tagged.columns)
    assert tagged.orderBy(KEY).collect() == joined.orderBy(KEY).collect()


def test_lexicon_tags_are_compared_as_they_are(spark):
    docs = spark.createDataFrame([(1, "The old graph Ran\nGraph quickly")], "doc_id long, text string")
    lexicon = spark.createDataFrame([("the", "DT"), ("old", " jj "), ("graph", "nn"), ("ran", "VBD")], "word string, tag string")
    words = keyword_job.candidates_from_documents(docs, lexicon=lexicon, gathered=True, dense=False)
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE(upper(" not in plan and "next_token" not in plan
    assert [r.word for r in words.orderBy("pos").collect()] == ["old", "graph", "Graph"]


def test_model_tagger_scores_each_line_once(spark):
    docs = spark.createDataFrame([(1, "the run\n\nto run"), (2, None)], "doc_id long, text string")
    weights = spark.createDataFrame([("bias", "NN", 0.5), ("bias", "VB", 0.0), ("p=to", "VB", 2.0)], "feature string, tag string, weight double")
    tagged = tagging.pos_tag_model(listed_tokens(split_lines(docs)), weights)
    assert tagged._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    got = [(r.line_no, r.tok_no, r.token, r.tag) for r in tagged.orderBy("line_no", "tok_no").collect()]
    assert got == [(0, 0, "the", "NN"), (0, 1, "run", "NN"), (2, 0, "to", "NN"), (2, 1, "run", "VB")]


def test_model_tagger_with_odd_weights_on_whole_lines(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c the\n\nCafé a"), (2, "b a"), (3, None)], "doc_id long, text string")
    nan, inf = float("nan"), float("inf")
    weights = spark.createDataFrame(
        [("bias", "NN", 0.0), ("bias", "VB", -0.0), ("bias", "JJ", nan), ("w=a", "NN", nan), ("w=b", "VB", 1.0),
         ("w=b", "NN", 1.0), ("p=a", "JJ", 5.0), ("w=c", "NN", inf), ("s3=afé", "VB", 2.0), ("n=a", "VB", 0.5)],
        "feature string, tag string, weight double",
    )
    lines = listed_tokens(split_lines(docs))
    by_table = tagging.pos_tag_model(lines, weights).orderBy(KEY).collect()
    monkeypatch.setattr(tagging, "TABLE_WEIGHTS", 3)
    by_joins = tagging.pos_tag_model(lines, weights)
    assert "Join" in by_joins._jdf.queryExecution().executedPlan().toString()
    assert by_table == by_joins.select(*KEY, "token", "tag").orderBy(KEY).collect()
    assert len(by_table) == 8


END_TO_END = "the fast graph engine is a large graph\nthe graph model of sparse text."
END_TO_END_CASES = [
    (4, 2, [("text", 1.265625), ("graph", 1.02125), ("model", 0.776875), ("sparse", 0.656458333333), ("large", 0.59625)]),
    (3, 2, [("graph", 1.443275), ("text", 0.91925), ("large", 0.810025), ("sparse", 0.6294), ("engine", 0.4934)]),
    (2, 4, [("graph", 1.118719290123), ("text", 0.822586111111), ("large", 0.663903703704), ("sparse", 0.663903703704), ("engine", 0.446133179012)]),
]


@pytest.mark.parametrize("window,iterations,expected", END_TO_END_CASES)
def test_whole_job(spark, window, iterations, expected):
    lex = spark.createDataFrame(
        [("the", "DT"), ("a", "DT"), ("is", "VBZ"), ("of", "IN"), ("fast", "JJ"), ("large", "JJ"), ("sparse", "JJ")],
        "word string, tag string",
    )
    docs = spark.createDataFrame([(1, END_TO_END), (2, None), (3, "")], "doc_id long, text string")
    got = keyword_job.extract_keywords(docs, lexicon=lex, window=window, iterations=iterations).orderBy("rank").collect()
    assert {r.doc_id for r in got} == {1}
    assert [r.word for r in got] == [w for w, _ in expected]
    for row, (_, score) in zip(got, expected):
        assert row.score == pytest.approx(score, abs=1e-9)
