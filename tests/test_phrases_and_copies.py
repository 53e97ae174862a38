"""Keyphrases and the keyword overlap of similar texts, against plain searches."""

from __future__ import annotations

import itertools
import random

import pytest

from keygraph.functions.text import lines_of, tokens_of
from keygraph.plans import corpus_queries


def phrases_of(lines, ranks):
    found = {}
    for line in lines:
        for is_keyword, run in itertools.groupby(line, key=lambda token: token in ranks):
            run = list(run)
            if is_keyword:
                phrase = " ".join(run)
                _, count, _ = found.get(phrase, (0, 0, 0))
                found[phrase] = (len(run), count + 1, min(ranks[token] for token in run))
    return {(phrase, *numbers) for phrase, numbers in found.items()}


def test_keyphrases_of_files(spark, tiny_dir):
    """Tokens count only with a candidate's tag, so they are taken from the tagged table."""
    tagged = corpus_queries.pos_tag_lexicon(spark, tiny_dir).collect()
    ranks = {}
    for row in corpus_queries.keywords_from_files(spark, tiny_dir).collect():
        ranks.setdefault(row.doc_id, {})[row.word] = row["rank"]
    lines = {}
    for row in sorted(tagged, key=lambda row: (row.doc_id, row.line_no, row.tok_no)):
        # A token with another tag is none of the keywords.
        token = row.token if row.tag in ("NN", "JJ") else " "
        lines.setdefault(row.doc_id, {}).setdefault(row.line_no, []).append(token)
    expected = {(doc, *phrase) for doc, own in ranks.items() for phrase in phrases_of(lines[doc].values(), own)}
    rows = corpus_queries.keyphrases_from_files(spark, tiny_dir).collect()
    assert len(rows) == len(expected) and {tuple(row) for row in rows} == expected


def plain_pairs(spark, docs):
    """Similarity of all pairs of documents with tokens, by comparing every two."""
    from pyspark.sql import functions as F

    tokens = docs.select("doc_id", F.flatten(F.transform(lines_of(F.col("text")), tokens_of)).alias("tokens")).collect()
    runs = {
        row.doc_id: {tuple(row.tokens[at : at + 3]) for at in range(max(1, len(row.tokens) - 2))} for row in tokens if row.tokens
    }
    found = {}
    for (a, one), (b, other) in itertools.combinations(sorted(runs.items()), 2):
        similarity = len(one & other) / len(one | other)
        if similarity >= 0.8:
            found[a, b] = similarity
    return found
