"""Tags learned from word endings against a plain search."""

from __future__ import annotations

from collections import Counter

from keygraph.operators import tagging
from keygraph.operators.word_endings import tag_new_words
from keygraph.plans import corpus_queries


def expected(tokens, lexicon):
    known = {word: tag for word, tag in lexicon.items() if word.isalpha()}
    occurrences = Counter(token.lower() for token in tokens)
    rows = set()
    for word, count in occurrences.items():
        if not word.isalpha() or word in lexicon:
            continue
        for length in range(min(5, len(word)), -1, -1):
            ending = word[len(word) - length :]
            tags = Counter(tag for other, tag in known.items() if other.endswith(ending))
            if sum(tags.values()) >= 3 or not length:
                rows.add((word, min(tags, key=lambda tag: (-tags[tag], tag)), ending, sum(tags.values()), count))
                break
    return rows


def test_longest_known_ending_decides(spark):
    lexicon = {"famous": "JJ", "porous": "JJ", "bus": "NN", "us": "PRP", "run": "VB", "x1ous": "CD", "été": "NN"}
    tokens = ["nervous", "Nervous", "bus", "Bus", "Jus", "été", "cité", "a", "x1", "99", "-", "s"]
    rows = tag_new_words(
        spark.createDataFrame([(token,) for token in tokens], "token string"),
        spark.createDataFrame(list(lexicon.items()), "word string, tag string"),
    )
    found = {tuple(row) for row in rows.collect()}
    assert found == expected(tokens, lexicon)
    assert ("nervous", "JJ", "us", 4, 2) in found


def test_an_extended_lexicon_lacks_nothing(spark, tiny_dir):
    tokens = corpus_queries.tokenize(spark, tiny_dir).select("token").cache()
    lexicon = tagging.clean_lexicon(spark.read.parquet(f"{tiny_dir}/lexicon.parquet")).select("word", "tag").cache()
    new = corpus_queries.lexicon_extension(spark, tiny_dir)
    assert {tuple(row) for row in new.collect()} == expected([row.token for row in tokens.collect()], dict(map(tuple, lexicon.collect())))
    assert tag_new_words(tokens, lexicon.unionByName(new.select("word", "tag"))).count() == 0
