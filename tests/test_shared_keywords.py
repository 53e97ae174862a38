"""Documents that share keywords: copies of a list are compared once, and every pair is returned."""

from __future__ import annotations

from itertools import combinations

from keygraph.plans.candidate_queries import pairs_sharing_words


def test_every_pair_of_documents_with_equal_or_overlapping_lists(spark):
    lists = ["abcde", "abcxy", "abq", "vwxyz", "ab", "abc"]
    docs = {at: lists[at * 5 % len(lists)] for at in range(60)}
    rows = [(doc, word) for doc, words in docs.items() for word in words]
    pairs = pairs_sharing_words(spark.createDataFrame(rows, "doc_id long, word string"))
    expected = [
        (a, b, len(both), sorted(both))
        for a, b in combinations(docs, 2)
        if len(both := set(docs[a]) & set(docs[b])) >= 3
    ]
    assert sorted(map(tuple, pairs.collect())) == expected
