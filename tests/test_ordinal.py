"""Dense numbering: the per-group window and the blocked path for hot groups agree."""

from __future__ import annotations

import random

from keygraph.operators.ordinal import blocked_ordinal, dense_ordinal


def test_blocked_numbering_with_sparse_keys(spark):
    lines = [0, 5, 70000, 70001, 1 << 20]
    toks = [3, 1, 66000]
    df = spark.createDataFrame(
        [(1, ln, tk, f"{ln}.{tk}") for ln in lines for tk in toks], "doc_id long, line_no int, tok_no int, token string"
    )
    got = sorted((r.pos, r.token) for r in blocked_ordinal(df, ["doc_id"], ["line_no", "tok_no"]).collect())
    expected = [f"{ln}.{tk}" for ln in lines for tk in sorted(toks)]
    assert [t for _, t in got] == expected
    assert [p for p, _ in got] == list(range(len(expected)))


def test_hot_group_takes_blocked_path_and_matches(spark):
    rng = random.Random(7)
    rows = [(1, rng.randrange(0, 1 << 30), i) for i in range(3000)]
    rows += [(d, rng.randrange(0, 100000), i) for d in range(2, 40) for i in range(rng.randrange(0, 30))]
    df = spark.createDataFrame(rows, "doc_id long, key int, id int").dropDuplicates(["doc_id", "key"])
    plain = {(r.doc_id, r.id): r.pos for r in dense_ordinal(df, ["doc_id"], ["key"]).collect()}
    split = {(r.doc_id, r.id): r.pos for r in dense_ordinal(df, ["doc_id"], ["key"], group_limit=100).collect()}
    assert plain == split
    by_doc: dict[int, list[int]] = {}
    for (doc, _), pos in plain.items():
        by_doc.setdefault(doc, []).append(pos)
    assert all(sorted(p) == list(range(len(p))) for p in by_doc.values())


def test_long_order_key_and_start(spark):
    df = spark.createDataFrame([(1, v) for v in (5, (1 << 40) + 1, 3, (1 << 62))], "g long, v long")
    got = sorted((r.v, r.rank) for r in blocked_ordinal(df, ["g"], ["v"], out="rank", start=1).collect())
    assert got == [(3, 1), (5, 2), ((1 << 40) + 1, 3), (1 << 62, 4)]


def test_negative_and_null_keys_in_groups_of_any_size(spark):
    df = spark.createDataFrame([(1, v, v) for v in (-2, 0, 3, None, -70000, 70000)], "g long, v int, w long")
    for key in ("v", "w"):
        for limit in (1, 100):
            got = sorted((r.pos, r[key]) for r in dense_ordinal(df, ["g"], [key], group_limit=limit).collect())
            assert got == [(0, None), (1, -70000), (2, -2), (3, 0), (4, 3), (5, 70000)]
