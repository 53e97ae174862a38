"""Comparing query results as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = (
    "candidate_words",
    "corpus_files",
    "lexicon",
    "lineitem",
    "tag_weights",
    "tagged_tokens",
    "word_edges",
    "documents",
    "conversations",
)


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return ("",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", math.floor(value * 1e6 + 0.5001))
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, pd.Timestamp):
        return ("t", value.tz_localize(None) if value.tzinfo else value)
    return ("v", value)


def canonical(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows sorted by a key that holds doubles to six decimals, each with its raw values."""
    rows = [tuple(row[c] for c in columns) for _, row in frame[columns].iterrows()]
    return sorted(((tuple(_norm(v) for v in r), r) for r in rows), key=lambda item: item[0])


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(x) == _norm(y)


def same_rows(spark_df, expected: pd.DataFrame) -> tuple[bool, str]:
    got = spark_df.toPandas()
    columns = list(got.columns)
    if list(expected.columns) != columns:
        return False, f"columns differ: {columns} vs {list(expected.columns)}"
    a, b = canonical(got, columns), canonical(expected, columns)
    if len(a) != len(b):
        return False, f"row count {len(a)} vs {len(b)}"
    bad = [
        (x[1], y[1])
        for x, y in zip(a, b)
        if len(x[1]) != len(y[1]) or not all(_close(u, v) for u, v in zip(x[1], y[1]))
    ]
    if bad:
        return False, f"{len(bad)} rows differ, first: {bad[0]}"
    return True, ""
