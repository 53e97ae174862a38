"""Document quality by a text classifier and the sites documents come from, as hierarchical empirical Bayes.

1. A logistic model gives, from the text alone, the odds that a document has
   a fault (low quality, or toxic).  It is fitted on a bounded sample of
   labelled rows.
2. Grouped sums over all documents give every host's and every path's rate of
   the fault.  A path's rate is shrunk toward its host's, and a host's toward
   that of the whole collection; how strongly, the spread between the groups
   decides.
3. The text's evidence is combined with the rate of the document's own path,
   its own share taken out of the sums.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.llm.common import document_key, map_batches, read_table
from keygraph.session import materialize

FAULTS = ("low_quality", "toxic")

# Labelled rows the text classifier is fitted on, at most.
SAMPLE_ROWS = 8_000
# Signs of a text the model may use, the least number of sampled rows that must hold one, and by how
# many standard deviations its rows must differ from chance.
MOST_SIGNS, LEAST_ROWS, LEAST_DEVIATION = 20_000, 8, 5

# Beginnings of words that are signs too, so that inflected forms count together.
STEM_LENGTHS = (4, 5)
PUNCTUATION = ".,;:!?\"'()[]"
SYMBOLS = re.compile(r"[!#$%&*|<>{}=~^\\]+")

# A group's own rate counts as much as this many rows at the least and at the most.
LEAST_STRENGTH, MOST_STRENGTH = 1.0, 1e6
# Evidence of one text is limited to these log-odds, so that no text is beyond doubt.
MOST_EVIDENCE = 12.0


class TextModel(NamedTuple):
    """Weights by sign, in the order of FAULTS; the rates are those of the sample."""

    weights: dict[str, tuple[float, ...]]
    intercepts: tuple[float, ...]
    rates: tuple[float, ...]


def shape_signs(text: str, words: int, distinct: int) -> list[str]:
    """How a text looks: its shares of symbols, capitals and repeated words, in coarse steps."""
    characters = len(text) + 1
    symbols = sum(map(len, SYMBOLS.findall(text))) / characters
    capitals = sum(map(str.isupper, text)) / max(len(text), 1)
    return [
        f"symbols {min(int(symbols * 50), 5)}",
        f"capitals {min(int(capitals * 10), 5)}",
        f"size {len(str(words))} distinct {int(10 * distinct / (words + 1))}",
    ]


def text_signs(text: str | None) -> set[str]:
    """The distinct words of a text, their beginnings, and how the text looks."""
    text = text or ""
    words = text.lower().split()
    distinct = set(words)
    signs = {word.strip(PUNCTUATION) for word in distinct}
    for length in STEM_LENGTHS:
        signs |= {f"{word[:length]}-" for word in signs if len(word) > length and word[-1] != "-"}
    signs.update(shape_signs(text, len(words), len(distinct)))
    return signs


def _entries(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The signs of all texts, and which text holds which sign, as two arrays of equal length."""
    numbers: dict[str, int] = {}
    held = [np.fromiter((numbers.setdefault(sign, len(numbers)) for sign in text_signs(text)), np.int32) for text in texts]
    return list(numbers), np.repeat(np.arange(len(held)), [len(row) for row in held]), np.concatenate([[], *held]).astype(int)


def _screened(names: list[str], row_of: np.ndarray, columns: np.ndarray, labels: np.ndarray) -> list[int]:
    """The signs whose frequency differs most between rows with and without some fault, beyond chance."""
    strongest = np.zeros(len(names))
    for fault in labels.T:
        known = ~np.isnan(fault)
        if not known.any():
            continue
        share = np.nanmean(fault)
        count = np.bincount(columns, known[row_of], len(names))
        with_fault = np.bincount(columns, np.where(known, fault, 0.0)[row_of], len(names))
        spread = np.sqrt(count * share * (1 - share)) + 1e-9
        strongest = np.maximum(strongest, np.abs(with_fault - count * share) / spread)
    rows = np.bincount(columns, minlength=len(names))
    beyond = np.flatnonzero((strongest > LEAST_DEVIATION) & (rows >= LEAST_ROWS)).tolist()
    return sorted(beyond, key=lambda at: (-strongest[at], names[at]))[:MOST_SIGNS]


def fit_text_model(texts: list[str | None], labels: np.ndarray, steps: int = 200, penalty: float = 1e-5) -> TextModel:
    """Logistic regression on signs, one per column of ``labels`` (1, 0, or NaN for unknown).

    A column without both values gets no weights, only its rate.
    """
    names, row_of, columns = _entries(texts)
    screened = _screened(names, row_of, columns, labels)
    chosen, place = [names[at] for at in screened], np.full(len(names), -1)
    place[screened] = np.arange(len(screened))
    used = place[columns] >= 0
    row_of, columns = row_of[used], place[columns[used]]
    weights, intercepts, rates = np.zeros((len(chosen), labels.shape[1])), [], []
    for number, fault in enumerate(labels.T):
        known = ~np.isnan(fault)
        rate = float((np.nansum(fault) + 0.5) / (known.sum() + 1))
        rates.append(rate)
        w, intercept = np.zeros(len(chosen)), float(np.log(rate / (1 - rate)))
        if 0 < np.nansum(fault) < known.sum():
            # Adam: steps of a size of their own for rare and for common signs.
            target, gain = np.where(known, fault, 0.0), known / known.sum()
            mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
            for step in range(1, steps + 1):
                logits = intercept + np.bincount(row_of, w[columns], len(texts))
                error = gain * (1 / (1 + np.exp(-logits.clip(-30, 30))) - target)
                slope = np.append(np.bincount(columns, error[row_of], len(chosen)) + penalty * w, error.sum())
                mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
                move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
                w, intercept = w - move[:-1], intercept - float(move[-1])
        weights[:, number] = w
        intercepts.append(intercept)
    kept = np.abs(weights).max(axis=1, initial=0) > 1e-3
    return TextModel(
        {sign: tuple(w) for sign, w, keep in zip(chosen, weights.tolist(), kept, strict=True) if keep},
        tuple(intercepts),
        tuple(rates),
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str | None], np.ndarray]:
    """Texts and faults of at most ``rows`` labelled documents, the same ones in every run."""
    faults = labels.select(
        F.col("doc_id"), (1 - F.col("quality")).cast("double").alias("low_quality"), F.col("toxic").cast("double").alias("toxic")
    ).where("doc_id IS NOT NULL AND (low_quality IS NOT NULL OR toxic IS NOT NULL)")
    present = faults.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = present.orderBy(F.xxhash64("doc_id"), *faults.columns).limit(rows)
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    found = sample.select("text", *FAULTS).toPandas()
    return [text if isinstance(text, str) else None for text in found["text"]], found[list(FAULTS)].to_numpy(float)


def text_evidence(docs: DataFrame, model: TextModel) -> DataFrame:
    """``doc_id, text_hash, host, path`` and, per fault, the log-odds a text speaks for it beyond the sample's rate."""
    weights, faults = model.weights, len(FAULTS)
    base = np.array(model.intercepts) - np.log(np.array(model.rates) / (1 - np.array(model.rates)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ids, hosts, paths, texts, hashes = (column.to_pylist() for column in batch.columns)
            found = np.zeros((len(texts), faults))
            for at, text in enumerate(texts):
                own = [weights[sign] for sign in text_signs(text) & weights.keys()]
                if own:
                    found[at] = np.sum(own, axis=0)
            found = (found + base).clip(-MOST_EVIDENCE, MOST_EVIDENCE)
            yield {"doc_id": ids, "text_hash": hashes, "host": hosts, "path": paths} | dict(zip(FAULTS, found.T, strict=True))

    return map_batches(docs, run, "doc_id long, text_hash long, host string, path string, low_quality double, toxic double")


def _odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _strength(groups: DataFrame, fault: str, rate: Column) -> Column:
    """How many rows a parent's rate counts for, by the spread of its groups' rates around it (method of moments)."""
    own, rows = F.col(f"sum_{fault}") / F.col("rows"), F.col("rows")
    spread = F.sum(rows * (own - rate) ** 2) / F.sum(rows)
    by_chance = F.sum(rate * (1 - rate)) / F.sum(rows)
    between = F.greatest(spread - by_chance, F.lit(1e-9))
    return F.greatest(F.lit(LEAST_STRENGTH), F.least(F.lit(MOST_STRENGTH), F.max(rate * (1 - rate)) / between - 1))


def site_rates(evidence: DataFrame, rates: tuple[float, ...]) -> DataFrame:
    """Per ``host, path``: the sums of its documents' faults, and its host's shrunk rate and strength.

    ``evidence`` is grouped once by path; everything after works on groups.
    """
    chances = [
        F.sum(_chance(F.col(fault) + float(np.log(rate / (1 - rate))))).alias(f"sum_{fault}")
        for fault, rate in zip(FAULTS, rates, strict=True)
    ]
    paths = materialize(evidence.groupBy("host", "path").agg(F.count("*").alias("rows"), *chances))
    sums = [F.sum(name).alias(name) for name in ("rows", *(f"sum_{fault}" for fault in FAULTS))]
    hosts = paths.groupBy("host").agg(*sums)
    total = paths.agg(*sums).first()
    if not total["rows"]:
        return paths.select("host", "path", "rows", *[F.lit(0.0).alias(f"{x}_{f}") for f in FAULTS for x in ("sum", "rate", "strength")])
    overall = {fault: min(max(total[f"sum_{fault}"] / total["rows"], 1e-6), 1 - 1e-6) for fault in FAULTS}
    strengths = hosts.agg(*[_strength(hosts, fault, F.lit(overall[fault])).alias(fault) for fault in FAULTS]).first()
    for fault in FAULTS:
        shrunk = (F.col(f"sum_{fault}") + strengths[fault] * overall[fault]) / (F.col("rows") + strengths[fault])
        hosts = hosts.withColumn(f"rate_{fault}", shrunk)
    known = hosts.select(F.struct("host").alias("at"), *[f"rate_{fault}" for fault in FAULTS])
    sites = paths.withColumn("at", F.struct("host")).join(known, "at").drop("at")
    within = sites.agg(*[_strength(sites, fault, F.col(f"rate_{fault}")).alias(fault) for fault in FAULTS]).first()
    return sites.withColumns({f"strength_{fault}": F.lit(within[fault]) for fault in FAULTS})


def judge_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The chance of each fault for every document: ``doc_id, p_low_quality, p_toxic, accepted``.

    ``docs`` has ``doc_id, text``, and ``host`` and ``path`` say where a row
    comes from.  ``labels`` has ``doc_id, quality, toxic`` of some documents
    (1 or 0; null where unknown).  A document is accepted if neither fault is
    more likely than not.

    - One row per input row; rows that repeat are judged alike.
    - A null or empty text has no words, and is judged by its look and site.
    - Rows without a host or path form a group of their own.
    - Without labels nothing is known against a document: all chances are
      below one half.  An empty table gives an empty result.
    """
    return judge_rows(docs, labels, host, path, sample_rows).drop("text_hash", "host", "path")


def judge_rows(docs: DataFrame, labels: DataFrame, host: Column, path: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``judge_documents`` with all that a judgement rests on: ``text_hash, host, path`` tell rows apart that share an id."""
    model = fit_text_model(*labelled_sample(docs, labels, sample_rows))
    placed = docs.select(F.col("doc_id").cast("long"), host.cast("string").alias("host"), path.cast("string").alias("path"), F.col("text").cast("string"), document_key()["text_hash"].alias("text_hash"))
    evidence = materialize(text_evidence(placed, model))
    sites = site_rates(evidence, model.rates).withColumn("site", F.struct("host", "path")).drop("host", "path")
    judged = evidence.withColumn("site", F.struct("host", "path")).join(sites, "site")
    for fault, rate in zip(FAULTS, model.rates, strict=True):
        own = _chance(F.col(fault) + float(np.log(rate / (1 - rate))))
        others = F.greatest(F.col(f"sum_{fault}") - own, F.lit(0.0)) + F.col(f"strength_{fault}") * F.col(f"rate_{fault}")
        expected = others / (F.col("rows") - 1 + F.col(f"strength_{fault}"))
        expected = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), expected))
        judged = judged.withColumn(f"p_{fault}", _chance(F.col(fault) + _odds(expected)))
    accepted = (F.col("p_low_quality") <= 0.5) & (F.col("p_toxic") <= 0.5)
    return judged.select("doc_id", "text_hash", "site.*", "p_low_quality", "p_toxic", accepted.alias("accepted"))


def source_site() -> tuple[Column, Column]:
    """Host and path of a row of the documents table.

    ``source`` is a URL or the name of a site; without a URL, a site's part in
    one language is its path.
    """
    address = F.regexp_replace("source", r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    folder = F.when(F.contains(address, F.lit("/")), F.substring_index(F.substring_index(address, "/", 2), "/", -1))
    return F.lower(F.substring_index(address, "/", 1)), F.coalesce(folder, F.col("lang"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table judged, with the labels table as examples."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), *source_site())
