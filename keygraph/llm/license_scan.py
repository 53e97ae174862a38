"""License scanning: a positional index of license notices, entered by the rarest words of their key phrases.

A license counts as found where its key phrase stands.  The phrase's two
rarest words are looked up first, rare as counted over all documents: their
places in a document, less their places in the phrase, are where the phrase
could begin, and only beginnings on which both agree are compared word by
word.  Around each phrase found, the rest of the notice is compared too, and
the share of its words in their places becomes the score.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.llm.common import read_table, text_words


class License(NamedTuple):
    """A label, the phrase that must stand in a text, and a usual notice around it; all in small letters."""

    label: str
    phrase: str
    notice: str


# Names of licenses that are counted by place.
NAMED = (
    License("mit", "mit license", "released under the mit license"),
    License("apache", "apache license", "licensed under the apache license version 2 0"),
    License("gpl", "general public license", "licensed under the gnu general public license version 3"),
)

# Phrases of the license texts themselves, and names of further licenses.
FURTHER = (
    License(
        "apache",
        "you may not use this file except in compliance with the license",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ),
    License(
        "bsd",
        "redistribution and use in source and binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    License("cc", "cc by", "licensed under cc by"),
    License("cc", "creative commons", "this work is licensed under a creative commons attribution"),
    License("epl", "eclipse public license", "made available under the terms of the eclipse public license"),
    License(
        "isc",
        "permission to use copy modify and or distribute this software",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    ),
    License("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    License(
        "mit",
        "permission is hereby granted free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    License("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
)

# Words of a phrase that are looked up before the whole of it is compared.
RARE_WORDS = 2


def phrase_word_frequencies(words: DataFrame, licenses: tuple[License, ...]) -> dict[str, int]:
    """In how many rows of ``words`` each word of the key phrases stands.

    As many numbers as the phrases have words reach the driver, however large the table is.
    """
    wanted = sorted({word for known in licenses for word in known.phrase.split()})
    held = F.array_intersect("words", F.array(*map(F.lit, wanted)))
    counted = words.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(wanted, 0) | {row["word"]: row["count"] for row in counted}


def _rarest(phrase: list[str], frequency: dict[str, int]) -> list[int]:
    """Places in the phrase of its rarest words."""
    return sorted(range(len(phrase)), key=lambda at: (frequency[phrase[at]], at))[:RARE_WORDS]


def _starts(known: License, frequency: dict[str, int]) -> Column:
    """Where the key phrase stands in ``words``, given the ``places`` of all rare words."""
    phrase = known.phrase.split()

    def possible(at: int) -> Column:
        own = F.filter("places", lambda place: place["word"] == phrase[at])
        return F.transform(own, lambda place: place["at"] - at)

    agreed = reduce(F.array_intersect, map(possible, _rarest(phrase, frequency)))
    whole = F.array(*map(F.lit, phrase))
    return F.filter(agreed, lambda start: (start >= 0) & (F.slice("words", start + 1, len(phrase)) == whole))


def _cover(known: License, starts: Column) -> Column:
    """The greatest share of the notice's words that stand in their places around one of the phrase's places."""
    notice = known.notice.split()
    before = len(f" {known.notice} ".split(f" {known.phrase} ")[0].split())
    shares = F.transform(
        starts,
        lambda start: sum(F.when(F.get("words", start + (at - before)) == word, 1).otherwise(0) for at, word in enumerate(notice))
        / len(notice),
    )
    return F.coalesce(F.array_max(shares), F.lit(0.0))


def scan_licenses(docs: DataFrame, named: tuple[License, ...] = NAMED, further: tuple[License, ...] = FURTHER) -> DataFrame:
    """The licenses each document names or quotes: ``doc_id, n_words, named_at, named_labels, labels, score``.

    Reads ``doc_id`` and ``text``; returns one row per input row, repeated
    rows included.  ``named_at`` lists where (word numbers from 0, in order)
    the phrases of ``named`` stand, and ``named_labels`` their labels;
    ``labels`` has those of ``further`` too.  ``score`` is the greatest share
    of a found license's notice that stands around its phrase, 0 without one.

    Null and empty texts have no words and name no license.
    """
    licenses = named + further
    texts = docs.select(F.col("doc_id").cast("long"), text_words(F.col("text")).alias("words"))
    frequency = phrase_word_frequencies(texts, licenses)
    rare = sorted({known.phrase.split()[at] for known in licenses for at in _rarest(known.phrase.split(), frequency)})
    every = F.transform("words", lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    places = F.filter(every, lambda place: place["word"].isin(rare))
    nothing = F.array().cast("array<struct<at: int, word: string>>")
    has_rare = F.arrays_overlap("words", F.array(*map(F.lit, rare)))
    placed = texts.withColumn("places", F.when(has_rare, places).otherwise(nothing))

    found = placed.select(
        "doc_id",
        "words",
        *[_starts(known, frequency).alias(f"starts_{at}") for at, known in enumerate(licenses)],
    )
    labels = [F.when(F.size(f"starts_{at}") > 0, known.label) for at, known in enumerate(licenses)]
    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.array_sort(F.concat(*[F.col(f"starts_{at}") for at in range(len(named))])).cast("array<long>").alias("named_at"),
        _distinct(labels[: len(named)]).alias("named_labels"),
        _distinct(labels).alias("labels"),
        F.greatest(*[_cover(known, F.col(f"starts_{at}")) for at, known in enumerate(licenses)]).alias("score"),
    )


def _distinct(labels: list[Column]) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in the whole documents table, with the first and last place of a name."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("named_at").cast("long").alias("n_base"),
        F.array_min("named_at").alias("first_word"),
        F.array_max("named_at").alias("last_word"),
        F.array_join("named_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
