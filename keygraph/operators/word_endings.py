"""Tags for words a word list lacks, learned from the endings of the words it has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keygraph.operators.tagging import broadcast_if_small

LONGEST_ENDING = 5
# Known words that must share an ending before it says anything.
LEAST_KNOWN = 3
LETTERS = r"^\p{L}+$"


def _endings(word: Column) -> Column:
    """The endings of a word of up to five letters, the empty one included."""
    lengths = F.sequence(F.lit(0), F.least(F.char_length(word), F.lit(LONGEST_ENDING)))
    return F.transform(lengths, lambda length: F.when(length > 0, F.substring(word, -length, length)).otherwise(""))


def tags_by_ending(lexicon: DataFrame) -> DataFrame:
    """``(ending, tag, known)``: how many words of a cleaned word list have each ending, and their most frequent tag.

    Only words of letters count.  Ties go to the smallest tag.  The empty
    ending, which all words have, is always listed; others need three words.
    """
    words = lexicon.where(F.col("word").rlike(LETTERS)).select("tag", F.explode(_endings(F.col("word"))).alias("ending"))
    counts = words.groupBy("ending", "tag").count()
    best = F.min(F.struct(-F.col("count"), "tag"))["tag"]
    found = counts.groupBy("ending").agg(best.alias("tag"), F.sum("count").alias("known"))
    return found.where((F.col("known") >= LEAST_KNOWN) | (F.col("ending") == ""))


def tag_new_words(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(word, tag, ending, known, occurrences)`` of every lower-cased word in ``tokens`` that a cleaned word list lacks.

    A word takes the tag of its longest ending in ``tags_by_ending``.  Tokens
    with anything but letters are passed over.  An empty word list teaches
    nothing, and gives no rows.
    """
    counted = tokens.groupBy(F.lower("token").alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))
    new = counted.where(F.col("word").rlike(LETTERS)).join(lexicon.select("word"), "word", "left_anti")
    spread = new.select("word", "occurrences", F.explode(_endings(F.col("word"))).alias("ending"))
    judged = spread.join(broadcast_if_small(tags_by_ending(lexicon)), "ending")
    longest = F.max(F.struct(F.char_length("ending"), "ending", "tag", "known")).alias("found")
    return judged.groupBy("word", "occurrences").agg(longest).select("word", "found.tag", "found.ending", "found.known", "occurrences")
