"""A tagger that decides a whole line at once and heeds the tag before each word.

Training counts how often each word, each ending of three letters and each tag
is followed by or has which tag.  A line's tags are then those whose weights
add up to the most: what a word says about its tag, plus what the tag before
says.  The best sequence is found token by token (Viterbi's algorithm), with
array functions and no Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keygraph.functions.text import norm_tag
from keygraph.operators.tagging import broadcast_if_small
from keygraph.session import materialize

# How many counts the tags' shares weigh against what was counted for a feature.
PRIOR_COUNTS = 0.5
# What stands before a line's first word.
LINE_START = ""


def _features(token: Column) -> tuple[Column, Column]:
    low = F.lower(token)
    return F.concat(F.lit("w="), low), F.concat(F.lit("e="), F.substring(low, -3, 3))


def train_sequence_tagger(tagged: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``(feature, weights, tags)``: a tagger learned from ``(*keys, line_no, tok_no, token, tag)``.

    Each weight is the logarithm of a tag's share for the feature, smoothed
    towards its share of all tokens; those for the tag before are relative to
    that share.  ``tags`` is the list that all weights follow.  Tokens without
    a tag teach nothing.
    """
    line = Window.partitionBy(*keys, "line_no").orderBy("tok_no")
    rows = tagged.select(*keys, "line_no", "tok_no", "token", F.nullif(norm_tag(F.col("tag")), F.lit("")).alias("tag"))
    first = F.row_number().over(line) == 1
    rows = rows.withColumn("before", F.when(first, LINE_START).otherwise(F.lag("tag").over(line))).where("tag IS NOT NULL")
    known = F.array(*_features(F.col("token")), F.concat(F.lit("t="), F.col("before")), F.lit("bias"))
    counts = rows.select("tag", F.explode(known).alias("feature")).where("feature IS NOT NULL").groupBy("feature", "tag").count()
    counts = materialize(counts)
    # Every token has the bias: one row for each tag of the tag set.
    shares = [(row.tag, row["count"]) for row in counts.where("feature = 'bias'").orderBy("tag").collect()]
    total = sum(count for _, count in shares)
    counted = counts.groupBy("feature").agg(F.map_from_entries(F.collect_list(F.struct("tag", "count"))).alias("own"), F.sum("count").alias("all"))

    def weight(tag: str, count: int) -> Column:
        share = count / total
        smoothed = (F.coalesce(F.col("own")[tag], F.lit(0)) + PRIOR_COUNTS * share) / (F.col("all") + PRIOR_COUNTS)
        return F.log(smoothed) - F.when(F.col("feature").startswith("t="), math.log(share)).otherwise(0.0)

    weights = F.array(*[weight(tag, count) for tag, count in shares]).cast("array<double>")
    return counted.select("feature", weights.alias("weights"), F.array(*[F.lit(tag) for tag, _ in shares]).alias("tags"))


def _best_tags(weights: Column, moves: Column, start: Column) -> Column:
    """The numbers of the best tags, given each token's weights and, for each tag, the weights of all tags before it."""

    def step(state: Column, own: Column) -> Column:
        reached = F.transform(moves, lambda before: F.zip_with(state["scores"], before, lambda a, b: a + b))
        best = F.transform(
            reached, lambda sums: F.struct(F.array_max(sums).alias("sum"), F.array_position(sums, F.array_max(sums)).cast("int").alias("came"))
        )
        # Going through a single array binds the name, so the sums are computed once.
        return F.transform(
            F.array(best),
            lambda found: F.struct(
                F.zip_with(found["sum"], own, lambda a, b: a + b).alias("scores"),
                F.concat(state["back"], F.array(found["came"])).alias("back"),
            ),
        )[0]

    opening = F.struct(
        F.zip_with(weights[0], start, lambda a, b: a + b).alias("scores"), F.array().cast("array<array<int>>").alias("back")
    )

    def trace(state: Column) -> Column:
        last = F.array(F.array_position(state["scores"], F.array_max(state["scores"])).cast("int"))
        return F.reverse(F.aggregate(F.reverse(state["back"]), last, lambda path, came: F.concat(path, F.array(F.get(came, F.element_at(path, -1) - 1)))))

    return F.aggregate(F.slice(weights, F.lit(2), F.size(weights)), opening, step, trace)


def tag_sequences(tokens: DataFrame, model: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``tokens`` ``(*keys, line_no, tok_no, token, ...)`` with the ``tag`` that ``model`` gives each in its line.

    A word the model does not know is judged by its ending, and one with an
    unknown ending by the tags' shares.  A line is one value in memory.
    """
    keys = list(keys)
    # One row for each tag, and two more.
    small = {row.feature: row for row in model.where("feature = 'bias' OR feature LIKE 't=%'").collect()}
    if "bias" not in small:
        return tokens.withColumn("tag", F.lit(None).cast("string"))
    tags, neutral = small["bias"].tags, [0.0] * len(small["bias"].tags)
    after = {tag: small[f"t={tag}"].weights if f"t={tag}" in small else neutral for tag in [LINE_START, *tags]}
    moves = F.array(*[F.array(*[F.lit(after[before][at]) for before in tags]) for at in range(len(tags))])
    start = F.array(*map(F.lit, after[LINE_START]))

    known = broadcast_if_small(model.select("feature", "weights"))
    weighted = tokens
    for name, feature in zip(("_word", "_ending"), _features(F.col("token")), strict=True):
        weighted = weighted.withColumn("_feature", feature).join(known.select(F.col("feature").alias("_feature"), F.col("weights").alias(name)), "_feature", "left")
    own = F.coalesce("_word", "_ending", F.array(*map(F.lit, small["bias"].weights))).alias("_weights")
    others = [name for name in tokens.columns if name not in (*keys, "line_no", "tag")]
    lines = weighted.groupBy(*keys, "line_no").agg(F.array_sort(F.collect_list(F.struct("tok_no", F.struct(*others).alias("row"), own))).alias("line"))
    best = _best_tags(F.col("line._weights"), moves, start)
    named = lines.select(*keys, "line_no", F.explode(F.arrays_zip(F.col("line.row").alias("row"), best.alias("best"))).alias("token"))
    return named.select(*keys, "line_no", "token.row.*", F.element_at(F.array(*map(F.lit, tags)), F.col("token.best")).alias("tag"))
