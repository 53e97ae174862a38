"""Part-of-speech tagging and candidate selection.

Two taggers are offered.  The lookup tagger takes a word's tag from a word
list and falls back on shape and suffix rules.  The model tagger scores every
tag with a linear model over context features (the word, its neighbours in the
line and its last three letters) and takes the best.  Both need only the line's
own tokens, which ``tokenize(context=True)`` supplies without a shuffle.

Dictionaries and weight tables are joined by broadcast only after their size
is checked; a larger table falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from keygraph.functions.text import norm_tag, trim_space
from keygraph.operators.ordinal import GROUP_ROW_LIMIT, dense_ordinal
from keygraph.operators.text import token_rows
from keygraph.session import materialize, ship_package

# Largest dictionary or weight table that is sent to every task, in bytes as text.
BROADCAST_BYTES = 64 << 20
# Weights of the largest table that every task of the model tagger holds: one for each feature and tag.
TABLE_WEIGHTS = 4 << 20
# Tokens that it scores at once.
TOKENS_AT_ONCE = 4096

# Tags that make a candidate word by default: singular noun, plain adjective.
DEFAULT_TAGS = ("NN", "JJ")
# Wider candidate set: also plural and proper nouns, comparatives, superlatives.
WIDE_TAGS = ("NN", "NNS", "NNP", "JJ", "JJR", "JJS")

# Tokens after which a capitalised word may start a sentence.
SENTENCE_ENDS = (".", "!", "?")
# Adjective endings of the fallback rules.
ADJECTIVE_SUFFIXES = ("ble", "ous", "ful", "ive", "less", "al", "ic")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows take at most ``limit`` bytes as text, else unchanged."""
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0]
    return F.broadcast(df) if (size or 0) <= limit else df


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """``(word, tag, tags)``: one tag per word, as the lookup tagger needs.

    Words are trimmed and lower-cased, tags trimmed and upper-cased; rows with
    a null tag or an empty word are dropped.  A word takes the tag on most of
    its rows (repeated rows count), ties to the smallest tag; ``tags`` is the
    number of distinct tags seen for it.
    """
    rows = lexicon.select(
        F.lower(trim_space(F.col("word"))).alias("word"), norm_tag(F.col("tag")).alias("tag")
    ).where(F.col("tag").isNotNull() & (F.length("word") > 0))
    per_tag = rows.groupBy("word", "tag").agg(F.count(F.lit(1)).alias("_n"))
    return per_tag.groupBy("word").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("tag"))).getField("tag").alias("tag"),
        F.count(F.lit(1)).cast("int").alias("tags"),
    )


def fallback_tag(token, prev_token, line_start, lowered=None) -> F.Column:
    """Tag from shape and suffix rules, for tokens the word list does not know.

    Rules, first that applies: all digits CD; no letter SYM; capitalised and
    not at a sentence start NNP; then on the lower-cased word ``-ly`` RB,
    ``-ing`` VBG, ``-ed`` VBN; adjective endings JJ; ``-s`` but not ``-ss``
    NNS; anything else NN.  ``lowered`` is the lower-cased word if it is at hand.
    """
    low = F.lower(token) if lowered is None else lowered
    adjective = F.lit(False)
    for suffix in ADJECTIVE_SUFFIXES:
        adjective = adjective | low.endswith(suffix)
    sentence_start = line_start | prev_token.isin(*SENTENCE_ENDS)
    return (
        F.when(token.rlike(r"^\p{Nd}+$"), F.lit("CD"))
        .when(~token.rlike(r"\p{L}"), F.lit("SYM"))
        .when(token.rlike(r"^\p{Lu}") & ~sentence_start, F.lit("NNP"))
        .when(low.endswith("ly"), F.lit("RB"))
        .when(low.endswith("ing"), F.lit("VBG"))
        .when(low.endswith("ed"), F.lit("VBN"))
        .when(adjective, F.lit("JJ"))
        .when(low.endswith("s") & ~low.endswith("ss"), F.lit("NNS"))
        .otherwise(F.lit("NN"))
    )


def _with_prev(tokens: DataFrame, keys: list[str]) -> DataFrame:
    if "prev_token" in tokens.columns:
        return tokens
    line = Window.partitionBy(*keys, "line_no").orderBy("tok_no")
    return tokens.withColumn("prev_token", F.lag("token").over(line)).withColumn(
        "_first", F.row_number().over(line) == 1
    )


def pos_tag_lexicon(tokens: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``tokens`` plus ``tag``: the word list's tag, else the fallback rules.

    ``lexicon`` is a cleaned word list ``(word, tag)`` with one row per word
    (see ``clean_lexicon``).  Tokens should carry ``prev_token``; without it
    the previous token is found per line by ``tok_no``.
    """
    keys = list(keys)
    ctx = _with_prev(tokens, keys)
    line_start = F.col("_first") if "_first" in ctx.columns else F.col("prev_token").isNull()
    words = broadcast_if_small(lexicon.select(F.col("word").alias("_lw"), F.col("tag").alias("_lt")))
    # The rules look at the lower-cased token many times.
    joined = ctx.withColumn("_low", F.lower("token")).join(words, F.col("_low") == words["_lw"], "left")
    tag = F.coalesce(F.col("_lt"), fallback_tag(F.col("token"), F.col("prev_token"), line_start, F.col("_low")))
    return joined.withColumn("tag", tag).drop("_lw", "_lt", "_first", "_low")


def clean_tag_weights(weights: DataFrame) -> DataFrame:
    """``(feature, tag, weight)``: null weights dropped, repeated rows once, the rest summed."""
    return (
        weights.where(F.col("weight").isNotNull())
        .select("feature", "tag", "weight")
        .distinct()
        .groupBy("feature", "tag")
        .agg(F.sum("weight").alias("weight"))
    )


# Feature slots of the model tagger, in the order their weights are added.
MODEL_FEATURES = ("bias", "w", "p", "n", "s3")


def _model_context(tokens: DataFrame, keys: list[str]) -> DataFrame:
    if "prev_token" in tokens.columns and "next_token" in tokens.columns:
        return tokens
    line = Window.partitionBy(*keys, "line_no").orderBy("tok_no")
    return tokens.withColumn("prev_token", F.lag("token").over(line)).withColumn(
        "next_token", F.lead("token").over(line)
    )


def _feature_values() -> dict:
    low = F.lower(F.col("token"))
    return {
        "bias": F.lit("bias"),
        "w": F.concat(F.lit("w="), low),
        "p": F.concat(F.lit("p="), F.lower(F.col("prev_token"))),
        "n": F.concat(F.lit("n="), F.lower(F.col("next_token"))),
        "s3": F.when(F.length(low) >= 3, F.concat(F.lit("s3="), F.substring(low, -3, 3))),
    }


def competing_tags(weights: DataFrame) -> list[tuple[str, float]]:
    """``(tag, bias weight)`` of every tag with a ``bias`` weight, sorted by tag.

    ``weights`` is cleaned, so this is one row for each tag of the tag set.
    """
    rows = weights.where((F.col("feature") == "bias") & F.col("tag").isNotNull()).select("tag", "weight")
    return [(row.tag, row.weight) for row in rows.orderBy("tag").collect()]


def pos_tag_model(tokens: DataFrame, weights: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``tokens`` plus ``tag``: the tag with the highest summed feature weight.

    With ``t`` the lower-cased token, the features are ``bias``, ``w=t``,
    ``p=<previous token>`` and ``n=<next token>`` (lower-cased, absent at the
    line's ends) and ``s3=<last three letters of t>`` (when t has three).
    ``weights`` is a cleaned table (see ``clean_tag_weights``).  Every tag with
    a ``bias`` weight competes; ties go to the smallest tag.

    Up to ``TABLE_WEIGHTS`` weights are sent to every task as one table, from
    which the tokens of many lines are scored at once.  More weights are joined.
    ``tokens`` can be the token rows or the ``listed_tokens`` of lines.
    """
    keys = list(keys)
    tags = competing_tags(weights)
    listed = "tokens" in tokens.columns
    if tags:
        features = weights.where(F.col("tag").isin([t for t, _ in tags]) & (F.col("feature") != "bias"))
        most = TABLE_WEIGHTS // len(tags)
        rows = features.select("feature", "tag", "weight").limit(most + 1).collect() if listed else None
        if rows is not None and len(rows) <= most:
            return _tag_by_table(tokens, tags, rows, keys)
    scored = token_rows(tokens, keys) if listed else _model_context(tokens, keys)
    if not tags:
        return scored.withColumn("tag", F.lit(None).cast("string"))
    return _tag_by_joins(scored, tags, features)


def _tag_by_table(lines: DataFrame, tags: list[tuple[str, float]], rows: list[Row], keys: list[str]) -> DataFrame:
    """``(*keys, line_no, tok_no, token, tag)``, from a table with the weights of each feature in the order of the tags."""
    ship_package(lines.sparkSession)
    numbers = {feature: at for at, feature in enumerate(sorted({row.feature for row in rows}), 1)}
    places = {tag: at for at, (tag, _) in enumerate(tags)}
    # Row 0 is for what has no weights.
    table = np.zeros((len(numbers) + 1, len(tags)))
    for row in rows:
        table[numbers[row.feature], places[row.tag]] = row.weight
    names, bias = pa.array([tag for tag, _ in tags]), np.array([weight for _, weight in tags])
    shared = lines.sparkSession.sparkContext.broadcast((numbers, table))

    def tagged(tokens: pa.Array) -> pa.Array:
        sizes = tokens.value_lengths().fill_null(0).to_numpy()
        best = best_tags(*shared.value, bias, tokens.flatten(), np.repeat(np.arange(len(sizes)), sizes))
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), names.take(pa.array(best)))

    tag = F.arrow_udf(tagged, "array<string>")(F.transform("tokens", F.lower))
    # Exploded as it is made: of a column, the optimizer first filters empty arrays, and tags all lines once more for that.
    pairs = F.arrays_zip(F.col("tokens").alias("token"), tag.alias("tag"))
    return lines.select(*keys, "line_no", F.posexplode(pairs).alias("tok_no", "_t")).select(
        *keys, "line_no", "tok_no", F.col("_t")["token"].alias("token"), F.col("_t")["tag"].alias("tag")
    )


def best_tags(numbers: dict[str, int], table: np.ndarray, bias: np.ndarray, tokens: pa.Array, line: np.ndarray) -> np.ndarray:
    """The place of the best tag of each lower-cased token, given the ``line`` that it is in."""
    coded = tokens.dictionary_encode()
    words, word = coded.dictionary.to_pylist(), coded.indices.to_numpy()

    def rows(names) -> np.ndarray:
        return np.fromiter((numbers.get(name, 0) for name in names), np.int64, len(words))[word]

    own, ending = rows(f"w={word}" for word in words), rows(f"s3={word[-3:]}" if len(word) >= 3 else "" for word in words)
    follows = line[1:] == line[:-1]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = np.where(follows, rows(f"p={word}" for word in words)[:-1], 0)
    after[:-1] = np.where(follows, rows(f"n={word}" for word in words)[1:], 0)
    best = np.zeros(len(word), np.int64)
    for at in range(0, len(word), TOKENS_AT_ONCE):
        some = slice(at, at + TOKENS_AT_ONCE)
        totals = bias + table[own[some]]
        for feature in (before, after, ending):
            totals += table[feature[some]]
        if np.isnan(totals).any():
            # What is no number is the best only if all are.
            totals = totals == np.fmax.reduce(totals, axis=1)[:, None]
        # Of equal totals the first counts.
        best[some] = totals.argmax(axis=1)
    return best


def _tag_by_joins(scored: DataFrame, tags: list[tuple[str, float]], weights: DataFrame) -> DataFrame:
    """Tags from any number of weights.

    The bias weights, which every token adds, become one constant array in the
    order of the tags, and each other feature's weights become another.  A
    token is scored with four joins and the sum of five arrays, without
    exploding tokens into per-tag rows.
    """
    names = [t for t, _ in tags]
    # Weights are stored negated: the best tag then has the least total.  NaN
    # counts as the largest number, as in Spark's ordering.
    per_feature = (
        weights.groupBy("feature")
        .agg(F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("_m"))
        .select("feature", F.array(*[-F.coalesce(F.col("_m")[F.lit(t)], F.lit(0.0)) for t in names]).alias("_a"))
    )
    arrays = broadcast_if_small(per_feature)
    feature_values = _feature_values()
    nothing = F.array(*[F.lit(-0.0)] * len(names))
    columns, slots = scored.columns, MODEL_FEATURES[1:]
    for slot in slots:
        side = arrays.select(F.col("feature").alias(f"_f_{slot}"), F.col("_a").alias(f"_a_{slot}"))
        scored = scored.join(side, feature_values[slot] == side[f"_f_{slot}"], "left")
        scored = scored.withColumn(f"_a_{slot}", F.coalesce(f"_a_{slot}", nothing)).drop(f"_f_{slot}")

    # Arrays are added whole: written out tag by tag, the generated code is too long for the JVM to compile.
    # Exploding a single array keeps filters on the tag behind the totals, which are so computed once.
    bias = F.array(*[F.lit(-weight) for _, weight in tags])
    totals = reduce(lambda so_far, slot: F.zip_with(so_far, f"_a_{slot}", lambda a, b: a + b), slots, bias)
    scored = scored.select(*columns, F.explode(F.array(totals)).alias("_totals"))
    # The first of equal totals belongs to the smallest tag.
    best = F.array_position("_totals", F.array_min("_totals"))
    return scored.select(*columns, F.get(F.array(*map(F.lit, names)), (best - 1).cast("int")).alias("tag"))


def filter_candidates(
    tagged: DataFrame,
    tags: Sequence[str] = DEFAULT_TAGS,
    keys: Sequence[str] = ("doc_id",),
    store: bool = False,
    order: Sequence[str] = ("line_no", "tok_no"),
    group_limit: int | None = GROUP_ROW_LIMIT,
    dense: bool = True,
    normal: bool = False,
) -> DataFrame:
    """``(*keys, pos, word)``: tokens whose trimmed, upper-cased tag is one of ``tags``.

    Candidates of a document form one sequence across all its lines, ordered
    by ``order`` (``(line_no, tok_no)``) and numbered from 0 without gaps.  Numbering uses
    ``dense_ordinal``, so a very long document is not ordered in one task.
    Numbering reads the passing tokens twice (to count, then to number);
    ``store=True`` computes them once, which pays off when they come straight
    from tokenizing and tagging text.  With ``group_limit=None`` no document
    is that long, and the tokens are read once.  With ``dense=False`` ``pos``
    has gaps and only gives the order, for which nothing is sorted.  ``normal``
    tags are trimmed and upper-case already, and compared as they are.
    """
    keys = list(keys)
    # One pattern on the tag as it is costs less than trimming it first.
    wanted = "|".join(rf"\Q{tag.upper()}\E" for tag in tags)
    passes = F.upper("tag").rlike(rf"(?U)\A\s*(?:{wanted})\s*\z") if tags else F.lit(False)
    passing = tagged.where(F.col("tag").isin([tag.upper() for tag in tags]) if normal else passes)
    if not dense:
        line, token = order
        place = F.shiftleft(F.col(line).cast("long"), 32).bitwiseOR(F.col(token).cast("long"))
        return passing.select(*keys, place.alias("pos"), F.col("token").alias("word"))
    if store:
        passing = materialize(passing.select(*keys, *order, "token"))
    numbered = dense_ordinal(passing, keys, list(order), out="pos", group_limit=group_limit)
    return numbered.select(*keys, "pos", F.col("token").alias("word"))
