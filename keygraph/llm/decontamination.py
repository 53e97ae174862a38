"""Benchmark decontamination by winnowing: selected fingerprints find shared spans, exact windows confirm them.

Every run of eight words is hashed, and of each six consecutive hashes the
least is kept.  Two texts that share any 13 words in a row therefore keep at
least one hash in common.  The kept hashes of all documents are joined with
those of the benchmark; around each hit the 13-word windows are compared word
by word, and the words they cover are counted.

Benchmark items of fewer than 13 words are one window each.  No selection can
promise to meet them, so they are looked up by their first eight words, or by
their first word, among all of a document's runs or words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.llm.common import document_key, read_table, text_words

WINDOW_WORDS = 13
GRAM_WORDS = 8
GRAMS_PER_WINDOW = WINDOW_WORDS - GRAM_WORDS + 1

# A document is contaminated if a benchmark covers at least one in this many of its words.
CONTAMINATED_SHARE = 20

# A fingerprint holds the upper bits of a hash and, below them, its place in the text.
PLACE_BITS = 30
WHOLE_WINDOW, FIRST_GRAM, FIRST_WORD = 0, 1, 2


def _with_later(values: Column, distance: int, join) -> Column:
    """``join`` of each value and the one ``distance`` places later, which is null near the end."""
    later = F.slice(values, F.lit(distance + 1), F.greatest(F.size(values) - distance, F.lit(0)))
    return F.zip_with(values, later, join)


def _placed(hashes: Column) -> Column:
    mask = F.lit(-1 << PLACE_BITS)
    return F.transform(hashes, lambda value, at: value.bitwiseAND(mask).bitwiseOR(at.cast("long")))


def _fingerprints(rows: DataFrame, kinds: set[int]) -> DataFrame:
    """``rows`` with ``words`` replaced by ``kind, hash, place``: one row per fingerprint of the kinds asked for."""
    others = [name for name in rows.columns if name != "words"]
    hashed = rows.select(*others, F.transform("words", lambda word: F.xxhash64(word)).alias("grams_1"))
    for reach in (1, 2, 4):
        hashed = hashed.select(
            *others,
            *[name for name in hashed.columns if name == "grams_1" and FIRST_WORD in kinds],
            _with_later(F.col(f"grams_{reach}"), reach, lambda a, b: F.xxhash64(a, b)).alias(f"grams_{2 * reach}"),
        )
    placed = hashed.withColumn("least_1", _placed(F.col(f"grams_{GRAM_WORDS}")))
    found = []
    if WHOLE_WINDOW in kinds:
        for name, before, distance in (("least_2", "least_1", 1), ("least_4", "least_2", 2), ("least_6", "least_4", 2)):
            placed = placed.withColumn(name, _with_later(F.col(before), distance, lambda a, b: F.least(a, b)))
        found.append((WHOLE_WINDOW, F.array_distinct(f"least_{GRAMS_PER_WINDOW}")))
    if FIRST_GRAM in kinds:
        found.append((FIRST_GRAM, F.col("least_1")))
    if FIRST_WORD in kinds:
        found.append((FIRST_WORD, _placed(F.col("grams_1"))))
    parts = [
        placed.select(*others, F.lit(kind).alias("kind"), F.explode(values).alias("print")) for kind, values in found
    ]
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    return both.select(
        *others,
        "kind",
        F.shiftright("print", PLACE_BITS).alias("hash"),
        F.col("print").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int").alias("place"),
    )


def _window_text(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, window``: the text of every window of every item, once."""
    items = benchmark.select("item_id", text_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0)))
    windows = F.transform(starts, lambda start: _window_text(F.col("words"), start, F.lit(WINDOW_WORDS)))
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def benchmark_fingerprints(benchmark: DataFrame) -> DataFrame:
    """``kind, hash, length``: what documents are searched for, once each; ``length`` is that of the windows."""
    items = benchmark.select(text_words(F.col("text")).alias("words"))
    length = F.size("words")
    long = _fingerprints(items.where(length >= WINDOW_WORDS), {WHOLE_WINDOW})
    middle = items.where(length.between(GRAM_WORDS, WINDOW_WORDS - 1)).select("words", length.alias("length"))
    short = items.where(length.between(1, GRAM_WORDS - 1)).select("words", length.alias("length"))
    return (
        long.select("kind", "hash", F.lit(WINDOW_WORDS).alias("length"))
        .unionByName(_fingerprints(middle, {FIRST_GRAM}).where("place = 0").select("kind", "hash", "length"))
        .unionByName(_fingerprints(short, {FIRST_WORD}).where("place = 0").select("kind", "hash", "length"))
        .distinct()
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document a benchmark covers: ``doc_id, n_words, n_hit, n_items, item_ids, contaminated``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``;
    other columns do not matter.  A word is hit if it stands in an occurrence
    of any 13 consecutive words of an item, or of a whole shorter item.
    ``item_ids`` are the items found, as strings in order.

    - Null and empty texts have no words and no hits.  Items without words or
      without an id are passed over.
    - Rows that repeat both id and text each get a row, all alike.
    - An empty table of documents gives no rows; an empty benchmark, no hits.
    """
    return benchmark_cover(docs, benchmark).drop("document")


def benchmark_cover(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``find_contamination`` with the key of each row's ``document``, which tells rows apart that share an id."""
    benchmark = benchmark.where("item_id IS NOT NULL")
    wanted = benchmark_fingerprints(benchmark)
    # At most the three kinds: items of some lengths may be missing, and need no search.
    kinds = {row.kind for row in wanted.select("kind").distinct().collect()} or {WHOLE_WINDOW}
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))

    prints = _fingerprints(texts.select(document_key().alias("document"), text_words(F.col("text")).alias("words")), kinds)
    back = F.when(F.col("kind") == WHOLE_WINDOW, GRAMS_PER_WINDOW - 1).otherwise(0)
    found = prints.join(wanted, ["kind", "hash"]).select("document", F.struct("place", back.alias("back"), "length").alias("hit"))
    found = found.groupBy("document").agg(F.collect_set("hit").alias("found"))

    words = texts.select("doc_id", document_key().alias("document"), "text").join(found, "document", "left")
    words = words.select("doc_id", "document", text_words(F.col("text")).alias("words"), "found")
    size = F.size("words")
    around = F.transform(
        "found",
        lambda hit: F.transform(
            F.sequence(F.greatest(hit["place"] - hit["back"], F.lit(0)), hit["place"]),
            lambda start: F.struct(start.alias("start"), F.least(start + hit["length"], size).alias("end"), hit["length"].alias("length")),
        ),
    )
    whole = F.filter(F.array_distinct(F.flatten(around)), lambda span: span["end"] - span["start"] == span["length"])
    compared = F.transform(
        whole,
        lambda span: F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            _window_text(F.col("words"), span["start"], span["length"]).alias("window"),
        ),
    )
    spans = words.select("doc_id", "document", size.cast("long").alias("n_words"), F.posexplode_outer(compared).alias("at", "span"))
    hits = spans.select("doc_id", "document", "n_words", "at", "span.*").join(benchmark_windows(benchmark), "window", "left")
    return _counted(hits)


def _counted(hits: DataFrame) -> DataFrame:
    """One row per document of the compared windows, found (with an ``item_id``) or not."""
    hit = F.col("item_id").isNotNull()
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    documents = hits.groupBy("document", "doc_id", "n_words").agg(
        F.collect_set(F.when(hit, F.struct("start", "end"))).alias("spans"),
        F.collect_set(F.col("item_id").cast("string")).alias("item_ids"),
        # Rows that repeat a document are told apart by their first window, which may belong to several items.
        F.count(F.when(first, 1)).alias("firsts"),
        F.greatest(F.count_distinct(F.when(first, F.col("item_id"))), F.lit(1)).alias("items_of_first"),
    )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("words")),
        lambda so_far, span: F.struct(
            F.greatest(so_far["reach"], span["end"]).alias("reach"),
            (so_far["words"] + F.greatest(span["end"] - F.greatest(so_far["reach"], span["start"]), F.lit(0))).alias("words"),
        ),
    )["words"]
    copies = F.sequence(F.lit(1), (F.col("firsts") / F.col("items_of_first")).cast("int"))
    counted = documents.select("document", "doc_id", "n_words", covered.alias("n_hit"), F.array_sort("item_ids").alias("item_ids"), F.explode(copies))
    return counted.select(
        "document",
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        "item_ids",
        ((F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of the whole documents table, with a digest of the items found."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
