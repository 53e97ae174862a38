"""Phrase collocations: word sequences that occur more often than their parts would meet by chance.

Phrases are counted per language in two passes over all texts.  Each task
counts word windows in a trie (see ``phrase_trie``) and hands its subtrees on
as sorted runs.  These are cut by the phrases' first words into partitions, in
which Spark adds them up.

1. The first pass counts single words and pairs.
2. A longer phrase cannot be frequent unless all pairs in it are.  The second
   pass counts only phrases of frequent pairs.  It knows the pairs by a filter
   of fixed size.  A pair can pass it by chance, which costs work but changes
   no count.

Every frequent phrase is then joined with its parts to be scored.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keygraph.llm.common import bounded_slices, map_batches, read_table
from keygraph.llm.phrase_trie import NUMBER, PhraseTrie, prefix_totals
from keygraph.session import materialize

LONGEST_PHRASE = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"

# Marks that end a piece of text all become this one, which no word holds.
MARK = b"."
SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 9 * MARK)

# Bytes of text read at once (or one longer document), and windows and words held in a task.
BYTES_AT_ONCE = 4 << 20
WINDOWS_HELD, WORDS_HELD = 1_000_000, 500_000

# Each language's phrases are ranked in this many shares before the best of all shares are.
SHARES = 256

# Phrases are dealt to this many partitions by their first words.
PARTITIONS, DEALT_WORDS = 2048, 3

# The filter of frequent pairs: its bits and the bits of each stored part; and what spreads the words' checksums.
FILTER_BITS, PART_BITS, SPREAD = 1 << 25, 1 << 15, 1_000_003


class PhraseCounter:
    """Counts the phrases of ``shortest`` to ``longest`` words in a task's texts."""

    def __init__(self, shortest: int, longest: int, pairs: np.ndarray | None):
        self.shortest, self.longest, self.pairs = shortest, longest, pairs
        self._forget()

    def _forget(self) -> None:
        # A window starts with the number of its language and ends in zeros.
        self.trie = PhraseTrie(1 + self.longest)
        self.languages, self.numbers = defaultdict(), defaultdict()
        for numbers in (self.languages, self.numbers):
            numbers.default_factory = numbers.__len__
        self.numbers[MARK]
        self.checksums = np.zeros(0, np.int64)

    def add(self, language: str, texts: list[bytes]) -> Iterator[dict]:
        """Counts the phrases of the texts; yields counts when too many are held."""
        words = MARK.join(texts).translate(SIGNS).replace(MARK, b" " + MARK + b" ").split()
        line = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = list(islice(self.numbers, len(self.checksums), None))
        self.checksums = np.append(self.checksums, np.fromiter(map(zlib.crc32, new), np.int64, len(new)))
        line = np.append(line, np.zeros(self.longest, np.int64))
        goes_on = (line[:-1] > 0) & (line[1:] > 0)
        if self.pairs is not None:
            place = _pair_place(self.checksums[line[:-1]], self.checksums[line[1:]], zlib.crc32(language.encode()))
            goes_on &= self.pairs[place >> 3] >> (place & 7) & 1 == 1
        count = len(words)
        windows = np.zeros((count, 1 + self.longest), NUMBER)
        windows[:, 0], windows[:, 1], whole = self.languages[language], line[:count], line[:count] > 0
        for at in range(1, self.longest):
            whole = whole & goes_on[at - 1 : at - 1 + count]
            windows[:, 1 + at] = np.where(whole, line[at : at + count], 0)
        self.trie.add(windows[windows[:, max(self.shortest, 1)] > 0])
        if len(self.numbers) > WORDS_HELD:
            yield from self.rest()
            self._forget()
        elif len(self.trie) > WINDOWS_HELD:
            yield from self._runs(WINDOWS_HELD // 2)

    def rest(self) -> Iterator[dict]:
        """The counts still held."""
        yield from self._runs(0)

    def _runs(self, windows_left: int) -> Iterator[dict]:
        """Subtrees as sorted runs, one for each language and partition."""
        windows, counts = self.trie.take(windows_left)
        words = pa.array(list(self.numbers), pa.binary()).cast(pa.string())
        for length in range(self.shortest, self.longest + 1):
            phrases, totals = prefix_totals(windows, counts, 1 + length)
            whole = phrases[:, length] > 0 if length else np.ones(len(phrases), bool)
            phrases, totals = phrases[whole], totals[whole]
            part = np.zeros(len(phrases), np.int64)
            for column in phrases.T[1 : 1 + DEALT_WORDS]:
                part = (part * SPREAD + self.checksums[column]) % PARTITIONS
            run = phrases[:, 0].astype(np.int64) * PARTITIONS + part
            order = np.argsort(run, kind="stable")
            own, sizes = np.unique(run, return_counts=True)
            ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            columns = [words.take(pa.array(column)) for column in phrases[order, 1:].T]
            texts = pc.binary_join_element_wise(*columns, " ") if length else pa.array([""] * len(order))
            yield {
                "lang": pa.array(list(self.languages), pa.string()).take(pa.array(own // PARTITIONS)),
                "part": own % PARTITIONS,
                "phrases": pa.ListArray.from_arrays(ends, texts),
                "counts": pa.ListArray.from_arrays(ends, pa.array(totals[order])),
            }


def _pair_place(first: Column | np.ndarray, second: Column | np.ndarray, language: Column | int) -> Column | np.ndarray:
    """The bit of the filter that stands for a pair, from the checksums of its words and its language."""
    return (first * SPREAD + second + language) % FILTER_BITS


def count_phrases(docs: DataFrame, shortest: int, longest: int, pairs: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, n``: how often each phrase of ``shortest`` to ``longest`` words occurs in each language.

    The phrase of no words is empty, and counts all words.  With ``pairs``, a
    filter from ``pair_filter``, phrases that hold another pair can be missing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counter = PhraseCounter(shortest, longest, pairs)
        for whole in batches:
            for batch in bounded_slices(whole, "text", BYTES_AT_ONCE):
                texts = defaultdict(list)
                for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                    texts[language].append(text)
                for language, own in texts.items():
                    yield from counter.add(language, own)
        yield from counter.rest()

    language = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    texts = docs.select(language, F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    runs = map_batches(texts, run, "lang string, part long, phrases array<string>, counts array<long>")
    phrases = runs.repartition("lang", "part").select("lang", "part", F.inline(F.arrays_zip("phrases", "counts")))
    merged = phrases.groupBy("lang", "part", F.col("phrases").alias("phrase")).agg(F.sum("counts").alias("n"))
    return merged.select("lang", "phrase", "n")


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A filter of fixed size that all phrases of two words in ``pairs`` (``lang, phrase``) pass."""
    words = F.split("phrase", " ")

    def checksum(text: Column) -> Column:
        return F.crc32(text.cast("binary"))

    # Places are counted from 1 in Spark's bitmaps.
    place = _pair_place(checksum(words[0]), checksum(words[1]), checksum(F.col("lang"))) + 1
    parts = pairs.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    size = PART_BITS // 8
    for part, content in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).toLocalIterator():
        bits[(part - 1) * size : part * size] = np.frombuffer(content, np.uint8)
    return bits


def _with_parts(frequent: DataFrame) -> DataFrame:
    """Each frequent phrase of two words or more with each part that a cut makes: ``lang, phrase, a, size, cut, part, part_n``.

    ``cut`` is the number of words before the cut, negative for the part behind it.
    """
    words = F.split("phrase", " ")
    phrases = frequent.withColumn("words", words).select("lang", "phrase", F.col("n").alias("a"), "words", F.size("words").alias("size"))
    cuts = F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda cut: F.array(
            F.struct(cut.alias("cut"), F.array_join(F.slice("words", F.lit(1), cut), " ").alias("part")),
            F.struct((-cut).alias("cut"), F.array_join(F.slice("words", cut + 1, F.col("size")), " ").alias("part")),
        ),
    )
    parts = phrases.where("size > 1").select("lang", "phrase", "a", "size", F.inline(F.flatten(cuts)))
    return parts.join(frequent.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n")), ["lang", "part"])


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Reads ``text`` and ``lang``.  A-Z count as small letters, and phrases do
    not reach over the marks ``.,;:!?`` or line ends.  A phrase has 2 to 5
    words and occurs ``a >= least`` times among the language's ``n`` words.
    Cut in two, its parts occur ``l`` and ``r`` times, and its score is
    1000 * a * n / (l * r), rounded down, for the cut where that is least (of
    equal ones the first).  Phrases that never occur outside one longer
    phrase are left out.  ``best`` phrases of each language are returned, in
    order of score, then count, then text.

    Rows without a language count as language ``und``.  Null and empty texts
    have no phrases.  Rows that repeat count each time.
    """
    stored = materialize(count_phrases(docs, 0, 2).where((F.col("n") >= least) | (F.col("phrase") == "")))
    totals = stored.where("phrase = ''").select("lang", F.col("n").alias("total"))
    short = stored.where((F.col("phrase") != "") & (F.col("n") >= least))
    pairs = pair_filter(short.where(F.contains("phrase", F.lit(" "))))
    long = materialize(count_phrases(docs, 3, LONGEST_PHRASE, pairs).where(F.col("n") >= least))
    parts = materialize(_with_parts(short.unionByName(long)))

    # What a longer phrase of the same count holds is held by one with a single word more.
    within = parts.where("size > 2 AND (cut = size - 1 OR cut = -1) AND a >= part_n")
    within = within.select("lang", F.col("part").alias("phrase")).distinct()
    phrases = parts.join(within, ["lang", "phrase"], "left_anti").groupBy("lang", "phrase", "a", "size")
    phrases = phrases.agg(F.map_from_entries(F.collect_list(F.struct("cut", "part_n"))).alias("parts")).join(totals, "lang")
    scored = F.expr(
        """
        array_min(transform(sequence(1, size - 1), cut -> struct(
            (cast(1000 * a AS decimal(22, 0)) * cast(total AS decimal(19, 0)))
                div (cast(parts[cut] AS decimal(19, 0)) * cast(parts[-cut] AS decimal(19, 0))) AS score,
            cut, parts[cut] AS l, parts[-cut] AS r)))
        """
    )
    ranked = phrases.select("lang", "phrase", "a", "total", scored.alias("found")).select("lang", "phrase", "a", "total", "found.*")
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language of the whole documents table."""
    return find_collocations(read_table(spark, data_dir, "documents"))
