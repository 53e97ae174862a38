"""The keyword job as compositions of the operators.

``extract_keywords`` runs the whole job over ``documents(doc_id, text)``:
lines, tokens, tags, candidates (NN and JJ by default), window pairs, edges,
the fixed-step rank recursion and the k best words of each document.  Each
stage can also be entered directly: from tagged tokens, from candidate
sequences, or from edges.

Defaults follow the job's example run: window 4, 2 iterations, k 5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.functions.text import norm_tag, trim_space
from keygraph.operators.graph import SMALL_GRAPH_EDGES, distinct_edges, pagerank, window_pairs
from keygraph.operators.ordinal import GATHERED_ROWS, GROUP_ROW_LIMIT, dense_ordinal, gather_groups
from keygraph.operators.phrases import keyphrases
from keygraph.operators.ranking import top_k
from keygraph.operators.tagging import (
    DEFAULT_TAGS,
    clean_lexicon,
    clean_tag_weights,
    filter_candidates,
    pos_tag_lexicon,
    pos_tag_model,
)
from keygraph.operators.text import listed_tokens, split_lines, token_rows
from keygraph.session import materialize
from keygraph.sources.corpus import balanced

WINDOW = 4
ITERATIONS = 2
K = 5
# Characters of text that one partition should hold when documents are gathered.
GATHERED_CHARS = 4_000_000


def tag_documents(
    documents: DataFrame,
    lexicon: DataFrame | None = None,
    weights: DataFrame | None = None,
    keys: Sequence[str] = ("doc_id",),
    clean: bool = True,
    spread: bool = True,
) -> DataFrame:
    """``(*keys, line_no, tok_no, token, tag)`` for every token.

    Tags come from the weight model when ``weights`` is given, else from the
    lookup tagger with ``lexicon``.  With ``clean=True`` the raw word list or
    weight table is cleaned first.  Null text is an empty document.  With
    ``spread=False`` documents are tagged in the partitions they are in.
    """
    keys = list(keys)
    docs = documents.select(*keys, "text")
    docs = balanced(docs) if spread else docs
    lines, columns = split_lines(docs, keys), [*keys, "line_no", "tok_no", "token", "tag"]
    if weights is not None:
        weights = clean_tag_weights(weights) if clean else weights
        return pos_tag_model(listed_tokens(lines, keys), weights, keys).select(columns)
    if lexicon is None:
        raise ValueError("pass a lexicon or tag weights")
    tokens = token_rows(listed_tokens(lines, keys), keys, following=False)
    return pos_tag_lexicon(tokens, clean_lexicon(lexicon) if clean else lexicon, keys).select(columns)


def gather_documents(documents: DataFrame, keys: Sequence[str] = ("doc_id",)) -> tuple[DataFrame, bool]:
    """``(*keys, text)`` with each document in one partition, and whether that was done.

    It isn't if one task should not order and rank the longest document alone.
    """
    length = F.coalesce(F.char_length("text"), F.lit(0))
    return gather_groups(documents.select(*keys, "text"), keys, length, GATHERED_CHARS, 2 * GROUP_ROW_LIMIT)


def candidates_from_documents(
    documents: DataFrame,
    lexicon: DataFrame | None = None,
    weights: DataFrame | None = None,
    tags: Sequence[str] = DEFAULT_TAGS,
    keys: Sequence[str] = ("doc_id",),
    gathered: bool = False,
    dense: bool = True,
) -> DataFrame:
    """``(*keys, pos, word)``: the candidate sequence of every document.

    ``gathered`` documents (see ``gather_documents``) are numbered where they
    are.  Otherwise the candidates are stored, and long documents numbered in blocks.
    ``dense`` is as in ``filter_candidates``.
    """
    tagged = tag_documents(documents, lexicon, weights, keys, spread=not gathered)
    limit = None if gathered else GROUP_ROW_LIMIT
    # Tags of a cleaned lexicon and of the fallback rules have no white space or small letters.
    return filter_candidates(tagged, tags, keys, store=not gathered, group_limit=limit, dense=dense, normal=weights is None)


def clean_candidate_words(candidates: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """A stored candidate table made ready for pairing.

    Repeated ``(*keys, pos)`` rows count once, words are trimmed, null and
    blank words dropped (case kept), and the remaining words are renumbered
    0, 1, 2, ... in ``pos`` order.
    """
    return gather_candidate_words(candidates, keys)[0]


def gather_candidate_words(
    candidates: DataFrame, keys: Sequence[str] = ("doc_id",), window: int = 2, part_size: int = GATHERED_ROWS
) -> tuple[DataFrame, bool]:
    """``clean_candidate_words`` with each document in one partition, and whether that was done.

    It isn't if the longest document has more edges of this ``window`` than
    one task should rank.
    """
    keys = list(keys)
    limit = min(GROUP_ROW_LIMIT, SMALL_GRAPH_EDGES // max(window - 1, 1))
    candidates, gathered = gather_groups(candidates.select(*keys, "pos", "word"), keys, None, part_size, limit)
    kept = (
        candidates.select(*keys, "pos", trim_space(F.col("word")).alias("word"))
        .where(F.col("word").isNotNull() & (F.length("word") > 0))
        .dropDuplicates([*keys, "pos"])
    )
    limit = None if gathered else GROUP_ROW_LIMIT
    numbered = dense_ordinal(kept.withColumnRenamed("pos", "_given"), keys, ["_given"], out="pos", group_limit=limit)
    return numbered.select(*keys, "pos", "word"), gathered


def edges_from_candidates(
    candidates: DataFrame, window: int = WINDOW, keys: Sequence[str] = ("doc_id",), small: bool = False
) -> DataFrame:
    """``(*keys, src, dst)``: the distinct window edges of each candidate sequence; ``small`` as in ``window_pairs``."""
    return distinct_edges(window_pairs(candidates, window, keys, small=small), keys)


def scores_from_candidates(
    candidates: DataFrame,
    window: int = WINDOW,
    iterations: int = ITERATIONS,
    keys: Sequence[str] = ("doc_id",),
    small: bool = False,
) -> DataFrame:
    """``(*keys, word, score)`` of each candidate sequence; ``small`` as in ``window_pairs``."""
    return pagerank(edges_from_candidates(candidates, window, keys, small), iterations, keys, small=small)


def keywords_from_candidates(
    candidates: DataFrame,
    window: int = WINDOW,
    iterations: int = ITERATIONS,
    k: int = K,
    keys: Sequence[str] = ("doc_id",),
    small: bool = False,
) -> DataFrame:
    """``(*keys, rank, word, score)``: the k best words of each candidate sequence; ``small`` as in ``window_pairs``."""
    return top_k(scores_from_candidates(candidates, window, iterations, keys, small), k, keys)


def extract_keywords(
    documents: DataFrame,
    *,
    lexicon: DataFrame | None = None,
    weights: DataFrame | None = None,
    window: int = WINDOW,
    iterations: int = ITERATIONS,
    k: int = K,
    tags: Sequence[str] = DEFAULT_TAGS,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The whole keyword job: ``(*keys, rank, word, score)`` for every document.

    Documents never affect each other, and documents with fewer than two
    candidates have no rows.  Texts are shuffled once, and all steps stay in
    those partitions, unless a document is too long for one task.
    """
    documents, gathered = gather_documents(documents, keys)
    # Wide windows give a long document more edges than one task should rank.
    small = gathered and window <= 4 * WINDOW
    candidates = candidates_from_documents(documents, lexicon, weights, tags, keys, gathered, dense=not small)
    return keywords_from_candidates(candidates, window, iterations, k, keys, small)


def extract_keyphrases(
    documents: DataFrame,
    *,
    lexicon: DataFrame | None = None,
    weights: DataFrame | None = None,
    window: int = WINDOW,
    iterations: int = ITERATIONS,
    k: int = K,
    tags: Sequence[str] = DEFAULT_TAGS,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The phrases that each document's keywords form: ``(*keys, phrase, words, occurrences, best_rank)``.

    Keywords are those of ``extract_keywords``; see ``keyphrases`` for what
    counts as a phrase.  The text is tagged once, for both.
    """
    keys = list(keys)
    tagged = tag_documents(documents, lexicon, weights, keys)
    candidates = materialize(
        tagged.where(norm_tag(F.col("tag")).isin(*[tag.upper() for tag in tags])).select(*keys, "line_no", "tok_no", "token", "tag")
    )
    words = filter_candidates(candidates, tags, keys)
    return keyphrases(candidates, keywords_from_candidates(words, window, iterations, k, keys), keys)
