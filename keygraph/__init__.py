"""keygraph: keyword extraction over large text collections, as Spark DataFrame jobs.

A corpus is read into ``documents(doc_id, text)``, split into lines and tokens,
tagged with parts of speech, reduced to an ordered sequence of candidate words
(singular nouns and plain adjectives by default), linked into a directed
co-occurrence graph per document and ranked with a fixed number of damped
rank-propagation steps.  The best words of each document are its keywords.

Every step is a function from DataFrame to DataFrame, so the whole corpus runs
as one distributed plan keyed by ``doc_id``; no document data passes through
the Spark driver.
"""

from keygraph.operators.graph import (
    build_adjacency,
    distinct_edges,
    init_ranks,
    out_degrees,
    pagerank,
    pagerank_until_stable,
    rank_contributions,
    update_ranks,
    window_pairs,
)
from keygraph.operators.ordinal import dense_ordinal
from keygraph.operators.ranking import order_by_score, score_margin, sort_by_pair, top_k
from keygraph.operators.tagging import (
    clean_lexicon,
    clean_tag_weights,
    filter_candidates,
    pos_tag_lexicon,
    pos_tag_model,
)
from keygraph.operators.text import split_lines, tokenize

__all__ = [
    "build_adjacency",
    "clean_lexicon",
    "clean_tag_weights",
    "dense_ordinal",
    "distinct_edges",
    "init_ranks",
    "order_by_score",
    "out_degrees",
    "pagerank",
    "pagerank_until_stable",
    "pos_tag_lexicon",
    "pos_tag_model",
    "rank_contributions",
    "score_margin",
    "sort_by_pair",
    "split_lines",
    "tokenize",
    "top_k",
    "update_ranks",
    "window_pairs",
]
