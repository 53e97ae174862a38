"""Byte-pair merging of many words at once, with a segment tree over the ranks of adjacent pairs.

Each word has a tree whose leaves hold, for each symbol, the rank of the pair
it forms with the next symbol, and its place.  The root is then the leftmost
pair of the lowest rank.  A merge changes three leaves, whose paths to the
root are updated in logarithmic time, until no pair of the word can merge.
The trees of equally wide words lie in one array, so one numpy step merges
one pair in every word.
"""

from __future__ import annotations

import numpy as np

NONE = np.iinfo(np.int64).max

# Leaves of all the trees worked on at once.
LEAVES_AT_ONCE = 1 << 20


class MergeTable:
    """Ranks of symbol pairs, and the symbol each pair becomes."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int], symbols: int):
        left, right = np.array(pairs, np.int64).reshape(-1, 2).T
        keys = left * symbols + right
        # Of a pair given more than once, the last rank holds.
        last = len(keys) - 1 - np.unique(keys[::-1], return_index=True)[1]
        self.symbols, self.keys, self.ranks = symbols, keys[last], last
        self.merged = np.array(merged, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NONE`` for pairs that do not merge or lack a symbol (below 0)."""
        if not len(self.keys):
            return np.full(left.shape, NONE)
        wanted = left * self.symbols + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = (self.keys[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], NONE)


def merge_words(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Merges every word: the symbols left of all words in a row, and how many each word has.

    ``symbols`` holds the words one after another, ``lengths`` their lengths.
    """
    starts = np.cumsum(lengths) - lengths
    results = np.full(len(symbols), -1, np.int64)
    widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    for width in np.unique(widths[lengths > 1]):
        own = np.flatnonzero((widths == width) & (lengths > 1))
        rows = max(1, LEAVES_AT_ONCE // int(width))
        for at in range(0, len(own), rows):
            words = own[at : at + rows]
            places = starts[words, None] + np.arange(width)
            inside = np.arange(width) < lengths[words, None]
            grid = np.where(inside, symbols[np.minimum(places, len(symbols) - 1)], -1)
            merged = _merge_grid(grid, table)
            results[places[inside]] = merged[inside]
    single = starts[lengths == 1]
    results[single] = symbols[single]
    kept = results >= 0
    counted = np.concatenate(([0], np.cumsum(kept)))
    return results[kept], counted[starts + lengths] - counted[starts]


def _merge_grid(grid: np.ndarray, table: MergeTable) -> np.ndarray:
    """``grid`` has a word in each row, filled up with -1; merged symbols leave -1 behind."""
    rows, width = grid.shape
    # One more column on each side takes what a word's ends have no neighbour for.
    symbols = np.full((rows, width + 2), -1, np.int64)
    symbols[:, 1:-1] = grid
    symbols = symbols.reshape(-1)
    after = np.tile(np.arange(1, width + 3), (rows, 1)).reshape(-1)
    before = np.tile(np.arange(-1, width + 1), (rows, 1)).reshape(-1)

    tree = np.full((rows, 2 * width), NONE, np.int64)
    ranks = table.rank(grid[:, :-1], grid[:, 1:])
    tree[:, width : 2 * width - 1] = np.where(ranks < NONE, ranks * width + np.arange(width - 1), NONE)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    tree = tree.reshape(-1)

    active = np.arange(rows)
    while True:
        lowest = tree[active * 2 * width + 1]
        active, lowest = active[lowest < NONE], lowest[lowest < NONE]
        if not len(active):
            return symbols.reshape(rows, width + 2)[:, 1:-1]
        row = active * (width + 2)
        place = lowest % width + 1
        gone = after[row + place]
        following, previous = after[row + gone], before[row + place]
        symbols[row + place] = table.merged[lowest // width]
        symbols[row + gone] = -1
        after[row + place] = following
        before[row + np.minimum(following, width + 1)] = place

        now = symbols[row + place]
        right = table.rank(now, symbols[row + np.minimum(following, width + 1)])
        left = table.rank(symbols[row + np.maximum(previous, 0)], now)
        root = active * 2 * width
        tree[root + width + gone - 1] = NONE
        tree[root + width + place - 1] = np.where(right < NONE, right * width + place - 1, NONE)
        has_left = previous >= 1
        left_leaf = np.where(has_left, width + previous - 1, width + place - 1)
        tree[root[has_left] + left_leaf[has_left]] = np.where(left < NONE, left * width + previous - 1, NONE)[has_left]

        roots = np.concatenate((root, root, root))
        nodes = np.concatenate((width + gone - 1, width + place - 1, left_leaf))
        level = width
        while level > 1:
            nodes = nodes >> 1
            tree[roots + nodes] = np.minimum(tree[roots + 2 * nodes], tree[roots + 2 * nodes + 1])
            level //= 2
