"""Suffix arrays of byte strings in numpy, ordered by their first bytes up to a given depth."""

from __future__ import annotations

import numpy as np

# Positions of one lane, which Kasai's walk visits one after another; all lanes move together.
LANE = 64


def leading_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, in the order of the bytes; zeros follow the end."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = np.zeros(len(text), np.uint64)
    for at in range(8):
        words = (words << np.uint64(8)) | padded[at : at + len(text)]
    return words


def suffix_array(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of the ``depth`` bytes that start there, by Larsson and Sadakane's refinement.

    Also gives each position the number of its group: positions with the same
    ``depth`` bytes share one.

    Suffixes start in groups of equal leading words.  Each round sorts the
    members of the groups left by the groups that stand further on in the
    text, which doubles the bytes compared.  Groups of one are never touched
    again.
    """
    count = len(words)
    order = np.argsort(words)
    ordered = words[order]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    # A group's number is the place of its first member; past the end, all are one group before the others.
    group = np.zeros(count + depth, np.int64)
    group[order] = np.maximum.accumulate(np.where(first, np.arange(count), 0)) + 1
    reach = 8
    while reach < depth:
        step = min(reach, depth - reach)
        open_places = np.flatnonzero(~(first & np.concatenate((first[1:], [True]))))
        if not len(open_places):
            break
        members = order[open_places]
        keys = group[members] * (count + 1) + group[members + step]
        sorting = np.argsort(keys)
        members, keys = members[sorting], keys[sorting]
        order[open_places] = members
        changes = np.concatenate(([True], keys[1:] != keys[:-1]))
        first[open_places] = changes
        group[members] = np.maximum.accumulate(np.where(changes, open_places, 0)) + 1
        reach += step
    return order, group[:count]


def common_prefixes(words: np.ndarray, order: np.ndarray, group: np.ndarray, limit: int) -> np.ndarray:
    """For each place in ``order``, the bytes its suffix shares with the one before it, up to ``limit``, by Kasai's walk.

    In text order the shared length falls by at most one from a position to
    the next, so each comparison starts where the last one ended.  That only
    holds between suffixes in full order.  Those that share ``limit`` bytes
    are in none, but have a group in common; after the last of them the
    comparison starts anew.
    """
    count = len(order)
    before = np.full(count, -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate((words, np.zeros(limit + 8, np.uint64)))
    shared = np.zeros(count, np.int64)
    starts = np.arange(0, count, LANE)
    length = np.zeros(len(starts), np.int64)
    for step in range(min(LANE, count)):
        at = starts + step
        at = at[at < count]
        other = before[at]
        length = length[: len(at)]
        length = np.where(length >= limit, 0, np.maximum(length - 1, 0))
        length[group[at] == group[other]] = limit
        length[other < 0] = 0
        lanes = np.flatnonzero((other >= 0) & (length < limit))
        while len(lanes):
            differing = padded[at[lanes] + length[lanes]] ^ padded[other[lanes] + length[lanes]]
            # Whole bytes that agree, from the first one on.
            same = sum((differing < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 57, 8))
            same += differing == 0
            length[lanes] += same
            lanes = lanes[(same == 8) & (length[lanes] < limit)]
        shared[at] = length
    return np.minimum(shared, limit)[order]
