"""Counts of word windows in bounded memory: burstable hash tables under a shallow trie of word numbers.

A window is a row of word numbers.  All windows start out in one hash table.
When it grows too large it bursts: first words with many windows get a table
of their own, for the rest of those windows, which can burst in turn.  When
the whole trie is too large, its largest subtrees are handed out and forgotten.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

NUMBER = np.dtype("<u4")

# Windows in a table before it bursts, and those a first word needs for its own table.
TABLE_LIMIT, OWN_LIMIT = 100_000, 2_000


def _keys(windows: np.ndarray) -> list[bytes]:
    """The bytes of each window, by which a table knows it."""
    return np.ascontiguousarray(windows).view(f"V{windows.shape[1] * NUMBER.itemsize}").ravel().tolist()


def _table(windows: np.ndarray, counts: np.ndarray) -> Counter[bytes]:
    return Counter(dict(zip(_keys(windows), counts.tolist(), strict=True)))


class PhraseTrie:
    """How often each window of ``width`` numbers was added; of a subtree, ``width`` leaves out the words above it."""

    def __init__(self, width: int):
        self.width, self.table = width, Counter()
        self.below: dict[int, PhraseTrie] = {}
        self.limit = TABLE_LIMIT

    def add(self, windows: np.ndarray) -> None:
        """Counts the rows of ``windows``."""
        if self.below:
            own = np.isin(windows[:, 0], np.fromiter(self.below, NUMBER, len(self.below)))
            inner, windows = windows[own], windows[~own]
            inner = inner[np.argsort(inner[:, 0], kind="stable")]
            starts = np.flatnonzero(np.diff(inner[:, 0], prepend=NUMBER.type(0) if not len(inner) else ~inner[0, 0]))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(inner)]):
                self.below[int(inner[start, 0])].add(inner[start:end, 1:])
        self.table.update(_keys(windows))
        if len(self.table) > self.limit and self.width > 1:
            self._burst()

    def _burst(self) -> None:
        windows, counts = self._own()
        order = np.argsort(windows[:, 0], kind="stable")
        windows, counts = windows[order], counts[order]
        words, starts, held = np.unique(windows[:, 0], return_index=True, return_counts=True)
        large = held > OWN_LIMIT
        for word, start, end in zip(words[large].tolist(), starts[large].tolist(), (starts + held)[large].tolist(), strict=True):
            self.below[word] = PhraseTrie(self.width - 1)
            self.below[word].table = _table(windows[start:end, 1:], counts[start:end])
        left = np.repeat(~large, held)
        self.table = _table(windows[left], counts[left])
        # What is left has rare first words; it is looked through again once it has doubled.
        self.limit = max(TABLE_LIMIT, 2 * len(self.table))

    def _emptied(self) -> PhraseTrie:
        """A trie without windows that has tables for the same words."""
        trie = PhraseTrie(self.width)
        trie.below = {word: subtree._emptied() for word, subtree in self.below.items()}
        return trie

    def __len__(self) -> int:
        return len(self.table) + sum(map(len, self.below.values()))

    def _own(self) -> tuple[np.ndarray, np.ndarray]:
        windows = np.frombuffer(b"".join(self.table), NUMBER).reshape(-1, self.width)
        return windows, np.fromiter(self.table.values(), np.int64, len(self.table))

    def _all(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield self._own()
        for word, subtree in self.below.items():
            for windows, counts in subtree._all():
                yield np.insert(windows, 0, word, axis=1), counts

    def take(self, at_most: int) -> tuple[np.ndarray, np.ndarray]:
        """Removes whole subtrees, the largest first, until ``at_most`` windows are held: those removed in order, and their counts."""
        taken, held = PhraseTrie(self.width), len(self)
        for word, subtree in sorted(self.below.items(), key=lambda item: len(item[1]), reverse=True):
            if held > at_most:
                taken.below[word], self.below[word] = subtree, subtree._emptied()
                held -= len(subtree)
        if held > at_most:
            taken.table, self.table, self.limit = self.table, taken.table, TABLE_LIMIT
        windows, counts = (np.concatenate(parts) for parts in zip(*taken._all(), strict=True))
        order = np.lexsort(windows.T[::-1])
        return windows[order], counts[order]


def prefix_totals(windows: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct first ``length`` numbers of ordered windows, and the sum of their counts."""
    starts = np.ones(len(windows), bool)
    starts[1:] = (windows[1:, :length] != windows[:-1, :length]).any(axis=1)
    first = np.flatnonzero(starts)
    return windows[first, :length], np.add.reduceat(counts, first) if len(first) else counts
