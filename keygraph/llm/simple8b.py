"""Simple-8b coding of unsigned numbers in 64-bit words, coded and read with numpy.

The top four bits of a word, its selector, say how many numbers of which width
the other 60 bits hold, the first number lowest.  A number of more than 60
bits follows whole in the next word after an escape.  Numbers are coded in
blocks; the offsets of the blocks' first words let all of them be packed and
read side by side, or one of them alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024

# (how many numbers, bits of each) by selector; selector 0 is the escape.
LAYOUTS = [
    (1, 64), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6),
    (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
]
ESCAPE = 0
COUNTS = np.array([count for count, _ in LAYOUTS])


def _bit_lengths(numbers: np.ndarray) -> np.ndarray:
    high, low = (numbers >> np.uint64(32)).astype(np.float64), (numbers & np.uint64(0xFFFFFFFF)).astype(np.float64)
    return np.where(high > 0, np.frexp(high)[1] + 32, np.frexp(low)[1]).astype(np.uint8)


def _selectors(numbers: np.ndarray, size: int) -> np.ndarray:
    """The selector that takes the most numbers from each place on; blocks are filled up with zeros."""
    bits = np.zeros((-(-size // BLOCK), BLOCK + 120), np.uint8)
    padded = np.zeros(bits.shape[0] * BLOCK, np.uint8)
    padded[:size] = _bit_lengths(numbers)
    bits[:, :BLOCK] = padded.reshape(-1, BLOCK)
    chosen = np.full((bits.shape[0], BLOCK), ESCAPE, np.uint8)
    widest, reach = bits, 1
    for selector in range(len(LAYOUTS) - 1, ESCAPE, -1):
        count, width = LAYOUTS[selector]
        while reach < count:
            step = min(reach, count - reach)
            ahead = np.zeros_like(widest)
            ahead[:, :-step] = widest[:, step:]
            widest, reach = np.maximum(widest, ahead), reach + step
        chosen[widest[:, :BLOCK] <= width] = selector
    return chosen


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of the numbers, and the place of each block's first word."""
    size = len(numbers)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    numbers = numbers.astype(np.uint64)
    chosen = _selectors(numbers, size)
    blocks = chosen.shape[0]
    ends = np.minimum(size - np.arange(blocks) * BLOCK, BLOCK)
    at, open_blocks, taken = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(open_blocks):
        here = at[open_blocks]
        taken.append(open_blocks * BLOCK + here)
        at[open_blocks] = here + COUNTS[chosen[open_blocks, here]]
        open_blocks = open_blocks[at[open_blocks] < ends[open_blocks]]
    starts = np.sort(np.concatenate(taken))
    selectors = chosen.reshape(-1)[starts]

    escaped = selectors == ESCAPE
    places = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    words[places[escaped] + 1] = numbers[starts[escaped]]
    for selector in np.unique(selectors[~escaped]):
        count, width = LAYOUTS[selector]
        own = selectors == selector
        places_in = starts[own, None] + np.arange(count)
        # A block's last word may reach past its end, where zeros stand.
        inside = places_in < np.minimum((starts[own, None] // BLOCK + 1) * BLOCK, size)
        held = np.where(inside, numbers[np.minimum(places_in, size - 1)], np.uint64(0))
        shifts = (np.arange(count) * width).astype(np.uint64)
        packed = np.bitwise_or.reduce(held << shifts, axis=1) if width else np.zeros(len(held), np.uint64)
        words[places[own]] = packed | (np.uint64(selector) << np.uint64(60))
    return words, places[np.searchsorted(starts, np.arange(blocks) * BLOCK)]


def decode(words: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` numbers that were encoded to ``words`` and ``offsets``."""
    numbers = np.zeros(size, np.uint64)
    if not size:
        return numbers
    selectors = (words >> np.uint64(60)).astype(np.int64)
    # After an escape comes a whole number, which can look like an escape itself:
    # in a run of such words, every second one is a number.
    marks = selectors == ESCAPE
    place = np.arange(len(words))
    run_start = np.maximum.accumulate(np.where(marks, -1, place)) + 1
    escapes = marks & ((place - run_start) % 2 == 0)
    whole = np.concatenate(([False], escapes[:-1]))
    counts = np.where(whole, 0, COUNTS[selectors])

    block = np.searchsorted(offsets, place, side="right") - 1
    before = np.cumsum(counts) - counts
    first = block * BLOCK + before - before[offsets][block]
    limit = np.minimum((block + 1) * BLOCK, size)
    numbers[first[escapes]] = words[np.flatnonzero(escapes) + 1]
    packed = ~whole & ~escapes
    for selector in np.unique(selectors[packed]):
        count, width = LAYOUTS[selector]
        own = np.flatnonzero(packed & (selectors == selector))
        shifts = (np.arange(count) * width).astype(np.uint64)
        held = (words[own, None] >> shifts) & np.uint64((1 << width) - 1)
        places = first[own, None] + np.arange(count)
        inside = places < limit[own, None]
        numbers[places[inside]] = held[inside]
    return numbers
