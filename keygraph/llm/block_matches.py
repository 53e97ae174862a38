"""Exact matching of blocks in the text that follows them, by number-theoretic transforms.

The sum of squared differences between a block and the text at each distance
is zero where the block occurs again.  Its products are one convolution per
block, taken in whole numbers modulo a prime, so nothing is rounded.  A sum
may also be a multiple of the prime; callers compare the words of a match.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# 15 * 2**27 + 1, which has roots of unity for transforms of up to 2**27 numbers, and a generator of all of them.
PRIME, GENERATOR = 2013265921, 31

# Numbers transformed at once.
NUMBERS_AT_ONCE = 1 << 19


def _reduced(values: np.ndarray) -> np.ndarray:
    return values - values // PRIME * PRIME


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.int64)
    while len(powers) < size // 2:
        powers = np.concatenate((powers, _reduced(powers * pow(root, len(powers), PRIME))))
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack((_reduced(low + high), _reduced((low - high + PRIME) * _roots(2 * half, False))), axis=2)
        half //= 2
    return rows.reshape(count, size)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are given."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], _reduced(pairs[:, :, 1] * _roots(2 * half, True))
        rows = np.stack((_reduced(low + high), _reduced(low - high + PRIME)), axis=2)
        half *= 2
    return _reduced(rows.reshape(count, size) * pow(size, -1, PRIME))


def next_occurrences(values: np.ndarray, blocks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks occur again, and how much further on: all distances from ``length`` to ``2 * length - 1``.

    Block ``b`` is the ``length`` (a power of two) values from ``b * length`` on.
    ``values`` are not negative, and end with at least three blocks of
    numbers that stand nowhere else.
    """
    found = []
    rows = max(1, NUMBERS_AT_ONCE // (4 * length))
    for at in range(0, len(blocks), rows):
        own = blocks[at : at + rows]
        window = _reduced(values[own[:, None] * length + np.arange(3 * length)])
        block = window[:, :length]
        padded = np.zeros((2, len(own), 4 * length), np.int64)
        padded[0, :, :length], padded[1, :, : 3 * length] = block[:, ::-1], window
        products = transform_back(_reduced(transform(padded[0]) * transform(padded[1])))[:, 2 * length - 1 : 3 * length - 1]
        squares = np.cumsum(_reduced(window * window), axis=1)
        later = squares[:, 2 * length - 1 : 3 * length - 1] - squares[:, length - 1 : 2 * length - 1]
        row, distance = np.nonzero(_reduced(squares[:, length - 1 : length] + later + 2 * (PRIME - products)) == 0)
        found.append((own[row], distance + length))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))
