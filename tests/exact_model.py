"""A small exact model of the keyword recursion, in plain Python fractions.

Used by the tests as a brute-force check of the distributed operators.
"""

from __future__ import annotations

import math
from fractions import Fraction

TELEPORT = Fraction(15, 100)
DAMPING = Fraction(85, 100)


def pairs(words: list[str], window: int) -> list[tuple[str, str]]:
    return [(words[i], words[i + d]) for i in range(len(words)) for d in range(1, window) if i + d < len(words)]


def scores(edges: set[tuple[str, str]], iterations: int) -> dict[str, Fraction]:
    out: dict[str, set[str]] = {}
    for src, dst in edges:
        out.setdefault(src, set()).add(dst)
    ranks = {u: Fraction(1) for u in out}
    for _ in range(iterations):
        received: dict[str, Fraction] = {}
        for u, score in ranks.items():
            for v in out.get(u, ()):
                received[v] = received.get(v, Fraction(0)) + score / len(out[u])
        ranks = {v: TELEPORT + DAMPING * s for v, s in received.items()}
    return ranks


def keywords(words: list[str], window: int, iterations: int, k: int) -> list[tuple[str, float]]:
    ranked = scores(set(pairs(words, window)), iterations)

    def key(item):
        return (-math.floor(float(item[1]) * 1e6 + 0.5001), item[0])

    return [(w, float(s)) for w, s in sorted(ranked.items(), key=key)[: max(k, 0)]]
