"""Collinear chaining of seed matches between two word sequences, and alignment of the chains."""

from __future__ import annotations

import numpy as np

#: What each word of a gap between two seeds costs, against one for each word of a seed.
GAP_COST = 0.1
#: A chain is cut where its seeds are farther apart than this many words.
WIDEST_GAP = 64
#: An alignment is not extended past a stretch that loses so many points (a differing word loses two, an equal one wins one).
DROP = 12


class MaxTree:
    """Fenwick tree: largest value, and where it came from, at or before a place."""

    def __init__(self, n: int):
        self.best: list[tuple[float, int]] = [(float("-inf"), -1)] * (n + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            if value > self.best[place]:
                self.best[place] = value
            place += place & -place

    def upto(self, place: int) -> tuple[float, int]:
        found = (float("-inf"), -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(seeds: list[tuple[int, int]], width: int) -> list[list[tuple[int, int]]]:
    """Chains of seeds that advance in both sequences, best first; every seed is in at most one.

    ``seeds``: places in either sequence where the same ``width`` words start.
    """
    seeds = sorted(set(seeds))
    places = {q: k for k, q in enumerate(sorted({q for _, q in seeds}))}
    tree, score, back = MaxTree(len(places)), [], []
    waiting: list[tuple[int, tuple[float, int]]] = []  # seeds at the same place can't follow each other
    for i, (p, q) in enumerate(seeds):
        if waiting and seeds[i - 1][0] != p:
            for place, value in waiting:
                tree.put(place, value)
            waiting = []
        value, before = tree.upto(places[q])
        value -= GAP_COST * (p + q)
        score.append(width + max(0.0, value))
        back.append(before if value > 0 else -1)
        waiting.append((places[q], (score[i] + GAP_COST * (p + q), i)))
    out, used = [], [False] * len(seeds)
    for i in sorted(range(len(seeds)), key=lambda k: -score[k]):
        chain: list[tuple[int, int]] = []
        while i >= 0 and not used[i]:
            used[i] = True
            if chain and max(chain[-1][0] - seeds[i][0], chain[-1][1] - seeds[i][1]) > WIDEST_GAP:
                out.append(chain[::-1])
                chain = []
            chain.append(seeds[i])
            i = back[i]
        if chain:
            out.append(chain[::-1])
    return out


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & where.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _extension(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two sequences stay alike from their starts on, and the equal words there."""
    n = min(len(a), len(b))
    same = a[:n] == b[:n]
    points = np.cumsum(np.where(same, 1, -2))
    lost = np.flatnonzero(np.maximum.accumulate(np.maximum(points, 0)) - points >= DROP)
    points = points[: lost[0]] if len(lost) else points
    if not len(points) or points.max() <= 0:
        return 0, 0
    end = int(points.argmax()) + 1
    return end, int(same[:end].sum())


def align(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]], width: int) -> tuple[int, int, int, int, int]:
    """Start and end in ``a`` and in ``b`` of the passage around a chain, and its number of equal words."""
    p, q = chain[0]
    left, equal = _extension(a[:p][::-1], b[:q][::-1])
    start, other = p - left, q - left
    equal += width
    for (p, q), (next_p, next_q) in zip(chain, chain[1:], strict=False):
        if next_p - p == next_q - q:
            gap = slice(width, next_p - p)
            equal += int((a[p:next_p][gap] == b[q:next_q][gap]).sum()) + min(width, next_p - p)
        else:
            equal += common_words(a[p + width : next_p].tolist(), b[q + width : next_q].tolist()) + min(width, next_p - p, next_q - q)
    p, q = chain[-1][0] + width, chain[-1][1] + width
    right, more = _extension(a[p:], b[q:])
    return start, p + right, other, q + right, equal + more


def _columns(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]], width: int) -> np.ndarray:
    """The alignment along a chain, from start to end: words of ``a``, words of ``b`` and equal words of each column."""

    def side_by_side(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.stack([np.ones(len(x), np.int64), np.ones(len(x), np.int64), x == y], axis=1)

    p, q = chain[0]
    n = min(p, q)
    out = [side_by_side(a[p - n : p], b[q - n : q])]
    for (p, q), (next_p, next_q) in zip(chain, chain[1:], strict=False):
        if next_p - p != next_q - q:
            n = min(width, next_p - p, next_q - q)
            x, y = a[p + n : next_p], b[q + n : next_q]
            left, _ = _extension(x, y)
            right, _ = _extension(x[left:][::-1], y[left:][::-1])
            inner_x, inner_y = x[left : len(x) - right], y[left : len(y) - right]
            out += [side_by_side(a[p : p + n + left], b[q : q + n + left]), np.array([[len(inner_x), len(inner_y), common_words(inner_x.tolist(), inner_y.tolist())]])]
            p, q = next_p - right, next_q - right
        out.append(side_by_side(a[p:next_p], b[q:next_q]))
    p, q = chain[-1]
    n = min(len(a) - p, len(b) - q)
    return np.concatenate([*out, side_by_side(a[p : p + n], b[q : q + n])])


def stretches(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]], width: int, min_words: int, percent: int) -> list[tuple[int, int, int, int, int]]:
    """The passages along a chain, as :func:`align` gives them, that have ``min_words`` words of which ``percent`` are equal.

    The whole chain if it is such a passage; else the longest part that is one, and those before and after it.
    """
    start, end, other, other_end, equal = whole = align(a, b, chain, width)
    if end - start >= min_words and 100 * equal >= percent * max(end - start, other_end - other):
        return [whole]
    columns = _columns(a, b, chain, width)
    at = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(columns, axis=0)])
    same = np.concatenate([[False], (columns == 1).all(axis=1), [False]])
    first, last = at[np.flatnonzero(same[1:] & ~same[:-1])], at[np.flatnonzero(same[:-1] & ~same[1:])]  # of each run of equal words
    p, q = chain[0][0] - min(chain[0]), chain[0][1] - min(chain[0])
    out, open_parts = [], [(0, len(first))]
    while open_parts:
        low, high = open_parts.pop()
        best, found = min_words - 1, None
        for i in range(low, high):
            if last[high - 1, 0] - first[i, 0] <= best:
                break
            size = last[i:high] - first[i]
            good = np.flatnonzero((size[:, 0] > best) & (100 * size[:, 2] >= percent * size[:, :2].max(axis=1)))
            if len(good):
                best, found = size[good[-1], 0], (i, i + int(good[-1]))
        if found:
            i, j = found
            out.append((int(first[i, 0]) + p, int(last[j, 0]) + p, int(first[i, 1]) + q, int(last[j, 1]) + q, int(last[j, 2] - first[i, 2])))
            open_parts += [(low, i), (j + 1, high)]
    return sorted(out)
