"""Signature tree: finds the similar pairs among a bounded number of token sets."""

from __future__ import annotations

import numpy as np

FANOUT = 8
LEAF = 32


class Groups:
    """Disjoint groups of ``0..n-1`` that can be merged."""

    def __init__(self, labels: np.ndarray):
        first = {}
        self.parent = [first.setdefault(x, i) for i, x in enumerate(labels.tolist())]

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def merge(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


class SignatureTree:
    """Sets with similar ones side by side, under nodes that hold what their sets can have in common with others.

    A node keeps the OR of its sets' bitmaps, their smallest and largest size, and the largest number of tokens
    that a set loses to bits it sets twice.  Two sets share at most their common bits plus that loss, so a pair of
    nodes whose bitmaps have too few bits in common holds no similar pair and is left out whole.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        bits = int(np.clip(2 ** np.ceil(np.log2(16 * self.sizes.mean() + 1)), 512, 1 << 17))
        shift = np.uint64(65 - bits.bit_length())
        maps = np.zeros((len(sets), bits // 8), dtype=np.uint8)
        for i, tokens in enumerate(sets):
            row = np.zeros(bits, dtype=np.uint8)
            row[(tokens >> shift).astype(np.int64)] = 1
            maps[i] = np.packbits(row)
        maps = maps.view(np.uint64)
        lost = self.sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.levels = [(maps, self.sizes, self.sizes, lost)]
        width = LEAF
        while len(self.levels[-1][0]) > 1:
            m, low, high, miss = self.levels[-1]
            cut = np.arange(0, len(m), width)
            self.levels.append((np.bitwise_or.reduceat(m, cut, axis=0), np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut), np.maximum.reduceat(miss, cut)))
            width = FANOUT

    def _possible(self, level: int, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        maps, low, high, lost = self.levels[level]
        common = np.bitwise_count(maps[p] & maps[q]).sum(axis=-1, dtype=np.int64) + np.minimum(lost[p], lost[q])
        most = np.minimum(common, np.minimum(high[p], high[q]))
        least = np.maximum(low[p], low[q])
        both = np.maximum(low[p] + low[q], least + -(-least * self.percent // 100))  # the smaller set can't be much smaller
        return most * (100 + self.percent) >= self.percent * both

    def _leaf_pairs(self) -> list[tuple[int, int]]:
        """Pairs of lowest nodes that may hold a similar pair, found by going down both sides at once."""
        top = len(self.levels) - 1
        pairs = np.zeros((1, 2), dtype=np.int64)
        for level in range(top, 0, -1):
            kept = [part[self._possible(level, part[:, 0], part[:, 1])] for part in np.array_split(pairs, len(pairs) // 512 + 1)]
            pairs = np.concatenate(kept)
            if level > 1:
                below = len(self.levels[level - 1][0])
                step = np.arange(FANOUT)
                p = np.repeat(pairs[:, 0, None] * FANOUT + step, FANOUT, axis=1).ravel()
                q = np.tile(pairs[:, 1, None] * FANOUT + step, (1, FANOUT)).ravel()
                keep = (p <= q) & (p < below) & (q < below)
                pairs = np.stack([p[keep], q[keep]], axis=1)
        return sorted(map(tuple, pairs.tolist()), key=lambda x: (x[1] - x[0], x))

    def links(self, groups: Groups) -> list[tuple[int, int]]:
        """Similar pairs that connect all groups which any similar pair connects."""
        found = []
        n = len(self.sizes)
        if n < 2:
            return found
        flags = np.zeros(int(self.tokens.max(initial=0)) + 1, dtype=bool)
        for p, q in self._leaf_pairs():
            rows, columns = range(p * LEAF, min(n, p * LEAF + LEAF)), range(q * LEAF, min(n, q * LEAF + LEAF))
            of = np.array([groups.find(j) for j in columns])
            if (of == of[0]).all() and all(groups.find(i) == of[0] for i in rows):
                continue
            a, b = np.meshgrid(np.array(rows), np.array(columns), indexing="ij")
            possible = self._possible(0, a, b) & (a < b)
            low, high = self.starts[columns[0]], self.starts[columns[-1] + 1]
            cut = self.starts[columns[0] : columns[-1] + 1] - low
            for k in np.flatnonzero(possible.any(axis=1)):
                i = rows[k]
                open_ = [int(j) for j in np.flatnonzero(possible[k]) if groups.find(columns[j]) != groups.find(i)]
                if not open_:
                    continue
                own = self.tokens[self.starts[i] : self.starts[i + 1]]
                flags[own] = True
                shared = np.add.reduceat(flags[self.tokens[low:high]], cut, dtype=np.int64)
                flags[own] = False
                for j in open_:
                    both = int(shared[j])
                    if 100 * both >= self.percent * int(self.sizes[i] + self.sizes[columns[j]] - both) and groups.merge(i, columns[j]):
                        found.append((i, columns[j]))
        return found
