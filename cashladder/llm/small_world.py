"""Hierarchical navigable small-world graph over one shard of vectors.

All neighbours are kept in flat integer arrays, one row per node and layer.
Searches run for many queries in step, so that every step is a few array
operations.
"""

from __future__ import annotations

import numpy as np

#: Links per node (twice as many in the lowest layer), and nodes kept in view while building.
LINKS, BUILD_WIDTH = 16, 64
#: Nodes looked at per query and step, and nodes inserted together.
AT_ONCE, BATCH = 4, 512


class SmallWorld:
    """Nearest vectors by largest inner product; all vectors must have the same norm."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, entry: int = 0):
        self.vectors = vectors
        self.layers, self.entry = layers or [], entry
        if layers is None and len(vectors):
            self._build()

    def _build(self) -> None:
        n = len(self.vectors)
        rng = np.random.default_rng(n)
        height = np.minimum((-np.log(1 - rng.random(n)) / np.log(LINKS)).astype(np.int64), 8)
        self.entry = int(height.argmax())
        self.layers = [np.full((n, LINKS * (1 + (k == 0))), -1, dtype=np.int32) for k in range(int(height.max()) + 1)]
        order = np.concatenate([[self.entry], np.delete(np.arange(n), self.entry)])
        done = 1
        while done < n:
            new = order[done : done + min(BATCH, max(8, done // 2))]
            start = np.full(len(new), self.entry)
            alike = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(alike, -np.inf)
            for k in range(len(self.layers) - 1, -1, -1):
                member = height[new] >= k
                found, _ = self._walk(self.vectors[new], start, k, BUILD_WIDTH if member.any() else 1)
                start = found[:, 0]
                if member.any():
                    near = np.argsort(-alike, axis=1)[:, :LINKS]
                    peers = np.where(np.isfinite(np.take_along_axis(alike, near, axis=1)) & member[near], new[near], -1)
                    self._link(new[member], np.concatenate([found, peers], axis=1)[member], k)
            done += len(new)

    def _link(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> None:
        layer = self.layers[k]
        chosen = self._diverse(nodes, candidates, LINKS)
        layer[nodes, :LINKS] = chosen
        source, target = np.repeat(nodes, chosen.shape[1]), chosen.ravel()
        order = np.argsort(target, kind="stable")
        source, target = source[order][(target >= 0)[order]], target[order][(target >= 0)[order]]
        if not len(target):
            return
        to, first, count = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, count)
        offered = np.full((len(to), int(count.max())), -1, dtype=np.int64)
        offered[np.repeat(np.arange(len(to)), count), rank] = source
        both = np.concatenate([layer[to], offered], axis=1)
        for at in range(0, len(to), BATCH):
            part = slice(at, at + BATCH)
            layer[to[part]] = self._diverse(to[part], both[part], layer.shape[1])

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` neighbours each: first those nearer to the node than to any chosen one, then the nearest others."""
        alike = np.einsum("nd,ncd->nc", self.vectors[nodes], self.vectors[candidates])
        alike[(candidates < 0) | (candidates == nodes[:, None])] = -np.inf
        order = np.argsort(-alike, axis=1, kind="stable")[:, : BUILD_WIDTH + LINKS]
        candidates, alike = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(alike, order, axis=1)
        points = self.vectors[candidates]
        between = points @ points.transpose(0, 2, 1)
        taken = np.zeros(candidates.shape, dtype=bool)
        repeated = np.zeros(candidates.shape, dtype=bool)
        nearest = np.full(candidates.shape, -np.inf)
        for c in range(candidates.shape[1]):
            repeated[:, c] = (taken[:, :c] & (candidates[:, :c] == candidates[:, c, None])).any(axis=1) | ~np.isfinite(alike[:, c])
            taken[:, c] = ~repeated[:, c] & (alike[:, c] > nearest[:, c])
            nearest = np.where(taken[:, c, None], np.maximum(nearest, between[:, c]), nearest)
        rank = np.where(taken, 0, 1) + np.where(repeated, 2, 0)
        best = np.argsort(rank, axis=1, kind="stable")[:, :most]
        out = np.where(np.take_along_axis(repeated, best, axis=1), -1, np.take_along_axis(candidates, best, axis=1))
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)

    def _walk(self, queries: np.ndarray, start: np.ndarray, k: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best nodes found for each query in one layer, best first (-1: none)."""
        n, layer = len(queries), self.layers[k]
        rows = np.arange(n)
        ids = np.full((n, width), -1, dtype=np.int64)
        alike = np.full((n, width), -np.inf, dtype=np.float32)
        ids[:, 0], alike[:, 0] = start, np.einsum("nd,nd->n", queries, self.vectors[start])
        spent = np.ones((n, width), dtype=bool)
        spent[:, 0] = False
        met = np.zeros((n, len(self.vectors) + 1), dtype=bool)  # the last column is for missing neighbours
        met[:, -1] = True
        met[rows, start] = True
        while len(rows):
            order = np.argsort(spent[rows], axis=1, kind="stable")[:, :AT_ONCE]
            ripe = ~np.take_along_axis(spent[rows], order, axis=1)
            rows, order, ripe = rows[ripe[:, 0]], order[ripe[:, 0]], ripe[ripe[:, 0]]
            if not len(rows):
                break
            spent[rows[:, None], order] = True
            next_ = np.where(ripe[:, :, None], layer[ids[rows[:, None], order]], -1).reshape(len(rows), -1)
            next_ = np.sort(next_, axis=1)
            fresh = ~met[rows[:, None], next_]
            fresh[:, 1:] &= next_[:, 1:] != next_[:, :-1]
            met[rows[:, None], next_] = True
            near = np.full(next_.shape, -np.inf, dtype=np.float32)
            r, c = np.nonzero(fresh)
            near[r, c] = np.einsum("nd,nd->n", queries[rows[r]], self.vectors[next_[r, c]])
            all_ids = np.concatenate([ids[rows], np.where(fresh, next_, -1)], axis=1)
            all_near = np.concatenate([alike[rows], near], axis=1)
            all_spent = np.concatenate([spent[rows], ~fresh], axis=1)
            best = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
            ids[rows], alike[rows], spent[rows] = (np.take_along_axis(x, best, axis=1) for x in (all_ids, all_near, all_spent))
        return ids, alike

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Nodes nearest to each query, up to ``width``, best first; -1 fills up."""
        out = []
        for at in range(0, len(queries), BATCH):
            part = queries[at : at + BATCH]
            start = np.full(len(part), self.entry)
            for k in range(len(self.layers) - 1, 0, -1):
                start = self._walk(part, start, k, 4)[0][:, 0]
            out.append(self._walk(part, start, 0, width)[0])
        return np.concatenate(out) if out else np.zeros((0, width), dtype=np.int64)
