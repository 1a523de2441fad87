"""A gated recurrent network over word classes, in numpy."""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 32
#: Steps between two updates of the weights, and between two passes of the output layer.
WINDOW = 32
#: A small sample is gone through until the weights have been updated so often.
LEAST_UPDATES = 300


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, as the steps are many and their arrays small."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def lanes(lengths: np.ndarray, n: int) -> list[list[int]]:
    """Deal sequences out to ``n`` lanes of about equal total length."""
    free = [(0, k) for k in range(n)]
    out: list[list[int]] = [[] for _ in range(n)]
    for i in np.argsort(-lengths, kind="stable").tolist():
        total, k = heapq.heappop(free)
        out[k].append(i)
        heapq.heappush(free, (total + int(lengths[i]), k))
    return out


class ClassModel:
    """Predicts the class of the next word from those before it in the same text."""

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.classes, self.hidden = classes, hidden
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        #: Input weights by class (the last row stands before a text), recurrent and output weights.
        self.weights = {"x": draw(classes + 1, 3 * hidden), "u": draw(hidden, 3 * hidden), "v": draw(hidden, classes), "b": np.zeros(classes, np.float32)}
        self.rooms: dict[str, np.ndarray] = {}

    def _room(self, name: str, *shape: int) -> np.ndarray:
        """An array that is used again for each window: new memory for large ones takes longer than what is done in them."""
        if name not in self.rooms or self.rooms[name].shape != shape:
            self.rooms[name] = np.empty(shape, np.float32)
        return self.rooms[name]

    def _sums_by_class(self, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sum of the ``rows`` of each class, and of those before a text."""
        sums = np.zeros((self.classes + 1, rows.shape[1]), np.float32)
        order = np.argsort(classes, kind="stable")
        ordered = np.take(rows, order, axis=0, out=self._room("ordered", *rows.shape), mode="clip")
        found, starts = np.unique(classes[order], return_index=True)
        sums[found] = np.add.reduceat(ordered, starts, axis=0)
        return sums

    def _step(self, seen: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        n, x, u = self.hidden, self.weights["x"].take(seen, axis=0), h @ self.weights["u"]
        gates = _sigmoid(x[:, : 2 * n] + u[:, : 2 * n])
        z, r = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + r * u[:, 2 * n :])
        return new + z * (h - new), z, r, new, u[:, 2 * n :]

    def _laid_out(self, texts: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
        """Texts one after another in each lane, longest lane first: classes to predict, and those seen before each."""
        dealt = lanes(np.array([len(t) for t in texts]), n)
        dealt.sort(key=lambda lane: -sum(len(texts[i]) for i in lane))
        steps = sum(len(texts[i]) for i in dealt[0])
        target = np.full((steps, n), self.classes, dtype=np.int16)
        seen = target.copy()
        for k, lane in enumerate(dealt):
            at = 0
            for i in lane:
                target[at : at + len(texts[i]), k] = texts[i]
                seen[at + 1 : at + len(texts[i]), k] = texts[i][:-1]
                at += len(texts[i])
        return target, seen, dealt

    def log_likelihood(self, texts: list[np.ndarray], n: int = 512) -> np.ndarray:
        """Natural log-probability of each whole text's classes; the state runs through all windows of a text."""
        if not texts:
            return np.zeros(0)
        target, seen, dealt = self._laid_out(texts, min(n, len(texts)))
        scores = np.zeros(target.shape, dtype=np.float32)
        active = (target < self.classes).sum(axis=0)
        h = np.zeros((target.shape[1], self.hidden), dtype=np.float32)
        for at in range(0, len(target), WINDOW):
            k = int((active > at).sum())  # lanes end in order
            h, states = h[:k], []
            for t in range(at, min(at + WINDOW, len(target))):
                first = seen[t, :k] == self.classes
                if first.any():
                    h = np.where(first[:, None], np.float32(0), h)
                h = self._step(seen[t, :k], h)[0]
                states.append(h)
            states = np.concatenate(states)
            out = np.matmul(states, self.weights["v"], out=self._room("out", WINDOW * target.shape[1], self.classes)[: len(states)])
            out += self.weights["b"]
            goal = np.minimum(target[at : at + WINDOW, :k], self.classes - 1).ravel()
            own = out[np.arange(len(out)), goal]
            np.exp(out, out=out)
            scores[at : at + WINDOW, :k] = (own - np.log(out.sum(axis=1))).reshape(-1, k)
        result = np.zeros(len(texts))
        for k, lane in enumerate(dealt):
            ends = np.cumsum([len(texts[i]) for i in lane])
            for i, end in zip(lane, ends.tolist(), strict=True):
                result[i] = scores[end - len(texts[i]) : end, k].sum(dtype=np.float64)
        self.rooms.clear()
        return result

    def fit(self, texts: list[np.ndarray], epochs: int = 3, n: int = 128, rate: float = 0.01) -> None:
        """Truncated backpropagation through time: gradients reach back one window, the state goes on."""
        if not texts:
            return
        target, seen, _ = self._laid_out(texts, min(n, len(texts)))
        counts = np.bincount(target[target < self.classes], minlength=self.classes)
        self.weights["b"] = np.log((counts + 0.5) / (counts + 0.5).sum()).astype(np.float32)
        self._descend(target, seen, max(epochs, -(-LEAST_UPDATES // -(-len(target) // WINDOW))), rate)

    def go_on(self, texts: list[np.ndarray], rate: float = 0.003) -> None:
        """Learn from more texts, each read once; few texts are read in fewer lanes, as the weights would hardly move else."""
        if texts:
            n = min(128, max(8, sum(len(t) for t in texts) // (WINDOW * LEAST_UPDATES)))
            target, seen, _ = self._laid_out(texts, min(n, len(texts)))
            self._descend(target, seen, 1, rate)

    def _descend(self, target: np.ndarray, seen: np.ndarray, epochs: int, rate: float) -> None:
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        updates, total = 0, epochs * -(-len(target) // WINDOW)
        for _ in range(epochs):
            h = np.zeros((target.shape[1], self.hidden), dtype=np.float32)
            for at in range(0, len(target), WINDOW):
                gradient, h = self._gradient(target[at : at + WINDOW], seen[at : at + WINDOW], h)
                updates += 1
                speed = rate * (1 - updates / (total + 1))
                for k, g in gradient.items():
                    np.clip(g, -1, 1, out=g)
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    self.weights[k] -= (speed * m / (1 - 0.9**updates) / (np.sqrt(v / (1 - 0.99**updates)) + 1e-6)).astype(np.float32)
        self.rooms.clear()  # a model is sent to tasks without them

    def _gradient(self, target: np.ndarray, seen: np.ndarray, h: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        trail = []
        for row in seen:
            before = np.where((row == self.classes)[:, None], np.float32(0), h)
            h, *gates = self._step(row, before)
            trail.append((before, *gates, h))
        n, size = self.hidden, seen.size
        states = np.concatenate([t[-1] for t in trail], out=self._room("states", size, n))
        error = np.matmul(states, self.weights["v"], out=self._room("error", size, self.classes))
        error += self.weights["b"]
        error -= error.max(axis=1, keepdims=True)
        np.exp(error, out=error)
        goal = target.ravel()
        real = goal < self.classes
        share = real / np.float32(max(1, real.sum()))
        error *= (share / error.sum(axis=1)).astype(np.float32)[:, None]
        error[np.flatnonzero(real), goal[real]] -= share.max()
        back = np.matmul(error, self.weights["v"].T, out=self._room("back", size, n)).reshape(*seen.shape, n)
        into, inner = self._room("into", *seen.shape, 3 * n), self._room("inner", *seen.shape, 3 * n)
        u, down, du = np.ascontiguousarray(self.weights["u"].T), np.float32(0), np.zeros_like(self.weights["u"])
        going_on = (seen != self.classes).astype(np.float32)[:, :, None]
        for t in range(len(target) - 1, -1, -1):
            before, z, r, new, recurrent, _ = trail[t]
            d = back[t]
            d += down
            kept = d * z
            d -= kept
            dn = d * (1 - new * new)
            np.multiply(d * (before - new), z, out=inner[t, :, :n])
            dr = dn * r
            inner[t, :, 2 * n :] = dr
            np.multiply(dr * recurrent, 1 - r, out=inner[t, :, n : 2 * n])
            into[t] = inner[t]
            into[t, :, 2 * n :] = dn
            du += before.T @ inner[t]
            down = inner[t] @ u
            down += kept
            down *= going_on[t]
        return {"x": self._sums_by_class(seen.ravel(), into.reshape(size, -1)), "u": du, "v": states.T @ error, "b": error.sum(axis=0)}, h
