"""A bidirectional gated recurrent network with attention pooling over short windows of words, in numpy.

A word enters by a vector of its own and by those of its letter sequences, so new
words that are built like known ones are recognised, too.  Both are rows of
hashed tables.  The network reads each window in both directions; attention
weighs the states, and one linear layer turns their mean into a logit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cashladder.llm.textops import LOWER, mix, word_hashes

#: Words in a window, and between the starts of two.
WINDOW = 32
STRIDE = 16
#: Rows of the tables of words and of letter sequences, and numbers in a row.
WORD_ROWS = 1 << 15
LETTER_ROWS = 1 << 17
WIDTH = 16
HIDDEN = 16
#: Lengths in bytes of the letter sequences; a word's borders count as letters.
SEQUENCES = (3, 5, 7)

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Words:
    """Distinct words: the table row of each, and those of its letter sequences (``of`` names the word, in order)."""

    rows: np.ndarray
    letters: np.ndarray
    of: np.ndarray

    def take(self, words: np.ndarray) -> Words:
        """Some of the words; ``words`` is sorted."""
        first, last = np.searchsorted(self.of, words), np.searchsorted(self.of, words, side="right")
        n = last - first
        at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return Words(self.rows[words], self.letters[at], np.repeat(np.arange(len(words)), n))


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of letters (A-Z, a-z and all bytes beyond ASCII), and each text's offsets into them."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = _LETTER[data]
    opened, closed = inside.copy(), np.zeros_like(inside)
    opened[1:] &= ~inside[:-1]
    closed[1:] = inside[:-1] & ~inside[1:]
    borders = offsets[1:-1]
    cut = borders[(borders > 0) & inside[borders]]
    cut = cut[inside[cut - 1]]  # a text may end and the next begin with letters
    opened[cut], closed[cut] = True, True
    starts = np.flatnonzero(opened)
    return starts, np.flatnonzero(closed), np.searchsorted(starts, offsets)


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the number of each word in order, and each text's offsets into those."""
    starts, ends, at = letter_runs(data, offsets)
    hashes, first, number = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    size = ends[first] - starts[first] + 2
    begin = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(begin, size)
    letters = LOWER[data[np.clip(np.repeat(starts[first] - 1, size) + place, 0, max(0, len(data) - 1))]].astype(np.uint64) if len(first) else np.zeros(0, np.uint64)
    letters[place == 0] = 1
    letters[begin + size - 1] = 2
    owner, left = np.repeat(np.arange(len(first)), size), np.repeat(size, size) - place
    code, rows, of = letters.copy(), [], []
    for n in range(2, max(SEQUENCES) + 1):
        code = code[:-1] * np.uint64(0x100000001B3) + letters[n - 1 :] if len(code) > 1 else code[:0]
        if n in SEQUENCES:
            whole = left[: len(code)] >= n
            rows.append(mix(code[whole] + np.uint64(n)) % np.uint64(LETTER_ROWS)), of.append(owner[: len(code)][whole])
    rows, of = np.concatenate(rows).astype(np.int32), np.concatenate(of)
    order = np.argsort(of, kind="stable")
    return Words((hashes % np.uint64(WORD_ROWS)).astype(np.int32), rows[order], of[order]), number, at


def windows(at: np.ndarray, number: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over every text: a row of words each, filled up with ``none``, and the text of each window."""
    length = np.diff(at)
    n = np.where(length > 0, 1 + np.maximum(0, -(-(length - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(length)), n)
    start = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    place = start[:, None] + np.arange(WINDOW)
    padded = np.append(number, none)
    return np.where(place < length[text][:, None], padded[np.minimum(at[text][:, None] + place, len(number))], none), text


def _sigmoid(x: np.ndarray) -> None:
    """The logistic function, in place."""
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)


def _sums(of: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``rows`` by ``of``, which is sorted."""
    out = np.zeros((n, rows.shape[1]), np.float32)
    if len(of):
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        out[of[first]] = np.add.reduceat(rows, first)
    return out


class AttentiveGru:
    """Logits of windows of words."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.tables = {"word": draw(0.1, WORD_ROWS, WIDTH), "letters": draw(0.1, LETTER_ROWS, WIDTH)}
        #: Input and recurrent weights by direction, and what attention and the last layer read from a state.
        self.weights = {"x": draw(0.2, 2, 2 * WIDTH, 3 * HIDDEN), "u": draw(0.2, 2, HIDDEN, 3 * HIDDEN), "out": draw(0.2, 2, HIDDEN, 2), "b": np.full(1, -1, np.float32)}
        self.squares = {k: np.full(len(t), 1e-8, np.float32) for k, t in self.tables.items()}
        self.moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        self.updates = 0

    def frozen(self) -> AttentiveGru:
        """The network without what only training needs."""
        out = object.__new__(AttentiveGru)
        out.weights, out.tables = self.weights, self.tables
        return out

    def _inputs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's input, and one over the root of its number of letter sequences."""
        share = (1 / np.sqrt(np.maximum(1, np.bincount(words.of, minlength=len(words.rows))))).astype(np.float32)
        parts, step = np.zeros((len(words.rows), WIDTH), np.float32), 1 << 12
        for k in range(0, len(words.rows), step):
            i, j = np.searchsorted(words.of, (k, k + step))
            parts[k : k + step] = _sums(words.of[i:j] - k, np.take(self.tables["letters"], words.letters[i:j], axis=0), min(step, len(parts) - k))
        return np.concatenate([self.tables["word"][words.rows], parts * share[:, None]], axis=1), share

    def gates(self, words: Words) -> np.ndarray:
        """What each word adds to the gates, by direction; a last row of zeros stands for no word."""
        out = np.zeros((2, len(words.rows) + 1, 3 * HIDDEN), np.float32)
        np.matmul(self._inputs(words)[0], self.weights["x"], out=out[:, :-1])
        return out

    def _run(self, gates: np.ndarray, rows: np.ndarray, trail: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, attention and values by window and place.  No word leaves an empty state empty."""
        h, out = np.zeros((2, len(rows), HIDDEN), np.float32), np.empty((2, WINDOW, len(rows), 2), np.float32)
        places, x = np.ascontiguousarray(rows.T, np.intp), np.empty((2, len(rows), 3 * HIDDEN), np.float32)
        weights = np.concatenate([self.weights["u"], self.weights["out"]], axis=-1)  # a state is read in the step behind it
        for t in range(WINDOW + 1):
            u = h @ weights
            if t:
                out[0, t - 1], out[1, WINDOW - t] = u[..., 3 * HIDDEN :]
            if t == WINDOW:
                break
            np.take(gates[0], places[t], axis=0, out=x[0], mode="clip")
            np.take(gates[1], places[WINDOW - 1 - t], axis=0, out=x[1], mode="clip")
            both = x[..., : 2 * HIDDEN] + u[..., : 2 * HIDDEN]
            _sigmoid(both)
            z, r = both[..., :HIDDEN], both[..., HIDDEN:]
            new = r * u[..., 2 * HIDDEN : 3 * HIDDEN]
            new += x[..., 2 * HIDDEN :]
            np.tanh(new, out=new)
            before, h = h, h - new
            h *= z
            h += new
            if trail is not None:
                trail.append((before, z, r, new, u[..., 2 * HIDDEN : 3 * HIDDEN], h))
        read = out.sum(axis=0).transpose(1, 0, 2)
        focus = np.where(rows < gates.shape[1] - 1, read[..., 0], -np.inf)
        focus = np.exp(focus - focus.max(axis=1, keepdims=True))
        focus /= focus.sum(axis=1, keepdims=True)
        return (focus * read[..., 1]).sum(axis=1) + self.weights["b"], focus, read[..., 1]

    def logits(self, gates: np.ndarray, rows: np.ndarray, step: int = 1024) -> np.ndarray:
        """The logit of every window."""
        return np.concatenate([np.zeros(0, np.float32), *[self._run(gates, rows[k : k + step])[0] for k in range(0, len(rows), step)]])

    def gradient(self, words: Words, rows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Cross entropy of some windows, and its gradient; that of the tables by word and by letter sequence."""
        inputs, share = self._inputs(words)
        gates = np.concatenate([inputs @ self.weights["x"], np.zeros((2, 1, 3 * HIDDEN), np.float32)], axis=1)
        trail: list = []
        logit, focus, value = self._run(gates, rows, trail)
        loss = float((weight * (np.logaddexp(0, logit) - labels * logit)).sum())
        d = (weight * (1 / (1 + np.exp(-logit)) - labels)).astype(np.float32)[:, None]
        read = np.stack([focus * (value - (focus * value).sum(axis=1, keepdims=True)) * d, focus * d], axis=-1)
        weights = self.weights
        grad = {"u": np.zeros_like(weights["u"]), "out": np.zeros_like(weights["out"]), "b": d.sum(axis=0)}
        down, into, seen = np.zeros((2, len(rows), HIDDEN), np.float32), [], []
        for t in range(WINDOW - 1, -1, -1):
            before, z, r, new, recurrent, h = trail[t]
            at = np.stack([read[:, t], read[:, WINDOW - 1 - t]])
            grad["out"] += h.transpose(0, 2, 1) @ at
            down = down + at @ weights["out"].transpose(0, 2, 1)
            dn = down * (1 - z) * (1 - new * new)
            dz, dr = down * (before - new) * z * (1 - z), dn * recurrent * r * (1 - r)
            inner = np.concatenate([dz, dr, dn * r], axis=-1)
            grad["u"] += before.transpose(0, 2, 1) @ inner
            down = down * z + inner @ weights["u"].transpose(0, 2, 1)
            into.append(np.concatenate([dz, dr, dn], axis=-1)), seen.append([rows[:, t], rows[:, WINDOW - 1 - t]])
        into, seen = np.concatenate(into, axis=1), np.concatenate(np.array(seen), axis=1)
        order = np.argsort(seen, axis=1, kind="stable")
        each = np.stack([_sums(seen[k][order[k]], into[k][order[k]], gates.shape[1])[:-1] for k in (0, 1)])
        grad["x"] = inputs.T @ each
        back = (each @ weights["x"].transpose(0, 2, 1)).sum(axis=0)
        return loss, grad | {"word": back[:, :WIDTH], "letters": (back[:, WIDTH:] * share[:, None])[words.of]}

    def learn(self, words: Words, rows: np.ndarray, labels: np.ndarray, weight: np.ndarray, rate: float) -> float:
        """One step of gradient descent; table rows that many words share move by the sum of their gradients."""
        loss, grad = self.gradient(words, rows, labels, weight)
        self.updates += 1
        for k, w in self.weights.items():
            m, v = self.moments[k]
            m += 0.1 * (grad[k] - m)
            v += 0.01 * (grad[k] ** 2 - v)
            w -= rate * m / (1 - 0.9**self.updates) / (np.sqrt(v / (1 - 0.99**self.updates)) + 1e-6)
        for k, at in (("word", words.rows), ("letters", words.letters)):
            order = np.argsort(at, kind="stable")
            hit, place = np.unique(at[order], return_inverse=True)
            total = _sums(place, grad[k][order], len(hit))
            self.squares[k][hit] += (total * total).mean(axis=1)
            self.tables[k][hit] -= np.float32(5 * rate) * total / np.sqrt(self.squares[k][hit])[:, None]
        return loss
