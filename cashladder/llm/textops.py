"""Array operations on the words of many texts at once.

Texts arrive as Arrow columns.  Words are found and hashed for a whole batch
with numpy, without a Python object per word; a 64-bit hash stands for a word
from there on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the memory of the running sums.
_SLICE = 1 << 19
#: Bytes of text handled at a time by :func:`chunks`.
CHUNK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_WORD = np.ones(256, dtype=bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False


def _random64(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, n, dtype=np.uint64) | np.uint64(1)


_BYTE_VALUES = _random64(256, 7)
_BASE = 0x9E3779B97F4A7C15
_PLACE = _random64(16, 11)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _tables or len(_tables["up"]) <= n:
        _tables["up"] = _powers(_BASE, n)
        _tables["down"] = _powers(pow(_BASE, -1, 2**64), n)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's offsets; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, text: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of whole rows of about ``most`` bytes of text."""
    _, offsets = text_buffers(batch.column(text))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word (a run without ASCII white space), and each text's offsets into them."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = _WORD[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    borders = offsets[1:-1]
    opened = inside & ~before
    closed = before & ~inside
    cut = borders[inside[borders] & before[borders]]  # a text may end and the next begin without white space
    opened[cut] = True
    closed[cut] = True
    starts = np.flatnonzero(opened)
    return starts, np.flatnonzero(closed), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word with A-Z lower-cased; equal words hash alike in any text."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SLICE, side="right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = _power_tables(max(_SLICE, high - low))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[LOWER[data[low:high]]] * up[: high - low], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words of one text; of the whole text if it has fewer words."""
    if not len(words):
        return words
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total += words[k : len(words) - width + 1 + k] * _PLACE[k]
    return mix(total)


def long_shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words of one text, in a time that doesn't depend on ``n``; none if it has fewer words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    up, down = _power_tables(max(_SLICE, len(words)))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * down[: len(words) - n + 1])


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    data, offsets = text_buffers(column)
    starts, ends, at = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    for i in range(len(offsets) - 1):
        found = np.sort(shingles(words[at[i] : at[i + 1]], n))
        yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
