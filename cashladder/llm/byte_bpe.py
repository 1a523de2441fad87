"""Byte-level BPE by tree reduction.

Token sequences are joined like the elements of a monoid: both halves of a text
piece are encoded on their own, then only a window of tokens around the border
is encoded again.  The window grows until the tokens at its rims would not merge
with their neighbours outside; two sequences whose every neighbouring pair is
stable are the encoding of the whole.  A piece of any length costs little more
than its halves, where merging from scratch would take quadratic time.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.llm.tables import map_batches, texts_of

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces up to so many bytes are merged directly.
LEAF_BYTES = 48
#: Pieces whose tokens a task remembers.
CACHE = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes byte strings by merge ranks and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.stable: dict[tuple[int, int], bool] = {}

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is known."""
        ranks = self.ranks
        none = len(ranks) + 1
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs:
            low = min(pairs)
            if low == none:
                break
            i = pairs.index(low)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        return [ranks[p] for p in parts]

    def _keeps(self, a: int, b: int) -> bool:
        """Whether neighbouring tokens stay as they are when their bytes are encoded together."""
        known = self.stable.get((a, b))
        if known is None:
            if len(self.stable) > CACHE:
                self.stable.clear()
            known = self.stable[a, b] = self._merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded byte strings put together."""
        i = j = 0  # tokens of each side inside the window
        while True:
            window = self._merge(self.decode(left[len(left) - i :] + right[:j])) if i or j else []
            before, after = left[: len(left) - i], right[j:]
            middle = before[-1:] + window + after[:1]
            grow_left = bool(before) and len(middle) > 1 and not self._keeps(middle[0], middle[1])
            grow_right = bool(after) and len(middle) > 1 and not self._keeps(middle[-2], middle[-1])
            if not grow_left and not grow_right:
                return before + window + after
            i, j = min(len(left), i + max(1, i) * grow_left), min(len(right), j + max(1, j) * grow_right)

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) <= LEAF_BYTES:
            return self._merge(piece)
        middle = len(piece) // 2
        return self.join(self.encode(piece[:middle]), self.encode(piece[middle:]))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _encoded(ranks: dict[bytes, int], pattern: str, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import array

        import regex

        bpe, split = ByteBpe(ranks), regex.compile(pattern)

        class Known(dict):
            """Each piece's ids as bytes, encoded when first met."""

            def __missing__(self, piece: str) -> bytes:
                if len(self) >= CACHE:
                    self.clear()
                found = array.array("I", bpe.encode(piece.encode())).tobytes()
                if len(piece) < 64:
                    self[piece] = found
                return found

        known = Known()
        for batch in batches:
            count, digest, back, lists = [], [], [], []
            for text in batch.column("text"):
                ids = b"".join(map(known.__getitem__, split.findall(text.as_py() or "")))
                values = memoryview(ids).cast("I")
                count.append(len(values))
                digest.append(hashlib.sha256(ids).hexdigest())
                back.append(hashlib.sha256(bpe.decode(values)).hexdigest())
                if keep_ids:
                    lists.append(values.tolist())
            columns = [batch.column("id"), pa.array(count, pa.int64()), pa.array(digest, pa.string()), pa.array(back, pa.string())]
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns.append(pa.array(lists, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def encode_texts(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN, keep_ids: bool = True) -> DataFrame:
    """Each row's id, ``n_tokens``, ``ids_sha256`` (ids as little-endian 32-bit integers), ``decoded_sha256`` and ``ids``.

    ``ranks_path`` defaults to the multilingual ranks in the folder that TOKENIZER_DIR names; it is read on Spark's
    driver.  A null text is encoded as an empty one.  Null and repeated ids are returned as they are, other columns are
    ignored.  ``keep_ids=False`` leaves out the ids.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = texts_of(docs, id_col, text_col)
    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return texts.transform(map_batches, _encoded(ranks, pattern, keep_ids), schema).withColumnRenamed("id", id_col)
