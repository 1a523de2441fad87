"""Alignment of two tokenizers: which tokens of one cover the bytes of which tokens of the other.

Both tokenizers cut the same bytes, so aligning them is a merge of two sorted
lists of token ends.  All documents of a batch are merged in lockstep: one numpy
vector holds a pair of pointers for each, every step writes one link and whether
both tokens end there, and moves the pointer whose token ends first.  Finished
documents leave the vector.  Long documents take part in several lanes, each
begun at a token of the first tokenizer, so the steps don't grow with them.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.llm.byte_bpe import SPLIT_PATTERN
from cashladder.llm.tables import map_batches, stored, texts_of
from cashladder.llm.textops import chunks

#: Tokens of the first tokenizer in one lane.
LANE_TOKENS = 128
#: Distinct words whose ids a task remembers.
CACHE = 300_000
#: New words that are encoded together.
LINE_WORDS = 64

_FACTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_SCHEMA = f"id long, row long, {_FACTS}, pairs array<long>, times array<long>"


def merge_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, lane_tokens: int = LANE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the tokens of two cuttings of the same documents, in order, and whether both tokens end there.

    ``ends_a`` and ``ends_b`` are the tokens' ends in the bytes of all documents put together; ``first_a`` says where each
    document's tokens begin in ``ends_a``, with the total number behind the last.  Every document has tokens.
    """
    sizes = np.diff(first_a)
    lanes = -(-sizes // lane_tokens)
    within = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    a = np.repeat(first_a[:-1], lanes) + within * lane_tokens
    stop = np.minimum(a + lane_tokens, np.repeat(first_a[1:], lanes))
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), side="right")
    room = stop - a + np.searchsorted(ends_b, ends_a[stop - 1]) - b  # links of a lane at most
    at = np.cumsum(room) - room
    links_a, links_b, cuts = np.full(room.sum(), -1), np.zeros(room.sum(), np.int64), np.zeros(room.sum(), bool)
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        links_a[at], links_b[at], cuts[at] = a, b, end_a == end_b
        a, b, at = a + (end_a <= end_b), b + (end_b <= end_a), at + 1
        live = a < stop
        if not live.all():
            a, b, at, stop = a[live], b[live], at[live], stop[live]
    real = links_a >= 0
    return links_a[real], links_b[real], cuts[real]


def _printable_bytes() -> dict[str, int]:
    """Byte-level BPE writes each byte as a character: printable Latin-1 as itself, the others as those from 256 on."""
    others = [b for b in range(256) if b < 33 or 126 < b < 161 or b == 173]
    return {chr(b): b for b in range(256) if b not in others} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """Byte-level BPE from a tokenizer's JSON text."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        self.source, self.slow = tokenizer_json, None
        known, as_byte = json.loads(tokenizer_json), _printable_bytes()
        special = {t["content"] for t in known["added_tokens"]}
        ids = {token: i for token, i in known["model"]["vocab"].items() if token not in special}
        ranks = {bytes(map(as_byte.__getitem__, token)): i for token, i in ids.items()}
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # white space too long for the pattern's stack; same ids, slower
            if self.slow is None:
                from tokenizers import Tokenizer

                self.slow = Tokenizer.from_str(self.source)
                self.slow.encode_special_tokens = True
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.int64)


class PieceTokenizer:
    """Sentence pieces with byte fallback, from a model's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def __call__(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), np.int64)


class TokenPairs:
    """Both tokenizers' ids of texts, put together from those of their words.

    Neither joins tokens over a single space between two other characters, so the ids of a word with that space are the
    same in every text, and each distinct word is encoded once.  Texts with other white space around words are encoded
    whole, and so are those that a tokenizer doesn't give back byte for byte.
    """

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self.known_a: dict[str, bytes | None] = {}
        self.known_b: dict[str, bytes | None] = {}
        self.a_begins, self.b_begins = (np.array([t.startswith(b" ") for t in x.tokens]) for x in (a, b))
        self.by_word = not any(b" " in token.lstrip(b" ") for token in b.tokens)

    def _same(self, text: str, ids_a: list[int], ids_b: list[int]) -> bool:
        return b"".join(map(self.a.tokens.__getitem__, ids_a)) == (" " + text).encode() == b"".join(map(self.b.tokens.__getitem__, ids_b))

    def _learn(self, words: set[str]) -> None:
        """Encode new words all at once; a token that begins with a space begins a word."""
        self.known_a.update(dict.fromkeys(words)), self.known_b.update(dict.fromkeys(words))
        plain = [w for w in words if w and "▁" not in w and not w[0].isspace() and not w[-1].isspace()]
        if not plain:
            return
        lines = [" ".join(plain[k : k + LINE_WORDS]) for k in range(0, len(plain), LINE_WORDS)]
        text = " ".join(lines)
        a, b = self.a(" " + text), np.concatenate(self.b.model.encode(lines, num_threads=1)).astype(np.int64)
        if self._same(text, a.tolist(), b.tolist()):
            self.known_a.update(zip(plain, self._words(a, self.a_begins), strict=True))
            self.known_b.update(zip(plain, self._words(b, self.b_begins), strict=True))
        elif len(plain) > 1:  # words that aren't given back stay unknown
            self._learn({*plain[::2]}), self._learn({*plain[1::2]})

    @staticmethod
    def _words(ids: np.ndarray, begins: np.ndarray) -> list[bytes]:
        starts, raw = np.flatnonzero(begins[ids]) * 4, ids.astype(np.int32).tobytes()
        return [raw[i:j] for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(raw)], strict=True)]

    def _whole(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        a, b = self.a(" " + text), self.b(text)
        return (a, b) if self._same(text, a.tolist(), b.tolist()) else None

    def __call__(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of each text, None for one without tokens."""
        split = [text.split(" ") if self.by_word else [""] for text in texts]
        every = set().union(*split)
        if len(self.known_a) + len(every) > CACHE:
            self.known_a, self.known_b = {}, {}
        self._learn(every.difference(self.known_a))
        out = []
        for text, words in zip(texts, split, strict=True):
            parts = [*map(self.known_a.__getitem__, words)]
            if None in parts:
                out.append(self._whole(text) if text else None)
            else:
                out.append((np.frombuffer(b"".join(parts), np.int32), np.frombuffer(b"".join(map(self.known_b.__getitem__, words)), np.int32)))
        return out


class _Writer:
    """Digests of the groups, written as ``a1,a2|b1;a3|b2,b3``: each token's text stands ready with what may follow it."""

    def __init__(self, size_a: int, size_b: int):
        self.second = 2 * size_a
        self.parts = [b"%d%s" % (i, mark) for size, last in ((size_a, b"|"), (size_b, b";")) for i in range(size) for mark in (b",", last)]

    def __call__(self, ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, starts: np.ndarray) -> list[str]:
        places = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a), np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, side="right")
        marks = np.empty(len(ids_a) + len(ids_b), np.int64)
        for place, ids, group, first in zip(places, (ids_a, ids_b), (group_a, group_b), (0, self.second), strict=True):
            marks[place] = first + 2 * ids + np.append(group[1:] != group[:-1], True)
        return [hashlib.sha256(b"".join(map(self.parts.__getitem__, marks[i:j].tolist()))[:-1]).hexdigest() for i, j in zip(starts[:-1], starts[1:], strict=True)]


def _aligned(tokenizer_json: str, piece_model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        a, b = ByteTokenizer(tokenizer_json), PieceTokenizer(piece_model)
        length_a, length_b = np.array(list(map(len, a.tokens))), np.array(list(map(len, b.tokens)))
        encode, write, width = TokenPairs(a, b), _Writer(len(a.tokens), len(b.tokens)), len(b.tokens)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in chunks(batch, "text"):
                found = encode([text or "" for text in part.column("text").to_pylist()])
                cut = [k for k, ids in enumerate(found) if ids]
                ids_a, ids_b = zip(*filter(None, found), strict=True) if cut else ((), ())
                facts, digests = np.zeros((4, len(part)), np.int64), [""] * len(part)
                pairs, times, sizes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(part), np.int64)
                if cut:
                    first_a, first_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
                    all_a, all_b = (np.concatenate(ids).astype(np.int64) for ids in (ids_a, ids_b))
                    links_a, links_b, cuts = merge_lockstep(np.cumsum(length_a[all_a]), np.cumsum(length_b[all_b]), first_a)
                    group = np.cumsum(cuts) - cuts
                    group_a, group_b = np.empty_like(all_a), np.empty_like(all_b)
                    group_a[links_a], group_b[links_b] = group, group
                    of = np.searchsorted(first_a, links_a, side="right") - 1
                    facts[:, cut] = np.diff(first_a), np.diff(first_b), np.bincount(of, cuts, len(cut)), np.bincount(of, minlength=len(cut))
                    for k, digest in zip(cut, write(all_a, all_b, group_a, group_b, first_a + first_b), strict=True):
                        digests[k] = digest
                    span = len(a.tokens) * width
                    found = np.sort(of * span + all_a[links_a] * width + all_b[links_b])
                    new = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
                    pairs, times = found[new] % span, np.diff(np.append(new, len(found)))
                    sizes[cut] = np.bincount(found[new] // span, minlength=len(cut))
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (pairs, times)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(row + np.arange(len(part))), *map(pa.array, facts), pa.array(digests, pa.string()), *lists],
                    ["id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )
                row += len(part)

    return run


def align_tokenizers(docs: DataFrame, tokenizer_path: str | None = None, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align byte-level BPE tokens (A) with sentence pieces (B) in every text, and count which ids meet.

    Two results.  Per row: id, ``n_a``, ``n_b``, ``n_groups`` (stretches between places where tokens of both end),
    ``n_links`` (pairs of tokens that share bytes), ``n_best`` (links whose pair of ids is the most frequent of its B id in
    the whole corpus, ties included), ``count_sum`` (corpus-wide frequency of the pair, summed over the links) and
    ``groups_sha256``, a digest of ``a1,a2|b1;a3|b2,b3``.  Per pair of ids: ``a``, ``b``, ``count`` and ``best``.

    A is given a space and the text, as B adds that space itself.  A null or empty text has no tokens, nor has one that B
    doesn't give back byte for byte; its numbers are 0 and its digest is empty.  Null and repeated ids are returned as
    they are; other columns are ignored.  The paths default to the folder that TOKENIZER_DIR names and are read on
    Spark's driver.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rows = stored(texts_of(docs, id_col, text_col).transform(map_batches, _aligned(tokenizer, model), _SCHEMA), "alignments")
    met = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")

    width = len(PieceTokenizer(model).tokens)
    counts = stored(met.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts").withColumn("b", F.col("pair") % width)
    highest = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("highest")))  # one row per B id
    counts = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    counts = stored(counts, "pair-ranks")  # so that Spark knows its size: it grows with the language, not with the corpus

    sums = met.join(counts, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    per_row = rows.drop("pairs", "times").join(sums, "row", "left")
    per_row = per_row.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
    return per_row, counts.select(F.floor(F.col("pair") / width).alias("a"), (F.col("pair") % width).alias("b"), "count", "best")
