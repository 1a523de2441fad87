"""Best-fit packing of tokenised documents into training sequences.

Documents are tokenised where they lie.  Only the histogram of piece lengths,
at most one row per possible length, reaches Spark's driver; bin completion
turns it into a plan of fillings.  Every piece then finds its place by its
running number among the pieces of its length, so nothing is gathered in one
task, whatever the number of documents.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashladder.llm.bin_completion import pack
from cashladder.llm.tables import map_batches, stored, texts_of
from cashladder.llm.textops import chunks

#: Distinct words, and parts of words, whose ids a task remembers.
CACHE = 600_000
#: Marks that may close a word (no apostrophe, which can belong to it).
_CLOSING = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

#: A full stop or comma behind a letter or digit and before white space, which is a token of its own.
_SENTENCE_MARK = re.compile(rb"[.,](?<=[a-z0-9].)(?=\s)")

_PIECES = "id long, piece int, start long, length long, ids_crc32 long, task int, number long"

#: Byte-level BPE writes bytes that are no printable Latin-1 characters as the characters from 256 on.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(_UNPRINTABLE)}


class WordIds:
    """Ids of texts, put together from those of their words.

    The tokenizer lower-cases, and never joins tokens over white space or between a letter or digit and a punctuation mark
    behind it.  So each word is looked up, then its part before closing marks, and only new parts are encoded: all at
    once, with a mark between them.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {b"": b""}
        self.mark = self._encode("|")
        if len(self.mark) != 1:
            raise ValueError("the tokenizer must have a token for '|'")

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn_parts(self, new: set[bytes]) -> None:
        """Encode new parts; those of lower-case letters only need no normalising or splitting, just merging."""
        other = []
        for part in new:
            text = part.decode()
            if text.isalpha() and (text.isascii() or text == text.lower() and is_normalized("NFC", text)):
                tokens = self.tokenizer.model.tokenize(part.decode("latin-1").translate(_BYTE_CHARACTERS))
                self.parts[part] = array("I", [x.id for x in tokens]).tobytes()
            elif "|" in text:
                self.parts[part] = self._encode(text).tobytes()
            else:
                other.append(part)
        if other:
            ids = self._encode(" | ".join([w.decode() for w in other]))
            ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids)) * 4
            raw = ids.tobytes()
            self.parts.update(zip(other, [raw[i:j] for i, j in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist(), strict=True)], strict=True))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        split = [_SENTENCE_MARK.sub(rb" \g<0>", text.lower()).split() for text in texts]
        every = set().union(*split)
        new = every.difference(self.words)
        if len(self.words) + len(new) > CACHE:
            self.words, new = {}, every
        plain = [*filter(bytes.isalpha, new)]  # lower-case ASCII letters only: no normalising, no splitting
        tokenize = self.tokenizer.model.tokenize
        self.words.update(zip(plain, [array("I", [x.id for x in tokenize(word.decode())]).tobytes() for word in plain], strict=True))
        pairs = []
        for word in new.difference(plain):
            stem = word.rstrip(_CLOSING)
            if stem and (stem[-1] < 128 and stem[-1:].isalnum() or stem[-1] >= 128 and stem.decode()[-1].lower()[-1].isalpha()):
                pairs.append((word, stem, word[len(stem) :]))
            else:
                pairs.append((word, word, b""))
        parts = {x for _, stem, tail in pairs for x in (stem, tail)}
        if len(self.parts) + len(parts) > CACHE:
            self.parts = {b"": b""}
        self._learn_parts(parts.difference(self.parts))
        known = self.parts
        self.words.update([(word, known[stem] + known[tail]) for word, stem, tail in pairs])
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def _pieces(tokenizer_json: str, capacity: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = WordIds(tokenizer_json)
        seen = np.zeros(capacity + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        names = ["id", "piece", "start", "length", "ids_crc32", "task", "number"]
        for batch in batches:
            for part in chunks(batch, "text", 1 << 20):
                rows, parts = [], []
                texts = encode([(text.as_py() or "").encode() for text in part.column("text")])
                for id_, ids in zip(part.column("id").to_pylist(), texts, strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        length = len(own) // 4
                        rows.append((id_, piece, at // 4, length, zlib.crc32(own), task, int(seen[length])))
                        seen[length] += 1
                        if keep_ids:
                            parts.append(pa.compress(own, "zstd", asbytes=True))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                if keep_ids:
                    columns.append(pa.array(parts, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * keep_ids)

    return run


def _places(counts: dict[int, int], capacity: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: first running number, sequence and offset of each stretch of pieces that share a place in a filling."""
    stretches: dict[int, list[tuple[int, int, int]]] = {length: [] for length in counts}
    given = dict.fromkeys(counts, 0)
    sequence = 0
    for filling, times in pack(counts, capacity):
        offset = 0
        for length in filling:
            stretches[length].append((given[length], sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    return {length: tuple(np.array(c, dtype=np.int64) for c in zip(*found, strict=True)) for length, found in stretches.items()}


def _placed(places: dict, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                first, start, at = places[int(length)]
                k = np.searchsorted(first, numbers[rows], side="right") - 1
                sequence[rows] = start[k] + numbers[rows] - first[k]
                offset[rows] = at[k]
            fixed = [batch.column(c) for c in columns]
            if "ids" in columns:
                raw = b"".join([pa.decompress(ids.as_buffer(), 4 * n, "zstd", asbytes=True) for ids, n in zip(batch.column("ids"), lengths.tolist(), strict=True)])
                at = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
                fixed[columns.index("ids")] = pa.ListArray.from_arrays(at, pa.array(np.frombuffer(raw, "<i4")))
            yield pa.RecordBatch.from_arrays([*fixed, pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Pack every document's ids, ended by ``end_id``, into as few sequences of ``capacity`` ids as the search finds.

    Only documents longer than a sequence are cut.  One row per piece: id, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and, unless left out, the ``ids``.  A null or
    empty text is one piece that holds only ``end_id``.  Null and repeated ids are packed like others; other columns are
    ignored.  ``tokenizer_path`` names a tokenizer's JSON file whose pieces never span white space; it defaults to
    the word BPE in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    texts = texts_of(docs, id_col, text_col)
    pieces = stored(texts.transform(map_batches, _pieces(tokenizer, capacity, end_id, keep_ids), _PIECES + ", ids binary" * keep_ids), "pieces")

    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    per_task = per_task.select("task", "length", F.coalesce(before, F.lit(0)).alias("before"))
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``capacity`` rows

    numbered = pieces.join(per_task, ["task", "length"]).withColumn("number", F.col("number") + F.col("before"))
    columns = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    kinds = {c: numbered.schema[c].dataType.simpleString() for c in columns} | {"ids": "array<int>"}
    schema = ", ".join(f"{c} {kinds[c]}" for c in columns) + ", sequence_id long, offset long"
    return numbered.select(*columns, "number").transform(map_batches, _placed(_places(counts, capacity), columns), schema).withColumnRenamed("id", id_col)
