"""Exact duplicates: texts that are identical after lower-casing A-Z.

Every task first gathers its own copies in a Patricia trie, so a text that a
third of all rows share is shuffled once per task, not once per row.  The
distinct texts then meet by length and content hash, where a trie of whole byte
strings, not the hash, decides what is equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cashladder.llm.patricia import PatriciaTrie
from cashladder.llm.tables import limit_batches, map_batches, shuffle_partitions, texts_of
from cashladder.llm.textops import chunks

#: Bytes of text that a task's trie holds before it passes subtrees on.
TRIE_BYTES = 24 << 20
#: Bytes of text in one output batch.
BATCH_BYTES = 4 << 20

#: Where texts meet; the names leave room for any column of a table.
_PLACE = ("text__length", "text__hash")

_GROUPS = "length long, hash long, body binary, best long, n long"


def normalised(text: str | None) -> bytes:
    """UTF-8 of the text with A-Z lower-cased; a null is an empty text."""
    return (text or "").encode().lower()


def _as_rows(found: Iterator[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for body, best, n in found:
        rows.append((len(body), int.from_bytes(hashlib.sha256(body).digest()[:8], "little", signed=True), body, best, n))
        size += len(body)
        if size > BATCH_BYTES or len(rows) >= 10_000:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["length", "hash", "body", "best", "n"])


def _distinct_in_task(keep: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(min if keep == "smallest" else max)
        for batch in batches:
            for id_, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                trie.insert(normalised(text.as_py()), id_)
                if trie.root.weight > TRIE_BYTES:
                    yield from _as_rows(trie.spill(TRIE_BYTES // 2))
        yield from _as_rows(trie.terminals())

    return run


def _merged(keep: str):
    """Rows come sorted by length and hash; each such partition has a trie of its own, given out when it is complete."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.int64()), pa.array([x[2] for x in found], pa.int64())], ["sha", "keep", "group_size"])

        last, trie, found = None, PatriciaTrie(), []
        for batch in batches:
            for length, hash_, best, n, body in zip(*(batch.column(c).to_pylist() for c in ("length", "hash", "best", "n")), batch.column("body"), strict=True):
                if (length, hash_) != last:
                    found += [(hashlib.sha256(t).digest(), b, c) for t, b, c in trie.terminals()]
                    last, trie = (length, hash_), PatriciaTrie(min if keep == "smallest" else max)
                trie.insert(body.as_py(), best, n)
            yield out(found)
            found = []
        yield out([(hashlib.sha256(t).digest(), b, c) for t, b, c in trie.terminals()])

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(normalised(text.as_py())).digest() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary())], ["id", "sha"])


def _groups(texts: DataFrame, keep: str) -> DataFrame:
    distinct = texts.transform(map_batches, _distinct_in_task(keep), _GROUPS).repartition(shuffle_partitions(texts), "length", "hash")
    return distinct.sortWithinPartitions("length", "hash").transform(map_batches, _merged(keep), "sha binary, keep long, group_size long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the ``smallest`` or ``largest`` id stays.  Null and blank-free empty texts are equal.
    Rows without id count in ``group_size`` and stay only if no row of their group has an id.  Rows that repeat the
    staying id with the same text are all marked as kept.  Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    texts = texts_of(docs, id_col, text_col)
    return (
        texts.transform(map_batches, _digests, "id long, sha binary")
        .join(_groups(texts, keep), "sha")
        .select(F.col("id").alias(id_col), F.col("keep").alias("keep_id"), "group_size", F.col("id").eqNullSafe(F.col("keep")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
    )


def _first_in_task(id_col: str, text_col: str, keep: str):
    """Rows whose text is new to the task, or whose id is better than those before; each with its length and hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(min if keep == "smallest" else max)
        for batch in batches:
            for part in chunks(batch, text_col):
                stays, lengths, hashes = [], [], []
                for k, (id_, text) in enumerate(zip(part.column(id_col).cast(pa.int64()).to_pylist(), part.column(text_col), strict=True)):
                    body = normalised(text.as_py())
                    if trie.insert(body, id_):
                        stays.append(k), lengths.append(len(body))
                        hashes.append(int.from_bytes(hashlib.sha256(body).digest()[:8], "little", signed=True))
                    if trie.root.weight > TRIE_BYTES:
                        for _ in trie.spill(TRIE_BYTES // 2):
                            pass  # a text met again is passed on again
                rows = part.take(pa.array(stays, pa.int64()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(lengths, pa.int64()), pa.array(hashes, pa.int64())], [*rows.schema.names, *_PLACE])

    return run


def _first_of_all(text_col: str):
    """The first row of each text; rows come sorted by length and hash, the best id first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, trie = None, PatriciaTrie()
        for batch in batches:
            stays = []
            for k, (place, text) in enumerate(zip(zip(*(batch.column(c).to_pylist() for c in _PLACE), strict=True), batch.column(text_col), strict=True)):
                if place != last:
                    last, trie = place, PatriciaTrie()
                if trie.insert(normalised(text.as_py()), 0):
                    stays.append(k)
            yield batch.take(pa.array(stays, pa.int64())).drop_columns(list(_PLACE))

    return run


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs``, whole, one for each distinct text: that of the ``smallest`` or ``largest`` id.

    Each row is shuffled once at most, with its text.  Rows without id stay only if no row with the same text has one.
    """
    limit_batches(docs)
    placed = StructType([*docs.schema.fields, *(StructField(c, LongType()) for c in _PLACE)])
    first = docs.transform(map_batches, _first_in_task(id_col, text_col, keep), placed).repartition(shuffle_partitions(docs), *_PLACE)
    best = F.asc_nulls_last(id_col) if keep == "smallest" else F.desc_nulls_last(id_col)
    return first.sortWithinPartitions(*_PLACE, best).transform(map_batches, _first_of_all(text_col), docs.schema)
