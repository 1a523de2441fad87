"""Substring dedup: long passages that a document shares, nearly word for word, with an earlier one.

1. Seeds.  Of every window of a text the run of words with the smallest hash is a
   seed, so a shared passage shares seeds whatever surrounds it.
2. Every seed is matched to the first document that has it, never to all others; a
   passage that a third of all documents share gives one match per document and seed.
3. The matches between two documents are chained where they advance in both.
4. The words around each chain are fetched and aligned, which finds the passage's
   exact borders and how much of it is equal.  Where a whole chain is not alike enough,
   its parts are tried.
5. The first document that has a seed may hold no more than an excerpt of the passage.
   Around seeds that are in no passage yet, every run of ``min_words`` words is matched
   to the first document that has the whole run.  So no word-for-word passage depends on
   what other documents hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.llm.chaining import chains, stretches
from cashladder.llm.tables import map_batches, releasing, sent, spread, stored, texts_of
from cashladder.llm.textops import chunks, long_shingles, shingles, text_buffers, word_hashes, word_spans

#: Words of a seed, and seeds of which one is kept: 31 equal words in a row always share a seed.
SEED_WORDS, SEED_WINDOW = 8, 24
#: Words fetched before and after a chain, and words fetched together.
MARGIN, BLOCK = 64, 64


def _seed_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's seeds."""
    if len(words) < SEED_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = shingles(words, SEED_WORDS)
    if len(runs) <= SEED_WINDOW:
        places = np.array([runs.argmin()])
    else:
        windows = np.lib.stride_tricks.sliding_window_view(runs, SEED_WINDOW)
        places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return places, runs[places]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            data, offsets = text_buffers(part.column("text"))
            starts, ends, at = word_spans(data, offsets)
            words = word_hashes(data, starts, ends)
            found = [_seed_places(words[a:b]) for a, b in zip(at, at[1:], strict=False)]
            row = np.repeat(np.arange(len(found)), [len(p) for p, _ in found])
            places, hashes = (np.concatenate([x[k] for x in found]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), part.column("version").take(pa.array(row)), pa.array(places.astype(np.int32)), pa.array(hashes.view(np.int64))], ["id", "version", "place", "seed"])


def _whole_runs(min_words: int):
    """Every run of ``min_words`` words that holds one of the given places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = text_buffers(part.column("text"))
                starts, ends, at = word_spans(data, offsets)
                words = word_hashes(data, starts, ends)
                found = []
                for a, b, places in zip(at, at[1:], part.column("places").to_pylist(), strict=False):
                    runs = long_shingles(words[a:b], min_words)
                    seeds = np.array(places, np.int64)
                    edges = np.zeros(b - a + 2, np.int64)
                    np.add.at(edges, np.maximum(seeds + SEED_WORDS - min_words, 0), 1)
                    np.add.at(edges, seeds + 1, -1)
                    wanted = np.flatnonzero(np.cumsum(edges)[: len(runs)] > 0)
                    found.append((wanted, runs[wanted]))
                row = pa.array(np.repeat(np.arange(len(found)), [len(p) for p, _ in found]))
                places, hashes = (np.concatenate([x[k] for x in found]) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([part.column("id").take(row), part.column("version").take(row), pa.array(places.astype(np.int32)), pa.array(hashes.view(np.int64))], ["id", "version", "place", "seed"])

    return run


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by both documents."""
    from pyspark import TaskContext

    task, done = TaskContext.get().partitionId() << 40, 0
    names = ["id", "version", "other", "other_version"]

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in [*names, "place", "other_place"]), strict=True)

    def out(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        columns = zip(*found, strict=True) if found else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["chain", *names, "places", "other_places"])

    found = []
    for pair, seeds in groupby(rows(), key=lambda r: r[:4]):
        for chain in chains([r[4:] for r in seeds], SEED_WORDS):
            found.append((task + done, *pair, [p for p, _ in chain], [q for _, q in chain]))
            done += 1
        if len(found) >= 10_000:
            yield out(found)
            found = []
    yield out(found)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A text's words as 32-bit hashes, in blocks."""
    for batch in batches:
        for part in chunks(batch, "text"):
            data, offsets = text_buffers(part.column("text"))
            starts, ends, at = word_spans(data, offsets)
            words = (word_hashes(data, starts, ends) >> np.uint64(32)).astype(np.uint32)
            rows = [(i, k // BLOCK, words[a + k : min(b, a + k + BLOCK)].tobytes()) for i, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist(), strict=False)) for k in range(0, b - a, BLOCK)]
            row = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("id").take(row), part.column("version").take(row), pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.binary())], ["id", "version", "block", "words"])


def _aligned(min_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "version", "start_word", "end_word", "source_id", "source_start", "source_end", "equal_words"]
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                sides = []
                for side, places in ((0, row["places"]), (1, row["other_places"])):
                    parts = sorted((x["block"], x["words"]) for x in row["parts"] if x["side"] == side)
                    first = parts[0][0] * BLOCK
                    sides.append((np.frombuffer(b"".join(w for _, w in parts), np.uint32), first, [p - first for p in places]))
                (a, first, places), (b, other_first, others) = sides
                for start, end, other_start, other_end, equal in stretches(a, b, list(zip(places, others, strict=True)), SEED_WORDS, min_words, percent):
                    found.append((row["id"], row["version"], start + first, end + first, row["other"], other_start + other_first, other_end + other_first, equal))
            columns = list(zip(*found, strict=True)) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "version" else pa.int64()) for c, n in zip(columns, names, strict=True)], names)

    return run


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``version`` tells apart rows that repeat an id with another text."""
    return texts_of(docs, id_col, text_col, F.hash(text_col).alias("version")).select("id", "version", "text")


_SEEDS = "id long, version int, place int, seed long"
_CHAINS = "chain long, id long, version int, other long, other_version int, places array<int>, other_places array<int>"


def _first_matches(seeds: DataFrame) -> DataFrame:
    """Each seed's place in the first document that has it, for all later documents."""
    first = seeds.groupBy("seed").agg(F.min(F.struct("id", "version", "place")).alias("first"), F.max("id").alias("last")).where("first.id < last")
    other = [F.col(f"first.{c}").alias(n) for c, n in (("id", "other"), ("version", "other_version"), ("place", "other_place"))]
    return seeds.join(first, "seed").where("id > first.id").select("seed", "id", "version", "place", *other)


def _passages(texts: DataFrame, found: DataFrame, min_words: int, percent: int) -> DataFrame:
    """Fetch the words around chains, align them, and keep what is alike enough."""

    def wanted(side: int, id_: str, version: str, places: str) -> DataFrame:
        blocks = F.sequence(F.floor(F.greatest(F.element_at(places, 1) - MARGIN, F.lit(0)) / BLOCK), F.floor((F.element_at(places, -1) + SEED_WORDS + MARGIN) / BLOCK))
        return found.select("chain", F.lit(side).alias("side"), F.col(id_).alias("id"), F.col(version).alias("version"), F.explode(blocks.cast("array<int>")).alias("block"))

    wanted_blocks = wanted(0, "id", "version", "places").union(wanted(1, "other", "other_version", "other_places"))
    concerned = found.select("id", "version").union(found.select("other", "other_version")).distinct()
    blocks = texts.join(sent(concerned, "documents-with-seeds"), ["id", "version"], "left_semi").transform(map_batches, _blocks, "id long, version int, block int, words binary").dropDuplicates(["id", "version", "block"])
    parts = wanted_blocks.join(blocks, ["id", "version", "block"]).groupBy("chain").agg(F.collect_list(F.struct("side", "block", "words")).alias("parts"))
    schema = "id long, version int, start_word long, end_word long, source_id long, source_start long, source_end long, equal_words long"
    return found.join(parts, "chain").transform(map_batches, _aligned(min_words, percent), schema)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of at least ``min_words`` words of which ``percent`` are equal, in order, in a document of smaller id.

    One row per passage and source: the document's id, ``version`` (a hash of its text), ``start_word`` and ``end_word``
    (from 0, end excluded), ``source_id``, ``source_start``, ``source_end`` and ``equal_words``.  Words are runs without
    ASCII white space, with A-Z lower-cased.  Passages may overlap.  The first document that has a passage is not listed for
    it.  Null and short texts have no passages; rows without id take no part.  Rows that repeat an id are not compared
    with each other.  Other columns are ignored.
    """
    texts = _texts(docs, id_col, text_col).where("id is not null and text is not null")
    run = max(min_words, SEED_WORDS)
    seeds = stored(texts.transform(map_batches, _seeds, _SEEDS), "seeds")
    matches = stored(_first_matches(seeds), "matches")
    ordered = spread(matches, "id", "version").sortWithinPartitions("id", "version", "other", "other_version", "place")
    chained = stored(ordered.transform(map_batches, _chained, _CHAINS), "chains")
    passages = stored(_passages(texts, chained, min_words, percent), "passages")

    covered = passages.select(F.col("id").alias("d"), F.col("version").alias("v"), "start_word", "end_word")
    inside = (F.col("id") == F.col("d")) & (F.col("version") == F.col("v")) & (F.col("place") >= F.col("start_word")) & (F.col("place") + SEED_WORDS <= F.col("end_word"))
    left = matches.join(covered, inside, "left_anti").select("seed").distinct()
    places = seeds.join(sent(left, "seeds-left"), "seed", "left_semi").groupBy("id", "version").agg(F.collect_list("place").alias("places"))
    runs = stored(texts.join(sent(places, "places-left"), ["id", "version"]).transform(map_batches, _whole_runs(run), _SEEDS), "runs")
    pair = ["id", "version", "other", "other_version"]
    ends = _first_matches(runs).groupBy(*pair, (F.col("place") - F.col("other_place")).alias("shift")).agg(F.min("place").alias("low"), F.max("place").alias("high"))
    last = F.col("high") + run - SEED_WORDS
    both = ends.select(F.monotonically_increasing_id().alias("chain"), *pair, F.array("low", last).alias("places"), F.array(F.col("low") - F.col("shift"), last - F.col("shift")).alias("other_places"))
    return passages.union(_passages(texts, stored(both, "whole-runs"), min_words, percent)).distinct().withColumnRenamed("id", id_col)


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    data, offsets = text_buffers(pa.array([text]))
    starts, ends, _ = word_spans(data, offsets)
    out, at = [], 0
    for start, end in sorted(spans):
        if start < len(starts):
            out.append(data[at : max(at, int(starts[start]))])
            at = max(at, int(ends[min(end, len(ends)) - 1]))
    return b"".join(x.tobytes() for x in [*out, data[at:]]).decode()


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the given passages cut out of their texts; a text that consisted of them only is left blank."""

    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t if not s or t is None else _cut(t, [(x["start_word"], x["end_word"]) for x in s]) for t, s in zip(texts.to_pylist(), spans.to_pylist(), strict=True)], pa.string())

    # Spark would run a function it takes for repeatable once more in each filter on its result.
    cut = F.arrow_udf(releasing(without), "string").asNondeterministic()
    spans = passages.groupBy(F.col(id_col).alias("id"), "version").agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("version"))
    shared = rows.join(sent(spans, "passages"), ["id", "version"], "left")
    new = F.when(F.col("spans").isNull(), F.col(f"doc.{text_col}")).otherwise(cut(F.when(F.col("spans").isNotNull(), F.col(f"doc.{text_col}")), F.col("spans")))
    return shared.select(*[new.alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns])
