"""N-gram Jaccard join: groups of texts that share nearly all their word n-grams.

Two texts are linked when the Jaccard similarity of their n-gram sets reaches a
threshold; the result names each text's connected component.

1. Equal sets collapse to one representative, so thousands of copies cost one set.
2. Blocking.  A set's hashes are cut into segments by value.  Sets within the
   threshold differ in a few tokens only, so at least one segment, or its
   smallest hashes, is the same in both.  Small sets are cut several times, as
   that segment may be empty.  A pair at the threshold is missed with a
   probability below 1e-9.  Sets that share a segment form a family.
3. Each family is cut into blocks of bounded size.  A signature tree per block
   finds the linked pairs.  In a family of several blocks, a few pivots visit
   every block and gather the bulk of the family in one group; after that, only
   sets outside that group have to meet the other blocks.  In a large collection,
   chance segments join many unrelated groups into one family without such a
   bulk.  There, only the sets that share a segment meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.llm.graph import connected_components
from cashladder.llm.signature_tree import Groups, SignatureTree
from cashladder.llm.tables import map_batches, sent, spread, stored, texts_of
from cashladder.llm.textops import chunks, mix, shingle_sets

#: A missed pair at the threshold is less likely than this.
MISS = 1e-9
#: Most sets, and about the most n-grams, in a block.
BLOCK_SETS = 2048
BLOCK_TOKENS = 1_000_000
#: Sets of a family that visit all its blocks first.
PIVOTS = 24
#: A family whose sets visit no more blocks than this on average meets as a whole.
EASY_VISITS = 4


@lru_cache(maxsize=None)
def _rounds(segments: int, differ: int, size: int) -> int:
    """How often a set has to be cut anew so that partners share a segment that isn't empty.

    ``differ`` tokens fall into the segments at random and spoil those that they hit; the chance that all others are
    empty is taken to the power of the rounds.
    """
    hit = np.zeros(segments + 1)
    hit[0] = 1
    for _ in range(differ):
        hit[1:] = hit[1:] * np.arange(1, segments + 1) / segments + hit[:-1] * (segments - np.arange(segments)) / segments
        hit[0] = 0
    empty = (1 - 1 / segments) ** max(1, size - differ)
    missed = float((hit * empty ** (segments - np.arange(segments + 1))).sum())
    return math.ceil(math.log(MISS) / math.log(missed)) if missed > MISS else 1


def _segment_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which sets within the threshold share at least one; see the module's text."""
    if not len(tokens):
        return tokens
    t = percent / 100
    smallest = max(1, int(math.log(0.5) / math.log(t))) if t < 1 else 64
    most = math.ceil(math.log(MISS) / math.log(1 - t**smallest)) if t < 1 else 1
    step = math.log(1 / t) * (1 + 1e-9) if t < 1 else 1e-6
    band = int(math.log(len(tokens)) / step)
    keys = []
    for scheme in (band, band + 1):  # partners are of the same band of sizes or the next
        differ = 2 * (1 - t) / (1 + t) * math.exp(step * (scheme + 1))
        n = int(min(most, differ + 1.000001))
        rounds = _rounds(n, int(differ + 1e-6), int(math.exp(step * (scheme - 1)))) if n < most else 1
        borders = np.array([2**64 * i // n for i in range(n)], dtype=np.uint64)
        for k in range(rounds):
            own = np.sort(mix(tokens + np.uint64(k))) if k else tokens
            starts = np.searchsorted(own, borders)
            ends = np.append(starts[1:], len(own))
            full = np.flatnonzero(ends > starts)  # sets have nothing in common in an empty segment
            at = starts[full, None] + np.arange(smallest)
            taken = np.where(at < ends[full, None], mix(own[np.minimum(at, len(own) - 1)]), np.uint64(0))
            place = full.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(scheme * n + (k << 40))
            keys.append(mix(taken.sum(axis=1, dtype=np.uint64) + place))
    return np.concatenate(keys)


def _profiles(ngram: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                size, one, two, keys = [], [], [], []
                for tokens in shingle_sets(part.column("text"), ngram):
                    size.append(len(tokens))
                    one.append(int(tokens.sum(dtype=np.uint64).view(np.int64)))
                    two.append(int(mix(tokens).sum(dtype=np.uint64).view(np.int64)))
                    keys.append(_segment_keys(tokens, percent).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    ["id", "size", "one", "two", "keys"],
                )

    return run


def _tree_links(ngram: int, percent: int):
    """Links within each task's blocks, each from a set to the first of its group; a tree takes several small blocks at once."""

    def link(ids: list[int], labels: list[int], sets: list[np.ndarray], blocks: list[str]) -> pa.RecordBatch:
        order = sorted(range(len(ids)), key=lambda i: (blocks[i], len(sets[i]), ids[i]))
        groups = Groups(np.array([labels[i] for i in order]))
        found = SignatureTree([sets[i] for i in order], percent).links(groups)
        linked = sorted({k for pair in found for k in pair})
        return pa.RecordBatch.from_arrays([pa.array([ids[order[k]] for k in linked], pa.int64()), pa.array([ids[order[groups.find(k)]] for k in linked], pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, sets, blocks, tokens = [], [], [], [], 0
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = zip(*(part.column(c).to_pylist() for c in ("id", "label", "block")), shingle_sets(part.column("text"), ngram), strict=True)
                for id_, label, block, found in rows:
                    if blocks and block != blocks[-1] and (len(ids) >= BLOCK_SETS // 4 or tokens >= BLOCK_TOKENS // 4):
                        yield link(ids, labels, sets, blocks)
                        ids, labels, sets, blocks, tokens = [], [], [], [], 0
                    if len(found):
                        ids.append(id_), labels.append(label), sets.append(found), blocks.append(block)
                        tokens += len(found)
        if ids:
            yield link(ids, labels, sets, blocks)

    return run


def _links_in_blocks(rows: DataFrame, texts: DataFrame, ngram: int, percent: int) -> DataFrame:
    """``rows``: id, label, block.  Sets of equal label are known to be connected."""
    members = texts.join(sent(rows, "block-members"), "id").select("id", "label", "block", "text")
    return spread(members, "block").sortWithinPartitions("block").transform(map_batches, _tree_links(ngram, percent), "a long, b long")


def ngram_jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5, percent: int = 80) -> DataFrame:
    """Each row's id, ``n_shingles`` (size of its set of word n-grams) and ``component_id``.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with fewer than ``ngram`` words has its
    whole sequence as one n-gram.  Texts are linked when 100 x intersection >= ``percent`` x union; ``component_id``
    is the smallest id reachable by links.  A null, empty or blank text has no n-grams and is linked with nothing.
    A row without id comes back with a null component.  Rows that repeat an id count as one document with several
    texts.  Other columns are ignored.
    """
    texts = texts_of(docs, id_col, text_col)
    profiles = stored(texts.transform(map_batches, _profiles(ngram, percent), "id long, size long, one long, two long, keys array<long>"), "shingle-sets")
    known = profiles.where("id is not null and size > 0")
    first = known.groupBy("one", "two", "size").agg(F.min("id").alias("first"))

    alone = first.select(F.col("first").alias("id")).distinct()
    keyed = known.join(alone, "id", "left_semi").select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    near = keyed.join(shared, "key").select(F.col("id").alias("a"), F.col("owner").alias("b")).where("a <> b")
    family = connected_components(near).select(F.col("node").alias("id"), F.col("component").alias("family"))

    sized = family.join(known.groupBy("id").agg(F.sum("size").alias("size")), "id")
    totals = sized.groupBy("family").agg(F.count("*").alias("sets"), F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_TOKENS)).alias("blocks"))
    member = stored(sized.join(totals, "family").withColumn("home", F.pmod(F.xxhash64("id"), "blocks")), "families")
    key = F.concat_ws(":", "family", "place")
    at_home = member.select("id", F.col("id").alias("label"), F.concat_ws(":", "family", "home").alias("block"))
    large = member.where("blocks > 1")
    pivots = large.where(F.pmod(F.xxhash64("id", F.lit(1)), "sets") < PIVOTS)
    visits = pivots.withColumn("place", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("place <> home")
    links = stored(_links_in_blocks(at_home.union(visits.select("id", "id", key)), texts, ngram, percent), "links")

    if not large.isEmpty():
        meetings = _meetings(large, keyed, connected_components(links))
        links = links.union(_links_in_blocks(meetings, texts, ngram, percent))
    component = connected_components(links).select(F.col("node").alias("first"), "component")
    return (
        profiles.join(first, ["one", "two", "size"], "left")
        .join(component, "first", "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id"))
    )


def _gatherings(rows: DataFrame) -> DataFrame:
    """For each ``family`` and ``place`` of ``rows`` (also id, label, size) whose sets are not all in one group: its largest
    group, how many blocks and teams its sets need to meet, and how many ``visits`` that takes."""
    sizes = rows.groupBy("family", "place", "label").agg(F.count("*").alias("n"), F.sum("size").alias("tokens"), F.bit_xor(F.xxhash64("id")).alias("one"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("two"))
    bulk = sizes.groupBy("family", "place").agg(
        F.max_by("label", F.struct("n", "label")).alias("bulk"), F.sum("n").alias("all"), F.max("n").alias("in_bulk"),
        F.ceil(F.greatest(F.sum("n") / BLOCK_SETS, F.sum("tokens") / BLOCK_TOKENS)).alias("blocks"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"),
    ).where("all > in_bulk")
    outside = F.col("all") - F.col("in_bulk")
    return bulk.withColumn("teams", F.ceil(outside / BLOCK_SETS)).withColumn("visits", outside * F.col("blocks") + F.col("all") * F.col("teams"))


def _meetings(large: DataFrame, keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks (id, label, block) in which the sets of ``large`` families meet all those they may still have to be linked with.

    A family meets as a whole if that takes few visits.  Else it does so only if its sets would not meet with fewer
    visits separately for each key that they share.  Keys of the same sets count once.  Each set outside the largest
    group of its family or key meets all others there.
    """
    placed = large.join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", "family", "size", F.coalesce("component", "id").alias("label"))
    placed = stored(placed, "groups")
    whole = placed.withColumn("place", F.lit(None).cast("long"))
    of_family = stored(_gatherings(whole), "gatherings")
    costly = of_family.where(F.col("visits") > EASY_VISITS * F.col("all"))
    rows, chosen = whole, of_family
    if not costly.isEmpty():
        by_key = placed.join(costly.select("family"), "family", "left_semi").join(keyed.distinct(), "id").select("id", "family", "size", "label", F.col("key").alias("place"))
        of_key = stored(_gatherings(by_key).dropDuplicates(["family", "all", "one", "two"]), "keys")
        cost = of_key.groupBy("family").agg(F.sum("visits").alias("by_key"))
        cheaper = costly.join(cost, "family", "left").where("coalesce(by_key, 0) < visits").select("family")
        rows = whole.union(by_key.select(whole.columns))
        chosen = of_family.join(cheaper, "family", "left_anti").union(of_key.join(cheaper, "family", "left_semi"))
    chosen = chosen.select(F.col("family").alias("f"), F.col("place").alias("p"), "bulk", "blocks", "teams")
    met = rows.join(chosen, F.col("family").eqNullSafe(F.col("f")) & F.col("place").eqNullSafe(F.col("p")))

    home, team = F.pmod(F.xxhash64("id"), "blocks"), F.pmod(F.xxhash64("id", F.lit(2)), "teams")
    outside = met.where("label <> bulk").withColumn("team", team).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    inside = met.withColumn("team", F.explode(F.sequence(F.lit(0), F.col("teams") - 1))).withColumn("block", home)
    columns = ["id", "label", F.concat_ws(":", "family", F.coalesce(F.col("place").cast("string"), F.lit("all")), "block", "team").alias("block")]
    return inside.select(columns).union(outside.select(columns)).distinct()
