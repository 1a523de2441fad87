"""Approximate nearest neighbours by largest inner product.

Vectors are dealt into shards by length and content, and every shard gets a
small-world graph of its own, stored as one row of flat arrays.  Queries go to all
shards in blocks; the results of the shards are merged.

A vector that many rows share is indexed once, with as many of its smallest ids
as a result can hold, so copies neither crowd the graph nor get lost.  An extra
component gives all vectors of a shard the same norm; the nearest in the graph are
then those of largest inner product.  Within a shard no vector is more than twice as
long as another, so this component never drowns the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashladder.llm.small_world import SmallWorld
from cashladder.llm.tables import spread, stored

#: About the number of distinct vectors in a shard, and of queries in a block.
SHARD, QUERY_BLOCK = 32_768, 4096
#: Nodes kept in view by a search.
SEARCH_WIDTH = 96

_INDEX = "dim int, band int, shard long, vectors binary, first binary, ids binary, layers array<binary>, entry int"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def _lifted(points: np.ndarray) -> np.ndarray:
    """The vectors of a shard, scaled alike and with a component more that gives all of them norm 1."""
    points = points / np.abs(points).max()
    norms = np.linalg.norm(points, axis=1)
    longest = norms.max()
    return np.column_stack([points / longest, np.sqrt(np.maximum(1 - (norms / longest) ** 2, 0))]).astype(np.float32)


def _index(frame: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard; ``first`` cuts ``ids`` into the ids of each distinct vector."""
    points, of = np.unique(_matrix(frame["vector"]), axis=0, return_inverse=True)
    order = np.lexsort((frame["id"].to_numpy(), of.ravel()))
    first = np.searchsorted(of.ravel()[order], np.arange(len(points) + 1))
    graph = SmallWorld(_lifted(points))
    row = (*frame[["dim", "band", "shard"]].iloc[0], points.tobytes(), first.astype(np.int64).tobytes(), frame["id"].to_numpy()[order].tobytes(), [x.tobytes() for x in graph.layers], graph.entry)
    return pd.DataFrame([row], columns=["dim", "band", "shard", "vectors", "first", "ids", "layers", "entry"])


def _search(k: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in frame.itertuples():
            points = np.frombuffer(row.vectors).reshape(-1, row.dim)
            first, ids = np.frombuffer(row.first, np.int64), np.frombuffer(row.ids, np.int64)
            graph = SmallWorld(_lifted(points), [np.frombuffer(x, np.int32).reshape(len(points), -1) for x in row.layers], row.entry)
            asked = np.array([q["id"] for q in row.queries], dtype=np.int64)
            vectors = np.array([q["vector"] for q in row.queries], dtype=np.float64)
            directions = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            found = graph.search(np.column_stack([directions, np.zeros(len(vectors))]).astype(np.float32), max(SEARCH_WIDTH, 2 * k))
            for query, vector, near in zip(asked.tolist(), vectors, found, strict=True):
                near = near[near >= 0]
                scores = points[near] @ vector
                copies = first[near + 1] - first[near]
                at = np.repeat(first[near] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                one = pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": np.repeat(scores, copies)})
                out.append(one[one["vec_id"] != query].sort_values(["score", "vec_id"], ascending=[False, True]).head(k))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries`` (same columns), without the row itself.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double precision; ties go to
    the smaller id.  Vectors that are null, empty or zero, or hold a null or non-finite component, and rows without id
    take no part.  Only vectors of equal length are compared.  Rows that repeat an id and vector count once.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn("dim", F.size("vector")).distinct()

    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = usable(vectors).withColumn("copy", place).where(F.col("copy") <= k + 1)
    largest = F.array_max(F.transform("vector", F.abs))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / F.col("largest")) * (x / F.col("largest")))
    rows = rows.withColumn("largest", largest).withColumn("band", F.floor(F.log2("largest") + F.log2(squares) / 2).cast("int"))
    sizes = rows.groupBy("dim", "band").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    sharded = rows.join(sizes, ["dim", "band"]).withColumn("shard", F.pmod(F.xxhash64("vector"), "shards"))
    sharded = spread(sharded.select("dim", "band", "shard", "id", "vector"), "dim", "band", "shard")
    index = stored(sharded.groupBy("dim", "band", "shard").applyInPandas(_index, _INDEX), "vector-index")

    asked = usable(queries)
    blocks = asked.groupBy("dim").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
    asked = asked.join(blocks, "dim").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    asked = asked.groupBy("dim", "block").agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    sent = asked.join(index.select("dim", "band", "shard"), "dim")
    keys = ["dim", "band", "shard", "block"]
    found = spread(index.join(sent, keys[:3]), *keys).groupBy(*keys).applyInPandas(_search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
