"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.llm.tables import stored

#: About the most edges that a task takes.
TASK_EDGES = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``, both long).

    Alternates two steps until nothing changes: every node links its larger neighbours to the smallest node it
    knows, then its smaller ones.  The number of steps grows with the logarithm of a component's size.  Hubs are
    reduced to a minimum before any shuffle.  The number of tasks follows that of the edges, since starting tasks for a
    few edges each would take most of the time.  Self-links and nulls are ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "graph")
    before, n = None, edges.count()
    if n <= TASK_EDGES:
        edges = stored(edges, "graph")  # in fewer files, as one task will read them all
    while True:
        tasks = n // TASK_EDGES + 1
        both = edges.union(edges.select("b", "a")).coalesce(tasks)
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(narrow.union(least).coalesce(tasks).distinct(), "graph")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("b") % 1000003)).first()
        if now == before:
            break
        before, n = now, now[0]
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(members.select("component", "component").distinct())
