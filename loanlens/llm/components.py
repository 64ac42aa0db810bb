"""Connected components of a graph that lives in a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import written


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Moves the neighbours of each node to the smallest node among them and itself.

    ``larger_only`` moves only neighbours above the node, else only those below.
    The smallest neighbour comes from an aggregate with map-side partial
    results, and a node with very many neighbours stays splittable in the join.
    """
    if larger_only:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = seen.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = seen.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges(a, b)``.

    Alternates the large-star and small-star steps until every node hangs
    on the smallest of its component. The rounds grow with the logarithm of
    the number of nodes, also for long chains. Edges with a null end or two
    equal ends are ignored; no edge gives an empty table.
    """
    now = written(edges.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        now = written(_stars(_stars(now, True), False), "stars")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state


