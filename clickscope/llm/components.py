"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.staging import stage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step: tie the larger (or the smaller) neighbours of every node to its smallest one."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    if not large:
        both = both.filter("v < u")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.join(least, "u")
    if large:
        moved = moved.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = (moved.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))))
    return moved.filter("u <> v").distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node of ``edges(u, v)`` with the smallest node it can reach.

    Alternates large-star and small-star steps until the edges are stars
    around the smallest node of each component; the number of rounds grows
    with the logarithm of the graph, and only (u, v) pairs are shuffled.
    Returns (node, component) for nodes other than the component's own
    smallest node. Edges with a null end and loops are ignored.
    """
    now = edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    now, seen = stage(now, "edges"), None
    for _ in range(max_rounds):
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        now = stage(_star(_star(now, large=True), large=False), "edges")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
