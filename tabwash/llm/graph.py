"""Connected components of an edge table, and joins with tables of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwash.session import materialize


# A table of up to this many values (32 MB of numbers) is sent to every executor.
BROADCAST_VALUES = 4_000_000


def bounded(df: DataFrame, values: str = "1") -> DataFrame:
    """``df`` marked for broadcast if the sum of ``values`` over its rows is small; else as it is."""
    return F.broadcast(df) if (df.agg(F.sum(F.expr(values))).first()[0] or 0) <= BROADCAST_VALUES else df


def components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Smallest id reachable from every node of ``edges(a, b)``.

    Returns ``(id, component)``, one row per node that has an edge. Each round
    points the neighbours of every node at the smallest of them, first the
    larger neighbours and then the smaller ones, until every component is a
    star around its smallest id. The count of rounds grows with the logarithm
    of the longest chain. Edges with a null end or equal ends only add their
    node; an empty table gives an empty one.
    """
    edges = materialize(edges.select("a", "b"))  # they may be dear to find, and are read twice
    nodes = materialize(edges.select(F.explode(F.array("a", "b")).alias("id")).where("id is not null").distinct())
    stars = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    for _ in range(most_rounds):
        stars = materialize(_point(_point(stars, larger=True), larger=False))
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            found = stars.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("found"))
            return nodes.join(found, "id", "left").select("id", F.coalesce("found", "id").alias("component"))
        before = after
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")


def _point(edges: DataFrame, larger: bool) -> DataFrame:
    """Every node's larger (or else smaller) neighbours, pointed at its smallest neighbour."""
    both = edges.select("a", "b") if not larger else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    moved = both.join(least, F.col("a") == F.col("n"))
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select(F.col("n").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()
