"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.workspace import Workspace


def _stars(edges: DataFrame, low_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    With ``low_only`` a node gathers its smaller neighbours, else its larger
    ones; doing both in turn flattens each component to a star.
    """
    both = edges if low_only else edges.union(edges.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    linked = both.join(least, "a")
    moved = linked.select(F.col("b").alias("a"), F.col("_least").alias("b"))
    if low_only:
        moved = moved.union(least.select("a", F.col("_least").alias("b")))
        return moved.where("a != b").distinct()
    return moved.where(linked["b"] > linked["a"]).where("a != b").distinct()


def components(edges: DataFrame, tables: Workspace) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops don't matter.  Every round is written to the workspace, so its cost
    doesn't add up and lost executors don't undo it.  Without edges the result
    is empty.
    """
    a, b = edges.columns
    current = tables.store(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                           .where("a != b").distinct(), "edges")
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    seen = mark(current)
    while seen[0]:
        current = tables.store(_stars(_stars(current, low_only=False), low_only=True), "stars")
        now = mark(current)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
