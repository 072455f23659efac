"""Running totals over large groups without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in one slice of a group, which bounds what one task sorts.
SLICE_ROWS = 10_000


def with_starts(rows: DataFrame, group: str, group_rows: Column, key: str, ties: list[str], size: Column,
                name: str = "start") -> DataFrame:
    """Add ``name``: the total ``size`` of the rows before each row of its group.

    Rows are ordered by ``key``, a 64-bit hash, then by ``ties``.  The range of
    the hash is cut into slices of about equally many rows; slice totals are
    summed first, then each slice on its own.  ``rows`` is read twice and must
    give the same rows both times.
    """
    slices = F.ceil(group_rows / SLICE_ROWS)
    sliced = rows.withColumns({"_slice": F.floor((F.col(key) / F.lit(2.0 ** 64) + 0.5) * slices), "_size": size})
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(group, "_slice").agg(F.sum("_size").alias("_total")).select(
        group, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = (Window.partitionBy(group, "_slice").orderBy(key, *ties)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sliced.join(totals, [group, "_slice"]).withColumn(
        name, F.col("_before") + F.sum("_size").over(inside) - F.col("_size")).drop("_slice", "_size", "_before")
