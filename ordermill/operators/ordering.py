"""Global ordering with positions, without funnelling rows into one task.

``row_number()`` over a window with no partition moves every row into a
single task.  :func:`with_position` instead sorts with range partitioning
(many tasks, each holding one contiguous key range), numbers rows inside each
partition, and adds the row counts of all earlier partitions.  Only one small
row per partition (its count) is combined on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import durable


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based INT position following ``order`` (gap-free, unique).

    Steps: ``orderBy`` (range exchange and sort), tag each row with its
    partition id and a per-partition increasing id, and checkpoint that so
    both uses below see identical rows.  Partition offsets come from a
    running sum over per-partition counts (one row per partition), broadcast
    back by partition id.
    """
    tagged = durable(df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid")))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("int")
    columns = [c for c in df.columns]
    return (tagged.join(offsets, "_part")
            .select(pos.alias(name), *columns))
