"""Orders over time, over a data folder: restatements, revenue as known, deliveries, and the clean sales table."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import versions
from ordermill.plans.current import latest_per_order, read_optional
from ordermill.session import work_path
from ordermill.sources import feed
from ordermill.sources.tables import country_regions, item_price_list, landed_orders, order_feed_lines


def _loads(spark: SparkSession, folder: str) -> DataFrame:
    typed = feed.typed_lines(order_feed_lines(spark, folder))
    return versions.all_loads(landed_orders(spark, folder), feed.typed_orders(typed.where(F.col("reason").isNull())))


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every restatement of an order, from landed rows and delivered files."""
    return versions.order_version_history(_loads(spark, folder))


def revenue_as_known_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each month as it was known at the end of every later month."""
    return versions.revenue_as_known_by_month(landed_orders(spark, folder))


def feed_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and orders of every delivered file."""
    lines = order_feed_lines(spark, folder)
    return versions.feed_delivery_report(lines, feed.typed_lines(lines), landed_orders(spark, folder))


def write_clean_sales(spark: SparkSession, path: str, current: DataFrame, countries: DataFrame, price_list: DataFrame) -> None:
    """Replace the clean sales table at ``path`` and the orders set aside beside it.

    Each run writes both to a folder of its own, split by ``usable``, and then
    names it in ``runs``.  That last small write switches both tables at once; a run
    that stops before it leaves the earlier pair as it was.
    """
    run = uuid.uuid4().hex
    # Names are matched before the orders are written, so the orders are read three times.
    current = current.select(*versions.CLEAN_SOURCE).persist(StorageLevel.DISK_ONLY)
    try:
        rows = versions.clean_sales(current, countries, price_list)
        rows.withColumn("usable", F.size("reasons") == 0).write.partitionBy("usable").parquet(f"{path}/tables/{run}")
    finally:
        current.unpersist()
    done = read_optional(spark, f"{path}/runs")
    number = 0 if done is None else done.agg(F.max("number")).first()[0] + 1
    spark.createDataFrame([(number, run)], "number bigint, run string").coalesce(1).write.mode("append").parquet(f"{path}/runs")


def read_clean_sales(spark: SparkSession, path: str, usable: bool = True) -> DataFrame:
    """The clean table, or with ``usable=False`` the orders set aside with their ``reasons``."""
    run = spark.read.parquet(f"{path}/runs").orderBy(F.desc("number")).first()["run"]
    rows = spark.read.parquet(f"{path}/tables/{run}").where(F.col("usable") == usable).drop("usable")
    return rows.drop("reasons") if usable else rows


def clean_sales_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean sales table from the current version of every order, and read it back."""
    path = work_path(spark, "clean_sales")
    loads = _loads(spark, folder).drop("file_name", "line_no")
    write_clean_sales(spark, path, latest_per_order(loads), country_regions(spark, folder), item_price_list(spark, folder))
    return read_clean_sales(spark, path)


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What drove each region's yearly revenue change, over the clean sales table."""
    return versions.revenue_change_drivers(clean_sales_table_job(spark, folder))
