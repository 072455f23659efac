"""Runnable scans of delivered order lines over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources import feed
from ordermill.sources.tables import order_feed_lines


def sales_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every usable delivered line (bad lines left out)."""
    return feed.sales_csv_scan(order_feed_lines(spark, folder), on_error="drop")


def sales_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every unusable delivered line with its leftmost bad field."""
    return feed.sales_csv_rejects(order_feed_lines(spark, folder))
