"""Readers for the order tables.

Tables are Parquet folders or files named ``<name>.parquet`` inside a data
folder.  Readers only declare the scan; column pruning and filter pushdown
happen when an operator selects and filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_ORDERS = "landed_orders"
ORDER_FEED_LINES = "order_feed_lines"
COUNTRY_REGIONS = "country_regions"
ITEM_PRICE_LIST = "item_price_list"

# Column list of landed order records: the 15 fields of a delivered file
# followed by the two load columns.
LANDED_COLUMNS = (
    "record_no", "region", "country", "item_type", "sales_channel",
    "order_priority", "order_date", "order_id", "ship_date", "units_sold",
    "unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit",
    "source_file", "ingested_at",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDED_ORDERS)


def order_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_FEED_LINES)


def country_regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTRY_REGIONS)


def item_price_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ITEM_PRICE_LIST)
