"""Runnable report queries over a data folder.

Each function takes a session and the folder holding the order tables and
returns the report DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import reports as ops
from ordermill.operators.ordering import with_position
from ordermill.sources.tables import landed_orders

# Parameters of the filtered reports, as the questions pose them.
GIVEN_ITEM_TYPE = "Dairy"
GIVEN_YEAR = 2020
GIVEN_COUNTRY = "Valmora"
TOP_N = 10


def sales_order_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_order_year(landed_orders(spark, folder))


def avg_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return ops.avg_unit_price(landed_orders(spark, folder))


def total_units_sold(spark: SparkSession, folder: str) -> DataFrame:
    return ops.total_units_sold(landed_orders(spark, folder))


def units_sold_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.units_sold_extremes(landed_orders(spark, folder))


def units_sold_extremes_long(spark: SparkSession, folder: str) -> DataFrame:
    return ops.units_sold_extremes_long(ops.units_sold_extremes(landed_orders(spark, folder)))


def yearly_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.yearly_group_summary(landed_orders(spark, folder))


def distinct_order_profits(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_order_profits(landed_orders(spark, folder))


def top_orders_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_orders_by_profit(landed_orders(spark, folder), TOP_N)


def report_sorted_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The units report with its 1-based position in published row order.

    Strings order by UTF-8 bytes (Spark's default collation) and nulls first.
    """
    report = ops.total_units_sold(landed_orders(spark, folder))
    order = [F.col("country").asc_nulls_first(), F.col("item_type").asc_nulls_first(),
             F.col("order_year").asc_nulls_first()]
    return with_position(report, order)


REPORT_SORTED_BY_KEY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country COLLATE "binary" ASC NULLS FIRST,
                                        item_type COLLATE "binary" ASC NULLS FIRST,
                                        order_year ASC NULLS FIRST) AS INTEGER) AS position,
       country, item_type, order_year, total_units_sold
FROM (SELECT country, item_type, CAST(year(order_date) AS INTEGER) AS order_year,
             CAST(SUM(units_sold) AS BIGINT) AS total_units_sold
      FROM landed_orders GROUP BY ALL)
"""


def avg_unit_price_for_item_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.avg_unit_price_for_item_year(landed_orders(spark, folder),
                                            GIVEN_ITEM_TYPE, GIVEN_YEAR)


def units_by_year_for_country_item(spark: SparkSession, folder: str) -> DataFrame:
    return ops.units_by_year_for_country_item(landed_orders(spark, folder),
                                              GIVEN_COUNTRY, GIVEN_ITEM_TYPE)


def units_extremes_for_item(spark: SparkSession, folder: str) -> DataFrame:
    return ops.units_extremes_for_item(landed_orders(spark, folder), GIVEN_ITEM_TYPE)


def top_orders_for_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_orders_for_year(landed_orders(spark, folder), GIVEN_YEAR, TOP_N)
