"""The per-group order reports.

Four reports are computed over order records grouped by country, item type
and order year: the mean unit price, the total units sold, the largest and
smallest single-row quantity, and per year the most profitable orders.

Each operator takes a DataFrame with the landed-order columns it needs
(``country``, ``item_type``, ``order_date``, ``order_id``, ``units_sold``,
``unit_price``, ``total_profit``) and returns a DataFrame.  Groups use text
exactly as stored: case, white space and Unicode form distinguish groups and
a null key is a group of its own.

Plans: each aggregation is ``HashAggregate -> Exchange -> HashAggregate``, so
every map task pre-aggregates before the shuffle and only one row per group
and task moves.  The top-N first collapses repeated candidates with a
map-side partial ``distinct``, then ranks with ``row_number`` under a limit,
which Spark turns into a partial ``WindowGroupLimit`` before the exchange:
each task forwards at most ``n`` candidates per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import (
    REPORT_KEY, exact_mean, exact_sum, order_year, year_range,
)


def with_order_year(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_year", order_year("order_date"))


def sales_order_year(orders: DataFrame) -> DataFrame:
    """One row per input row with its order year and recomputed revenue.

    ``total_revenue`` is units times price multiplied exactly in decimal and
    then turned into a double, whatever the stored total says.
    """
    revenue = (F.col("units_sold").cast("decimal(10,0)")
               * F.col("unit_price").cast("decimal(18,2)")).cast("double")
    return orders.select(
        "record_no", "region", "country", "item_type",
        order_year("order_date").alias("order_year"),
        "order_id", "units_sold", "unit_price",
        revenue.alias("total_revenue"), "total_profit",
    )


SALES_ORDER_YEAR_SQL = """
SELECT record_no, region, country, item_type,
       CAST(year(order_date) AS INTEGER) AS order_year, order_id, units_sold, unit_price,
       CAST(CAST(units_sold AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,2)) AS DOUBLE)
         AS total_revenue,
       total_profit
FROM landed_orders
"""


def avg_unit_price(orders: DataFrame) -> DataFrame:
    """Mean unit price per country, item type and order year.

    Every row counts once (the mean is not weighted by units); repeated rows
    are included; null prices are skipped.
    """
    return (with_order_year(orders)
            .groupBy(*REPORT_KEY)
            .agg(exact_mean("unit_price").alias("avg_unit_price")))


AVG_UNIT_PRICE_SQL = """
SELECT country, item_type, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(SUM(CAST(unit_price AS DECIMAL(18,2))) AS DOUBLE) / CAST(COUNT(unit_price) AS DOUBLE)
         AS avg_unit_price
FROM landed_orders
GROUP BY ALL
"""


def total_units_sold(orders: DataFrame) -> DataFrame:
    """Exact 64-bit total of units sold per country, item type and year."""
    return (with_order_year(orders)
            .groupBy(*REPORT_KEY)
            .agg(F.sum(F.col("units_sold").cast("bigint")).alias("total_units_sold")))


TOTAL_UNITS_SOLD_SQL = """
SELECT country, item_type, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(SUM(units_sold) AS BIGINT) AS total_units_sold
FROM landed_orders
GROUP BY ALL
"""


def units_sold_extremes(orders: DataFrame) -> DataFrame:
    """Largest and smallest single-row quantity per group (true extremes)."""
    return (with_order_year(orders)
            .groupBy(*REPORT_KEY)
            .agg(F.max("units_sold").alias("max_units_sold"),
                 F.min("units_sold").alias("min_units_sold")))


UNITS_SOLD_EXTREMES_SQL = """
SELECT country, item_type, CAST(year(order_date) AS INTEGER) AS order_year,
       MAX(units_sold) AS max_units_sold, MIN(units_sold) AS min_units_sold
FROM landed_orders
GROUP BY ALL
"""


def units_sold_extremes_long(extremes: DataFrame) -> DataFrame:
    """The extremes report as two rows per group: stat 'max' then 'min'.

    Both rows are kept when max equals min and when the group has no
    quantity (then ``units_sold`` is null).
    """
    return (extremes
            .select(*REPORT_KEY,
                    F.col("max_units_sold").alias("max"),
                    F.col("min_units_sold").alias("min"))
            .unpivot(list(REPORT_KEY), ["max", "min"], "stat", "units_sold"))


UNITS_SOLD_EXTREMES_LONG_SQL = """
WITH g AS (
  SELECT country, item_type, CAST(year(order_date) AS INTEGER) AS order_year,
         MAX(units_sold) AS mx, MIN(units_sold) AS mn
  FROM landed_orders GROUP BY ALL)
SELECT country, item_type, order_year, 'max' AS stat, mx AS units_sold FROM g
UNION ALL
SELECT country, item_type, order_year, 'min' AS stat, mn AS units_sold FROM g
"""


def yearly_group_summary(orders: DataFrame) -> DataFrame:
    """All per-group measures of the reports in one pass over the rows."""
    return (with_order_year(orders)
            .groupBy(*REPORT_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.col("units_sold").cast("bigint")).alias("total_units_sold"),
                 exact_mean("unit_price").alias("avg_unit_price"),
                 F.max("units_sold").alias("max_units_sold"),
                 F.min("units_sold").alias("min_units_sold"),
                 exact_sum("total_revenue").alias("total_revenue"),
                 exact_sum("total_profit").alias("total_profit")))


YEARLY_GROUP_SUMMARY_SQL = """
SELECT country, item_type, CAST(year(order_date) AS INTEGER) AS order_year,
       COUNT(*) AS n_rows,
       CAST(SUM(units_sold) AS BIGINT) AS total_units_sold,
       CAST(SUM(CAST(unit_price AS DECIMAL(18,2))) AS DOUBLE) / CAST(COUNT(unit_price) AS DOUBLE)
         AS avg_unit_price,
       MAX(units_sold) AS max_units_sold, MIN(units_sold) AS min_units_sold,
       CAST(SUM(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(total_profit AS DECIMAL(18,2))) AS DOUBLE) AS total_profit
FROM landed_orders
GROUP BY ALL
"""


def distinct_order_profits(orders: DataFrame) -> DataFrame:
    """Distinct (order_year, order_id, total_profit) candidates, profit not null.

    An order restated with another profit stays two rows; profits are never
    summed per order.
    """
    return (orders
            .where(F.col("total_profit").isNotNull())
            .select(order_year("order_date").alias("order_year"), "order_id", "total_profit")
            .distinct())


DISTINCT_ORDER_PROFITS_SQL = """
SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS order_year, order_id, total_profit
FROM landed_orders
WHERE total_profit IS NOT NULL
"""


def rank_top_profits(candidates: DataFrame, n: int, partition_cols: tuple[str, ...]) -> DataFrame:
    """Best ``n`` distinct (order_id, total_profit) rows per partition.

    ``candidates`` may hold repeated rows.  They are collapsed first: the
    ``distinct`` aggregates map-side, so even a group of copies holding a
    large share of all rows crosses the exchange as at most one row per
    task.  The distinct rows are then ranked with ``row_number`` under a
    limit, which Spark runs as a partial ``WindowGroupLimit`` before the
    second exchange: each task forwards at most ``n`` rows per partition.
    """
    order = [F.col("total_profit").desc(), F.col("order_id").desc()]
    spec = Window.partitionBy(*partition_cols).orderBy(*order) if partition_cols \
        else Window.orderBy(*order)
    return (candidates
            .where(F.col("total_profit").isNotNull())
            .select(*partition_cols, "order_id", "total_profit")
            .distinct()
            .withColumn("profit_rank", F.row_number().over(spec).cast("int"))
            .where(F.col("profit_rank") <= n))


def top_orders_by_profit(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most profitable distinct order-and-profit rows of every year.

    Ranking is by profit descending, then order id descending (on equal
    profit the larger id wins).  A year with fewer candidates keeps them all.
    """
    candidates = orders.select(order_year("order_date").alias("order_year"),
                               "order_id", "total_profit")
    return rank_top_profits(candidates, n, ("order_year",))


TOP_ORDERS_BY_PROFIT_SQL = """
WITH c AS (
  SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS order_year, order_id, total_profit
  FROM landed_orders WHERE total_profit IS NOT NULL)
SELECT order_year, order_id, total_profit, CAST(r AS INTEGER) AS profit_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY order_year
                               ORDER BY total_profit DESC, order_id DESC) AS r FROM c)
WHERE r <= 10
"""


# ---------------------------------------------------------------- filtered reports

def avg_unit_price_for_item_year(orders: DataFrame, item_type: str, year: int) -> DataFrame:
    """Mean unit price by country for one item type (byte for byte) and year.

    The year becomes an ``order_date`` range, which reaches the Parquet scan
    as a pushed filter together with the item type.
    """
    rows = orders.where((F.col("item_type") == F.lit(item_type)) & year_range("order_date", year))
    return rows.groupBy("country").agg(exact_mean("unit_price").alias("avg_unit_price"))


AVG_UNIT_PRICE_FOR_ITEM_YEAR_SQL = """
SELECT country,
       CAST(SUM(CAST(unit_price AS DECIMAL(18,2))) AS DOUBLE) / CAST(COUNT(unit_price) AS DOUBLE)
         AS avg_unit_price
FROM landed_orders
WHERE item_type = 'Dairy' AND year(order_date) = 2020
GROUP BY country
"""


def units_by_year_for_country_item(orders: DataFrame, country: str, item_type: str) -> DataFrame:
    """Yearly units for one country and one item type, both byte for byte."""
    rows = orders.where((F.col("country") == F.lit(country))
                        & (F.col("item_type") == F.lit(item_type)))
    return (rows.groupBy(order_year("order_date").alias("order_year"))
            .agg(F.sum(F.col("units_sold").cast("bigint")).alias("total_units_sold")))


UNITS_BY_YEAR_FOR_COUNTRY_ITEM_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(SUM(units_sold) AS BIGINT) AS total_units_sold
FROM landed_orders
WHERE country = 'Valmora' AND item_type = 'Dairy'
GROUP BY ALL
"""


def units_extremes_for_item(orders: DataFrame, item_type: str) -> DataFrame:
    """Quantity extremes by country and year for one item type."""
    rows = orders.where(F.col("item_type") == F.lit(item_type))
    return (rows.groupBy("country", order_year("order_date").alias("order_year"))
            .agg(F.max("units_sold").alias("max_units_sold"),
                 F.min("units_sold").alias("min_units_sold")))


UNITS_EXTREMES_FOR_ITEM_SQL = """
SELECT country, CAST(year(order_date) AS INTEGER) AS order_year,
       MAX(units_sold) AS max_units_sold, MIN(units_sold) AS min_units_sold
FROM landed_orders
WHERE item_type = 'Dairy'
GROUP BY ALL
"""


def top_orders_for_year(orders: DataFrame, year: int, n: int = 10) -> DataFrame:
    """The ``n`` most profitable distinct (order_id, profit) pairs of one year."""
    rows = orders.where(year_range("order_date", year)).select("order_id", "total_profit")
    return rank_top_profits(rows, n, ())


TOP_ORDERS_FOR_YEAR_SQL = """
WITH c AS (
  SELECT DISTINCT order_id, total_profit FROM landed_orders
  WHERE year(order_date) = 2020 AND total_profit IS NOT NULL)
SELECT order_id, total_profit, CAST(r AS INTEGER) AS profit_rank FROM (
  SELECT *, row_number() OVER (ORDER BY total_profit DESC, order_id DESC) AS r FROM c)
WHERE r <= 10
"""
