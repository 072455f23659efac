"""Time-based and distribution reports over landed orders.

All measures are aggregated first (one partial aggregate per map task, then
one exchange on the group key); windows only run over the aggregated rows,
partitioned by their series key (country, item type), never over raw orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import (
    MICROS_PER_DAY, exact_sum, exact_sum_decimal, micros_between, month_start,
    order_year, share,
)
from ordermill.functions.text import sql_trim, trim_ws


def item_margin_by_year(orders: DataFrame) -> DataFrame:
    """Revenue, profit and profit margin per item type and year."""
    rows = orders.where(F.col("item_type").isNotNull() & F.col("total_revenue").isNotNull()
                        & F.col("total_profit").isNotNull())
    agg = (rows.groupBy("item_type", order_year().alias("order_year"))
           .agg(exact_sum("total_revenue").alias("total_revenue"),
                exact_sum("total_profit").alias("total_profit")))
    return agg.withColumn("margin", share(F.col("total_profit"), F.col("total_revenue")))


ITEM_MARGIN_BY_YEAR_SQL = """
SELECT item_type, order_year, total_revenue, total_profit,
       CASE WHEN total_revenue = 0 THEN NULL ELSE total_profit / total_revenue END AS margin
FROM (SELECT item_type, CAST(year(order_date) AS INTEGER) AS order_year,
             CAST(SUM(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
             CAST(SUM(CAST(total_profit AS DECIMAL(18,2))) AS DOUBLE) AS total_profit
      FROM landed_orders
      WHERE item_type IS NOT NULL AND total_revenue IS NOT NULL AND total_profit IS NOT NULL
      GROUP BY ALL)
"""


def monthly_revenue_by_region(orders: DataFrame) -> DataFrame:
    """Order lines and revenue per region (as stored) and calendar month."""
    return (orders.groupBy("region", month_start().alias("order_month"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 exact_sum("total_revenue").alias("total_revenue")))


MONTHLY_REVENUE_BY_REGION_SQL = """
SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS order_month, COUNT(*) AS n_rows,
       CAST(SUM(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM landed_orders GROUP BY ALL
"""


def region_country_rollup(orders: DataFrame) -> DataFrame:
    """Profit totals per (region, country), per region and overall.

    One ``rollup`` aggregate: Spark expands each row into its three grouping
    sets before the partial aggregate, so the three levels cost one scan and
    one exchange.  ``grouping_id`` tells a null region or country value
    apart from a rolled-up column.
    """
    agg = (orders.rollup("region", "country")
           .agg(F.grouping_id().alias("_gid"),
                F.count(F.lit(1)).alias("n_rows"),
                exact_sum("total_profit").alias("total_profit")))
    level = (F.when(F.col("_gid") == 0, "country")
             .when(F.col("_gid") == 1, "region").otherwise("all"))
    return agg.select(level.alias("level"), "region", "country", "n_rows", "total_profit")


REGION_COUNTRY_ROLLUP_SQL = """
SELECT CASE GROUPING(region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'all' END
         AS level,
       region, country, COUNT(*) AS n_rows,
       CAST(SUM(CAST(total_profit AS DECIMAL(18,2))) AS DOUBLE) AS total_profit
FROM landed_orders
GROUP BY ROLLUP (region, country)
"""


def channel_share_by_region(orders: DataFrame) -> DataFrame:
    """Each channel's share of its region's revenue.

    The channel is the stored value trimmed of White_Space and lower-cased.
    """
    rows = orders.where(F.col("region").isNotNull() & F.col("sales_channel").isNotNull()
                        & F.col("total_revenue").isNotNull())
    agg = (rows.groupBy("region", F.lower(trim_ws(F.col("sales_channel"))).alias("sales_channel"))
           .agg(exact_sum_decimal("total_revenue").alias("_rev")))
    region_total = F.sum("_rev").over(Window.partitionBy("region"))
    return agg.select("region", "sales_channel",
                      F.col("_rev").cast("double").alias("revenue"),
                      share(F.col("_rev"), region_total).alias("share"))


CHANNEL_SHARE_BY_REGION_SQL = f"""
WITH r AS (
  SELECT region, lower({sql_trim('sales_channel')}) AS sales_channel,
         SUM(CAST(total_revenue AS DECIMAL(18,2))) AS rev
  FROM landed_orders
  WHERE region IS NOT NULL AND sales_channel IS NOT NULL AND total_revenue IS NOT NULL
  GROUP BY ALL)
SELECT region, sales_channel, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN SUM(rev) OVER (PARTITION BY region) = 0 THEN NULL
            ELSE CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY region) AS DOUBLE) END
         AS share
FROM r
"""


def ship_lag_by_priority(orders: DataFrame) -> DataFrame:
    """Shipping lag in days per order priority and year.

    Lags are exact microsecond counts summed as decimals, so the mean does
    not depend on the order rows are added in.
    """
    rows = orders.where(F.col("order_priority").isNotNull() & F.col("ship_date").isNotNull())
    lag = micros_between("order_date", "ship_date")
    day = F.lit(float(MICROS_PER_DAY))
    return (rows.groupBy("order_priority", order_year().alias("order_year"))
            .agg(F.count(F.lit(1)).alias("n_shipped"),
                 (F.sum(lag.cast("decimal(38,0)")).cast("double")
                  / F.count(F.lit(1)).cast("double") / day).alias("avg_lag_days"),
                 (F.max(lag).cast("double") / day).alias("max_lag_days")))


SHIP_LAG_BY_PRIORITY_SQL = """
SELECT order_priority, CAST(year(order_date) AS INTEGER) AS order_year, COUNT(*) AS n_shipped,
       CAST(SUM(date_diff('microsecond', order_date, ship_date)) AS DOUBLE)
         / CAST(COUNT(*) AS DOUBLE) / 86400000000.0 AS avg_lag_days,
       CAST(MAX(date_diff('microsecond', order_date, ship_date)) AS DOUBLE) / 86400000000.0
         AS max_lag_days
FROM landed_orders
WHERE order_priority IS NOT NULL AND ship_date IS NOT NULL
GROUP BY ALL
"""


def year_over_year_units_growth(orders: DataFrame) -> DataFrame:
    """Units per country, item type and year next to the previous year's.

    ``lag`` runs over the yearly totals of one (country, item type) series;
    the previous row only counts when it is the previous calendar year.
    """
    rows = orders.where(F.col("country").isNotNull() & F.col("item_type").isNotNull()
                        & F.col("units_sold").isNotNull())
    totals = (rows.groupBy("country", "item_type", order_year().alias("order_year"))
              .agg(F.sum(F.col("units_sold").cast("bigint")).alias("total_units_sold")))
    w = Window.partitionBy("country", "item_type").orderBy("order_year")
    prev_year = F.lag("order_year").over(w)
    prev = F.when(prev_year == F.col("order_year") - 1, F.lag("total_units_sold").over(w))
    out = totals.withColumn("prev_units", prev)
    growth = F.when(F.col("prev_units") != 0,
                    (F.col("total_units_sold") - F.col("prev_units")).cast("double")
                    / F.col("prev_units").cast("double"))
    return out.withColumn("growth", growth)


YEAR_OVER_YEAR_UNITS_GROWTH_SQL = """
WITH t AS (
  SELECT country, item_type, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(SUM(units_sold) AS BIGINT) AS total_units_sold
  FROM landed_orders
  WHERE country IS NOT NULL AND item_type IS NOT NULL AND units_sold IS NOT NULL
  GROUP BY ALL),
p AS (
  SELECT a.*, b.total_units_sold AS prev_units
  FROM t a LEFT JOIN t b
    ON a.country = b.country AND a.item_type = b.item_type AND b.order_year = a.order_year - 1)
SELECT country, item_type, order_year, total_units_sold, prev_units,
       CASE WHEN prev_units IS NULL OR prev_units = 0 THEN NULL
            ELSE CAST(total_units_sold - prev_units AS DOUBLE) / CAST(prev_units AS DOUBLE) END
         AS growth
FROM p
"""


def cumulative_revenue_by_country(orders: DataFrame) -> DataFrame:
    """Monthly revenue and running total per country (exact decimal sums)."""
    rows = orders.where(F.col("country").isNotNull() & F.col("total_revenue").isNotNull())
    monthly = (rows.groupBy("country", month_start().alias("order_month"))
               .agg(exact_sum_decimal("total_revenue").alias("_rev")))
    w = (Window.partitionBy("country").orderBy("order_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("country", "order_month",
                          F.col("_rev").cast("double").alias("month_revenue"),
                          F.sum("_rev").over(w).cast("double").alias("cumulative_revenue"))


CUMULATIVE_REVENUE_BY_COUNTRY_SQL = """
WITH m AS (
  SELECT country, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         SUM(CAST(total_revenue AS DECIMAL(18,2))) AS rev
  FROM landed_orders WHERE country IS NOT NULL AND total_revenue IS NOT NULL GROUP BY ALL)
SELECT country, order_month, CAST(rev AS DOUBLE) AS month_revenue,
       CAST(SUM(rev) OVER (PARTITION BY country ORDER BY order_month
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS cumulative_revenue
FROM m
"""


def moving_avg_monthly_units(orders: DataFrame) -> DataFrame:
    """Three-month moving average of monthly units per item type.

    A range frame over a month index (year * 12 + month) treats calendar
    months without rows as zero, and the sum is always divided by three.
    """
    rows = orders.where(F.col("item_type").isNotNull() & F.col("units_sold").isNotNull())
    monthly = (rows.groupBy("item_type", month_start().alias("order_month"))
               .agg(F.sum(F.col("units_sold").cast("bigint")).alias("month_units")))
    index = F.year("order_month") * 12 + F.month("order_month")
    w = Window.partitionBy("item_type").orderBy(index).rangeBetween(-2, 0)
    return monthly.withColumn("avg_3m", F.sum("month_units").over(w).cast("double") / 3.0)


MOVING_AVG_MONTHLY_UNITS_SQL = """
WITH m AS (
  SELECT item_type, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(SUM(units_sold) AS BIGINT) AS month_units
  FROM landed_orders WHERE item_type IS NOT NULL AND units_sold IS NOT NULL GROUP BY ALL)
SELECT item_type, order_month, month_units,
       CAST(SUM(month_units) OVER (PARTITION BY item_type
            ORDER BY year(order_month) * 12 + month(order_month)
            RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) / 3.0 AS avg_3m
FROM m
"""


def loss_making_orders_by_item(orders: DataFrame) -> DataFrame:
    """Rows, loss-making rows and their total loss per item type and year."""
    rows = orders.where(F.col("item_type").isNotNull() & F.col("total_profit").isNotNull())
    loss = F.col("total_profit") < 0
    agg = (rows.groupBy("item_type", order_year().alias("order_year"))
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(loss, 1)).alias("n_loss"),
                F.coalesce(exact_sum(F.when(loss, F.col("total_profit"))), F.lit(0.0))
                .alias("total_loss")))
    return agg.withColumn("loss_share", share(F.col("n_loss"), F.col("n_rows")))


LOSS_MAKING_ORDERS_BY_ITEM_SQL = """
SELECT item_type, CAST(year(order_date) AS INTEGER) AS order_year, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE total_profit < 0) AS n_loss,
       COALESCE(CAST(SUM(CAST(total_profit AS DECIMAL(18,2))) FILTER (WHERE total_profit < 0)
                     AS DOUBLE), 0.0) AS total_loss,
       CAST(COUNT(*) FILTER (WHERE total_profit < 0) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE)
         AS loss_share
FROM landed_orders
WHERE item_type IS NOT NULL AND total_profit IS NOT NULL
GROUP BY ALL
"""


def revenue_pareto_countries(orders: DataFrame, target: float = 0.8) -> DataFrame:
    """The best countries by revenue until their cumulative share reaches ``target``.

    The window runs over one row per country (the aggregated table), so its
    size is bounded by the number of distinct country names, not by orders.
    """
    rows = orders.where(F.col("country").isNotNull() & F.col("total_revenue").isNotNull())
    per_country = rows.groupBy("country").agg(exact_sum_decimal("total_revenue").alias("_rev"))
    order = [F.col("_rev").desc(), F.col("country").asc()]
    ranked = per_country.select(
        "country", "_rev",
        F.row_number().over(Window.orderBy(*order)).alias("revenue_rank"),
        F.sum("_rev").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
        .alias("_cum"),
        F.sum("_rev").over(Window.partitionBy()).alias("_total"))
    before = share(F.col("_cum") - F.col("_rev"), F.col("_total"))
    return (ranked.where(before < F.lit(target))
            .select("country", F.col("_rev").cast("double").alias("revenue"),
                    F.col("revenue_rank").cast("int").alias("revenue_rank"),
                    share(F.col("_cum"), F.col("_total")).alias("cumulative_share")))


REVENUE_PARETO_COUNTRIES_SQL = """
WITH c AS (
  SELECT country, SUM(CAST(total_revenue AS DECIMAL(18,2))) AS rev
  FROM landed_orders WHERE country IS NOT NULL AND total_revenue IS NOT NULL GROUP BY country),
r AS (
  SELECT country, rev,
         row_number() OVER (ORDER BY rev DESC, country COLLATE "binary" ASC) AS rnk,
         SUM(rev) OVER (ORDER BY rev DESC, country COLLATE "binary" ASC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(rev) OVER () AS total
  FROM c)
SELECT country, CAST(rev AS DOUBLE) AS revenue, CAST(rnk AS INTEGER) AS revenue_rank,
       CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share
FROM r
WHERE CAST(cum - rev AS DOUBLE) / CAST(total AS DOUBLE) < 0.8
"""


# Quantity bands of the size histogram: label, lowest and highest quantity.
SIZE_BANDS = (
    ("le0", None, 0),
    ("1-9", 1, 9),
    ("10-99", 10, 99),
    ("100-999", 100, 999),
    ("1000-9999", 1000, 9999),
    ("ge10000", 10000, None),
)


def _band(units):
    expr = None
    for label, low, high in SIZE_BANDS:
        cond = None
        if low is not None:
            cond = units >= low
        if high is not None:
            cond = (units <= high) if cond is None else (cond & (units <= high))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def units_size_histogram(orders: DataFrame) -> DataFrame:
    """Order lines per item type and quantity band."""
    rows = orders.where(F.col("item_type").isNotNull() & F.col("units_sold").isNotNull())
    return (rows.groupBy("item_type", _band(F.col("units_sold")).alias("band"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


UNITS_SIZE_HISTOGRAM_SQL = """
SELECT item_type,
       CASE WHEN units_sold <= 0 THEN 'le0' WHEN units_sold <= 9 THEN '1-9'
            WHEN units_sold <= 99 THEN '10-99' WHEN units_sold <= 999 THEN '100-999'
            WHEN units_sold <= 9999 THEN '1000-9999' ELSE 'ge10000' END AS band,
       COUNT(*) AS n_rows
FROM landed_orders WHERE item_type IS NOT NULL AND units_sold IS NOT NULL
GROUP BY ALL
"""


def nearest_rank_percentiles(values: DataFrame, keys: str | list[str], value: str,
                             percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``keys``.

    The p-percentile of n sorted values is the one at 1-based position
    ceil(p * n / 100), found with integer arithmetic.  Values are first
    counted per (keys, value) -- a partial aggregate, so a group of billions
    of rows shrinks to its distinct values -- and a running count over that
    compact table locates each position.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(*keys, value, F.sum("_c").over(w_run).alias("_cum"),
                        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    aggs = [F.first("_n").alias("n_rows")]
    for name, pct in percents.items():
        target = F.floor((F.col("_n") * pct + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(*aggs)


def exact_units_percentiles_by_item(orders: DataFrame) -> DataFrame:
    """Median, 90th and 99th nearest-rank percentile of quantity per item type."""
    rows = orders.where(F.col("item_type").isNotNull() & F.col("units_sold").isNotNull())
    return nearest_rank_percentiles(rows.select("item_type", "units_sold"), "item_type",
                                    "units_sold", {"p50": 50, "p90": 90, "p99": 99})


EXACT_UNITS_PERCENTILES_BY_ITEM_SQL = """
WITH r AS (
  SELECT item_type, units_sold,
         row_number() OVER (PARTITION BY item_type ORDER BY units_sold) AS pos,
         COUNT(*) OVER (PARTITION BY item_type) AS n
  FROM landed_orders WHERE item_type IS NOT NULL AND units_sold IS NOT NULL)
SELECT item_type, n AS n_rows,
       MAX(units_sold) FILTER (WHERE pos = (n * 50 + 99) // 100) AS p50,
       MAX(units_sold) FILTER (WHERE pos = (n * 90 + 99) // 100) AS p90,
       MAX(units_sold) FILTER (WHERE pos = (n * 99 + 99) // 100) AS p99
FROM r GROUP BY item_type, n
"""


def order_weekday_profile(orders: DataFrame) -> DataFrame:
    """Order lines and revenue by ISO day of week (1 Monday .. 7 Sunday)."""
    return (orders.groupBy((F.weekday("order_date") + 1).cast("int").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 exact_sum("total_revenue").alias("total_revenue")))


ORDER_WEEKDAY_PROFILE_SQL = """
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, COUNT(*) AS n_rows,
       CAST(SUM(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM landed_orders GROUP BY ALL
"""


def units_total_by_region_channel(orders: DataFrame) -> DataFrame:
    """Units and revenue per region, sales channel and order year.

    The channel is trimmed and lower-cased; a null region or channel is a
    group of its own.  Every row counts, copies and restatements included.
    """
    rows = orders.select("region", F.lower(trim_ws(F.col("sales_channel"))).alias("sales_channel"),
                         order_year().alias("order_year"), "units_sold", "total_revenue")
    return rows.groupBy("region", "sales_channel", "order_year").agg(
        F.sum(F.col("units_sold").cast("bigint")).alias("total_units_sold"),
        exact_sum("total_revenue").alias("total_revenue"))


def unshipped_orders_by_priority(orders: DataFrame) -> DataFrame:
    """Records not yet shipped (no ship date) and their units, per region,
    order priority and order year, each record counted once."""
    records = (orders.where(F.col("ship_date").isNull())
               .select("record_no", "region", "order_priority", "order_date", "units_sold")
               .distinct())
    return (records.groupBy("region", "order_priority", order_year().alias("order_year"))
            .agg(F.count(F.lit(1)).alias("n_unshipped"),
                 F.sum(F.col("units_sold").cast("bigint")).alias("units_unshipped")))


UNSHIPPED_ORDERS_BY_PRIORITY_SQL = """
SELECT region, order_priority, CAST(year(order_date) AS INTEGER) AS order_year,
       COUNT(*) AS n_unshipped, CAST(SUM(units_sold) AS BIGINT) AS units_unshipped
FROM (SELECT DISTINCT record_no, region, order_priority, order_date, units_sold
      FROM landed_orders WHERE ship_date IS NULL)
GROUP BY ALL
"""
