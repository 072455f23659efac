"""Approximate statistics and sampling over landed orders.

These use Spark's mergeable sketches, so each map task summarises its rows
and only the small sketches cross the exchange: HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles.  Heavy hitters among
countries are counted exactly, which is just as cheap: the partial
aggregate leaves one row per country and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import order_year, share


def approx_distinct_orders_by_country(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct order ids per country (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    return (orders.where(F.col("country").isNotNull()).groupBy("country")
            .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders")))


def approx_profit_quantiles_by_year(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line profit per year.

    ``percentile_approx`` keeps the rank error below ``n / accuracy``.
    """
    q = F.percentile_approx("total_profit", [0.5, 0.9, 0.99], accuracy)
    return (orders.where(F.col("total_profit").isNotNull())
            .groupBy(order_year().alias("order_year"))
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("order_year", "n_rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_heavy_countries(orders: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Countries holding at least ``threshold`` of all order lines.

    Null countries count in the total but are never reported.
    """
    counts = orders.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    shares = counts.select("country", share(F.col("_n"), total).alias("approx_share"))
    return shares.where(F.col("country").isNotNull() & (F.col("approx_share") >= threshold))


def stratified_order_sample(orders: DataFrame, k: int = 100, seed: int = 17) -> DataFrame:
    """Up to ``k`` records drawn uniformly per (country, order year) stratum.

    Each record gets a pseudo-random key from a 64-bit hash of its record
    number and ``seed``; the ``k`` smallest keys of a stratum form a uniform
    sample without replacement.  The keep-``k`` filter becomes a partial
    ``WindowGroupLimit``, so each task forwards at most ``k`` rows per
    stratum -- a stratum holding a third of all rows costs no more.  The
    hash makes the draw repeatable when tasks are retried.
    """
    records = (orders.where(F.col("country").isNotNull())
               .select("record_no", "country", order_year().alias("order_year"))
               .distinct())
    strata = ["country", "order_year"]
    sizes = records.groupBy(*strata).agg(F.count(F.lit(1)).alias("stratum_size"))
    key = F.xxhash64(F.col("record_no"), F.lit(seed))
    w = Window.partitionBy(*strata).orderBy(key, F.col("record_no"))
    drawn = (records.withColumn("_pos", F.row_number().over(w))
             .where(F.col("_pos") <= k).drop("_pos"))
    return drawn.join(sizes, strata).select("record_no", "country", "order_year",
                                                   "stratum_size")
