"""Regional comparisons: best sellers, most profitable regions and countries,
channel and priority mixes, return rates and tests of revenue differences.

Rankings run over aggregated rows partitioned by region or item type; the
top-N filters become partial ``WindowGroupLimit`` nodes.  Money totals are
ranked as exact decimals, so ties are real ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import exact_sum_decimal, share


def _not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def top_items_by_region(orders: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` item types with most units sold in each region."""
    rows = orders.where(_not_null("region", "item_type", "units_sold"))
    totals = (rows.groupBy("region", "item_type")
              .agg(F.sum(F.col("units_sold").cast("bigint")).alias("total_units_sold")))
    w = Window.partitionBy("region").orderBy(F.col("total_units_sold").desc(),
                                             F.col("item_type").asc())
    return (totals.withColumn("units_rank", F.row_number().over(w).cast("int"))
            .where(F.col("units_rank") <= n))


TOP_ITEMS_BY_REGION_SQL = """
SELECT region, item_type, total_units_sold, CAST(r AS INTEGER) AS units_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY region
                               ORDER BY total_units_sold DESC, item_type COLLATE "binary") AS r
  FROM (SELECT region, item_type, CAST(SUM(units_sold) AS BIGINT) AS total_units_sold
        FROM landed_orders
        WHERE region IS NOT NULL AND item_type IS NOT NULL AND units_sold IS NOT NULL
        GROUP BY ALL))
WHERE r <= 3
"""


def max_profit_region_by_item(orders: DataFrame) -> DataFrame:
    """Per item type, the region(s) with the highest total profit (ties kept)."""
    rows = orders.where(_not_null("item_type", "region", "total_profit"))
    totals = rows.groupBy("item_type", "region").agg(
        exact_sum_decimal("total_profit").alias("_profit"))
    w = Window.partitionBy("item_type").orderBy(F.col("_profit").desc())
    return (totals.withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .select("item_type", "region", F.col("_profit").cast("double").alias("total_profit")))


MAX_PROFIT_REGION_BY_ITEM_SQL = """
SELECT item_type, region, CAST(p AS DOUBLE) AS total_profit FROM (
  SELECT item_type, region, SUM(CAST(total_profit AS DECIMAL(18,2))) AS p,
         MAX(SUM(CAST(total_profit AS DECIMAL(18,2)))) OVER (PARTITION BY item_type) AS best
  FROM landed_orders
  WHERE item_type IS NOT NULL AND region IS NOT NULL AND total_profit IS NOT NULL
  GROUP BY item_type, region)
WHERE p = best
"""


def top_countries_by_profit_per_region(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most profitable countries of each region."""
    rows = orders.where(_not_null("region", "country", "total_profit"))
    totals = rows.groupBy("region", "country").agg(
        exact_sum_decimal("total_profit").alias("_profit"))
    w = Window.partitionBy("region").orderBy(F.col("_profit").desc(), F.col("country").asc())
    return (totals.withColumn("profit_rank", F.row_number().over(w).cast("int"))
            .where(F.col("profit_rank") <= n)
            .select("region", "country", F.col("_profit").cast("double").alias("total_profit"),
                    "profit_rank"))


TOP_COUNTRIES_BY_PROFIT_PER_REGION_SQL = """
SELECT region, country, CAST(p AS DOUBLE) AS total_profit, CAST(r AS INTEGER) AS profit_rank FROM (
  SELECT region, country, p,
         row_number() OVER (PARTITION BY region ORDER BY p DESC, country COLLATE "binary") AS r
  FROM (SELECT region, country, SUM(CAST(total_profit AS DECIMAL(18,2))) AS p
        FROM landed_orders
        WHERE region IS NOT NULL AND country IS NOT NULL AND total_profit IS NOT NULL
        GROUP BY ALL))
WHERE r <= 5
"""


def return_rate_by_item(orders: DataFrame) -> DataFrame:
    """Share of order lines that are returns (negative units) per item and region."""
    rows = orders.where(_not_null("item_type", "region", "units_sold"))
    ret = F.col("units_sold") < 0
    agg = (rows.groupBy("item_type", "region")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(ret, 1)).alias("n_returns"),
                F.coalesce(F.sum(F.when(ret, -F.col("units_sold").cast("bigint"))), F.lit(0))
                .cast("bigint").alias("returned_units")))
    return agg.withColumn("return_share", share(F.col("n_returns"), F.col("n_rows")))


RETURN_RATE_BY_ITEM_SQL = """
SELECT item_type, region, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE units_sold < 0) AS n_returns,
       CAST(COALESCE(SUM(-CAST(units_sold AS BIGINT)) FILTER (WHERE units_sold < 0), 0) AS BIGINT)
         AS returned_units,
       CAST(COUNT(*) FILTER (WHERE units_sold < 0) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE)
         AS return_share
FROM landed_orders
WHERE item_type IS NOT NULL AND region IS NOT NULL AND units_sold IS NOT NULL
GROUP BY ALL
"""


def priority_mix_by_region(orders: DataFrame) -> DataFrame:
    """Share of each order priority among a region's order lines."""
    rows = orders.where(_not_null("region", "order_priority"))
    counts = rows.groupBy("region", "order_priority").agg(F.count(F.lit(1)).alias("n_rows"))
    region_rows = F.sum("n_rows").over(Window.partitionBy("region"))
    return counts.withColumn("share", share(F.col("n_rows"), region_rows))


PRIORITY_MIX_BY_REGION_SQL = """
SELECT region, order_priority, n_rows,
       CAST(n_rows AS DOUBLE) / CAST(SUM(n_rows) OVER (PARTITION BY region) AS DOUBLE) AS share
FROM (SELECT region, order_priority, COUNT(*) AS n_rows FROM landed_orders
      WHERE region IS NOT NULL AND order_priority IS NOT NULL GROUP BY ALL)
"""


# ------------------------------------------------------------- revenue tests

def welch(n_a: Column, m_a: Column, v_a: Column, n_b: Column, m_b: Column, v_b: Column,
          critical: float) -> tuple[Column, Column, Column]:
    """Welch's t statistic, its degrees of freedom and the significance flag.

    All three are null when a side has fewer than two rows or both sample
    variances are zero (Welch, Biometrika 34, 1947).
    """
    a = v_a / n_a
    b = v_b / n_b
    valid = (n_a >= 2) & (n_b >= 2) & ~((v_a == 0) & (v_b == 0))
    t = F.when(valid, (m_a - m_b) / F.sqrt(a + b))
    dof = F.when(valid, (a + b) * (a + b) / (a * a / (n_a - 1) + b * b / (n_b - 1)))
    return t, dof, F.when(valid, F.abs(t) > F.lit(critical))


def revenue_difference_by_region(orders: DataFrame, item_a: str, item_b: str,
                                 critical: float = 1.96) -> DataFrame:
    """Per region, Welch's t-test of mean revenue per line, item_a against item_b.

    One aggregate per region with conditional count, mean and sample variance
    per side; rows of other item types are filtered at the scan.
    """
    rows = orders.where(_not_null("region", "total_revenue")
                        & F.col("item_type").isin(item_a, item_b))
    rev = F.col("total_revenue")
    on_a = F.col("item_type") == F.lit(item_a)
    on_b = F.col("item_type") == F.lit(item_b)
    stats = rows.groupBy("region").agg(
        F.count(F.when(on_a, rev)).alias("n_a"), F.avg(F.when(on_a, rev)).alias("_m_a"),
        F.var_samp(F.when(on_a, rev)).alias("_v_a"),
        F.count(F.when(on_b, rev)).alias("n_b"), F.avg(F.when(on_b, rev)).alias("_m_b"),
        F.var_samp(F.when(on_b, rev)).alias("_v_b"))
    t, dof, sig = welch(F.col("n_a"), F.col("_m_a"), F.col("_v_a"),
                        F.col("n_b"), F.col("_m_b"), F.col("_v_b"), critical)
    return stats.select("region", "n_a", "n_b", t.alias("t_stat"), dof.alias("dof"),
                        sig.alias("significant"))


def _welch_sql(a: str, b: str) -> str:
    return f"""
CASE WHEN n_a >= 2 AND n_b >= 2 AND NOT (v_a = 0 AND v_b = 0)
     THEN (m_a - m_b) / sqrt(v_a / n_a + v_b / n_b) END AS t_stat,
CASE WHEN n_a >= 2 AND n_b >= 2 AND NOT (v_a = 0 AND v_b = 0)
     THEN (v_a / n_a + v_b / n_b) * (v_a / n_a + v_b / n_b)
          / ((v_a / n_a) * (v_a / n_a) / (n_a - 1) + (v_b / n_b) * (v_b / n_b) / (n_b - 1))
     END AS dof,
CASE WHEN n_a >= 2 AND n_b >= 2 AND NOT (v_a = 0 AND v_b = 0)
     THEN abs((m_a - m_b) / sqrt(v_a / n_a + v_b / n_b)) > 1.96 END AS significant"""


REVENUE_DIFFERENCE_BY_REGION_SQL = f"""
SELECT region, n_a, n_b, {_welch_sql('a', 'b')}
FROM (
  SELECT region,
         COUNT(total_revenue) FILTER (WHERE item_type = 'Dairy') AS n_a,
         AVG(total_revenue) FILTER (WHERE item_type = 'Dairy') AS m_a,
         VAR_SAMP(total_revenue) FILTER (WHERE item_type = 'Dairy') AS v_a,
         COUNT(total_revenue) FILTER (WHERE item_type = 'Toys') AS n_b,
         AVG(total_revenue) FILTER (WHERE item_type = 'Toys') AS m_b,
         VAR_SAMP(total_revenue) FILTER (WHERE item_type = 'Toys') AS v_b
  FROM landed_orders
  WHERE region IS NOT NULL AND total_revenue IS NOT NULL AND item_type IN ('Dairy', 'Toys')
  GROUP BY region)
"""


def revenue_difference_all_item_pairs(orders: DataFrame, critical: float = 1.96) -> DataFrame:
    """Per region, Welch's t-test for every pair of item types present there.

    Rows are reduced to one statistics row per (region, item type) first;
    the pairs come from joining that small table with itself on region, so
    the work on orders is a single aggregate.
    """
    rows = orders.where(_not_null("region", "item_type", "total_revenue"))
    stats = rows.groupBy("region", "item_type").agg(
        F.count("total_revenue").alias("n"), F.avg("total_revenue").alias("m"),
        F.var_samp("total_revenue").alias("v"))
    a = stats.select("region", F.col("item_type").alias("item_a"), F.col("n").alias("n_a"),
                     F.col("m").alias("_m_a"), F.col("v").alias("_v_a"))
    b = stats.select("region", F.col("item_type").alias("item_b"), F.col("n").alias("n_b"),
                     F.col("m").alias("_m_b"), F.col("v").alias("_v_b"))
    pairs = a.join(b, "region").where(F.col("item_a") < F.col("item_b"))
    t, dof, sig = welch(F.col("n_a"), F.col("_m_a"), F.col("_v_a"),
                        F.col("n_b"), F.col("_m_b"), F.col("_v_b"), critical)
    return pairs.select("region", "item_a", "item_b", "n_a", "n_b", t.alias("t_stat"),
                        dof.alias("dof"), sig.alias("significant"))


REVENUE_DIFFERENCE_ALL_ITEM_PAIRS_SQL = f"""
WITH s AS (
  SELECT region, item_type, COUNT(total_revenue) AS n, AVG(total_revenue) AS m,
         VAR_SAMP(total_revenue) AS v
  FROM landed_orders
  WHERE region IS NOT NULL AND item_type IS NOT NULL AND total_revenue IS NOT NULL
  GROUP BY ALL)
SELECT region, item_a, item_b, n_a, n_b, {_welch_sql('a', 'b')}
FROM (SELECT a.region, a.item_type AS item_a, b.item_type AS item_b, a.n AS n_a, a.m AS m_a,
             a.v AS v_a, b.n AS n_b, b.m AS m_b, b.v AS v_b
      FROM s a JOIN s b ON a.region = b.region
      WHERE a.item_type COLLATE "binary" < b.item_type COLLATE "binary")
"""


def revenue_anova_by_item(orders: DataFrame) -> DataFrame:
    """Per item type, one-way ANOVA F statistic of revenue across regions.

    Two aggregation levels: (item type, region) gives n_g, m_g and the
    within-group sum of squares (n_g - 1) * s_g^2; the item level combines
    them, with the overall mean from a window over the small group table.
    """
    rows = orders.where(_not_null("item_type", "region", "total_revenue"))
    groups = rows.groupBy("item_type", "region").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("total_revenue").alias("_m"),
        F.coalesce(F.var_samp("total_revenue") * (F.count(F.lit(1)) - 1), F.lit(0.0))
        .alias("_ssw"))
    per_item = Window.partitionBy("item_type")
    grand = F.sum(F.col("_n") * F.col("_m")).over(per_item) / F.sum("_n").over(per_item)
    groups = groups.withColumn("_grand", grand)
    agg = groups.groupBy("item_type").agg(
        F.count(F.lit(1)).alias("k_regions"), F.sum("_n").alias("n_rows"),
        F.sum(F.col("_n") * (F.col("_m") - F.col("_grand")) ** 2).alias("_ssb"),
        F.sum("_ssw").alias("_ssw"))
    k, n = F.col("k_regions"), F.col("n_rows")
    valid = (k >= 2) & (n > k) & (F.col("_ssw") != 0)
    f_stat = F.when(valid, (F.col("_ssb") / (k - 1)) / (F.col("_ssw") / (n - k)))
    return agg.select("item_type", "k_regions", "n_rows", f_stat.alias("f_stat"),
                      (k - 1).alias("df_between"), (n - k).alias("df_within"))


REVENUE_ANOVA_BY_ITEM_SQL = """
WITH g AS (
  SELECT item_type, region, COUNT(*) AS n, AVG(total_revenue) AS m,
         COALESCE(VAR_SAMP(total_revenue) * (COUNT(*) - 1), 0.0) AS ssw
  FROM landed_orders
  WHERE item_type IS NOT NULL AND region IS NOT NULL AND total_revenue IS NOT NULL
  GROUP BY ALL),
gm AS (SELECT *, SUM(n * m) OVER (PARTITION BY item_type) / SUM(n) OVER (PARTITION BY item_type)
              AS grand FROM g),
a AS (SELECT item_type, COUNT(*) AS k, SUM(n) AS n, SUM(n * (m - grand) * (m - grand)) AS ssb,
             SUM(ssw) AS ssw FROM gm GROUP BY item_type)
SELECT item_type, k AS k_regions, CAST(n AS BIGINT) AS n_rows,
       CASE WHEN k >= 2 AND n > k AND ssw <> 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f_stat,
       k - 1 AS df_between, CAST(n - k AS BIGINT) AS df_within
FROM a
"""
