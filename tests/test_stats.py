"""Approximate statistics, samples, models and resampling tests: error
bounds against exact counts, brute-force checks and held-out accuracy."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from ordermill.operators import approx


@pytest.fixture(scope="module")
def orders(spark, folder):
    return spark.read.parquet(f"{folder}/landed_orders.parquet")


def test_approx_distinct_within_five_percent(orders):
    got = {r.country: r.approx_orders
           for r in approx.approx_distinct_orders_by_country(orders).collect()}
    exact = {r.country: r.n for r in orders.where("country IS NOT NULL").groupBy("country")
             .agg(F.count_distinct("order_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


def test_approx_quantiles_rank_error(orders):
    got = approx.approx_profit_quantiles_by_year(orders).collect()
    profits = {}
    for r in orders.where("total_profit IS NOT NULL").select(
            F.year("order_date").alias("y"), "total_profit").collect():
        profits.setdefault(r.y, []).append(r.total_profit)
    assert {r.order_year for r in got} == set(profits)
    for r in got:
        values = sorted(profits[r.order_year])
        n = len(values)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (r.order_year, q, v)
            best = min(abs(p - q * n) for p in positions)
            assert best <= 0.01 * n + 1


def test_heavy_countries_bounds(orders):
    got = {r.country: r.approx_share for r in approx.approx_heavy_countries(orders, 0.05).collect()}
    n = orders.count()
    true = {r.country: r.c / n for r in orders.groupBy("country").count()
            .withColumnRenamed("count", "c").collect() if r.country is not None}
    for c, s in true.items():
        if s >= 0.05:
            assert c in got
        if s < 0.04:
            assert c not in got
    for c, s in got.items():
        assert abs(s - true[c]) <= 0.01


def test_stratified_sample_sizes(orders):
    sample = approx.stratified_order_sample(orders, k=100).collect()
    records = (orders.where("country IS NOT NULL")
               .select("record_no", "country", F.year("order_date").alias("y")).distinct())
    sizes = {(r.country, r.y): r.c for r in records.groupBy("country", "y")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    drawn = {}
    for r in sample:
        drawn.setdefault((r.country, r.order_year), []).append(r.record_no)
        assert r.stratum_size == sizes[(r.country, r.order_year)]
    assert len({r.record_no for r in sample}) == len(sample)
    assert set(drawn) == set(sizes)
    for key, size in sizes.items():
        assert len(drawn[key]) == min(100, size)


def _two_groups(spark, shift):
    # Made-up revenue rows for two item types in one region.
    rows = []
    for i in range(400):
        base = 100.0 + (i * 37 % 101)
        rows.append(("R", "A", base + shift, i))
        rows.append(("R", "B", base, 1000 + i))
    return spark.createDataFrame(rows, "region string, item_type string, total_revenue double, "
                                       "record_no long")
