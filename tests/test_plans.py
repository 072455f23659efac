"""Physical plans and invariants of the reports."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ordermill.operators import reports
from ordermill.plans import reports as plan_reports


def plan_text(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.fixture(scope="module")
def orders(spark, folder):
    return spark.read.parquet(f"{folder}/landed_orders.parquet")


@pytest.mark.parametrize("name", ["avg_unit_price", "total_units_sold", "units_sold_extremes",
                                  "yearly_group_summary", "top_orders_by_profit",
                                  "report_sorted_by_key", "distinct_order_profits"])
def test_reports_stay_in_the_jvm(spark, folder, name):
    text = plan_text(getattr(plan_reports, name)(spark, folder))
    assert "EvalPython" not in text


def test_top_n_limits_before_the_exchange(orders):
    text = plan_text(reports.top_orders_by_profit(orders, 10))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_aggregates_are_partial_before_the_exchange(orders):
    text = plan_text(reports.total_units_sold(orders))
    assert text.count("HashAggregate") >= 2


def test_filters_reach_the_scan(orders):
    df = reports.avg_unit_price_for_item_year(orders, "Dairy", 2020)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    scan = buffer.getvalue()
    assert "PushedFilters" in scan
    assert "EqualTo(item_type,Dairy)" in scan
    assert "GreaterThanOrEqual(order_date" in scan
    assert "ReadSchema: struct<country:string,item_type:string,order_date:timestamp_ntz," \
           "unit_price:double>" in scan


def test_totals_add_up_to_the_table(orders):
    total = orders.agg(F.sum(F.col("units_sold").cast("bigint"))).first()[0]
    assert reports.total_units_sold(orders).agg(F.sum("total_units_sold")).first()[0] == total


def test_filtered_reports_equal_the_full_report(orders):
    full = reports.avg_unit_price(orders).where("item_type = 'Dairy' AND order_year = 2020")
    part = reports.avg_unit_price_for_item_year(orders, "Dairy", 2020)
    assert sorted(map(tuple, full.select("country", "avg_unit_price").collect()),
                  key=str) == sorted(map(tuple, part.collect()), key=str)
    top = reports.top_orders_by_profit(orders, 10).where("order_year = 2020").drop("order_year")
    assert sorted(map(tuple, top.collect())) == \
        sorted(map(tuple, reports.top_orders_for_year(orders, 2020, 10).collect()))
    units = reports.total_units_sold(orders).where(
        "country = 'Valmora' AND item_type = 'Dairy'").select("order_year", "total_units_sold")
    assert sorted(map(tuple, units.collect())) == sorted(map(tuple, reports.units_by_year_for_country_item(
        orders, "Valmora", "Dairy").collect()))


def test_results_do_not_depend_on_partitioning(orders):
    a = reports.yearly_group_summary(orders).collect()
    b = reports.yearly_group_summary(orders.repartition(13, "record_no")).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_positions_over_many_partitions(spark):
    from ordermill.operators.ordering import with_position
    df = spark.range(0, 5000, 1, 20).select(((F.col("id") * 7919) % 5000).alias("k"),
                                            (F.col("id") % 3).alias("g"))
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = with_position(df, [F.col("k").asc()]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(r.position for r in got) == list(range(1, 5001))
    assert all(r.position == r.k + 1 for r in got)
