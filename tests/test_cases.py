"""Hand-computed cases for the reports, rankings, tests and text layouts."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from ordermill.operators import regional, reports
from ordermill.sinks import writers

SCHEMA = ("record_no long, region string, country string, item_type string, "
          "order_date timestamp_ntz, order_id long, units_sold int, unit_price double, "
          "total_revenue double, total_profit double")


def _ts(text):
    return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# Made-up order lines: a year boundary, a leap day, a repeated row, a profit
# tie, a loss and groups of one row.
SEVEN = [
    (1, "North", "Aland", "Tea", "2020-01-15 00:00:00", 101, 10, 2.50, 25.0, 5.00),
    (2, "North", "Aland", "Tea", "2020-12-31 23:59:59", 102, 30, 3.50, 105.0, 21.00),
    (3, "North", "Aland", "Tea", "2021-01-01 00:00:00", 103, 7, 4.00, 28.0, 5.60),
    (4, "North", "Aland", "Rice", "2020-06-01 12:00:00", 104, 100, 1.25, 125.0, 21.00),
    (5, "South", "Borea", "Tea", "2020-02-29 08:30:00", 105, 20, 3.00, 60.0, 12.00),
    (5, "South", "Borea", "Tea", "2020-02-29 08:30:00", 105, 20, 3.00, 60.0, 12.00),
    (6, "South", "Borea", "Rice", "2021-07-04 00:00:00", 106, 1, 1.50, 1.5, -0.25),
]


@pytest.fixture(scope="module")
def seven(spark):
    rows = [r[:4] + (_ts(r[4]),) + r[5:] for r in SEVEN]
    return spark.createDataFrame(rows, SCHEMA)


def test_group_reports(seven):
    key = ("country", "item_type", "order_year")
    avg = {tuple(r[k] for k in key): r.avg_unit_price
           for r in reports.avg_unit_price(seven).collect()}
    units = {tuple(r[k] for k in key): r.total_units_sold
             for r in reports.total_units_sold(seven).collect()}
    ext = {tuple(r[k] for k in key): (r.max_units_sold, r.min_units_sold)
           for r in reports.units_sold_extremes(seven).collect()}
    expected = {
        ("Aland", "Rice", 2020): (1.25, 100, (100, 100)),
        ("Aland", "Tea", 2020): (3.0, 40, (30, 10)),
        ("Aland", "Tea", 2021): (4.0, 7, (7, 7)),
        ("Borea", "Rice", 2021): (1.5, 1, (1, 1)),
        ("Borea", "Tea", 2020): (3.0, 40, (20, 20)),
    }
    assert avg == {k: v[0] for k, v in expected.items()}
    assert units == {k: v[1] for k, v in expected.items()}
    assert ext == {k: v[2] for k, v in expected.items()}
    assert reports.units_sold_extremes_long(reports.units_sold_extremes(seven)).count() == 10
    assert reports.distinct_order_profits(seven).count() == 6


def test_top_orders(seven):
    got = {}
    for r in reports.top_orders_by_profit(seven, 10).orderBy("order_year", "profit_rank").collect():
        got.setdefault(r.order_year, []).append(r.order_id)
    assert got == {2020: [104, 102, 105, 101], 2021: [103, 106]}


def test_regional_answers(seven):
    top = {(r.region, r.item_type) for r in regional.top_items_by_region(seven, 1).collect()}
    assert top == {("North", "Rice"), ("South", "Tea")}
    best = {(r.item_type, r.region, r.total_profit)
            for r in regional.max_profit_region_by_item(seven).collect()}
    assert best == {("Rice", "North", 21.0), ("Tea", "North", 31.6)}


def _year_rows(spark, pairs):
    rows = [(i, "R", "C", "T", _ts("2020-05-05 00:00:00"), oid, 1, 1.0, 1.0, float(p))
            for i, (oid, p) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("pairs, expected", [
    ([(i, 100.0 * i) for i in range(1, 12)] + [(12, 1.0)], list(range(11, 1, -1))),
    ([(i, 100.0 * i) for i in range(1, 12)] + [(11, 1100.0)], list(range(11, 1, -1))),
    ([(i, 50.0) for i in range(1, 13)], list(range(12, 2, -1))),
    ([(1, 5.0), (1, 7.0)], [1, 1]),
])
def test_top_n_edges(spark, pairs, expected):
    got = reports.top_orders_by_profit(_year_rows(spark, pairs), 10).orderBy("profit_rank")
    assert [r.order_id for r in got.collect()] == expected


def test_numeric_edges(spark):
    rows = [(1, "R", "C", "T", _ts("2020-01-01 00:00:00"), 1, 2_000_000_000, 1.0, 1.0, 1.0),
            (2, "R", "C", "T", _ts("2020-01-02 00:00:00"), 2, 2_000_000_000, 1.0, 1.0, 1.0),
            (3, "R", "C", "U", _ts("2020-01-01 00:00:00"), 3, -5, 1.0, 1.0, 1.0),
            (4, "R", "C", "U", _ts("2020-01-01 00:00:00"), 4, -2, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    totals = {r.item_type: r.total_units_sold for r in reports.total_units_sold(df).collect()}
    assert totals["T"] == 4_000_000_000
    ext = {r.item_type: (r.max_units_sold, r.min_units_sold)
           for r in reports.units_sold_extremes(df).collect()}
    assert ext["U"] == (-2, -5)


def test_welch(spark):
    rows = [(i, "R", "C", item, _ts("2020-01-01 00:00:00"), i, 1, 1.0, rev, 1.0)
            for i, (item, rev) in enumerate([("A", 10.0), ("A", 12.0), ("A", 14.0),
                                             ("B", 20.0), ("B", 22.0), ("B", 24.0)])]
    rows += [(10 + i, "S", "C", item, _ts("2020-01-01 00:00:00"), 10 + i, 1, 1.0, rev, 1.0)
             for i, (item, rev) in enumerate([("A", 10.0), ("B", 20.0), ("B", 22.0)])]
    rows += [(20 + i, "Z", "C", item, _ts("2020-01-01 00:00:00"), 20 + i, 1, 1.0, rev, 1.0)
             for i, (item, rev) in enumerate([("A", 5.0), ("A", 5.0), ("B", 7.0), ("B", 7.0)])]
    got = {r.region: r for r in
           regional.revenue_difference_by_region(spark.createDataFrame(rows, SCHEMA),
                                                 "A", "B").collect()}
    assert got["R"].t_stat == pytest.approx(-6.1237, abs=1e-4)
    assert got["R"].dof == pytest.approx(4.0)
    assert got["R"].significant is True
    for region in ("S", "Z"):
        assert got[region].t_stat is None and got[region].dof is None
        assert got[region].significant is None


def test_text_layouts(seven, spark, tmp_path):
    units = reports.total_units_sold(seven)
    path = str(tmp_path / "units")
    writers.write_text(writers.sorted_lines(writers.units_total_lines(units), 2), path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(path, p)) as fh:
            lines += fh.read().splitlines()
    assert lines == ["Aland : Rice 2020\t100", "Aland : Tea 2020\t40", "Aland : Tea 2021\t7",
                     "Borea : Rice 2021\t1", "Borea : Tea 2020\t40"]
    top = writers.sorted_lines(writers.top_profit_lines(reports.top_orders_by_profit(seven)), 4)
    assert [r.line for r in top.collect()][:2] == ["2020\t101 \t\t5.0\t\t", "2020\t105 \t\t12.0\t\t"]
    avg = writers.sorted_lines(writers.avg_price_lines(reports.avg_unit_price(seven)), 1)
    assert avg.first().line == "Aland\t\t\tRice\t\t\t2020\t\t\t\t1.25"
    ext = writers.sorted_lines(writers.units_extremes_lines(
        reports.units_sold_extremes_long(reports.units_sold_extremes(seven))), 3)
    assert [r.line for r in ext.collect()][2:4] == ["Aland : Tea 2020\t30", "Aland : Tea 2020\t10"]


def test_partitioned_export_keeps_groups_together(seven, spark, tmp_path):
    report = reports.units_sold_extremes_long(reports.units_sold_extremes(seven))
    path = str(tmp_path / "export")
    writers.report_partitioned_export(report, path, ["country", "item_type", "order_year"], 2)
    back = spark.read.parquet(path).withColumn("_file", F.col("_metadata.file_path"))
    assert back.select("_file").distinct().count() <= 2
    per_group = back.groupBy("country", "item_type", "order_year").agg(
        F.count_distinct("_file").alias("files"), F.count(F.lit(1)).alias("rows"))
    assert per_group.where("files != 1 OR rows != 2").count() == 0
    for f in [r._file for r in back.select("_file").distinct().collect()]:
        keys = [(r.country, r.item_type, r.order_year) for r in
                spark.read.parquet(f).collect()]
        assert keys == sorted(keys)
