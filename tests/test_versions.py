"""Orders over time, against plain Python and SQL.  Orders written out here are made up."""

import datetime
import os

import pytest

from ordermill.operators import versions as operators
from ordermill.plans import versions
from ordermill.sources import feed
from ordermill.sources.tables import landed_orders, order_feed_lines

from conftest import duck, frames_equal
from test_plans import plan_text

FIELDS = feed.ORDER_COLUMNS
TYPES = ", ".join(f"{name} {feed.SPARK_TYPES[kind]}" for _, name, kind in feed.LINE_FIELDS)


def order(record, order_id=1, units=5, price=2.0, country="Valmora", item="Fruits", day=datetime.datetime(2020, 1, 2), revenue=None):
    revenue = units * price if revenue is None and units is not None and price is not None else revenue
    return record, "Asia", country, item, " ONLINE ", "H", day, order_id, None, units, price, 1.5, revenue, 0.0, 0.0


def at(month, day=1, year=2021):
    return datetime.datetime(year, month, day)


def landed_table(spark, *rows):
    return spark.createDataFrame([(*fields, when) for fields, when in rows], TYPES + ", ingested_at timestamp_ntz")


def line_table(spark, *rows):
    return spark.createDataFrame([(*fields, when, file, no) for fields, when, file, no in rows],
                                 TYPES + ", received_at timestamp_ntz, source_file string, line_no bigint")


def test_history_of_ties_copies_and_nulls(spark):
    first = order(1)
    landed = landed_table(spark, (first, at(1)), (first, at(1)), (order(3, units=None), at(2)), (order(9, order_id=2), at(1)))
    lines = line_table(
        spark,
        (order(3, units=None), at(2), "a.csv", 1),           # a copy of the landed row, at the same time
        (order(3, units=7), at(2), "b.csv", 2), (order(3, units=6), at(2), "b.csv", 1),
        (order(4, units=7), at(3), "a.csv", 9),              # nothing but the record number changes
        (order(5, units=7, item="fruits"), at(4), "c.csv", 1), (order(5, units=7, item="fruits"), at(5), "d.csv", 1))
    got = operators.order_version_history(operators.all_loads(landed, lines)).orderBy("version").collect()
    assert [(r.version, r.record_no, r.from_feed, r.changed_fields, r.old_units_sold, r.units_sold) for r in got] == [
        (2, 3, False, "units_sold,total_revenue", 5, None), (3, 3, True, "units_sold,total_revenue", None, 6),
        (4, 3, True, "units_sold,total_revenue", 6, 7), (5, 4, True, "", 7, 7), (6, 5, True, "item_type", 7, 7)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_matches_plain_python(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    loads = {}
    for r in landed_orders(spark, folder).collect():
        loads.setdefault(r.order_id, []).append(((r.ingested_at, r.record_no, 0, "", 0), tuple(r[c] for c in FIELDS)))
    typed = feed.typed_lines(order_feed_lines(spark, folder)).where("reason is null").collect()
    for r in typed:
        loads.setdefault(r.order_id, []).append(((r.received_at, r.record_no, 1, r.file_name.encode(), r.line_no), tuple(r[c] for c in FIELDS)))
    expected = set()
    for order_id, rows in loads.items():
        rows.sort(key=lambda row: row[0])
        kept = [rows[0]]
        for row in rows[1:]:
            if row[1] == kept[-1][1]:
                continue
            changed = ",".join(f for f, a, b in zip(FIELDS, kept[-1][1], row[1]) if a != b and f != "record_no")
            kept.append(row)
            expected.add((order_id, len(kept), row[0][1], row[0][0], bool(row[0][2]), changed))
    got = versions.order_version_history(spark, folder).collect()
    assert {tuple(r)[:6] for r in got} == expected and len(got) == len(expected) > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_revenue_as_known_matches_sql(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    frames_equal(versions.revenue_as_known_by_month(spark, folder).toPandas(),
                 duck(folder).execute(operators.REVENUE_AS_KNOWN_BY_MONTH_SQL).df())


def test_restated_orders_move_between_months(spark):
    landed = landed_table(
        spark, (order(1, 1, revenue=10.0), at(1)), (order(2, 1, revenue=12.0, day=at(2)), at(4)), (order(3, 2, revenue=None, price=None), at(1)),
        (order(4, 3, revenue=1.0), at(6)), (order(4, 3, revenue=1.0), at(6)))
    got = {(r.known_month.month, r.order_month.year): (r.n_orders, r.total_revenue)
           for r in operators.revenue_as_known_by_month(landed).collect()}
    assert got == {(1, 2020): (2, 10.0), (4, 2020): (1, None), (4, 2021): (1, 12.0), (6, 2020): (2, 1.0), (6, 2021): (1, 12.0)}


def test_clean_sales_and_those_set_aside(spark, tmp_path):
    countries = spark.createDataFrame([("Valmora", "Highland")], "country string, region string")
    prices = spark.createDataFrame([("Fruits",), ("Fruits",), ("Office",)], "item_type string")
    rows = [order(1, 1, 3, 0.1, country=" VALMORA ", item="fruits\t"), order(2, 2, country=None, units=None), order(3, 3, item="Ships")]
    current = spark.createDataFrame(rows, TYPES)
    path = str(tmp_path / "clean")
    for _ in range(2):
        versions.write_clean_sales(spark, path, current, countries, prices)
        clean, = versions.read_clean_sales(spark, path).collect()
        assert (clean.region, clean.country, clean.item_type, clean.sales_channel) == ("Highland", "Valmora", "Fruits", "online")
        assert (clean.total_revenue, clean.total_cost, clean.total_profit) == (0.3, 4.5, -4.2)
        aside = {r.order_id: r.reasons for r in versions.read_clean_sales(spark, path, usable=False).collect()}
        assert aside == {2: ["unknown_country", "no_units_sold"], 3: ["unknown_item_type"]}
    # A run that stops before it names its tables leaves the last pair in place.
    operators.clean_sales(current.limit(0), countries, prices).selectExpr("*", "true AS usable").write.parquet(f"{path}/tables/stopped")
    assert versions.read_clean_sales(spark, path).count() == 1


def test_names_are_matched_without_moving_orders(spark):
    countries = spark.createDataFrame([("Valmora", "Highland")], "country string, region string")
    prices = spark.createDataFrame([("Fruits",)], "item_type string")
    rows = [order(1, 1), order(2, 2, country=None), order(3, 3, item=None), order(4, 3, item=None), order(5, None, country="VALMORA")]
    clean = operators.clean_sales(spark.createDataFrame(rows, TYPES), countries, prices)
    joins = [line for line in plan_text(clean).splitlines() if "LeftOuter" in line]
    assert len(joins) == 2 and all("BroadcastHashJoin" in line for line in joins)
    assert sorted((r.record_no, r.order_id, r.country, r.item_type) for r in clean.collect()) == [
        (1, 1, "Valmora", "Fruits"), (2, 2, None, "Fruits"), (3, 3, "Valmora", None), (4, 3, "Valmora", None), (5, None, "Valmora", "Fruits")]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_clean_sales_hold_every_order_once(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    clean = versions.clean_sales_table_job(spark, folder)
    ids = [r.order_id for r in clean.select("order_id").collect()]
    loaded = feed.typed_lines(order_feed_lines(spark, folder)).where("reason is null").select("order_id")
    every = {r.order_id for r in landed_orders(spark, folder).select("order_id").union(loaded).collect()}
    assert len(ids) == len(set(ids)) and set(ids) < every
    for r in operators.revenue_change_drivers(clean).collect():
        assert abs(r.revenue_change - r.volume_effect - r.price_effect - r.range_effect) <= 0.021


def test_change_drivers_by_hand(spark):
    rows = [("N", "a", 2020, 10, 20.0), ("N", "a", 2021, 15, 45.0), ("N", "gone", 2020, 1, 5.0), ("N", "new", 2021, 2, 8.0),
            ("N", "returned", 2020, 1, 3.0), ("N", "returned", 2021, -1, -3.0), ("S", "a", 2019, 1, 1.0), ("S", "a", 2021, 1, 1.0)]
    sales = spark.createDataFrame([(r, i, datetime.datetime(y, 5, 5), u, v) for r, i, y, u, v in rows],
                                  "region string, item_type string, order_date timestamp_ntz, units_sold int, total_revenue double")
    got = operators.revenue_change_drivers(sales).collect()
    assert [tuple(r) for r in got] == [("N", 2021, 22.0, 10.0, 15.0, -3.0)]


def test_deliveries_by_hand(spark):
    text = lambda record, order_id: f"{record},Asia,Valmora,Fruits,Online,H,2020-01-02 03:04:05,{order_id},,2,2.00,1.00,4.00,2.00,2.00"
    lines = spark.createDataFrame([
        ("b.csv", 1, text(1, 1), at(1)), ("b.csv", 2, text(1, 1), at(1)), ("b.csv", 3, "junk", at(1)), ("b.csv", 4, " ", at(1)),
        ("a.csv", 1, text(2, 1), at(2)), ("a.csv", 2, text(3, 2), at(2)), ("a.csv", 3, text(4, 3), at(2)),
        ("c.csv", 1, text(5, 2), at(2)), ("d.csv", 1, "", at(3))], "file_name string, line_no long, line string, received_at timestamp_ntz")
    landed = landed_table(spark, (order(9, 3), at(9)), (order(9, 3), at(9)))
    got = {r.file_name: tuple(r)[2:] for r in operators.feed_delivery_report(lines, feed.typed_lines(lines), landed).collect()}
    assert got == {"b.csv": (4, 2, 1, 1, 1, 0, 8.0), "a.csv": (3, 3, 0, 0, 1, 2, 12.0), "c.csv": (1, 1, 0, 0, 0, 1, 4.0), "d.csv": (1, 0, 0, 1, 0, 0, None)}
