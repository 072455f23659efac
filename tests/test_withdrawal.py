"""Current orders: small merges, removals, compaction and withdrawn files.  All orders are made up."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from ordermill.plans import current, jobs
from ordermill.sources.tables import landed_orders, order_feed_lines

from test_plans import plan_text

VERSION = ", ".join(f"{c} {t}" for c, t in zip(current.CURRENT_COLUMNS, (
    "bigint", "bigint", "string", "string", "timestamp_ntz", "int", "double", "double", "double", "timestamp_ntz", "boolean")))


def version(order, record, day, units=1):
    when = datetime.datetime(2020, 1, day)
    return order, record, "Valmora", "Fruits", when, units, 2.0, 2.0 * units, 1.0, when, record > 100


def orders_of(spark, path):
    return {r.order_id: r.record_no for r in current.read_current(spark, path).collect()}


def test_latest_version_takes_one_exchange(spark):
    undated = (*version(2, 7, 1)[:9], None, True)  # loaded before any row with a load time
    rows = [version(1, 1, 5)] * 40 + [version(1, 2, 5), version(1, 9, 4), version(2, 3, 1), undated,
                                      version(None, 4, 1), version(None, 5, 1), (*version(3, 6, 1)[:10], True), version(3, 6, 1)]
    latest = current.latest_per_order(spark.createDataFrame(rows, VERSION).repartition(3))
    plan = plan_text(latest)
    assert plan.count("Exchange hashpartitioning") == 1
    # Copies and old versions are dropped before it.
    assert plan.index("Exchange hashpartitioning") < plan.index("row_number(), 1, Partial")
    assert {r.order_id: (r.record_no, r.from_feed) for r in latest.collect()} == {
        1: (2, False), 2: (3, False), 3: (6, True), None: (5, False)}
    assert latest.count() == 4


@pytest.mark.parametrize("merges", [1, 50])  # a new base after every merge, and changes only
def test_merges_and_removals(spark, tmp_path, monkeypatch, merges):
    monkeypatch.setattr(current, "COMPACT_MERGES", merges)
    monkeypatch.setattr(current, "COMPACT_SHARE", 9.0)
    path = str(tmp_path / "current")
    frame = lambda *rows: spark.createDataFrame(rows, VERSION)
    current.upsert_orders(spark, path, frame(version(1, 1, 5), version(2, 2, 5)), base=frame(version(1, 9, 4), version(3, 3, 5)))
    assert orders_of(spark, path) == {1: 1, 2: 2, 3: 3}
    current.upsert_orders(spark, path, frame(version(1, 7, 4), version(2, 4, 5), version(4, 5, 1), version(4, 6, 1)))
    assert orders_of(spark, path) == {1: 1, 2: 4, 3: 3, 4: 6}  # later loads win, then larger record numbers
    gone = frame(version(4, 6, 1)).withColumn("removed", F.lit(True))
    current.apply_changes(spark, path, gone)
    assert orders_of(spark, path) == {1: 1, 2: 4, 3: 3}
    current.upsert_orders(spark, path, frame(version(4, 5, 1)))
    assert orders_of(spark, path) == {1: 1, 2: 4, 3: 3, 4: 5}
    current.upsert_orders(spark, path, frame())
    assert orders_of(spark, path) == {1: 1, 2: 4, 3: 3, 4: 5}


def test_merges_count_their_rows_while_writing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "current")
    frame = lambda *rows: spark.createDataFrame(rows, VERSION)
    monkeypatch.setattr(current, "COMPACT_SHARE", 9.0)
    monkeypatch.setattr(type(frame()), "count", lambda _: pytest.fail("the written rows were read again"))
    logged = lambda: [(r.kind, r.n_rows) for r in spark.read.parquet(f"{path}/log").orderBy("merge").collect()]
    current.upsert_orders(spark, path, frame(), base=frame())
    assert logged() == [("base", 0)] and orders_of(spark, path) == {}
    changes = frame(version(1, 1, 5), version(1, 1, 5), version(2, 2, 5), version(None, 3, 5))
    path = str(tmp_path / "other")
    current.upsert_orders(spark, path, changes, base=frame(version(1, 9, 4)))
    current.upsert_orders(spark, path, frame(version(1, 1, 5), version(2, 2, 5)))  # nothing new, so no part
    assert logged() == [("base", 3)]
    current.upsert_orders(spark, path, frame(version(2, 4, 6), version(4, 5, 6)))
    assert logged() == [("base", 3), ("changes", 2)]


def test_withdrawn_file_leaves_no_trace(spark, tmp_path):
    def line(record, order, units):
        return f"{record},Asia,Valmora,Fruits,Online,H,2020-01-02 03:04:05,{order},,{units},2.00,1.00,{2 * units}.00,{units}.00,{units}.00"

    day = lambda n: datetime.datetime(2021, 1, n)
    lines = spark.createDataFrame([
        ("a.csv", 1, line(101, 1, 5), day(1)), ("a.csv", 2, line(102, 2, 5), day(1)), ("a.csv", 3, "junk", day(1)),
        ("b.csv", 1, line(201, 1, 6), day(2)), ("b.csv", 2, line(202, 3, 6), day(2)), ("b.csv", 3, line(203, 4, 6), day(2)),
        ("c.csv", 1, line(301, 4, 7), day(3))], "file_name string, line_no long, line string, received_at timestamp_ntz")
    landed = spark.createDataFrame([version(1, 1, 1), version(9, 9, 1)], VERSION).withColumnRenamed("loaded_at", "ingested_at")

    def merged(name, delivered):
        table, path = str(tmp_path / f"{name}-ingest"), str(tmp_path / f"{name}-current")
        jobs.ingest_feed(spark, delivered, table)
        changes = current.feed_as_current(jobs.committed(spark, table, "orders"), jobs.loaded_files(spark, table))
        current.upsert_orders(spark, path, changes, base=current.landed_as_current(landed))
        return table, path

    table, path = merged("all", lines)
    got = jobs.withdraw_file(spark, table, path, "b.csv", landed).collect()
    assert {r.order_id: (r.outcome, r.old_record_no, r.record_no, r.units_sold) for r in got} == {
        1: ("restored", 201, 101, 5), 3: ("removed", 202, None, None), 4: ("unchanged", 301, 301, 7)}
    _, without = merged("without", lines.where("file_name != 'b.csv'"))
    state = lambda p: sorted(map(tuple, current.read_current(spark, p).collect()))
    assert state(path) == state(without)

    # Withdrawing again, loading again and merging again change nothing.
    assert jobs.withdraw_file(spark, table, path, "b.csv", landed).collect() == []
    assert jobs.ingest_feed(spark, lines, table) is None
    rows = jobs.committed(spark, table, "orders")
    assert {r.source_file for r in rows.collect()} == {"a.csv", "c.csv"}
    assert jobs.committed(spark, table, "quarantine").count() == 1
    current.upsert_orders(spark, path, current.feed_as_current(rows, jobs.loaded_files(spark, table)))
    assert state(path) == state(without)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_withdrawal_of_the_last_file_on_real_tables(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    got = {r.order_id: r for r in jobs.feed_file_withdrawal_job(spark, folder).collect()}
    typed = jobs.feed.typed_lines(order_feed_lines(spark, folder)).where("reason is null").select(
        "order_id", "record_no", "received_at", "file_name").collect()
    last = max((r.received_at, r.file_name) for r in order_feed_lines(spark, folder).select("received_at", "file_name").distinct().collect())[1]
    loads = [(r.order_id, r.ingested_at, r.record_no, "") for r in landed_orders(spark, folder).collect()]
    loads += [(r.order_id, r.received_at, r.record_no, r.file_name) for r in typed]
    before, after = {}, {}
    for order, at, record, file in loads:
        before[order] = max(before.get(order, (at, record)), (at, record))
        if file != last:
            after[order] = max(after.get(order, (at, record)), (at, record))
    touched = {order for order, _, _, file in loads if file == last}
    assert set(got) == touched
    for order in touched:
        old, new = before[order][1], after.get(order, (None, None))[1]
        outcome = "removed" if new is None else "unchanged" if new == old else "restored"
        assert (got[order].outcome, got[order].old_record_no, got[order].record_no) == (outcome, old, new)
