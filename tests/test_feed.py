"""Delivered-file parsing against a plain-Python parser of the same rules."""

import csv
import datetime
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ordermill.plans import jobs
from ordermill.sources import feed

WS_LINE = re.compile(r"[ \t\n\x0b\f\r]*")
INT_RE = re.compile(r"[ \t]*[+-]?[0-9]+[ \t]*")
DEC_RE = re.compile(r"[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t]*")
DT_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
SCAN = ("region", "country", "item_type", "order_date", "order_id", "units_sold",
        "unit_price", "total_profit")
POS = {"region": 1, "country": 2, "item_type": 3, "order_date": 6, "order_id": 7,
       "units_sold": 9, "unit_price": 10, "total_profit": 14}
KIND = {"region": "text", "country": "text", "item_type": "text", "order_date": "dt",
        "order_id": "i64", "units_sold": "i32", "unit_price": "dec", "total_profit": "dec"}


def ref_value(kind, s):
    """Typed value of one field, or raise ValueError."""
    if s is None:
        raise ValueError("missing")
    if kind == "text":
        return s
    if kind in ("i32", "i64"):
        if not INT_RE.fullmatch(s):
            raise ValueError(s)
        v = int(s.strip(" \t"))
        limit = 2 ** 31 if kind == "i32" else 2 ** 63
        if not -limit <= v < limit:
            raise ValueError(s)
        return v
    if kind == "dec":
        if not DEC_RE.fullmatch(s):
            raise ValueError(s)
        return float(s.strip(" \t"))
    if kind == "dt":
        if not DT_RE.fullmatch(s):
            raise ValueError(s)
        return datetime.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    raise AssertionError(kind)


def ref_parse(line):
    """Fields of a line per the file rules, or None for a skipped blank line."""
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("\ufeff"):
        line = line[1:]
    if WS_LINE.fullmatch(line):
        return None
    return next(csv.reader([line], quotechar='"', doublequote=True))


def ref_scan_and_rejects(rows):
    kept, rejected = [], []
    for file_name, line_no, line in rows:
        fields = ref_parse(line)
        if fields is None:
            continue
        out, reason = {}, None
        for name in SCAN:
            pos = POS[name]
            raw = fields[pos] if pos < len(fields) else None
            try:
                out[name] = ref_value(KIND[name], raw)
            except ValueError:
                reason = reason or name
        if reason is None:
            kept.append(tuple(out[n] for n in SCAN))
        else:
            rejected.append((file_name, line_no, reason))
    return kept, rejected


def _row_key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_scan_and_rejects_match_python_parser(spark, data):
    folder = os.path.join(data_root(), data)
    lines = spark.read.parquet(f"{folder}/order_feed_lines.parquet")
    rows = [(r.file_name, r.line_no, r.line)
            for r in lines.select("file_name", "line_no", "line").collect()]
    kept, rejected = ref_scan_and_rejects(rows)
    got_kept = [tuple(r) for r in feed.sales_csv_scan(lines).collect()]
    got_rej = [tuple(r) for r in feed.sales_csv_rejects(lines).collect()]
    assert sorted(got_rej) == sorted(rejected)
    assert sorted(got_kept, key=_row_key) == sorted(kept, key=_row_key)
    blank = sum(1 for _, _, line in rows if ref_parse(line) is None)
    assert len(got_kept) + len(got_rej) == len(rows) - blank


# Made-up order lines for the rules of the file format.
GOOD = "0,North,Aland,Tea,x,x,2020-01-15 00:00:00,101,x,10,2.50,x,x,x,5.00"


def _variant(**changes):
    fields = next(csv.reader([GOOD]))
    for pos, value in changes.items():
        fields[int(pos[1:])] = value
    return ",".join(fields)


CASES = [
    ("Region,Country,Item Type,Channel,Priority,Date,Order Date,Order ID,Ship,Units,"
     "Price,Cost,Revenue,Cost,Profit", "order_date"),
    (GOOD + ",extra", None),
    (",".join(GOOD.split(",")[:11]), "total_profit"),
    (_variant(p14="x"), "total_profit"),
    (_variant(p2=""), None),
    (GOOD.replace("Aland", '"A, B"'), None),
    (_variant(p9=""), "units_sold"),
    (_variant(p9="5.0"), "units_sold"),
    (_variant(p9=" 5"), None),
    (_variant(p10="  2.50 "), None),
    (_variant(p6="2020-03-01"), "order_date"),
    (_variant(p6="2020-13-01 00:00:00"), "order_date"),
    (_variant(p6="2020-02-30 00:00:00"), "order_date"),
    (_variant(p6="2020-3-1 0:0:0"), "order_date"),
    (_variant(p6="2020-03-01 00:00:00.0"), "order_date"),
    (_variant(p6="2020-02-29 23:59:59"), None),
    (_variant(p9="2147483648"), "units_sold"),
    ("\ufeff" + GOOD, None),
    (GOOD + "\r", None),
    ("-- end of page --", "region"),
]


def test_format_rules(spark):
    rows = [("f.csv", i + 1, line, datetime.datetime(2023, 1, 1)) for i, (line, _) in
            enumerate(CASES)] + [("f.csv", 100, "   ", datetime.datetime(2023, 1, 1))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, "
                                        "received_at timestamp_ntz")
    got = {r.line_no: r.reason for r in feed.sales_csv_rejects(lines).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert got.get(i + 1) == reason, (i + 1, CASES[i][0], got.get(i + 1))
    kept = feed.sales_csv_scan(lines).collect()
    assert len(kept) == sum(1 for _, r in CASES if r is None)
    assert any(r.country == "A, B" for r in kept)
    assert any(r.country == "" for r in kept)


def test_fail_mode_names_the_column(spark):
    rows = [("f.csv", 1, GOOD), ("f.csv", 2, _variant(p9="5.0"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    with pytest.raises(Exception, match="units_sold"):
        feed.sales_csv_scan(lines, on_error="fail").collect()


def test_read_delivered_files_numbers_lines(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    expected = {}
    for k in range(3):
        body = [f"line {k}-{i}" for i in range(50 + k)]
        (folder / f"orders_{k}.csv").write_text("\n".join(body) + "\n")
        expected[f"orders_{k}.csv"] = body
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = feed.read_delivered_files(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
    for name, body in expected.items():
        assert by_file[name] == {i + 1: line for i, line in enumerate(body)}


def test_ingest_holds_only_what_it_writes(spark, tmp_path, monkeypatch):
    # Made-up lines: a good one, two bad ones, one without text and one without a file name.
    good = "1,Asia,Valmora,Fruits,Online,H,2020-01-02 03:04:05,7,,2,2.00,1.00,4.00,2.00,2.00"
    rows = [("a.csv", 1, good), ("a.csv", 2, "junk"), ("a.csv", 3, good + ",more"), ("a.csv", 4, None), (None, 1, good)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").withColumn(
        "received_at", F.lit("2021-01-01 00:00:00").cast("timestamp_ntz"))
    held, typed_orders = [], feed.typed_orders
    monkeypatch.setattr(feed, "typed_orders", lambda typed: held.append(typed.columns) or typed_orders(typed))
    table = str(tmp_path / "orders")
    jobs.ingest_feed(spark, lines, table)
    assert [(r.order_id, r.source_file, r.line_no) for r in jobs.committed(spark, table, "orders").collect()] == [(7, "a.csv", 1)]
    assert sorted(map(tuple, jobs.committed(spark, table, "quarantine").collect())) == [
        ("a.csv", 2, "junk", "record_no"), ("a.csv", 3, good + ",more", "field_count")]
    assert set(held[0]) == {*feed.ORDER_COLUMNS, "file_name", "line_no", "received_at", "reason", "line"}


def test_ingest_is_exactly_once(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    lines = spark.read.parquet(f"{folder}/order_feed_lines.parquet")
    table = str(tmp_path / "orders")
    first = jobs.ingest_feed(spark, lines, table)
    assert first is not None
    assert jobs.ingest_feed(spark, lines, table) is None
    loaded = jobs.committed(spark, table, "orders")
    quarantined = jobs.committed(spark, table, "quarantine")
    non_blank = feed.clean_lines(lines).count()
    assert loaded.count() + quarantined.count() == non_blank
    assert loaded.groupBy("source_file", "line_no").count().where("count > 1").count() == 0
    # A stop after writing rows but before the manifest leaves no visible rows.
    extra = lines.withColumn("file_name", F.concat(F.col("file_name"), F.lit(".again")))
    orphan = (feed.typed_orders(feed.typed_lines(extra)).drop("received_at")
              .withColumn("load_batch", F.lit("crashed")))
    orphan.write.mode("append").partitionBy("load_batch").parquet(f"{table}/orders")
    assert jobs.committed(spark, table, "orders").count() == loaded.count()
    jobs.ingest_feed(spark, extra, table)
    assert jobs.committed(spark, table, "orders").count() == 2 * loaded.count()


def test_report_job_from_csv_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up delivered files: good lines, a bad units value and a blank line.
    (landing / "a.csv").write_text("\n".join([
        GOOD,
        _variant(p9="30", p6="2020-12-31 23:59:59", p7="102"),
        _variant(p9="5.0"),
        "",
    ]) + "\n")
    (landing / "b.csv").write_text(_variant(p2="Borea", p9="20") + "\r\n")
    prefix = str(tmp_path / "out" / "sales")
    other = str(tmp_path / "out" / "other")
    jobs.run_report_job(spark, str(landing), other, (2,))
    jobs.run_report_job(spark, str(landing), prefix, (1, 2, 3, 4))
    jobs.run_report_job(spark, str(landing), prefix, (1, 2, 3, 4))

    def lines(folder):
        out = []
        for name in sorted(os.listdir(folder)):
            if name.startswith("part-"):
                with open(os.path.join(folder, name)) as fh:
                    out += fh.read().splitlines()
        return out

    assert lines(prefix + "-que-2") == ["Aland : Tea 2020\t40", "Borea : Tea 2020\t20"]
    assert lines(prefix + "-que-3") == ["Aland : Tea 2020\t30", "Aland : Tea 2020\t10",
                                        "Borea : Tea 2020\t20", "Borea : Tea 2020\t20"]
    assert lines(prefix + "-que-1") == ["Aland\t\t\tTea\t\t\t2020\t\t\t\t2.5",
                                        "Borea\t\t\tTea\t\t\t2020\t\t\t\t2.5"]
    assert len(lines(prefix + "-que-4")) == 2
    rejects = spark.read.parquet(prefix + "-rejects").collect()
    assert [(os.path.basename(r.file_name), r.line_no, r.reason) for r in rejects] == \
        [("a.csv", 3, "units_sold")]
    assert lines(other + "-que-2") == lines(prefix + "-que-2")
    assert not os.path.exists(other + "-que-1")


def test_ingest_can_skip_resent_files(spark, tmp_path):
    # Made-up delivery: one file and a later copy of it under another name.
    full = ("7,North,Aland,Tea,Online,H,2020-01-15 00:00:00,101,2020-01-20 00:00:00,"
            "10,2.50,1.50,25.00,15.00,10.00")
    second = full.replace(",101,", ",102,")
    rows = [("f1.csv", 1, full, datetime.datetime(2023, 1, 1)),
            ("f1.csv", 2, second, datetime.datetime(2023, 1, 1)),
            ("f1_resend.csv", 1, full, datetime.datetime(2023, 1, 2)),
            ("f1_resend.csv", 2, second, datetime.datetime(2023, 1, 2))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, "
                                        "received_at timestamp_ntz")
    table = str(tmp_path / "t")
    jobs.ingest_feed(spark, lines, table, skip_resends=True)
    loaded = jobs.committed(spark, table, "orders")
    assert sorted((r.source_file, r.order_id) for r in loaded.collect()) == \
        [("f1.csv", 101), ("f1.csv", 102)]
    manifest = spark.read.parquet(f"{table}/manifest")
    assert {r.file_name for r in manifest.collect()} == {"f1.csv", "f1_resend.csv"}


FULL_KINDS = (("record_no", "i64"), ("region", "text"), ("country", "text"),
              ("item_type", "text"), ("sales_channel", "text"), ("order_priority", "text"),
              ("order_date", "dt"), ("order_id", "i64"), ("ship_date", "optdt"),
              ("units_sold", "i32"), ("unit_price", "dec"), ("unit_cost", "dec"),
              ("total_revenue", "dec"), ("total_cost", "dec"), ("total_profit", "dec"))


def ref_ingest(fields):
    """Typed row of a fully loadable line, or the leftmost reason it is not."""
    out = {}
    for pos, (name, kind) in enumerate(FULL_KINDS):
        raw = fields[pos] if pos < len(fields) else None
        try:
            if kind == "optdt":
                if raw is None:
                    raise ValueError("missing")
                out[name] = None if raw == "" else ref_value("dt", raw)
            else:
                out[name] = ref_value(kind, raw)
        except ValueError:
            return None, name
    if len(fields) > len(FULL_KINDS):
        return None, feed.EXTRA_FIELDS_REASON
    return out, None


def test_ingest_matches_python_parser(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    lines = spark.read.parquet(f"{folder}/order_feed_lines.parquet")
    loaded_ref, bad_ref = {}, {}
    for r in lines.collect():
        fields = ref_parse(r.line)
        if fields is None:
            continue
        row, reason = ref_ingest(fields)
        if row is None:
            bad_ref[(r.file_name, r.line_no)] = reason
        else:
            loaded_ref[(r.file_name, r.line_no)] = row
    table = str(tmp_path / "t")
    jobs.ingest_feed(spark, lines, table)
    got = {(r.source_file, r.line_no): r.asDict()
           for r in jobs.committed(spark, table, "orders").collect()}
    assert set(got) == set(loaded_ref)
    for key, row in loaded_ref.items():
        for name, value in row.items():
            assert got[key][name] == value, (key, name)
    bad = {(r.file_name, r.line_no): r.reason
           for r in jobs.committed(spark, table, "quarantine").collect()}
    assert bad == bad_ref


def test_upsert_keeps_the_latest_version(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    landed = spark.read.parquet(f"{folder}/landed_orders.parquet")
    lines = spark.read.parquet(f"{folder}/order_feed_lines.parquet")
    table, current = str(tmp_path / "t"), str(tmp_path / "current")
    jobs.ingest_feed(spark, lines, table)
    manifest = spark.read.parquet(f"{table}/manifest").select("file_name", "received_at")
    changes = jobs.feed_as_current(jobs.committed(spark, table, "orders"), manifest)
    base = jobs.landed_as_current(landed)
    jobs.upsert_orders(spark, current, changes, base=base)
    first = jobs.read_current(spark, current).collect()
    jobs.upsert_orders(spark, current, changes)
    second = jobs.read_current(spark, current).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    best = {}
    for r in base.unionByName(changes).collect():
        key = (r.loaded_at, r.record_no)
        if r.order_id not in best or key > (best[r.order_id].loaded_at,
                                           best[r.order_id].record_no):
            best[r.order_id] = r
    assert {r.order_id: tuple(r) for r in second} == {k: tuple(v) for k, v in best.items()}


def test_a_small_merge_writes_only_its_orders(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    base = jobs.landed_as_current(spark.read.parquet(f"{folder}/landed_orders.parquet"))
    current = str(tmp_path / "current")
    empty = base.limit(0)
    jobs.upsert_orders(spark, current, empty, base=base)

    def files():
        out = {}
        for root, _, names in os.walk(current):
            for n in names:
                if n.endswith(".parquet"):
                    out[os.path.join(root, n)] = os.path.getmtime(os.path.join(root, n))
        return out

    before = files()
    # A made-up restatement of one order, loaded later than everything else.
    row = jobs.read_current(spark, current).orderBy("order_id").first().asDict()
    row.update(units_sold=7, record_no=99_999_999, from_feed=True, order_date=datetime.datetime(2031, 5, 1),
               loaded_at=datetime.datetime(2030, 1, 1))
    change = spark.createDataFrame([row], jobs.read_current(spark, current).schema)
    jobs.upsert_orders(spark, current, change)
    after = files()
    assert all(after.get(p) == t for p, t in before.items())
    written = [p for p in after if p not in before and "/log/" not in p]
    assert spark.read.parquet(*written).count() == 1
    got = jobs.read_current(spark, current).where(F.col("order_id") == row["order_id"]).collect()
    assert len(got) == 1 and got[0].units_sold == 7
    assert jobs.read_current(spark, current).count() == base.select("order_id").distinct().count()


def test_header_option_skips_first_lines(spark):
    rows = [("f.csv", 1, "Region,Country,Item Type,a,b,Order Date,Order ID"),
            ("f.csv", 2, GOOD)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert feed.sales_csv_scan(lines, header=True).count() == 1
    assert feed.sales_csv_rejects(lines, header=True).count() == 0
    assert [r.reason for r in feed.sales_csv_rejects(lines).collect()] == ["order_date"]


def _python_reports(rows):
    """The four reports over delivered lines, computed in plain Python."""
    sums, units, extremes, candidates = {}, {}, {}, set()
    for line in rows:
        fields = ref_parse(line)
        if fields is None or len(fields) < 15:
            continue
        try:
            when = ref_value("dt", fields[6])
        except ValueError:
            continue
        key = (fields[2], fields[3], when.year)
        try:
            price = ref_value("dec", fields[10])
            total, n = sums.get(key, (0, 0))
            sums[key] = (total + round(price * 100), n + 1)
        except ValueError:
            pass
        try:
            u = ref_value("i32", fields[9])
            units[key] = units.get(key, 0) + u
            lo, hi = extremes.get(key, (u, u))
            extremes[key] = (min(lo, u), max(hi, u))
        except ValueError:
            pass
        try:
            candidates.add((when.year, ref_value("i64", fields[7]), ref_value("dec", fields[14])))
        except ValueError:
            pass
    avg = {k: (t / 100) / n for k, (t, n) in sums.items()}
    top = {}
    for year, oid, profit in sorted(candidates, key=lambda c: (-c[2], -c[1])):
        top.setdefault(year, [])
        if len(top[year]) < 10:
            top[year].append((oid, profit))
    return avg, units, extremes, top


def test_report_jobs_match_python(spark):
    folder = os.path.join(data_root(), "sf0.01")
    lines = spark.read.parquet(f"{folder}/order_feed_lines.parquet")
    avg, units, extremes, top = _python_reports([r.line for r in lines.collect()])
    key = ("country", "item_type", "order_year")
    got_avg = {tuple(r[k] for k in key): r.avg_unit_price
               for r in jobs.avg_price_report_job(spark, folder).collect()}
    assert set(got_avg) == set(avg)
    for k, v in avg.items():
        assert got_avg[k] == pytest.approx(v, rel=1e-12)
    assert {tuple(r[k] for k in key): r.total_units_sold
            for r in jobs.units_total_report_job(spark, folder).collect()} == units
    assert {tuple(r[k] for k in key): (r.min_units_sold, r.max_units_sold)
            for r in jobs.units_extremes_report_job(spark, folder).collect()} == extremes
    got_top = {}
    for r in jobs.top_profit_report_job(spark, folder).orderBy("order_year", "profit_rank").collect():
        got_top.setdefault(r.order_year, []).append((r.order_id, r.total_profit))
    assert got_top == top


def test_publishing_twice_gives_the_same_counts(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    lines = spark.read.parquet(f"{folder}/order_feed_lines.parquet")
    prefix = str(tmp_path / "sales")
    counts = []
    for _ in range(2):
        jobs.publish_reports(spark, lines, prefix)
        counts.append([spark.read.text(jobs.report_folder(prefix, r)).count() for r in (1, 2, 3, 4)])
    assert counts[0] == counts[1]
    assert counts[0][2] == 2 * counts[0][1]


def test_command_line(spark, tmp_path):
    from ordermill.__main__ import main
    folder = os.path.join(data_root(), "sf0.001")
    prefix = str(tmp_path / "cli" / "sales")
    assert main(["publish", f"{folder}/order_feed_lines.parquet", prefix, "--reports", "2,4"]) == 0
    assert spark.read.text(prefix + "-que-2").count() > 0
    assert spark.read.text(prefix + "-que-4").count() > 0
    assert not os.path.exists(prefix + "-que-1")
    table = str(tmp_path / "cli" / "orders")
    assert main(["ingest", f"{folder}/order_feed_lines.parquet", table]) == 0
    assert jobs.committed(spark, table, "orders").count() > 0


def test_resent_files_are_found(spark):
    from ordermill.operators.quality import feed_file_resends
    t1, t2 = datetime.datetime(2023, 1, 1), datetime.datetime(2023, 1, 2)
    # Made-up deliveries: a later copy, a copy at the same instant, a copy
    # with its lines in another order and a different file of equal length.
    files = {
        ("a.csv", t1): ["l1", "l2", "l3"],
        ("a_resend.csv", t2): ["l1", "l2", "l3"],
        ("0_same_time.csv", t1): ["l1", "l2", "l3"],
        ("shuffled.csv", t2): ["l2", "l1", "l3"],
        ("other.csv", t2): ["x1", "x2", "x3"],
    }
    rows = [(name, i + 1, line, t) for (name, t), body in files.items()
            for i, line in enumerate(body)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, "
                                        "received_at timestamp_ntz")
    got = {(r.file_name, r.original_file, r.n_lines) for r in feed_file_resends(lines).collect()}
    assert got == {("a.csv", "0_same_time.csv", 3), ("a_resend.csv", "0_same_time.csv", 3)}
