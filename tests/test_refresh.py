"""Reports that are kept up to date equal those of a full run."""

import os

import pytest

from conftest import data_root
from ordermill.__main__ import main
from ordermill.plans import jobs
from ordermill.plans.refresh import refresh_from_path, refresh_reports, reports_refresh_job
from ordermill.sources.tables import order_feed_lines
from test_feed import GOOD, _variant


def texts(spark, prefix):
    return [[r.value for r in spark.read.text(jobs.report_folder(prefix, n)).collect()] for n in (1, 2, 3, 4)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_file_by_file_equals_a_full_run(spark, tmp_path, name):
    lines = order_feed_lines(spark, os.path.join(data_root(), name))
    full, kept = str(tmp_path / "full"), str(tmp_path / "kept")
    jobs.publish_reports(spark, lines, full)
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    for part in (names[::2], names[1::2]):
        refresh_reports(spark, lines.where(lines.file_name.isin(part)), kept)
    refresh_reports(spark, lines, kept)  # every file is counted already
    assert [sorted(t) for t in texts(spark, kept)] == [sorted(t) for t in texts(spark, full)]


def test_what_a_new_file_touches(spark, tmp_path):
    landing, prefix = tmp_path / "in", str(tmp_path / "sales")
    landing.mkdir()
    # Made-up files: ten orders fill a year, then one better order and a new country arrive.
    (landing / "a.csv").write_text("\n".join(_variant(p7=str(n), p14=f"{n}.5") for n in range(1, 11)))
    refresh_from_path(spark, str(landing), prefix)
    (landing / "b.csv").write_text("\n".join([
        _variant(p7="50", p14="99", p9="25", p10="13.5"), _variant(p2="Borea", p7="51", p14="x", p10="x"), "junk"]))
    (landing / "a.csv").write_text(_variant(p9="1000000"))  # would show if it were read again
    found = {tuple(r) for r in refresh_from_path(spark, str(landing), prefix).collect()}
    tea = ("Tea", 2020, None)
    expected = {(1, "avg_unit_price", "Aland", *tea, 2.5, 3.5),
                (2, "total_units_sold", "Aland", *tea, 100.0, 125.0), (2, "total_units_sold", "Borea", *tea, None, 10.0),
                (3, "max_units_sold", "Aland", *tea, 10.0, 25.0), (3, "min_units_sold", "Aland", *tea, 10.0, 10.0),
                (3, "max_units_sold", "Borea", *tea, None, 10.0), (3, "min_units_sold", "Borea", *tea, None, 10.0),
                (4, "total_profit", None, None, 2020, 50, None, 99.0), (4, "total_profit", None, None, 2020, 1, 1.5, None)}
    assert found == expected
    assert sorted((r.line_no, r.reason) for r in spark.read.parquet(prefix + "-rejects").collect()) == [
        (2, "unit_price"), (3, "region")]
    before = texts(spark, prefix)
    assert main(["refresh", str(landing), prefix]) == 0
    assert texts(spark, prefix) == before


def test_a_stopped_run_counts_nothing(spark, tmp_path, monkeypatch):
    line = [("a.csv", 1, GOOD, None)], "file_name string, line_no bigint, line string, received_at timestamp_ntz"
    lines, prefix = spark.createDataFrame(*line), str(tmp_path / "sales")
    with monkeypatch.context() as patch:
        def stop(*_):
            raise RuntimeError("stopped")
        patch.setattr("ordermill.plans.refresh._top_changes", stop)
        with pytest.raises(RuntimeError):
            refresh_reports(spark, lines, prefix)
    refresh_reports(spark, lines, prefix)
    refresh_reports(spark, lines, prefix)
    assert texts(spark, prefix)[1] == ["Aland : Tea 2020\t10"]


def test_the_last_file_of_a_folder(spark):
    rows = reports_refresh_job(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert {r.report for r in rows} >= {1, 2, 3}
    assert all(r.new_value is not None for r in rows if r.report < 4)
