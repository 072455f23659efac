"""Questions asked of delivered files, against a plain-Python reading of the same lines."""

import os

import pytest

from conftest import data_root
from ordermill.__main__ import main
from ordermill.operators.questions import Given
from ordermill.plans.questions import answer_questions, sales_questions_job
from test_feed import GOOD, _variant, ref_parse, ref_value

SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp_ntz"


def ask(spark, tmp_path, lines, questions, region_position=1, **given):
    """Answers as (measure, the columns that aren't null, value)."""
    table = spark.createDataFrame([("f.csv", i, line, None) for i, line in enumerate(lines)], SCHEMA)
    rows = answer_questions(spark, table, str(tmp_path / "out"), Given(**given), questions, region_position).collect()
    return sorted((r.measure, *[v for v in r[2:7] if v is not None], r.value) for r in rows)


# Made-up order lines: GOOD is tea from Aland in 2020, ten units at 2.50.
LINES = [GOOD, _variant(p9="-4", p10="3.5", p14="7.25"), _variant(p2="Borea", p1="South", p14="9.75", p7="8"),
         _variant(p3="Rice", p9="90", p6="2021-05-01 00:00:00"), _variant(p3="tea", p9="90"), _variant(p9="x", p14="2.5"), "junk"]
REGION = GOOD.split(",")[1]


def test_each_question_alone(spark, tmp_path):
    assert ask(spark, tmp_path, LINES, (1,), item_type="Tea", order_year=2020) == [
        ("avg_unit_price", "Aland", pytest.approx(8.5 / 3)), ("avg_unit_price", "Borea", 2.5)]
    assert ask(spark, tmp_path, LINES, (2,), item_type="Tea", country="Aland") == [("total_units_sold", 2020, 6.0)]
    assert ask(spark, tmp_path, LINES, (3,), item_type="Tea") == [
        ("max_units_sold", "Aland", 2020, 10.0), ("max_units_sold", "Borea", 2020, 10.0),
        ("min_units_sold", "Aland", 2020, -4.0), ("min_units_sold", "Borea", 2020, 10.0)]
    assert ("total_profit", 8, 9.75) in ask(spark, tmp_path, LINES, (4,), order_year=2020)
    assert ask(spark, tmp_path, LINES, (5,), region=REGION) == [
        ("total_units_sold", "Rice", 90.0), ("total_units_sold", "Tea", 6.0), ("total_units_sold", "tea", 90.0)]
    rejects = spark.read.parquet(str(tmp_path / "out-rejects")).collect()
    assert {(r.line_no, r.reason) for r in rejects} == {(5, "units_sold"), (6, "region")}


def test_level_regions_are_all_named(spark, tmp_path):
    lines = [_variant(p1=name, p14=profit) for name, profit in (("N", "0.1"), ("N", "0.2"), ("S", "0.3"), ("W", "0.29"))]
    assert ask(spark, tmp_path, lines, (6,), item_type="Tea") == [("total_profit", "N", 0.3), ("total_profit", "S", 0.3)]


def test_region_position_and_missing_arguments(spark, tmp_path):
    lines = [_variant(p1="N", p4="Elsewhere")]
    assert ask(spark, tmp_path, lines, (6,), region_position=4, item_type="Tea")[0][1] == "Elsewhere"
    assert ask(spark, tmp_path, [], (5, 6), region="N", item_type="Tea") == []
    with pytest.raises(ValueError, match="question 2 needs country"):
        ask(spark, tmp_path, lines, (2,), item_type="Tea")
    with pytest.raises(ValueError, match="region_position"):
        ask(spark, tmp_path, lines, (6,), region_position=15, item_type="Tea")


def test_all_questions_over_delivered_lines(spark):
    folder = os.path.join(data_root(), "sf0.01")
    item, country, region, year = "Dairy", "Valmora", "Central Plains", 2022

    def value(kind, text):
        try:
            return ref_value(kind, text)
        except ValueError:
            return None

    prices, by_year, extremes, top, items, regions = {}, {}, {}, set(), {}, {}
    for row in spark.read.parquet(f"{folder}/order_feed_lines.parquet").collect():
        f = ref_parse(row.line)
        when = value("dt", f[6]) if f and len(f) >= 15 else None
        if when is None:
            continue
        units, price, order, profit = value("i32", f[9]), value("dec", f[10]), value("i64", f[7]), value("dec", f[14])
        if f[3] == item and when.year == year and price is not None:
            prices.setdefault(f[2], []).append(price)
        if units is not None:
            if f[3] == item:
                extremes.setdefault((f[2], when.year), []).append(units)
                if f[2] == country:
                    by_year[when.year] = by_year.get(when.year, 0) + units
            if f[1] == region:
                items[f[3]] = items.get(f[3], 0) + units
        if order is not None and profit is not None:
            if when.year == year:
                top.add((profit, order))
            if f[3] == item:
                regions[f[1]] = regions.get(f[1], 0) + round(profit * 100)
    expected = {(1, "avg_unit_price", None, c, None, None, None): sum(p) / len(p) for c, p in prices.items()}
    expected |= {(2, "total_units_sold", None, None, None, y, None): u for y, u in by_year.items()}
    for (c, y), u in extremes.items():
        expected |= {(3, "max_units_sold", None, c, None, y, None): max(u), (3, "min_units_sold", None, c, None, y, None): min(u)}
    expected |= {(4, "total_profit", None, None, None, None, o): p for p, o in sorted(top)[-10:]}
    expected |= {(5, "total_units_sold", None, None, i, None, None): u for i, u in sorted(items.items(), key=lambda x: (-x[1], x[0]))[:3]}
    expected |= {(6, "total_profit", r, None, None, None, None): p / 100 for r, p in regions.items() if p == max(regions.values())}
    assert {tuple(r)[:7]: r.value for r in sales_questions_job(spark, folder).collect()} == pytest.approx(expected)


def test_asked_from_the_command_line(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join(LINES))
    out = str(tmp_path / "answers")
    assert main(["ask", str(tmp_path / "in"), out, "--questions", "2", "--item-type", "Tea", "--country", "Aland"]) == 0
    assert [(r.order_year, r.value) for r in spark.read.parquet(out).collect()] == [(2020, 6.0)]
