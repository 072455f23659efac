"""The four order reports computed straight from delivered order lines.

Each report has its own usability rule: a line needs at least fifteen
fields, a valid order date, and valid values in the fields that report
reads.  A line bad for one report still counts in the others.  Country and
item type are taken verbatim (an empty field stays empty).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import REPORT_KEY, exact_mean, total_of, total_parts
from ordermill.operators.reports import rank_top_profits, units_sold_extremes_long
from ordermill.session import durable
from ordermill.sources.feed import (
    FIELD_COUNT, field_ok, leftmost_bad, raw_field, with_typed_fields,
)

# Fields each report reads, beyond country and item type.
REPORT_FIELDS = {
    1: ("order_date", "unit_price"),
    2: ("order_date", "units_sold"),
    3: ("order_date", "units_sold"),
    4: ("order_date", "order_id", "total_profit"),
}


def report_ok(report: int) -> Column:
    ok = F.col("n_fields") >= FIELD_COUNT
    for name in REPORT_FIELDS[report]:
        ok = ok & field_ok(name)
    return ok


def used_fields(reports: tuple[int, ...]) -> tuple[str, ...]:
    names: list[str] = []
    for r in reports:
        names.extend(REPORT_FIELDS[r])
    return tuple(dict.fromkeys(names))


def typed_report_rows(parsed: DataFrame, reports: tuple[int, ...],
                      region_position: int | None = None) -> DataFrame:
    """One row per cleaned line with the typed fields the reports read and a
    usability flag per report, and with the region if its field is given.
    Meant to be persisted and shared."""
    typed = with_typed_fields(parsed, used_fields(reports))
    cols = [F.col("file_name"), F.col("line_no"),
            raw_field(2).alias("country"), raw_field(3).alias("item_type"),
            ((F.col("n_fields") >= FIELD_COUNT) & field_ok("order_date")).alias("n_fields_ok")]
    if region_position is not None:
        cols.append(raw_field(region_position).alias("region"))
    cols += [F.col(name) for name in used_fields(reports)]
    for r in reports:
        cols.append(report_ok(r).alias(f"_ok{r}"))
    cols.append(leftmost_bad(used_fields(reports), FIELD_COUNT).alias("reason"))
    return typed.select(*cols)


def _usable(rows: DataFrame, report: int) -> DataFrame:
    return (rows.where(F.col(f"_ok{report}"))
            .withColumn("order_year", F.year("order_date").cast("int")))


def avg_price_report(rows: DataFrame) -> DataFrame:
    return (_usable(rows, 1).groupBy(*REPORT_KEY)
            .agg(exact_mean("unit_price").alias("avg_unit_price")))


def units_total_report(rows: DataFrame) -> DataFrame:
    return (_usable(rows, 2).groupBy(*REPORT_KEY)
            .agg(F.sum(F.col("units_sold").cast("bigint")).alias("total_units_sold")))


def units_extremes_report(rows: DataFrame) -> DataFrame:
    return (_usable(rows, 3).groupBy(*REPORT_KEY)
            .agg(F.max("units_sold").alias("max_units_sold"),
                 F.min("units_sold").alias("min_units_sold")))


def top_profit_report(rows: DataFrame, n: int = 10) -> DataFrame:
    return rank_top_profits(_usable(rows, 4).select("order_year", "order_id", "total_profit"),
                            n, ("order_year",))


def group_reports(rows: DataFrame, reports: tuple[int, ...]) -> dict[int, DataFrame]:
    """Reports 1-3 from a single aggregate of the usable lines.

    They share the key (country, item type, year) and differ only in which
    lines they may use, so one pass computes every measure with conditional
    aggregates and a per-report count of usable lines; a report keeps the
    groups where that count is positive.  The aggregate (one row per group)
    is checkpointed and shared by the returned reports.
    """
    dated = (rows.where(F.col("n_fields_ok"))
             .withColumn("order_year", F.year("order_date").cast("int")))
    aggs = []
    if 1 in reports:
        aggs += [exact_mean(F.when(F.col("_ok1"), F.col("unit_price"))).alias("avg_unit_price"),
                 F.count(F.when(F.col("_ok1"), 1)).alias("_n1")]
    if 2 in reports or 3 in reports:
        units = F.when(F.col("_ok2") if 2 in reports else F.col("_ok3"), F.col("units_sold"))
        aggs += [F.sum(units.cast("bigint")).alias("total_units_sold"),
                 F.max(units).alias("max_units_sold"), F.min(units).alias("min_units_sold"),
                 F.count(units).alias("_n2")]
    combined = durable(dated.groupBy(*REPORT_KEY).agg(*aggs))
    out = {}
    if 1 in reports:
        out[1] = combined.where("_n1 > 0").select(*REPORT_KEY, "avg_unit_price")
    if 2 in reports:
        out[2] = combined.where("_n2 > 0").select(*REPORT_KEY, "total_units_sold")
    if 3 in reports:
        out[3] = combined.where("_n2 > 0").select(*REPORT_KEY, "max_units_sold",
                                                  "min_units_sold")
    return out


def group_states(rows: DataFrame) -> DataFrame:
    """Per group what reports 1-3 are made of, in a form that can be added up:
    see :func:`merged_states` and :func:`reports_of_states`."""
    price, units = F.when(F.col("_ok1"), F.col("unit_price")), F.when(F.col("_ok2"), F.col("units_sold"))
    exact, rest = total_parts(price)
    return (rows.where("_ok1 or _ok2").groupBy("country", "item_type", F.year("order_date").alias("order_year"))
            .agg(exact.alias("price_exact"), rest.alias("price_rest"), F.count(price).alias("n_prices"),
                 F.sum(units.cast("bigint")).alias("total_units_sold"),
                 F.max(units).alias("max_units_sold"), F.min(units).alias("min_units_sold")))


def merged_states(states: DataFrame, more: DataFrame) -> DataFrame:
    """The states over the lines of both inputs."""
    summed = ("price_exact", "price_rest", "n_prices", "total_units_sold")
    return states.unionByName(more).groupBy(*REPORT_KEY).agg(
        *[F.sum(c).cast(states.schema[c].dataType).alias(c) for c in summed],
        F.max("max_units_sold").alias("max_units_sold"), F.min("min_units_sold").alias("min_units_sold"))


def reports_of_states(states: DataFrame) -> dict[int, DataFrame]:
    """Reports 1-3; a group without a usable line for a report isn't in it."""
    mean = F.col("price_total") / F.col("n_prices")
    priced = states.where("n_prices > 0").withColumn("price_total", total_of(F.col("price_exact"), F.col("price_rest")))
    counted = states.where("total_units_sold is not null")
    return {1: priced.select(*REPORT_KEY, mean.alias("avg_unit_price")),
            2: counted.select(*REPORT_KEY, "total_units_sold"),
            3: counted.select(*REPORT_KEY, "max_units_sold", "min_units_sold")}


def build_report(rows: DataFrame, report: int) -> DataFrame:
    if report == 1:
        return avg_price_report(rows)
    if report == 2:
        return units_total_report(rows)
    if report == 3:
        return units_extremes_report(rows)
    if report == 4:
        return top_profit_report(rows)
    raise ValueError(f"unknown report {report}")


def report_long_form(report_df: DataFrame, report: int) -> DataFrame:
    """The row shape a report is published in (report 3 has two rows per group)."""
    return units_sold_extremes_long(report_df) if report == 3 else report_df


def rejected_lines(rows: DataFrame) -> DataFrame:
    """Lines unusable for at least one report, with the leftmost bad field."""
    return rows.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
