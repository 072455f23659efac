"""Keep the four published reports up to date as order files arrive.

A full run reads every file ever delivered.  Here the reports' ingredients are
kept: per group sums, counts and extremes, and per year the ten best orders.
A new file is read once, summed up the same way and added.  Beside the published
text folders::

    <prefix>-state/<id>/groups, top, files   ingredients and the files in them
    <prefix>-state/<id>/changes, rejects     what the last files changed
    <prefix>-state/log/                      one row per id, in order

An id counts once the log names it, so a file is counted in full or not at all.
A run that stops later, while it writes text, is put right by the next one.
Runs of one prefix must not overlap.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import REPORT_KEY
from ordermill.operators import feed_reports
from ordermill.operators.reports import rank_top_profits
from ordermill.plans.current import read_optional
from ordermill.plans.jobs import rejects_folder, write_reports
from ordermill.session import work_path
from ordermill.sources import feed
from ordermill.sources.tables import order_feed_lines

SCHEMAS = {
    "groups": "country string, item_type string, order_year int, price_exact decimal(38,10), price_rest double, "
              "n_prices bigint, total_units_sold bigint, max_units_sold int, min_units_sold int",
    "top": "order_year int, order_id bigint, total_profit double, profit_rank int",
    "files": "file_name string",
    "changes": "report int, measure string, country string, item_type string, order_year int, order_id bigint, "
               "old_value double, new_value double",
    "rejects": "file_name string, line_no bigint, reason string",
}


def _last_state(spark: SparkSession, prefix: str) -> tuple[int, str | None]:
    log = read_optional(spark, f"{prefix}-state/log")
    last = None if log is None else log.orderBy(F.desc("number")).first()
    return (last["number"], last["id"]) if last else (0, None)


def _part(spark: SparkSession, prefix: str, state: str | None, name: str) -> DataFrame:
    if state is None:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(f"{prefix}-state/{state}/{name}")


def _group_changes(new: DataFrame, old: DataFrame, touched: DataFrame) -> DataFrame:
    """Each measure before and after, for the groups with a usable line in the new files."""
    result = None
    before, after, lines = (feed_reports.reports_of_states(s) for s in (old, new, touched))
    for report in (1, 2, 3):
        measures = [c for c in after[report].columns if c not in REPORT_KEY]
        was = before[report].withColumnsRenamed({m: f"_old_{m}" for m in measures})
        both = after[report].join(lines[report].select(*REPORT_KEY), list(REPORT_KEY), "left_semi").join(
            was, list(REPORT_KEY), "left")
        rows = both.select(F.lit(report).alias("report"), *REPORT_KEY, F.inline(F.array(*[F.struct(
            F.lit(m).alias("measure"), F.col(f"_old_{m}").cast("double").alias("old_value"),
            F.col(m).cast("double").alias("new_value")) for m in measures])))
        result = rows if result is None else result.unionByName(rows)
    return result


def _top_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Orders that enter or leave a year's ten."""
    key = ["order_year", "order_id", "total_profit"]

    def only_in(a: DataFrame, b: DataFrame, side: str) -> DataFrame:
        return a.join(b, key, "left_anti").select(
            F.lit(4).alias("report"), F.lit("total_profit").alias("measure"), "order_year", "order_id",
            F.col("total_profit").alias(side))

    return only_in(new, old, "new_value").unionByName(only_in(old, new, "old_value"), allowMissingColumns=True)


def refresh_reports(spark: SparkSession, lines: DataFrame, prefix: str) -> DataFrame:
    """Add the files in ``lines`` to the reports published at ``prefix``.

    Files counted before are left out, so hand in the new files alone if earlier
    ones shouldn't be read.  Each file must come whole.  The four text folders
    are written anew from the stored figures, in the layouts of a full run, and
    ``<prefix>-rejects`` holds the new files' unusable lines.

    Returns the figures that the last new files touched: ``report``,
    ``measure``, the group or order, ``old_value`` (null if new) and
    ``new_value`` (null for an order that left its year's ten).
    """
    number, state = _last_state(spark, prefix)
    counted = _part(spark, prefix, state, "files")
    lines = lines.join(counted, "file_name", "left_anti")
    files = lines.select("file_name").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    rows = feed_reports.typed_report_rows(feed.parse_lines(lines), (1, 2, 3, 4)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if state is None or not files.isEmpty():
            state = _add(spark, prefix, state, rows, counted.unionByName(files))
            spark.createDataFrame([(number + 1, state)], "number bigint, id string").coalesce(1).write.mode(
                "append").parquet(f"{prefix}-state/log")
    finally:
        rows.unpersist()
        files.unpersist()
    reports = feed_reports.reports_of_states(_part(spark, prefix, state, "groups"))
    write_reports({**reports, 4: _part(spark, prefix, state, "top")}, prefix)
    _part(spark, prefix, state, "rejects").write.mode("overwrite").parquet(rejects_folder(prefix))
    return _part(spark, prefix, state, "changes")


def _add(spark: SparkSession, prefix: str, state: str | None, rows: DataFrame, files: DataFrame) -> str:
    """Write the state that follows ``state`` once ``rows`` are counted; returns its id."""
    following = uuid.uuid4().hex

    def write(df: DataFrame, name: str) -> DataFrame:
        kind = spark.createDataFrame([], SCHEMAS[name])
        df = kind.unionByName(df, allowMissingColumns=True).select(*[_typed(f) for f in kind.schema])
        df.write.parquet(f"{prefix}-state/{following}/{name}")
        return _part(spark, prefix, following, name)

    write(files, "files")
    write(feed_reports.rejected_lines(rows), "rejects")
    old_groups, old_top = _part(spark, prefix, state, "groups"), _part(spark, prefix, state, "top")
    touched = feed_reports.group_states(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        groups = write(feed_reports.merged_states(old_groups, touched), "groups")
        best = feed_reports.top_profit_report(rows)
        top = write(rank_top_profits(old_top.unionByName(best), 10, ("order_year",)), "top")
        write(_group_changes(groups, old_groups, touched).unionByName(_top_changes(top, old_top), allowMissingColumns=True), "changes")
    finally:
        touched.unpersist()
    return following


def _typed(field) -> Column:
    return F.col(field.name).cast(field.dataType).alias(field.name)


def refresh_from_path(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """:func:`refresh_reports` for a folder of delivered files, opening only new ones."""
    if path.rstrip("/").endswith(".parquet"):
        return refresh_reports(spark, feed.read_lines(spark, path), prefix)
    counted = _part(spark, prefix, _last_state(spark, prefix)[1], "files")
    new = [row["path"] for row in feed.delivered_files(spark, path).join(counted, "file_name", "left_anti").select("path").collect()]
    none = spark.createDataFrame([], "file_name string, line_no bigint, line string, received_at timestamp_ntz")
    return refresh_reports(spark, feed.read_delivered_files(spark, new) if new else none, prefix)


def reports_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reports over all files but the one received last, then add that one; return what it touched."""
    lines, prefix = order_feed_lines(spark, folder), work_path(spark, "refreshed") + "/out"
    last = lines.agg(F.max(F.struct("received_at", "file_name"))["file_name"]).first()[0]
    refresh_reports(spark, lines.where(F.col("file_name") != last), prefix)
    return refresh_reports(spark, lines.where(F.col("file_name") == last), prefix)
