"""Batch jobs: publish the four reports, ingest delivered files exactly once,
merge them into the current orders, and write a year-partitioned copy.

Every job takes explicit input and output locations.  The ``(spark, folder)``
functions at the end run a job over a data folder with outputs below the
session's checkpoint folder and return what the job wrote, read back.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import feed_reports
from ordermill.operators import reports as report_ops
from ordermill.functions.columns import instant_to_ntz
from ordermill.plans.current import (apply_changes, current_versions, feed_as_current,
                                     landed_as_current, latest_per_order, read_current,
                                     read_optional, upsert_orders)
from ordermill.session import durable, work_path
from ordermill.sinks import writers
from ordermill.sources import feed
from ordermill.sources.tables import landed_orders, order_feed_lines

LAYOUT_LINES = {
    1: writers.avg_price_lines,
    2: writers.units_total_lines,
    3: writers.units_extremes_lines,
    4: writers.top_profit_lines,
}


def report_folder(prefix: str, report: int) -> str:
    return f"{prefix}-que-{report}"


def rejects_folder(prefix: str) -> str:
    return f"{prefix}-rejects"


read_lines = feed.read_lines


def write_reports(results: dict[int, DataFrame], output_prefix: str) -> None:
    """Write reports as sorted text, each to its own folder, replacing what was there."""
    for r, result in results.items():
        shaped = LAYOUT_LINES[r](feed_reports.report_long_form(result, r))
        writers.write_text(writers.sorted_lines(shaped, r), report_folder(output_prefix, r))


def publish_reports(spark: SparkSession, lines: DataFrame, output_prefix: str,
                    reports: tuple[int, ...] = (1, 2, 3, 4)) -> dict[int, DataFrame]:
    """Compute the chosen reports from one read of ``lines`` and publish them.

    Lines are parsed once into the typed fields all chosen reports need and
    persisted; each report then aggregates that shared table.  Report ``N``
    is written as text to ``<prefix>-que-N``, replacing only that folder, and
    unusable lines go once, with their leftmost bad field, to
    ``<prefix>-rejects``.  Returns the report DataFrames, which read what
    this run computed and not the lines again.
    """
    reports = tuple(sorted(set(reports)))
    rows = feed_reports.typed_report_rows(feed.parse_lines(lines), reports)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    grouped = [r for r in reports if r in (1, 2, 3)]
    try:
        (feed_reports.rejected_lines(rows).write.mode("overwrite")
         .parquet(rejects_folder(output_prefix)))
        results = {}
        if grouped:
            results.update(feed_reports.group_reports(rows, tuple(grouped)))
        if 4 in reports:
            results[4] = durable(feed_reports.build_report(rows, 4))
        write_reports(results, output_prefix)
    finally:
        rows.unpersist()
    return results


def run_report_job(spark: SparkSession, input_path: str, output_prefix: str,
                   reports: tuple[int, ...] = (1, 2, 3, 4)) -> dict[int, DataFrame]:
    """Command-line style entry point: input path and output prefix."""
    return publish_reports(spark, read_lines(spark, input_path), output_prefix, reports)


# --------------------------------------------------------------- ingestion

def ingest_feed(spark: SparkSession, lines: DataFrame, table_path: str,
                skip_resends: bool = False) -> str | None:
    """Load delivered files into a typed orders table exactly once per file.

    Layout under ``table_path``: ``orders/load_batch=<id>/`` (loaded rows),
    ``quarantine/load_batch=<id>/`` (bad lines with their leftmost bad
    field) and ``manifest/`` (one row per loaded file and its batch).  The
    manifest rows are written last, as one file, and are the commit: readers only see batches
    it names, so a stop before it leaves nothing visible and the next run
    loads the same files again under a new batch.  Files named in the
    manifest are never loaded again.  With ``skip_resends`` a file whose
    content repeats an earlier file is recorded but not loaded.  Returns the
    batch id, or None when no file was pending.
    """
    manifest_path = f"{table_path}/manifest"
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"),
                                           F.count(F.lit(1)).alias("n_lines"))
    loaded = read_optional(spark, manifest_path)
    pending = files if loaded is None else files.join(loaded.select("file_name"), "file_name",
                                                      "left_anti")
    pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if pending.isEmpty():
            return None
        batch = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S") \
            + "-" + uuid.uuid4().hex[:8]
        todo = lines.join(pending.select("file_name"), "file_name", "left_semi")
        if skip_resends:
            from ordermill.operators.quality import feed_file_resends
            resent = feed_file_resends(lines).select("file_name")
            todo = todo.join(resent, "file_name", "left_anti")
        # Both parts are written from here; only bad lines keep their text.
        parsed = feed.typed_lines(todo).select(
            *feed.ORDER_COLUMNS, "file_name", "line_no", "received_at", "reason",
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = (feed.typed_orders(parsed.where(F.col("reason").isNull()))
                    .drop("received_at").withColumn("load_batch", F.lit(batch)))
            good.write.mode("append").partitionBy("load_batch").parquet(f"{table_path}/orders")
            bad = (parsed.where(F.col("reason").isNotNull())
                   .select("file_name", "line_no", "line", "reason")
                   .withColumn("load_batch", F.lit(batch)))
            bad.write.mode("append").partitionBy("load_batch").parquet(
                f"{table_path}/quarantine")
        finally:
            parsed.unpersist()
        (pending.withColumn("load_batch", F.lit(batch))
         .withColumn("loaded_at", instant_to_ntz(F.current_timestamp()))
         .coalesce(1).write.mode("append").parquet(manifest_path))
        return batch
    finally:
        pending.unpersist()


def ingest_path(spark: SparkSession, path: str, table_path: str,
                skip_resends: bool = False) -> str | None:
    """:func:`ingest_feed` for a folder of delivered files, reading only new ones.

    Files are told apart by name, so a run costs what its new files cost.
    Finding re-sent files compares contents and reads all of them.  A landed
    lines table is read as a whole.
    """
    if skip_resends or path.rstrip("/").endswith(".parquet"):
        return ingest_feed(spark, read_lines(spark, path), table_path, skip_resends)
    files = feed.delivered_files(spark, path)
    loaded = read_optional(spark, f"{table_path}/manifest")
    if loaded is not None:
        files = files.join(loaded.select("file_name"), "file_name", "left_anti")
    new = [row["path"] for row in files.select("path").collect()]
    return ingest_feed(spark, feed.read_delivered_files(spark, new), table_path) if new else None


# Schemas of the two parts of an ingested table, for a part with no rows yet.
PART_SCHEMAS = {
    "orders": ", ".join(f"{name} {feed.SPARK_TYPES[kind]}" for _, name, kind in feed.LINE_FIELDS)
    + ", source_file string, line_no bigint",
    "quarantine": "file_name string, line_no bigint, line string, reason string",
}


# Stands in the manifest in place of a batch for a file that was withdrawn.
WITHDRAWN = "withdrawn"


def committed(spark: SparkSession, table_path: str, part: str) -> DataFrame:
    """Rows of ``orders`` or ``quarantine`` from batches the manifest names,
    without those of withdrawn files."""
    manifest = read_optional(spark, f"{table_path}/manifest")
    data = read_optional(spark, f"{table_path}/{part}")
    if manifest is None or data is None:
        return spark.createDataFrame([], PART_SCHEMAS[part])
    batches = manifest.select("load_batch").distinct()
    file = "source_file" if part == "orders" else "file_name"
    withdrawn = manifest.where(F.col("load_batch") == WITHDRAWN).select(F.col("file_name").alias(file))
    return (data.join(batches, "load_batch", "left_semi").drop("load_batch")
            .join(withdrawn, file, "left_anti").select(*[c for c in data.columns if c != "load_batch"]))


def loaded_files(spark: SparkSession, table_path: str) -> DataFrame:
    """``file_name`` and ``received_at`` of every loaded file."""
    return (spark.read.parquet(f"{table_path}/manifest").where(F.col("load_batch") != WITHDRAWN)
            .select("file_name", "received_at"))


def withdraw_file(spark: SparkSession, table_path: str, current_path: str, file_name: str,
                  landed: DataFrame) -> DataFrame:
    """Undo a delivered file: its rows leave the ingested orders, and the
    current orders become what they were without it.

    For each order of the file, the version loaded last among the landed rows
    and the other files becomes current again; an order that nothing else
    mentions is removed.  Other orders are neither read nor written.  The
    manifest entry that hides the file's rows is written last and keeps later
    runs from loading the file, so a stopped withdrawal can simply be run
    again, and a second one finds nothing to do.  The rows stay on disk as the
    record of what was delivered, but no reader sees them.

    Returns one row per order of the file: ``outcome`` (``removed``,
    ``unchanged`` if the same record is current as before, else ``restored``),
    ``old_record_no`` and the version that is current now.
    """
    ingested = committed(spark, table_path, "orders")
    from_file = F.col("source_file") == file_name
    orders = durable(ingested.where(from_file).select("order_id").distinct())
    others = landed_as_current(landed).unionByName(
        feed_as_current(ingested.where(~from_file), loaded_files(spark, table_path)))
    remaining = latest_per_order(others.join(orders, "order_id", "left_semi"))
    before = current_versions(spark, current_path, orders).select(
        "order_id", F.col("record_no").alias("old_record_no"))
    versions = durable(orders.join(before, "order_id", "left").join(remaining, "order_id", "left")
                       .withColumn("removed", F.col("record_no").isNull()))
    apply_changes(spark, current_path, versions)
    manifest = f"{table_path}/manifest"
    known = spark.read.parquet(manifest).where(F.col("file_name") == file_name)
    if known.where(F.col("load_batch") == WITHDRAWN).isEmpty():
        mark = known.limit(1).withColumn("load_batch", F.lit(WITHDRAWN))
        (mark.withColumn("loaded_at", instant_to_ntz(F.current_timestamp()))
         .coalesce(1).write.mode("append").parquet(manifest))
    outcome = (F.when(F.col("removed"), "removed")
               .when(F.col("record_no") == F.col("old_record_no"), "unchanged")
               .otherwise("restored"))
    return versions.select("order_id", outcome.alias("outcome"), "old_record_no", "record_no",
                           "units_sold", "unit_price", "total_revenue")


# ----------------------------------------------------------- runnable jobs

def _feed_report(spark: SparkSession, folder: str, report: int) -> DataFrame:
    prefix = work_path(spark, "reports") + "/out"
    return publish_reports(spark, order_feed_lines(spark, folder), prefix, (report,))[report]


def avg_price_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mean-price report from delivered lines; return its rows."""
    return _feed_report(spark, folder, 1)


def units_total_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the units-total report from delivered lines; return its rows."""
    return _feed_report(spark, folder, 2)


def units_extremes_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the quantity-extremes report from delivered lines; return its rows."""
    return _feed_report(spark, folder, 3)


def top_profit_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the top-profit report from delivered lines; return its rows."""
    return _feed_report(spark, folder, 4)


def all_reports_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all four reports from one read of the delivered lines and
    count the lines written to each output folder."""
    prefix = work_path(spark, "reports") + "/out"
    publish_reports(spark, order_feed_lines(spark, folder), prefix, (1, 2, 3, 4))
    counts = None
    for r in (1, 2, 3, 4):
        c = (spark.read.text(report_folder(prefix, r))
             .agg(F.count(F.lit(1)).alias("n_lines"))
             .select(F.lit(r).alias("report"), "n_lines"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def order_feed_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered lines into a fresh table (twice) and read it back."""
    table = work_path(spark, "ingest")
    lines = order_feed_lines(spark, folder)
    ingest_feed(spark, lines, table)
    ingest_feed(spark, lines, table)
    return committed(spark, table, "orders")


def order_feed_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the ingested feed into the landed orders, twice, and read back."""
    table = work_path(spark, "ingest")
    current = work_path(spark, "current")
    lines = order_feed_lines(spark, folder)
    ingest_feed(spark, lines, table)
    changes = feed_as_current(committed(spark, table, "orders"), loaded_files(spark, table))
    base = landed_as_current(landed_orders(spark, folder))
    upsert_orders(spark, current, changes, base=base)
    upsert_orders(spark, current, changes)
    return read_current(spark, current)


def feed_file_withdrawal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all delivered files, then withdraw the one received last; return what became of its orders."""
    table = work_path(spark, "ingest")
    current = work_path(spark, "current")
    lines, landed = order_feed_lines(spark, folder), landed_orders(spark, folder)
    ingest_feed(spark, lines, table)
    files = loaded_files(spark, table)
    upsert_orders(spark, current, feed_as_current(committed(spark, table, "orders"), files),
                  base=landed_as_current(landed))
    last = files.orderBy(F.desc("received_at"), F.desc("file_name")).first()["file_name"]
    return withdraw_file(spark, table, current, last, landed)


def orders_partitioned_write_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write landed orders partitioned by year; count rows per year folder."""
    path = work_path(spark, "orders_by_year")
    orders = report_ops.with_order_year(landed_orders(spark, folder))
    writers.partitioned_by_year(orders, path)
    return (spark.read.parquet(path).groupBy("order_year")
            .agg(F.count(F.lit(1)).alias("n_rows")))


ORDERS_PARTITIONED_WRITE_JOB_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, COUNT(*) AS n_rows
FROM landed_orders GROUP BY ALL
"""


def report_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the units report in its text layout, sorted, and read the lines back."""
    path = work_path(spark, "units_text")
    report = report_ops.total_units_sold(landed_orders(spark, folder))
    writers.write_text(writers.sorted_lines(writers.units_total_lines(report), 2), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


REPORT_TEXT_EXPORT_SQL = """
SELECT coalesce(country, '') || ' : ' || coalesce(item_type, '') || ' '
       || lpad(CAST(order_year AS VARCHAR), 4, '0') || chr(9)
       || coalesce(CAST(total_units_sold AS VARCHAR), '') AS line
FROM (SELECT country, item_type, CAST(year(order_date) AS INTEGER) AS order_year,
             CAST(SUM(units_sold) AS BIGINT) AS total_units_sold
      FROM landed_orders GROUP BY ALL)
"""


EXPORT_FILES = 4


def report_partitioned_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the two-rows-per-group extremes report into at most four files
    and describe, per group, how many rows and files hold it."""
    path = work_path(spark, "extremes_export")
    long_report = report_ops.units_sold_extremes_long(
        report_ops.units_sold_extremes(landed_orders(spark, folder)))
    keys = ["country", "item_type", "order_year"]
    writers.report_partitioned_export(long_report, path, keys, EXPORT_FILES)
    back = spark.read.parquet(path).withColumn("_file", F.col("_metadata.file_path"))
    return back.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.count_distinct("_file").cast("int").alias("n_files"))


REPORT_PARTITIONED_EXPORT_SQL = """
SELECT DISTINCT country, item_type, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(2 AS BIGINT) AS n_rows, 1 AS n_files
FROM landed_orders
"""
