"""The current-orders table: one row per order, at the version loaded last.

A merge of a few orders must not rewrite a table of billions.  The table is
therefore a complete *base*, sorted by order id, and the *changes* of the
merges since::

    <path>/base/<id>/     every order at some merge
    <path>/changes/<id>/  orders that one merge changed or removed
    <path>/log/           one row per part, in merge order

A part counts once the log names it, so readers see a merge in full or not at
all, and a stopped merge can be run again.  When the changes reach a share of
the base, a merge writes a new base.  Parts that the log's last base replaces
are not read any more and are left for the owner of the table to delete.  Merges
must not run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

CURRENT_COLUMNS = ("order_id", "record_no", "country", "item_type", "order_date", "units_sold",
                   "unit_price", "total_revenue", "total_profit", "loaded_at", "from_feed")

LOG_SCHEMA = "merge bigint, kind string, part string, n_rows bigint"

#: A new base is written once changes reach this share of its rows, or this many merges.
COMPACT_SHARE = 0.1
COMPACT_MERGES = 50


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None if there are none yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text \
                or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


#: What orders the versions of an order: load time, then record number, then a feed line after a landed row.
LOADED = ("loaded_at", "record_no", "from_feed")


def _loaded() -> Column:
    return F.struct(*LOADED)


def latest_per_order(candidates: DataFrame) -> DataFrame:
    """Keep, per order id, the version loaded last (remaining ties are copies).

    Each task keeps its own last version of an order before the exchange on
    ``order_id``, so few rows meet there however many versions or copies were loaded.
    """
    w = Window.partitionBy("order_id").orderBy(*[F.desc(c) for c in LOADED])
    return (candidates.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def _log(spark: SparkSession, path: str) -> list:
    """The last base and the parts merged since; empty before the first merge."""
    log = read_optional(spark, f"{path}/log")
    if log is None:
        return []
    parts = log.orderBy("merge").collect()  # one small row per merge
    return parts[max(i for i, part in enumerate(parts) if part["kind"] == "base"):]


def _commit(spark: SparkSession, path: str, rows: DataFrame, kind: str, merge: int) -> None:
    """Write a part and name it in the log; a part without rows is not named, unless it is a base."""
    part = f"{kind}/{uuid.uuid4().hex}"
    written = Observation()
    rows.observe(written, F.count(F.lit(1)).alias("n_rows")).write.parquet(f"{path}/{part}")
    n_rows = written.get["n_rows"]
    if n_rows or kind == "base":
        (spark.createDataFrame([(merge, kind, part, n_rows)], LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{path}/log"))


def _read(spark: SparkSession, path: str, parts: list, only: Column | None = None) -> DataFrame:
    """All orders, or those that fulfil a condition on ``order_id``, after the given parts."""
    def part(name: str) -> DataFrame:
        rows = spark.read.parquet(f"{path}/{name}")
        return rows if only is None else rows.where(only)

    base = part(parts[0]["part"])
    if len(parts) == 1:
        return base
    changes = None
    for one in parts[1:]:
        rows = part(one["part"]).withColumn("_merge", F.lit(one["merge"]))
        changes = rows if changes is None else changes.unionByName(rows)
    w = Window.partitionBy("order_id").orderBy(F.desc("_merge"))
    newest = changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return base.join(newest.select("order_id"), "order_id", "left_anti").unionByName(
        newest.where(~F.col("removed")).select(*CURRENT_COLUMNS))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, _log(spark, path)).select(*CURRENT_COLUMNS)


def current_versions(spark: SparkSession, path: str, orders: DataFrame) -> DataFrame:
    """The current versions of some orders, given by ``order_id``.

    The base is sorted by that column, so files outside the range of the
    orders are skipped.
    """
    low, high = orders.agg(F.min("order_id"), F.max("order_id")).first()
    only = F.col("order_id").between(F.lit(low).cast("bigint"), F.lit(high).cast("bigint"))
    return _read(spark, path, _log(spark, path), only).join(
        orders.select("order_id").distinct(), "order_id", "left_semi").select(*CURRENT_COLUMNS)


def _sorted_base(rows: DataFrame) -> DataFrame:
    return rows.select(*CURRENT_COLUMNS).repartitionByRange("order_id").sortWithinPartitions("order_id")


def apply_changes(spark: SparkSession, path: str, versions: DataFrame) -> None:
    """Make ``versions`` current, whatever was before: one row per order, and
    ``removed`` for orders that no longer exist."""
    parts = _log(spark, path)
    merge = parts[-1]["merge"] + 1
    _commit(spark, path, versions.select(*CURRENT_COLUMNS, "removed"), "changes", merge)
    parts = _log(spark, path)
    changed = sum(part["n_rows"] for part in parts[1:])
    if changed > COMPACT_SHARE * parts[0]["n_rows"] or len(parts) > COMPACT_MERGES:
        _commit(spark, path, _sorted_base(_read(spark, path, parts)), "base", merge + 1)


def upsert_orders(spark: SparkSession, path: str, changes: DataFrame,
                  base: DataFrame | None = None) -> None:
    """Merge ``changes`` into the current-orders table at ``path``.

    An order changes only if the incoming version was loaded after the
    current one, so merging the same changes again writes nothing.  The first
    merge builds the table from ``base`` and ``changes``.
    """
    incoming = changes.select(*CURRENT_COLUMNS)
    if not _log(spark, path):
        start = incoming if base is None else base.select(*CURRENT_COLUMNS).unionByName(incoming)
        _commit(spark, path, _sorted_base(latest_per_order(start)), "base", 0)
        return
    incoming = latest_per_order(incoming).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        now = current_versions(spark, path, incoming).select(
            "order_id", _loaded().alias("_now"))
        later = incoming.join(now, "order_id", "left").where(
            F.col("_now").isNull() | (_loaded() > F.col("_now")))
        apply_changes(spark, path, later.withColumn("removed", F.lit(False)))
    finally:
        incoming.unpersist()


def landed_as_current(landed: DataFrame) -> DataFrame:
    return landed.select(
        "order_id", "record_no", "country", "item_type", "order_date", "units_sold",
        "unit_price", "total_revenue", "total_profit",
        F.col("ingested_at").alias("loaded_at"), F.lit(False).alias("from_feed"))


def feed_as_current(ingested: DataFrame, files: DataFrame) -> DataFrame:
    """Loaded feed rows with the receive time of their file as load time."""
    return (ingested.join(files, ingested["source_file"] == files["file_name"])
            .select("order_id", "record_no", "country", "item_type", "order_date",
                    "units_sold", "unit_price", "total_revenue", "total_profit",
                    F.col("received_at").alias("loaded_at"), F.lit(True).alias("from_feed")))
