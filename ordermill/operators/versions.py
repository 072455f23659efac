"""Orders over time: what each restatement changed, what revenue was known
when, and the clean table of current orders.

An order can be loaded many times, as a landed row and as a line of delivered
files.  :func:`all_loads` puts both into one table; its ``loaded_at`` is the
load time of a row and the receive time of a line's file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import cents, exact_sum_decimal, month_start, order_year
from ordermill.functions.text import name_key, trim_ws
from ordermill.operators.quality import country_spellings
from ordermill.sources.feed import ORDER_COLUMNS


def all_loads(landed: DataFrame, loaded_lines: DataFrame) -> DataFrame:
    """The fifteen file fields of every load, with ``loaded_at``, ``from_feed``, and the line it came from.

    Rows of ``landed`` that were loaded more than once are collapsed.
    """
    rows = landed.select(*ORDER_COLUMNS, F.col("ingested_at").alias("loaded_at")).distinct().select(
        "*", F.lit(False).alias("from_feed"), F.lit("").alias("file_name"), F.lit(0).cast("bigint").alias("line_no"))
    return rows.unionByName(loaded_lines.select(
        *ORDER_COLUMNS, F.col("received_at").alias("loaded_at"), F.lit(True).alias("from_feed"),
        F.col("source_file").alias("file_name"), "line_no"))


def order_version_history(loads: DataFrame) -> DataFrame:
    """One row per restatement of an order, with the fields that it changed.

    The loads of an order follow each other by load time, record number, landed
    rows before lines, then file and line.  A load that repeats the one before
    it in every field is no version.  The first version is number 1 and has no
    row of its own.
    """
    order = Window.partitionBy("order_id").orderBy("loaded_at", "record_no", "from_feed", "file_name", "line_no")
    before = F.lag(F.struct(*ORDER_COLUMNS)).over(order)
    compared = loads.withColumn("_before", before)
    differs = {name: ~F.col(name).eqNullSafe(F.col(f"_before.{name}")) for name in ORDER_COLUMNS}
    is_version = F.col("_before").isNull() | reduce(Column.__or__, differs.values())
    numbered = compared.withColumn("_is_version", is_version).withColumn(
        "version", F.count_if("_is_version").over(order).cast("int"))
    changed = F.array_join(F.array(*[F.when(differs[name], name) for name in ORDER_COLUMNS if name != "record_no"]), ",")
    return numbered.where(F.col("_is_version") & (F.col("version") > 1)).select(
        "order_id", "version", "record_no", "loaded_at", "from_feed", changed.alias("changed_fields"),
        *[c for name in ("units_sold", "unit_price", "total_revenue")
          for c in (F.col(f"_before.{name}").alias(f"old_{name}"), F.col(name))])


def revenue_as_known_by_month(landed: DataFrame) -> DataFrame:
    """Orders and revenue of each order month as known at the end of each load month.

    A version counts from the month of its load until the month in which a
    later one replaces it.  Each therefore adds its order once and takes the version before
    away, and running sums over these few changes per pair of months give all
    figures: no order is repeated for the months in which nothing happened to it.
    """
    loaded = month_start("ingested_at")
    versions = landed.groupBy("order_id", loaded.alias("known_month")).agg(F.max(F.struct(
        "ingested_at", "record_no", month_start("order_date").alias("order_month"), cents("total_revenue").alias("revenue"))).alias("now"))
    versions = versions.withColumn("before", F.lag("now").over(Window.partitionBy("order_id").orderBy("known_month")))

    def change(version: str, sign: int) -> Column:
        return F.struct(F.col(f"{version}.order_month").alias("order_month"), F.lit(sign).alias("orders"),
                        (F.col(f"{version}.revenue") * sign).alias("revenue"),
                        F.when(F.col(f"{version}.revenue").isNotNull(), sign).otherwise(0).alias("valued"))

    changes = versions.select("known_month", F.inline(F.filter(F.array(
        change("now", 1), F.when(F.col("before").isNotNull(), change("before", -1))), lambda one: one.isNotNull())))
    monthly = changes.groupBy("known_month", "order_month").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), F.sum("valued").alias("valued"))

    # From here on there is at most one row per pair of months.
    so_far = Window.partitionBy("order_month").orderBy("known_month")
    until_now = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = landed.select(loaded.alias("known_month")).distinct()
    last = months.select(F.max("known_month")).scalar()
    known = monthly.select(
        "order_month", F.sum("orders").over(until_now).alias("n_orders"),
        F.when(F.sum("valued").over(until_now) > 0, F.sum("revenue").over(until_now).cast("double")).alias("total_revenue"),
        "known_month", F.lead("known_month").over(so_far).alias("next"))
    until = F.coalesce(F.add_months("next", -1), last)
    filled = known.where("n_orders > 0").withColumn(
        "known_month", F.explode(F.sequence("known_month", until, F.expr("interval 1 month"))))
    return filled.join(months, "known_month", "left_semi").select("known_month", "order_month", "n_orders", "total_revenue")


REVENUE_AS_KNOWN_BY_MONTH_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', ingested_at) AS DATE) AS known_month FROM landed_orders),
known AS (
  SELECT m.known_month, o.order_id,
         arg_max(struct_pack(d := o.order_date, r := o.total_revenue), (o.ingested_at, o.record_no)) AS v
  FROM months m JOIN landed_orders o ON o.ingested_at < m.known_month + INTERVAL 1 MONTH
  GROUP BY ALL)
SELECT known_month, CAST(date_trunc('month', v.d) AS DATE) AS order_month, COUNT(*) AS n_orders,
       CAST(SUM(CAST(v.r AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM known GROUP BY ALL
"""


#: Why an order is not in the clean table, in this order.
UNUSABLE = ("unknown_country", "unknown_item_type", "no_units_sold", "no_unit_price", "no_unit_cost")

#: What the clean table takes from an order.
CLEAN_SOURCE = ("order_id", "record_no", "country", "item_type", "sales_channel", "order_priority", "order_date", "ship_date",
                "units_sold", "unit_price", "unit_cost")


def clean_sales(current: DataFrame, countries: DataFrame, price_list: DataFrame) -> DataFrame:
    """Current orders with canonical names, the region of their country and recomputed totals.

    ``reasons`` lists every cause for which an order is unusable (see
    :data:`UNUSABLE`) and is empty for the others.  Names match whatever their
    case, outer white space and Unicode form; the stored region and totals are ignored.

    Only spellings of listed names are broadcast: they are as many as the ways in
    which those names are written, however many orders there are.
    """
    spelled = country_spellings(current, countries).where(F.col("canonical_country").isNotNull()).select(
        F.col("stored_country").alias("country"), "canonical_country", "reference_region")
    listed = price_list.select(F.col("item_type").alias("canonical_item")).distinct().withColumn("_key", name_key(F.col("canonical_item")))
    items = current.where(F.col("item_type").isNotNull()).select("item_type").distinct().withColumn("_key", name_key(F.col("item_type"))).join(
        listed, "_key").select("item_type", "canonical_item")
    units = F.col("units_sold").cast("decimal(10,0)")
    revenue, cost = units * cents("unit_price"), units * cents("unit_cost")
    missing = [F.col(c).isNull() for c in ("canonical_country", "canonical_item", "units_sold", "unit_price", "unit_cost")]
    return current.join(F.broadcast(spelled), "country", "left").join(F.broadcast(items), "item_type", "left").select(
        "order_id", "record_no", F.col("reference_region").alias("region"), F.col("canonical_country").alias("country"),
        F.col("canonical_item").alias("item_type"), F.lower(trim_ws(F.col("sales_channel"))).alias("sales_channel"),
        "order_priority", "order_date", "ship_date", "units_sold", "unit_price", "unit_cost",
        revenue.cast("double").alias("total_revenue"), cost.cast("double").alias("total_cost"),
        (revenue - cost).cast("double").alias("total_profit"),
        F.array_compact(F.array(*[F.when(is_missing, why) for is_missing, why in zip(missing, UNUSABLE)])).alias("reasons"))


def revenue_change_drivers(sales: DataFrame) -> DataFrame:
    """Yearly revenue change of each region, split into quantities, prices and range.

    For an item type sold in both years, the change in units at last year's
    mean price is the volume effect and the rest the price effect.  The whole
    change of every other item type (new, gone, or with no units left after
    returns) is the range effect.  ``sales`` has the columns of :func:`clean_sales`.
    """
    totals = sales.groupBy("region", "item_type", order_year("order_date").alias("order_year")).agg(
        F.count("*").alias("n"), F.sum("units_sold").alias("u"), exact_sum_decimal("total_revenue").alias("r"))
    # Every total is its own year's and, a year on, the one before.
    shifted = totals.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("order_year", F.col("order_year") + F.col("later"))
    pairs = shifted.groupBy("region", "item_type", "order_year").agg(*[
        F.coalesce(F.sum(F.when(F.col("later") == later, F.col(c))), F.lit(0)).alias(name)
        for c in ("n", "u", "r") for later, name in enumerate((c, f"{c}0"))])
    stays = (F.col("u") > 0) & (F.col("u0") > 0)
    r, r0 = F.col("r").cast("double"), F.col("r0").cast("double")
    at_old_price = F.col("u") * r0 / F.col("u0")
    total = lambda value: F.round(F.coalesce(F.sum(value), F.lit(0.0)), 2)
    return pairs.groupBy("region", "order_year").agg(
        F.sum("n").alias("n"), F.sum("n0").alias("n0"),
        F.round((F.sum("r") - F.sum("r0")).cast("double"), 2).alias("revenue_change"),
        total(F.when(stays, at_old_price - r0)).alias("volume_effect"),
        total(F.when(stays, r - at_old_price)).alias("price_effect"),
        total(F.when(~stays, r - r0)).alias("range_effect"),
    ).where("n > 0 and n0 > 0").drop("n", "n0")


def feed_delivery_report(lines: DataFrame, typed: DataFrame, landed: DataFrame) -> DataFrame:
    """For every delivered file: its lines by fate, and the orders it was the first to bring.

    ``typed`` holds the non-blank lines with their fields and the ``reason``
    for which a line can't be loaded.  An order is new if no landed row and
    no file received earlier (on a tie, with a smaller name) has it.
    """
    loads = F.col("reason").isNull()
    held = typed.groupBy("file_name", "received_at", F.when(loads, F.col("order_id")).alias("order_id")).agg(
        F.count_if(loads).alias("n_loaded"), F.count_if(~loads).alias("n_rejected"),
        exact_sum_decimal(F.when(loads, F.col("total_revenue"))).alias("revenue"))
    rank = F.row_number().over(Window.partitionBy("order_id").orderBy("received_at", "file_name"))
    landed_ids = landed.select("order_id", F.lit(True).alias("is_landed")).distinct()
    orders = held.where("order_id is not null").withColumn("rank", rank).join(landed_ids, "order_id", "left")
    is_new = (F.col("rank") == 1) & F.col("is_landed").isNull()
    counted = orders.withColumn("is_new", is_new).drop("rank", "is_landed").unionByName(
        held.where("order_id is null").withColumn("is_new", F.lit(False)))
    files = counted.groupBy("file_name").agg(
        F.sum("n_loaded").alias("n_loaded"), F.sum("n_rejected").alias("n_rejected"),
        F.count_if("is_new").alias("n_new_orders"), F.count_if(F.col("order_id").isNotNull() & ~F.col("is_new")).alias("n_known_orders"),
        F.sum("revenue").cast("double").alias("loaded_revenue"))
    every = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"), F.count("*").alias("n_lines"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    return every.join(files, "file_name", "left").select(
        "file_name", "received_at", "n_lines", count("n_loaded"), count("n_rejected"),
        (F.col("n_lines") - F.coalesce(F.col("n_loaded") + F.col("n_rejected"), F.lit(0))).alias("n_blank"),
        count("n_new_orders"), count("n_known_orders"), "loaded_revenue")
