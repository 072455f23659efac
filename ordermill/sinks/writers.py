"""Text and partitioned writers for the reports.

The four published text layouts, one per report; each keeps a tab between
its key part and its value part:

1. mean price:    ``{country}\\t\\t\\t{item_type}\\t\\t\\t{year}\\t\\t\\t\\t{avg}``
2. units total:   ``{country} : {item_type} {year}\\t{total}``
3. extremes:      as layout 2, two lines per group, max before min
4. top profits:   ``{year}\\t{order_id} \\t\\t{profit}\\t\\t``

Sorted output uses ``orderBy`` (range partitioning): the part files are
written in key order, each sorted, by many tasks at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: str) -> Column:
    """Text of a column for a report line; null prints as the empty string."""
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def _year(c: str = "order_year") -> Column:
    return F.coalesce(F.lpad(F.col(c).cast("string"), 4, "0"), F.lit(""))


def avg_price_line() -> Column:
    return F.concat(_text("country"), F.lit("\t\t\t"), _text("item_type"), F.lit("\t\t\t"),
                    _year(), F.lit("\t\t\t\t"), _text("avg_unit_price"))


def units_line(value: str = "total_units_sold") -> Column:
    return F.concat(_text("country"), F.lit(" : "), _text("item_type"), F.lit(" "), _year(),
                    F.lit("\t"), _text(value))


def top_profit_line() -> Column:
    return F.concat(_year(), F.lit("\t"), _text("order_id"), F.lit(" \t\t"),
                    _text("total_profit"), F.lit("\t\t"))


KEY_ORDER = ("country", "item_type", "order_year")


def _key_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in KEY_ORDER]


def avg_price_lines(report: DataFrame) -> DataFrame:
    """Layout 1 lines with their sort columns."""
    return report.select(*KEY_ORDER, avg_price_line().alias("line"))


def units_total_lines(report: DataFrame) -> DataFrame:
    """Layout 2 lines with their sort columns."""
    return report.select(*KEY_ORDER, units_line().alias("line"))


def units_extremes_lines(long_report: DataFrame) -> DataFrame:
    """Layout 3: two lines per group (stat 'max' then 'min')."""
    return long_report.select(*KEY_ORDER, F.col("stat"),
                              units_line("units_sold").alias("line"))


def top_profit_lines(top: DataFrame) -> DataFrame:
    """Layout 4 lines."""
    return top.select("order_year", "order_id", "total_profit", top_profit_line().alias("line"))


def sorted_lines(lines: DataFrame, layout: int) -> DataFrame:
    """Order report lines as published: by key (layouts 1-3; 3 puts max
    first), or by year, ascending profit and ascending id (layout 4)."""
    if layout in (1, 2):
        order = _key_order()
    elif layout == 3:
        order = _key_order() + [F.col("stat").asc()]
    elif layout == 4:
        order = [F.col("order_year").asc(), F.col("total_profit").asc(),
                 F.col("order_id").asc()]
    else:
        raise ValueError(f"unknown layout {layout}")
    return lines.orderBy(*order).select("line")


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` DataFrame as a text folder, replacing it."""
    lines.write.mode("overwrite").text(path)


def report_partitioned_export(report: DataFrame, path: str, keys: list[str],
                              num_files: int) -> None:
    """Write ``report`` as at most ``num_files`` Parquet files.

    Rows are hash-partitioned on ``keys`` (null is one value), so all rows of
    a key land in one file, and each file is sorted by ``keys``.
    """
    (report.repartition(num_files, *keys)
     .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
     .write.mode("overwrite").parquet(path))


def partitioned_by_year(orders: DataFrame, path: str, year_col: str = "order_year") -> None:
    """Write orders into one sub-folder per ``year_col`` value, replacing ``path``.

    Rows are rebalanced on the year: adaptive execution splits large years
    over several write tasks and lets small ones share a task, so the number
    of files grows with the data volume rather than with tasks times years.
    """
    (orders.hint("rebalance", year_col)
     .write.mode("overwrite").partitionBy(year_col).parquet(path))
