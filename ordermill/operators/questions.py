"""Answers to the sales team's "for a given ..." questions, from delivered order lines.

1. What was the mean unit price per country, for an item type and a year?
2. How many units were sold per year, for a country and an item type?
3. What were the largest and smallest quantities per country and year, for an item type?
4. Which ten orders were the most profitable, in a year?
5. Which three item types sold the most units, in a region?
6. Which region made the most profit, with an item type?

A question counts the lines that the report on the same measure counts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import exact_mean, exact_total
from ordermill.operators.feed_reports import typed_report_rows
from ordermill.operators.reports import rank_top_profits
from ordermill.sources.feed import FIELD_COUNT, POSITION

# Per question: the report whose lines count, and the arguments it needs.
QUESTIONS = {
    1: (1, ("item_type", "order_year")),
    2: (2, ("country", "item_type")),
    3: (3, ("item_type",)),
    4: (4, ("order_year",)),
    5: (2, ("region",)),
    6: (4, ("item_type",)),
}

ANSWER_SCHEMA = ("question int, measure string, region string, country string, item_type string, "
                 "order_year int, order_id bigint, value double")


@dataclass(frozen=True)
class Given:
    """What the questions are asked for; names are compared byte for byte."""

    item_type: str | None = None
    country: str | None = None
    region: str | None = None
    order_year: int | None = None


def _counts(question: int, given: Given) -> Column:
    """Whether a line counts for a question."""
    report, arguments = QUESTIONS[question]
    counts = F.col(f"_ok{report}")
    for name in arguments:
        if getattr(given, name) is None:
            raise ValueError(f"question {question} needs {name}")
        counts = counts & (F.col(name) == F.lit(getattr(given, name)))
    return counts


def question_rows(parsed: DataFrame, questions: Iterable[int], given: Given,
                  region_position: int = POSITION["region"]) -> DataFrame:
    """The lines that any of the questions counts, and those with a bad field.

    ``region_position`` is the field that holds the region, from 0.
    """
    if not 0 <= region_position < FIELD_COUNT:
        raise ValueError(f"region_position must be from 0 to {FIELD_COUNT - 1}")
    rows = typed_report_rows(parsed, tuple(sorted({QUESTIONS[q][0] for q in questions})), region_position)
    needed = F.col("reason").isNotNull()
    for question in questions:
        needed = needed | _counts(question, given)
    return rows.withColumn("order_year", F.year("order_date")).where(needed)


def _answer(rows: DataFrame, question: int) -> DataFrame:
    """The answer's columns, with one column per measure, from the lines that count."""
    units = F.sum(F.col("units_sold").cast("bigint")).alias("total_units_sold") if question in (2, 5) else None
    if question == 1:
        return rows.groupBy("country").agg(exact_mean("unit_price").alias("avg_unit_price"))
    if question == 2:
        return rows.groupBy("order_year").agg(units)
    if question == 3:
        return rows.groupBy("country", "order_year").agg(F.max("units_sold").alias("max_units_sold"),
                                                         F.min("units_sold").alias("min_units_sold"))
    if question == 4:
        return rank_top_profits(rows, 10, ()).select("order_id", "total_profit")
    if question == 5:
        return rows.groupBy("item_type").agg(units).orderBy(F.desc("total_units_sold"), "item_type").limit(3)
    # Ranks, not a limit: regions may be level.
    return (rows.groupBy("region").agg(exact_total("total_profit").alias("total_profit"))
            .withColumn("_rank", F.rank().over(Window.orderBy(F.desc("total_profit")))).where("_rank = 1").drop("_rank"))


def answers(rows: DataFrame, questions: Iterable[int], given: Given) -> DataFrame:
    """One row per answer from :func:`question_rows`; columns a question doesn't ask for are null."""
    result = rows.sparkSession.createDataFrame([], ANSWER_SCHEMA)
    keys = ("region", "country", "item_type", "order_year", "order_id")
    for question in questions:
        found = _answer(rows.where(_counts(question, given)), question)
        measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                             for m in found.columns if m not in keys])
        result = result.unionByName(found.select(
            F.lit(question).alias("question"), *[c for c in keys if c in found.columns], F.inline(measures)),
            allowMissingColumns=True)
    return result
