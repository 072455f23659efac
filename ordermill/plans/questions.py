"""Ask chosen questions of delivered order files and write the answers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.feed_reports import rejected_lines
from ordermill.operators.questions import ANSWER_SCHEMA, QUESTIONS, Given, answers, question_rows
from ordermill.plans.jobs import rejects_folder
from ordermill.session import work_path
from ordermill.sources.feed import POSITION, parse_lines
from ordermill.sources.tables import order_feed_lines


def answer_questions(spark: SparkSession, lines: DataFrame, output: str, given: Given,
                     questions: tuple[int, ...] = tuple(QUESTIONS),
                     region_position: int = POSITION["region"]) -> DataFrame:
    """Answer ``questions`` from one read of ``lines``; see :mod:`ordermill.operators.questions`.

    Only lines that a question counts are kept between its steps.  Answers
    replace those at ``output``; lines that can't be used go with their
    leftmost bad field to ``<output>-rejects``.
    """
    questions = tuple(sorted(set(questions)))
    rows = question_rows(parse_lines(lines), questions, given, region_position).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected_lines(rows).write.mode("overwrite").parquet(rejects_folder(output))
        answers(rows, questions, given).write.mode("overwrite").parquet(output)
    finally:
        rows.unpersist()
    return spark.read.schema(ANSWER_SCHEMA).parquet(output)


def sales_questions_job(spark: SparkSession, folder: str) -> DataFrame:
    """All six questions, for dairy products, Valmora, the Central Plains and 2022."""
    given = Given(item_type="Dairy", country="Valmora", region="Central Plains", order_year=2022)
    return answer_questions(spark, order_feed_lines(spark, folder), work_path(spark, "answers") + "/out", given)
