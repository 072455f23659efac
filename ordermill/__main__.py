"""Command line: ``python -m ordermill <command> ...`` or
``spark-submit ordermill/__main__.py <command> ...``.

Commands:

* ``publish INPUT PREFIX [--reports 1,2,3,4]`` -- compute the chosen order
  reports from delivered files (a folder of CSV files or a landed lines
  table ending in ``.parquet``) and write ``PREFIX-que-N`` text folders and
  ``PREFIX-rejects``, replacing the previous run of that prefix.
* ``refresh INPUT PREFIX`` -- add the files that arrived since to the reports
  at ``PREFIX`` without reading earlier ones again, and list what changed.
* ``ask INPUT OUTPUT [--questions 1,2,3,4,5,6] [--item-type NAME] [--country NAME]
  [--region NAME] [--year YEAR] [--region-position 1]`` -- answer the chosen
  questions of :mod:`ordermill.operators.questions` and write the answers as
  Parquet to ``OUTPUT``, unusable lines to ``OUTPUT-rejects``.
* ``ingest INPUT TABLE [--skip-resends]`` -- load delivered files not yet
  loaded into the orders table at ``TABLE``, quarantining bad lines.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ordermill.operators.questions import Given
from ordermill.plans import jobs
from ordermill.plans.questions import answer_questions
from ordermill.plans.refresh import refresh_from_path


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordermill")
    sub = parser.add_subparsers(dest="command", required=True)
    publish = sub.add_parser("publish", help="publish the order reports")
    publish.add_argument("input")
    publish.add_argument("prefix")
    publish.add_argument("--reports", default="1,2,3,4")
    refresh = sub.add_parser("refresh", help="add new files to the published reports")
    refresh.add_argument("input")
    refresh.add_argument("prefix")
    ask = sub.add_parser("ask", help="answer questions on one item type, country, region or year")
    ask.add_argument("input")
    ask.add_argument("output")
    ask.add_argument("--questions", default="1,2,3,4,5,6")
    for name in ("--item-type", "--country", "--region"):
        ask.add_argument(name)
    ask.add_argument("--year", type=int)
    ask.add_argument("--region-position", type=int, default=1, help="field that holds the region, from 0")
    ingest = sub.add_parser("ingest", help="load delivered files exactly once")
    ingest.add_argument("input")
    ingest.add_argument("table")
    ingest.add_argument("--skip-resends", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ordermill-{args.command}").getOrCreate()
    if args.command == "publish":
        chosen = tuple(int(r) for r in args.reports.split(","))
        jobs.run_report_job(spark, args.input, args.prefix, chosen)
    elif args.command == "refresh":
        refresh_from_path(spark, args.input, args.prefix).show(truncate=False)
    elif args.command == "ask":
        given = Given(args.item_type, args.country, args.region, args.year)
        chosen = tuple(int(q) for q in args.questions.split(","))
        answer_questions(spark, jobs.read_lines(spark, args.input), args.output, given, chosen,
                         args.region_position).show(truncate=False)
    else:
        batch = jobs.ingest_path(spark, args.input, args.table, skip_resends=args.skip_resends)
        print(f"loaded batch {batch}" if batch else "no new files")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
