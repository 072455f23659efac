"""ordermill: retail sales-order analytics on Apache Spark.

The package reads landed order records and raw delivered order files,
validates them, and computes per-group reports (mean price, unit totals,
quantity extremes, most profitable orders), regional comparisons, data
quality audits, approximate statistics, simple models and streaming
maintenance jobs.  Every operator is a function from DataFrames to a
DataFrame built from Spark expressions, so Catalyst plans it and the work is
spread over the cluster.

Layout:

* ``functions``  column expressions shared by operators (years, exact money
  sums, text keys, CSV field checks).
* ``sources``    readers for the order tables and for delivered order files.
* ``operators``  the report, regional, trend, quality, approximate and model
  operators.
* ``sinks``      text and partitioned writers.
* ``plans``      runnable queries and batch jobs taking ``(spark, folder)``.
* ``streaming``  Structured Streaming jobs over arriving order records.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
