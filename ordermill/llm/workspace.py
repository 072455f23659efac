"""Intermediate tables written to the shared checkpoint folder.

Operators that read an intermediate result more than once write it as Parquet
below ``spark.checkpoint.dir``.  A written table cuts the lineage, survives
lost executors and gives every later read identical rows.  A workspace deletes
the tables it wrote when its block ends; tables passed to :meth:`keep` stay
until the process ends, because the returned DataFrame still reads them.  Inside the
block, Python workers get small batches; the session's settings are put back.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import work_path


def _delete(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is None:  # the session has ended
        return
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


#: Texts vary from one word to whole books, so few rows and bytes go to a Python worker at once.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


class Workspace:
    """``with Workspace(spark, "mix") as tables: sized = tables.store(df, "sized")``"""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_path(spark, name)
        self._written: list[str] = []
        self._count = 0

    def __enter__(self) -> Workspace:
        self._before = {name: self.spark.conf.get(name) for name in BATCH_SETTINGS}
        for name, value in BATCH_SETTINGS.items():
            self.spark.conf.set(name, value)
        return self

    def __exit__(self, *_) -> None:
        for name, value in self._before.items():
            self.spark.conf.set(name, value)
        for path in self._written:
            _delete(self.spark, path)
        self._written = []

    def _write(self, df: DataFrame, name: str) -> str:
        self._count += 1
        path = f"{self.root}/{self._count:03d}-{name}"
        df.write.parquet(path)
        return path

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back; deleted when the block ends."""
        path = self._write(df, name)
        self._written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *frames: DataFrame) -> None:
        """Delete stored tables early, once nothing reads them any more."""
        for df in frames:
            for path in [p for p in self._written if any(p in f for f in df.inputFiles())]:
                _delete(self.spark, path)
                self._written.remove(path)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a result that outlives the block and read it back."""
        path = self._write(df, name)
        atexit.register(_delete, self.spark, path)
        return self.spark.read.schema(df.schema).parquet(path)
