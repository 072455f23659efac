"""Exact search for the largest inner products, pruned by vector length.

Vectors are grouped by length into buckets, and large buckets are split.  A
first pass against one bucket of the longest vectors gives every query a score
that its results must reach.  That score, the query's length and the longest
vector of a bucket give the least cosine that a result there can have.  Blocks
of queries meet only buckets in which it is at most 1; inside, a high
threshold prunes by the query's largest coordinate and a low one by length,
and the products of what is left are computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.workspace import Workspace

#: Ratio of the lengths in one bucket; vectors and queries in one block.
RATIO = 1.1
VECTORS = 16_384
QUERIES = 2_048
#: Local cosine threshold from which the largest coordinate prunes better than length.
COORDINATE_FROM = 0.7


def scaled(vector: Column, scale: int = 1024) -> Column:
    """Whole numbers ``floor(scale * x)``; null if the vector or a component is null or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(~F.exists(vector, bad), whole)


def _matrix(table: pa.Table, column: str = "values") -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(table), -1)


def candidates(q: np.ndarray, least: float, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of ``x`` (longest first) whose product with ``q`` may reach ``least``."""
    size = float(np.sqrt((q.astype(np.float64) ** 2).sum()))
    if not np.isfinite(least) or least <= 0 or not size or not len(x):
        return np.arange(len(x))
    slack = 1 - 1e-9  # for rounding in the bounds
    cosine = slack * least / (size * max(lengths[0], 1e-300))
    if cosine > 1:
        return np.empty(0, np.int64)
    reach = int(np.searchsorted(-lengths, -slack * least / size, side="right"))
    if cosine < COORDINATE_FROM:
        return np.arange(reach)
    f = int(np.abs(q).argmax())  # a result points about as far along the query's largest coordinate
    part = abs(q[f]) / size
    least_part = part * cosine - np.sqrt(max(0.0, 1 - part ** 2) * (1 - cosine ** 2)) - 1e-9
    return np.flatnonzero(np.sign(q[f]) * x[:reach, f] >= least_part * lengths[:reach])


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of one block for each query of another."""
    columns: list[list] = [[], [], [], []]
    if len(queries) and len(vectors):
        x, ids = _matrix(vectors), vectors.column("vec_id").to_numpy()
        lengths = np.sqrt((x.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        x, ids, lengths = x[order], ids[order], lengths[order]
        exact = x.astype(np.float64)
        for q, query_id, key, least in zip(_matrix(queries, "asked"), queries.column("query_id").to_pylist(),
                                           queries.column("key").to_pylist(), queries.column("least").to_pylist()):
            near = candidates(q, least, x, lengths)
            near = near[ids[near] != query_id]
            if not len(near):
                continue
            small = np.abs(q).max(initial=0) * float(np.abs(exact[near]).max(initial=0)) * len(q) < 2 ** 52
            scores = (exact[near] @ q.astype(np.float64)).astype(np.int64) if small else x[near] @ q
            if len(near) > k:
                enough = scores >= np.partition(scores, -k)[-k]
                near, scores = near[enough], scores[enough]
            best = np.lexsort((ids[near], -scores))[:k]
            for column, new in zip(columns, ([query_id] * len(best), [key] * len(best), ids[near][best].tolist(), scores[best].tolist())):
                column += new
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "key", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of every query's best vectors.

    ``vectors`` has ``vec_id`` (long) and ``values`` (array of long); rows for
    which ``is_query`` holds are the queries.  Every row with another id is a
    candidate.  Equal scores rank by the smaller id.  Scores must fit a long.

    Rows with a null id or null values take no part, and rows repeated in full
    count once.  Shorter vectors are filled up with zeros.  A query with fewer
    than ``k`` candidates gets them all.
    """
    with Workspace(vectors.sparkSession, "products") as tables:
        rows = vectors.where(F.col("vec_id").isNotNull() & F.col("values").isNotNull()).select("vec_id", "values", is_query.alias("asks")).distinct()
        width = rows.agg(F.max(F.size("values"))).first()[0] or 0
        length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
        filled = F.concat("values", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("values")))
        rows = tables.store(rows.select("vec_id", filled.alias("values"), "asks", F.xxhash64("values").alias("key"), length.alias("length"))
                            .withColumn("bucket", F.floor(F.log(F.greatest("length", F.lit(1e-9))) / float(np.log(RATIO)))), "vectors")
        sizes = tables.store(rows.groupBy("bucket").agg(F.ceil(F.count("*") / VECTORS).alias("splits"), F.max("length").alias("longest")), "buckets")
        blocks = rows.join(sizes, "bucket").withColumn("split", F.pmod(F.xxhash64("vec_id"), "splits"))
        asked = rows.where("asks")
        groups = 1 + asked.count() // QUERIES
        asked = asked.withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)))

        def searched(queries: DataFrame, cells: DataFrame) -> DataFrame:
            """Each cell is a group of queries and a split of a bucket."""
            cell = ["group", "bucket", "split"]
            left = queries.drop("bucket").join(cells, "group").select(
                *[F.col(c).alias(f"q_{c}") for c in cell], F.col("vec_id").alias("query_id"), "key", F.col("values").alias("asked"), "least")
            right = blocks.join(cells, ["bucket", "split"]).select(*cell, "vec_id", "values")
            return left.groupBy(*[f"q_{c}" for c in cell]).cogroup(right.groupBy(*cell)).applyInArrow(
                lambda a, b: _best(a, b, k), "query_id long, key long, vec_id long, score long")

        every = sizes.select("bucket", "longest", F.explode(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1)).alias("split"))
        seed = every.orderBy(F.desc("bucket"), "split").limit(1)
        first = seed.select("bucket", "split", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
        found = tables.store(searched(asked.withColumn("least", F.lit(float("-inf"))), first), "seeds")
        reached = found.groupBy(F.col("query_id").alias("vec_id"), "key").agg(
            F.when(F.count("*") >= k, F.min("score").cast("double")).alias("least"))
        asked = tables.store(asked.join(reached, ["vec_id", "key"], "left").fillna(float("-inf"), "least"), "queries")
        needs = asked.groupBy("group").agg(F.min(F.when((F.col("least") > 0) & (F.col("length") > 0), F.col("least") / F.col("length"))
                                                 .otherwise(0.0)).alias("needed"))
        rest = every.join(seed.select("bucket", "split"), ["bucket", "split"], "left_anti").join(
            needs, F.col("longest") * (1 + 1e-9) >= F.col("needed")).select("group", "bucket", "split")
        best = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
        ranked = found.union(searched(asked, rest)).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return tables.keep(ranked.select("query_id", "rank", "vec_id", "score"), "best")
