"""Hard negatives: rows of another label that score just below a positive.

Each task compares a group of anchors with a block of rows held column by
column.  An anchor reads the dimensions in the order of its largest components.
After every few of them, the least and the most that the unread dimensions can
add bound each row's product, and rows that can no longer enter a result leave
the bitmap of candidates.  Rows that stay to the end have their exact product.

Positives come first, because their scores set the windows in which negatives
are looked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.workspace import Workspace

#: Rows in a block, anchors in a group, and dimensions read between two looks at the bounds.
ROWS = 16_384
ANCHORS = 1_024
STEP = 8

#: Given the least and the greatest product that each row can have, and the rows: which may still enter a result.
Open = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Columns:
    """A block of vectors, one array per dimension, with ids in ascending order."""

    def __init__(self, table: pa.Table):
        order = np.argsort(table.column("vec_id").to_numpy(), kind="stable")
        self.ids = table.column("vec_id").to_numpy()[order]
        self.labels = table.column("label_no").to_numpy()[order]
        values = table.column("values").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        self.values = np.ascontiguousarray(values.reshape(len(order), -1)[order].T)
        self.least, self.most = self.values.min(axis=1), self.values.max(axis=1)
        self.largest = float(max(-float(self.least.min(initial=0)), float(self.most.max(initial=0))))

    def scan(self, anchor: np.ndarray, rows: np.ndarray, still_open: Open) -> tuple[np.ndarray, np.ndarray]:
        """The ``rows`` that stay open to the end, and their products with ``anchor``."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.most])[:, order]
        low, high = (np.append(np.cumsum(end[::-1])[::-1], 0) for end in (ends.min(axis=0), ends.max(axis=0)))
        # Sums below 2^53 are exact as doubles, which multiply faster.
        small = np.abs(anchor).astype(np.float64).sum() * self.largest < 2 ** 53
        weights = anchor.astype(np.float64) if small else anchor
        products = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), STEP):
            read = order[at: at + STEP]
            part = self.values[read] if len(rows) == self.values.shape[1] else self.values[np.ix_(read, rows)]
            products = products + (weights[read] @ part).astype(np.int64)
            after = min(at + STEP, len(order))
            keep = still_open(products + low[after], products + high[after], rows)
            if not keep.all():
                rows, products = rows[keep], products[keep]
            if not len(rows):
                break
        return rows, products


def _reached(scores: np.ndarray, k: int) -> float:
    """The ``k``-th highest score, or minus infinity if there are fewer."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def positives_in(block: Columns, anchors: pa.Table, k: int) -> Iterator[tuple]:
    """The ``k`` best rows with the anchor's label for each anchor."""
    def still_open(low, high, rows):
        return high >= _reached(low, k)

    for anchor_id, label, anchor in zip(anchors["anchor_id"].to_pylist(), anchors["anchor_label"].to_pylist(), _vectors(anchors)):
        rows = np.flatnonzero((block.labels == label) & (block.ids != anchor_id))
        rows, scores = block.scan(anchor, rows, still_open)
        for i in np.lexsort((rows, -scores))[:k]:
            yield anchor_id, int(block.ids[rows[i]]), int(scores[i])


def negatives_in(block: Columns, anchors: pa.Table, k: int, percent: int) -> Iterator[tuple]:
    """For each positive of each anchor, the ``k`` best rows of other labels in its window."""
    for anchor_id, label, positives, anchor in zip(anchors["anchor_id"].to_pylist(), anchors["anchor_label"].to_pylist(),
                                                   anchors["positives"].to_pylist(), _vectors(anchors)):
        windows = [(-(-percent * p["score"] // 100), p["score"]) for p in positives if p["score"] >= 0]

        def still_open(low, high, rows):
            keep = np.zeros(len(rows), bool)
            for least, most in windows:
                # Rows that are in the window for certain raise what others must reach.
                certain = low[(low >= least) & (high <= most)]
                keep |= (high >= max(least, _reached(certain, k))) & (low <= most)
            return keep

        rows, scores = block.scan(anchor, np.flatnonzero(block.labels != label), still_open)
        best = np.lexsort((rows, -scores))
        rows, scores = rows[best], scores[best]
        for positive in positives:
            most = positive["score"]
            inside = np.flatnonzero((100 * scores >= percent * most) & (scores <= most))[:k]
            for i in inside:
                yield anchor_id, positive["id"], most, int(block.ids[rows[i]]), int(scores[i])


def _vectors(table: pa.Table) -> np.ndarray:
    return table.column("anchor").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _searched(find: Callable[[Columns, pa.Table], Iterator[tuple]], names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = list(find(Columns(rows), anchors)) if len(anchors) and len(rows) else []
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * len(names))], names=names)
    return search


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Rows of another label that score nearly as high as a positive of an anchor.

    ``vectors`` has ``vec_id`` (long), ``label`` and ``values`` (array of long);
    rows for which ``is_anchor`` holds are the anchors.  A row's score is its
    inner product with the anchor and must fit a long, 100 times over; higher scores come
    first, equal ones by the smaller id.  An anchor's positives are its first
    ``positives`` other rows of the same label.  For each of them, up to
    ``negatives`` rows of other labels follow whose score is at least ``percent``
    of the positive's and not above it: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector take no part.  Of rows with the same
    id, one counts: the smallest by label, then values.  Shorter vectors are filled up with
    zeros.  Anchors without positives, and positives below 0, have no rows.
    """
    with Workspace(vectors.sparkSession, "negatives") as tables:
        rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("values").isNotNull()).groupBy("vec_id").agg(
            F.min(F.struct("label", "values", is_anchor.alias("asks"))).alias("row")).select("vec_id", "row.*")
        rows = tables.store(rows.withColumn("label_no", F.xxhash64("label")), "rows")
        size = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("values"))).first()
        blocks, groups, width = 1 + size[0] // ROWS, 1 + size[1] // ANCHORS, size[2] or 0
        filled = F.concat("values", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("values")))
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        split = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
        cells = rows.select("vec_id", "label_no", filled.alias("values"), split("vec_id", blocks).alias("block"), every(groups).alias("group"))
        anchors = rows.where("asks").select(F.col("vec_id").alias("anchor_id"), F.col("label_no").alias("anchor_label"), filled.alias("anchor"))

        def search(asked: DataFrame, find: Callable, names: list[str]) -> DataFrame:
            """``find`` for each group of anchors in each block of rows."""
            asked = asked.withColumns({"group": split("anchor_id", groups), "block": every(blocks)})
            return asked.groupBy("group", "block").cogroup(cells.groupBy("group", "block")).applyInArrow(
                _searched(find, names), ", ".join(f"{name} long" for name in names))

        first = lambda keys, score, row: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
        near = search(anchors, lambda block, asked: positives_in(block, asked, positives), ["anchor_id", "positive_id", "positive_score"])
        near = near.withColumn("n", first(["anchor_id"], "positive_score", "positive_id")).where(F.col("n") <= positives)
        near = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
        asked = tables.store(anchors.join(near, "anchor_id"), "positives")
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        found = search(asked, lambda block, asked: negatives_in(block, asked, negatives, percent), names)
        ranked = found.withColumn("rank", first(["anchor_id", "positive_id"], "negative_score", "negative_id")).where(F.col("rank") <= negatives)
        return tables.keep(ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "ranked")
