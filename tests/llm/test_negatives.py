"""Hard negatives against brute force.  All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import negatives


def brute_force(ids, labels, x, anchors, k=5, percent=80):
    found = set()
    for a in anchors:
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        others = [i for i in order if labels[i] != labels[a]]
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            inside = [i for i in others if percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:k]
            found |= {(int(ids[a]), int(ids[p]), rank, int(ids[i]), int(scores[p]), int(scores[i])) for rank, i in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("scale", [30, 2 ** 25])  # products below and above what a double holds exactly
def test_negatives_match_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(negatives, "ROWS", 150)
    monkeypatch.setattr(negatives, "ANCHORS", 10)
    draw = np.random.default_rng(4)
    x = np.floor(scale * (draw.normal(size=(700, 20)) + 1)).astype(np.int64)
    x[300:340] = x[300]  # ties
    x[650:] = 0
    labels = draw.integers(0, 4, 700)
    labels[699] = 99  # has no positives
    rows = [(i, int(labels[i]), x[i].tolist()) for i in range(700)]
    odd = [(5, int(labels[5]), x[5].tolist()), (None, 1, x[1].tolist()), (800, None, x[1].tolist()), (900, 1, None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, values array<long>").withColumn("row", F.lit("x"))
    got = negatives.hard_negatives(vectors, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") == 699)).collect()
    assert set(map(tuple, got)) == brute_force(np.arange(700), labels, x, [*range(0, 700, 20), 699])
    assert len(got) == len(set(got))


def test_few_rows_and_none(spark):
    rows = spark.createDataFrame([(0, "a", [2, 1]), (1, "a", [2]), (2, "b", [2]), (3, "b", [9])], "vec_id long, label string, values array<long>")
    mine = lambda df: list(map(tuple, negatives.hard_negatives(df, F.col("vec_id") == 0).collect()))
    assert mine(rows) == [(0, 1, 1, 2, 4, 4)]
    assert mine(rows.where("vec_id = 0")) == mine(rows.limit(0)) == []
