"""Hard negatives against comparing every anchor with every row. All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as mining
from tidemark.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, a int"


def vectors(n, dims=12, labels=4):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(9, dims))
    x = centres[rng.integers(0, 9, n)] + 0.35 * rng.normal(size=(n, dims))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[n // 3 : n // 2] = x[0]  # one vector very many times
    rows = [(i, [float(f) for f in v.astype(np.float32)], int(rng.integers(0, labels))) for i, v in enumerate(x)]
    odd = [(n, None, 1), (n + 1, rows[0][1], None), (n + 2, [None] + rows[0][1][1:], 1), (n + 3, [math.nan] + rows[0][1][1:], 1),
           (n + 4, [math.inf] + rows[0][1][1:], 1), (n + 5, rows[0][1][:5], 1), (n + 6, [0.0] * dims, 1), (n + 7, [], 2)]
    return rows + odd


def expected(rows, every, positives=5, negatives=3):
    good = [r for r in rows if r[1] is not None and r[2] is not None and all(f is not None and math.isfinite(f) for f in r[1])]
    dims = max(len(r[1]) for r in good)
    x = np.array([[math.floor(256 * f) for f in r[1]] + [0] * (dims - len(r[1])) for r in good])
    out = []
    for a, (anchor, _, label) in enumerate(good):
        if anchor % every == 0:
            ranked = sorted((-int(s), r[0], r[2]) for s, r in zip(x @ x[a], good) if r[0] != anchor)
            for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
                fits = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:negatives]
                out += [(anchor, positive, rank, r[1], -p, -r[0]) for rank, r in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("sample,block", [(8192, 4096), (300, 20), (2, 20)])
def test_every_anchor_against_every_row(spark, monkeypatch, sample, block):
    monkeypatch.setattr(mining, "SAMPLE", sample)
    monkeypatch.setattr(mining, "BLOCK", block)
    rows = vectors(1500)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(6)
    found = hard_negatives(table, anchor=F.col("vec_id") % 25 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 25)


def test_branches_out_of_reach_are_skipped():
    rng = np.random.default_rng(1)
    x = np.floor(256 * np.repeat(np.eye(6), 80, axis=0) + rng.integers(0, 9, (480, 6)))
    tree = mining.Tree(float(np.sqrt((x**2).sum(1).max())))
    tree.root = tree.grow(x)
    leaf, bounds = tree.place(x)
    tree.measure([(*key, *ends) for key, ends in bounds.items()])
    score = x[:1] @ x.T
    low = np.array([60_000.0])
    reached = tree.reach(x[:1], low, np.array([np.inf]))[0]
    assert set(leaf[score[0] >= low]) <= set(np.flatnonzero(reached))
    assert reached.sum() < len(set(leaf)) / 2


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, anchor=F.lit(True)).collect() == []
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1, "", 1)], SCHEMA), anchor=F.lit(False)).collect() == []
