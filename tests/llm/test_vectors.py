"""Whitening and hard negatives against plain numpy, on small made-up vectors with odd rows among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlab.llm import negatives
from pitchlab.llm.negatives import hard_negatives
from pitchlab.llm.vectors import STEPS
from pitchlab.llm.whitening import scatter, whitened

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n int, component int"


@pytest.fixture(scope="module")
def vectors():
    """Four clusters in seven dimensions far from the origin, with copies of one vector."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 7))
    points = 3 + centres[rng.integers(0, 4, 400)] + rng.normal(size=(400, 7)) * 0.4
    points[50:90] = points[50]
    return points.astype(np.float32)


@pytest.fixture(scope="module")
def rows(spark, vectors):
    """The vectors with broken rows, a repeated id, and columns named like the results."""
    labels = np.random.default_rng(4).integers(0, 3, len(vectors))
    good = [(i, v.tolist(), int(label), "a", 1, 2) for i, (v, label) in enumerate(zip(vectors, labels))]
    broken = [None, [], [1.0] * 6 + [None], [float("nan")] * 7, [float("inf")] * 7, [1.0] * 3]
    odd = [(1000 + i, v, 1, None, None, None) for i, v in enumerate(broken)] + [(100, good[100][1], None, "", 0, 0)]
    return spark.createDataFrame(good + odd, SCHEMA)


def steps(vectors):
    return np.floor(vectors.astype(float) * STEPS).astype(np.int64)


def test_scatter_is_exact():
    x = np.random.default_rng(1).integers(-(1 << 22), 1 << 22, (130, 5)) + (1 << 40)
    sums, products = scatter(x)
    exact = x.astype(object)
    assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()
    with pytest.raises(ValueError):
        scatter(np.array([[0], [1 << 25]]))


def test_whitening_equals_numpy(rows, vectors):
    x = steps(vectors)
    distinct = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - distinct.mean(axis=0)) @ directions[:, :4] / np.sqrt(values[:4])
    got = whitened(rows).filter("vec_id < 1000").toPandas().drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 4)), np.abs(want), atol=1e-9)
    assert (got.deviation.to_numpy()[::4] == ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert np.allclose(got.explained[:4], values[:4] / values.sum()) and got.identity_error.max() < 1e-9


def test_whitening_without_variance_or_rows(spark, rows):
    one = spark.createDataFrame([(None, [1.0, 2.0]), (5, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in whitened(one).collect()} == {
        (i, c, 1, 0, None) for i in (None, 5) for c in (1, 2)
    }
    assert whitened(rows.limit(0)).count() == 0


def brute_force(x, labels, anchors):
    want = set()
    for a in anchors:
        scores = x @ x[a]
        order = np.lexsort((np.arange(len(x)), -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][: negatives.POSITIVES]:
            window = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            want |= {(a, p, k + 1, j, scores[p], scores[j]) for k, j in enumerate(window[: negatives.NEGATIVES])}
    return want


@pytest.mark.parametrize("shift", [0, 3])
def test_hard_negatives_equal_brute_force(spark, rows, vectors, monkeypatch, shift):
    """Small cells, blocks and probes, so that anchors pass many of them; with shift 3 scores lie on both sides of 0."""
    for name, value in {"CELL_ROWS": 16, "BLOCK_ROWS": 12, "PROBE": 20}.items():
        monkeypatch.setattr(negatives, name, value)
    moved = (vectors - np.float32(shift)).astype(np.float32)
    usable = rows.filter("label is not null").withColumn("embedding", F.transform("embedding", lambda c: c - F.lit(float(shift)).cast("float")))
    labels = [r.label for r in usable.filter("vec_id < 1000").orderBy("vec_id").select("label").collect()]
    got = hard_negatives(usable, F.col("vec_id") % 20 == 0).collect()
    want = brute_force(steps(moved), np.array(labels), range(0, 400, 20))
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_hard_negatives_without_anchors(rows):
    assert hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives(rows.limit(0), F.lit(True)).count() == 0
