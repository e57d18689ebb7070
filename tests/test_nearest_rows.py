"""Nearest-neighbour regression equals brute force and leaves out shells that can't hold a neighbour."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from leakproof.models import nearest


def _brute_force(ref, asked, k):
    out = []
    for q in asked:
        best = sorted((float(np.sqrt(((x - q) ** 2).sum())), name, y) for name, x, y in ref)[:k]
        same = [y for d, _, y in best if d == 0]
        out.append(np.mean(same) if same else sum(y / d for d, _, y in best) / sum(1 / d for d, _, _ in best))
    return out


@pytest.mark.parametrize("spread, most", [(0.05, 0.3), (3.0, 1.0)], ids=["clusters", "cloud"])
def test_predictions_equal_brute_force(spark, spread, most):
    # Made-up rows around twelve centres, 60 of them equal, which fill more than one block and tie.
    rng = np.random.default_rng(7)
    centres = rng.normal(scale=5, size=(12, 3))
    X = centres[rng.integers(0, 12, 500)] + rng.normal(scale=spread, size=(500, 3))
    X[:60] = X[0]
    y = rng.normal(size=500)
    ask = np.vstack([X[55:75], centres + 0.01, [[40.0, 40.0, 40.0]]])
    ref = [(f"m{i:03d}", x, float(t)) for i, (x, t) in enumerate(zip(X, y))]
    df = spark.createDataFrame([(n, Vectors.dense(x.tolist()), t) for n, x, t in ref], ["material_id", "f", "y"])
    asked = spark.createDataFrame([(i, Vectors.dense(x.tolist())) for i, x in enumerate(ask)], ["i", "f"])
    model = nearest.knn(df, "y", None, "f", k=7, block_rows=20)
    got = [r["prediction"] for r in model.transform(asked).orderBy("i").collect()]
    assert np.allclose(got, _brute_force(ref, ask, 7), rtol=1e-9)
    assert model.searched < most


def test_fewer_rows_than_neighbours_and_none_at_all(spark):
    df = spark.createDataFrame([("a", Vectors.dense([0.0]), 1.0), ("b", Vectors.dense([3.0]), 4.0)], ["material_id", "f", "y"])
    ask = spark.createDataFrame([(Vectors.dense([1.0]),)], ["f"])
    for block_rows in (1, 10):
        assert nearest.knn(df, "y", None, "f", block_rows=block_rows).transform(ask).first()["prediction"] == pytest.approx(2.0)
    assert nearest.knn(df.limit(0), "y", None, "f").transform(ask).first()["prediction"] is None
    assert nearest.knn(df, "y", None, "f").transform(ask.limit(0)).count() == 0
