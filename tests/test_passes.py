"""Fits over packed rows: any mix of vectors, one task or many."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from leakproof.models import custom, linalg, passes


def rows_like(spark, X, y, kinds):
    vectors = [Vectors.sparse(len(x), {i: float(v) for i, v in enumerate(x) if v}) if kinds == "sparse" or kinds == "mixed" and i % 2
               else Vectors.dense(x) for i, x in enumerate(X)]
    return spark.createDataFrame(list(zip(vectors, y.tolist())), ["f", "y"]).repartition(3)


@pytest.fixture
def made_up():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(90, 12)) * (rng.uniform(size=(90, 12)) < 0.2)
    return X, X @ rng.normal(size=12) + 1.5 + rng.normal(scale=0.1, size=90)


@pytest.mark.parametrize("kinds", ["sparse", "dense", "mixed"])
@pytest.mark.parametrize("one_task", [1, 4 << 20])
@pytest.mark.parametrize("shift", [0.0, 0.7])
def test_a_pass_sums_up_every_row(spark, monkeypatch, made_up, kinds, one_task, shift):
    monkeypatch.setattr(passes, "ONE_TASK_BYTES", one_task)
    X, y = made_up[0] - shift, made_up[1]
    w = np.linspace(-1, 1, 12)
    loss, gradient = passes.over_rows(rows_like(spark, X, y, kinds), "f", "y", [lambda X, y, w: (float(y.sum()), X.T @ (X @ w - y))],
                                      lambda total: total(0, w))
    assert np.isclose(loss, y.sum()) and np.allclose(gradient, X.T @ (X @ w - y))


def test_centred_sparse_rows_stay_small(spark):
    # Made-up rows of 200 features, one of them filled; centring fills them all.
    X = np.zeros((400, 200))
    X[np.arange(400), np.arange(400) % 200] = 1.0
    sizes = passes.over_rows(rows_like(spark, X - X.mean(0), X[:, 0], "dense"), "f", "y",
                             [lambda X, y, w: (float(len(X.value)), np.zeros(1))], lambda total: total(0, np.zeros(1)))
    assert sizes[0] == 400


def test_gram_matrix_is_that_of_centred_rows(spark, made_up):
    X, y = made_up
    g = linalg.centred_gram(rows_like(spark, X, y, "mixed"), "f", "y")
    Xc, yc = X - X.mean(0), y - y.mean()
    assert g.n == 90 and np.allclose(g.xtx, Xc.T @ Xc) and np.allclose(g.xty, Xc.T @ yc) and np.isclose(g.yty, yc @ yc)


def test_notes_of_a_fit_within_a_task_come_back(spark, made_up):
    notes = linalg.new_notes()
    custom._fit_linear(rows_like(spark, *made_up, "sparse"), "f", "y", custom._eps_insensitive(0.0, 1.0), 1.0, max_iter=2)
    assert notes.n_iter == 2 and len(notes.losses) == 2 and len(notes.warnings) == 1
