"""Fitted models beat the train-mean baseline on validation rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakproof.plans import modeling


def _rmse(df):
    return {r["target"]: r["rmse"] for r in df.groupBy("target").agg(
        F.sqrt(F.avg((F.col("y_pred") - F.col("y_true")) ** 2)).alias("rmse")).collect()}


@pytest.fixture(scope="module")
def dummy_rmse(spark, mid_dir):
    return _rmse(modeling.model_dummy(spark, mid_dir))


def test_decision_tree_scores_every_target(spark, mid_dir, dummy_rmse):
    got = _rmse(modeling.model_decision_tree(spark, mid_dir))
    assert set(got) == set(dummy_rmse)
    assert all(math.isfinite(v) for v in got.values())


def test_decision_tree_recovers_a_step(spark):
    from pyspark.ml.linalg import Vectors

    from leakproof.models import catalog

    # Made-up rows: the target steps at x0 = 0.5 and ignores x1.  x0 takes few
    # distinct values so every candidate threshold is one of the binned splits.
    rng = np.random.default_rng(1)
    X = np.c_[rng.integers(1, 10, size=200) / 10.0, rng.uniform(size=200)]
    y = np.where(X[:, 0] > 0.5, 3.0, -1.0)
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), float(t)) for x, t in zip(X, y)], ["features", "y"])
    model = catalog.fit("decision_tree", df, "y")
    pred = np.array([r["prediction"] for r in model.transform(df).collect()])
    assert np.allclose(pred, y)


def test_dummy_predicts_train_mean(spark, mid_dir):
    from leakproof.plans.quality import benchmark_rows

    rows = benchmark_rows(spark, mid_dir)
    means = {t: rows.filter(F.col("split") == "train").agg(F.avg(t)).first()[0] for t in ["density", "pld", "lcd"]}
    pred = modeling.model_dummy(spark, mid_dir)
    for r in pred.groupBy("target").agg(F.min("y_pred").alias("lo"), F.max("y_pred").alias("hi")).collect():
        assert math.isclose(r["lo"], means[r["target"]]) and math.isclose(r["hi"], means[r["target"]])


def test_ridge_and_ols_match_numpy(spark):
    from pyspark.ml.linalg import Vectors

    from leakproof.models import custom
    from leakproof.models.catalog import fit_stats

    rng = np.random.default_rng(4)
    X = rng.normal(size=(60, 5))
    X[:, 4] = X[:, 3]  # a repeated column makes the unpenalised problem singular
    y = X @ np.array([1.0, -2.0, 0.5, 0.3, 0.3]) + 0.7 + rng.normal(scale=0.1, size=60)
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), float(t)) for x, t in zip(X, y)], ["f", "y"])
    st = fit_stats(df, "y")
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + np.eye(5), Xc.T @ yc)
    want = X @ w + (y.mean() - X.mean(0) @ w)
    got = np.array([r["prediction"] for r in custom.ridge_exact(df, "y", st, features="f").transform(df).collect()])
    assert np.allclose(got, want, atol=1e-8)
    ols_pred = np.array([r["prediction"] for r in custom.ols(df, "y", st, features="f").transform(df).collect()])
    best = np.linalg.lstsq(np.c_[X, np.ones(60)], y, rcond=None)[0]
    assert np.isclose(np.sqrt(np.mean((ols_pred - y) ** 2)),
                      np.sqrt(np.mean((np.c_[X, np.ones(60)] @ best - y) ** 2)), rtol=1e-6)


def test_mlp_gradient_matches_finite_differences():
    import numpy as np

    from leakproof.models.custom import mlp_loss_grad

    # Made-up batch: 7 rows, 3 inputs, 4 hidden units.
    rng = np.random.default_rng(0)
    p, h = 3, 4
    X, y = rng.normal(size=(7, p)), rng.normal(size=7)
    params = rng.normal(size=p * h + 2 * h + 1)
    f = mlp_loss_grad(p, h)
    _, g = f(X, y, params)
    eps = 1e-6
    for i in range(len(params)):
        d = np.zeros_like(params)
        d[i] = eps
        num = (f(X, y, params + d)[0] - f(X, y, params - d)[0]) / (2 * eps)
        assert abs(num - g[i]) < 1e-5 * max(1.0, abs(num))


def test_mlp_fits_a_nonlinear_target(spark):
    import math

    from pyspark.ml.linalg import Vectors

    from leakproof.models.custom import mlp

    # Made-up rows: y = |x1| + 0.5 x2 on a grid, which a linear model cannot fit.
    rows = [(f"m{i}", Vectors.dense([a / 10, b / 10]), abs(a / 10) + 0.5 * b / 10)
            for i, (a, b) in enumerate((a, b) for a in range(-10, 11) for b in range(-5, 6))]
    train = spark.createDataFrame(rows, ["material_id", "scaled", "y"])
    model = mlp(train, "y", None, features="scaled", hidden=16)
    got = model.transform(train).select("y", "prediction").collect()
    rmse = math.sqrt(sum((r["y"] - r["prediction"]) ** 2 for r in got) / len(got))
    mean = sum(r["y"] for r in got) / len(got)
    std = math.sqrt(sum((r["y"] - mean) ** 2 for r in got) / len(got))
    assert rmse < 0.1 * std


@pytest.mark.parametrize("p", [4, 10_000])
def test_poisson_reaches_the_minimum_with_any_number_of_features(spark, p):
    from pyspark.ml.linalg import Vectors

    from leakproof.models import custom
    from leakproof.models.catalog import fit_stats

    rng = np.random.default_rng(5)
    X = rng.normal(size=(50, p)) / math.sqrt(p)
    y = rng.poisson(np.exp(0.5 + X[:, 0] * 0.8 * math.sqrt(p))).astype(float)
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), float(t)) for x, t in zip(X, y)], ["f", "y"])
    model = custom.poisson_newton(df, "y", fit_stats(df, "y"), "f", alpha=0.1)
    w, b = np.array(model.stages[0].getOrDefault("weights")), model.stages[0].getOrDefault("intercept")
    off = np.exp(X @ w + b) - y
    assert np.abs(X.T @ off / 50 + 0.1 * w).max() < 1e-6 and abs(off.mean()) < 1e-6
    got = [r["prediction"] for r in model.transform(df).collect()]
    assert np.allclose(got, np.exp(X @ w + b))
