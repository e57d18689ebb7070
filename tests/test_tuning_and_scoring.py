"""Tuned settings against closed-form ridge in numpy; winners applied to all usable materials; boosting steps."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from leakproof.models import catalog, custom
from leakproof.operators.benchmark import benchmark_table
from leakproof.operators.splits import kfold_assign
from leakproof.plans import quality, tuning
from leakproof.plans.modeling import FeatureSet


def _ridge_rmse(fs: FeatureSet, target: str, alpha: float) -> float:
    rows = fs.with_scaling("plain").select("scaled", target, "__fit").collect()
    x, y, fit = (np.array(v) for v in zip(*[(r[0].toArray(), r[1], r[2]) for r in rows]))
    mean, centre = x[fit].mean(0), y[fit].mean()
    gram = (x[fit] - mean).T @ (x[fit] - mean) + alpha * np.eye(x.shape[1])
    w = np.linalg.solve(gram, (x[fit] - mean).T @ (y[fit] - centre))
    return float(np.sqrt(np.mean((centre + (x[~fit] - mean) @ w - y[~fit]) ** 2)))


def test_tuned_penalties_match_the_closed_form(spark, small_dir):
    got = {r["alpha"]: r for r in tuning.tune_model(spark, small_dir, values=(1000.0, 1.0), targets=("density",), k=3).collect()}
    rows = quality.materialized_benchmark(spark, small_dir).filter(F.col("split").isin("train", "validation"))
    train = rows.filter("split = 'train'")
    folded = train.join(kfold_assign(train, k=3), "material_id").cache()
    sets = [FeatureSet(folded, F.col("fold") != fold) for fold in (1, 2, 3)]
    for alpha in (1.0, 1000.0):
        errors = [_ridge_rmse(fs, "density", alpha) for fs in sets]
        assert got[alpha]["cv_rmse_mean"] == pytest.approx(np.mean(errors), rel=1e-6)
        assert got[alpha]["cv_rmse_std"] == pytest.approx(np.std(errors, ddof=1), rel=1e-6)
    best = min(got.values(), key=lambda r: r["cv_rmse_mean"])
    assert best["rank"] == 1 and sorted(r["rank"] for r in got.values()) == [1, 2]
    assert best["validation_rmse"] == pytest.approx(_ridge_rmse(FeatureSet(rows, F.col("split") == "train"), "density", best["alpha"]), rel=1e-6)
    assert [r["validation_rmse"] for r in got.values() if r["rank"] == 2] == [None]


def test_every_boosted_tree_takes_the_same_step(spark):
    # Made-up rows: four groups, which one tree tells apart, so that each round takes 10 % of what is left.
    df = spark.createDataFrame([(Vectors.dense([float(i % 4)]), [0.0, 1.0, 5.0, 6.0][i % 4]) for i in range(40)], ["features", "y"])
    model = custom.gradient_boosting(df, "y", catalog.fit_stats(df, "y"), rounds=12, step=0.1)
    for r in model.transform(df).collect():
        assert r["prediction"] == pytest.approx(r["y"] + (3.0 - r["y"]) * 0.9 ** 12)
