"""Models fitted by stochastic passes reach known solutions, in one job or with a job for each pass."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from leakproof.models import online
from leakproof.models.linalg import new_notes

WEIGHTS = np.array([1.0, -2.0, 0.0, 0.5])


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: a linear target with a little noise; half of all values are zero.
    rng = np.random.default_rng(3)
    X = rng.normal(size=(600, 4)) * (rng.uniform(size=(600, 4)) < 0.5)
    y = X @ WEIGHTS + 0.7 + rng.normal(scale=0.01, size=600)
    return spark.createDataFrame([(Vectors.dense(x.tolist()), float(t)) for x, t in zip(X, y)], ["f", "y"]).cache()


def _jobs(spark, name, fit):
    spark.sparkContext.setJobGroup(name, name)
    model = fit()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return model, len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


@pytest.mark.parametrize("fit", [online.sgd_regressor, online.passive_aggressive])
@pytest.mark.parametrize("way", ["one task", "barrier", "pass by pass"])
def test_weights_are_found(spark, rows, monkeypatch, fit, way):
    if way != "one task":
        monkeypatch.setattr(online, "TASK_BYTES", 16 * 600)    # about 1,200 values in two or three tasks
        monkeypatch.setattr(online, "MAX_TASKS", 2 if way == "barrier" else 1)
    if way == "barrier":
        monkeypatch.setattr(online, "TASK_BYTES", 16 * 700)
    told = new_notes()
    model, jobs = _jobs(spark, f"{fit.__name__} {way}", lambda: fit(rows, "y", None, "f", tol=1e-5))
    found = np.array(model.getOrDefault("weights"))
    # Passive-aggressive steps end once rows are within 0.1 of their targets.
    slack = 0.02 if fit is online.sgd_regressor else 0.1
    assert np.abs(found - WEIGHTS).max() < slack and abs(model.getOrDefault("intercept") - 0.7) < slack
    assert told.n_iter == len(told.losses) > 1 and told.losses[-1] < told.losses[0]
    # Reading the size, spreading the rows and fitting take a few jobs, however many passes there are.
    assert (jobs > told.n_iter) if way == "pass by pass" else (jobs <= 5 < told.n_iter)


def test_reruns_agree(rows):
    a, b = (online.sgd_regressor(rows.repartition(n), "y", None, "f") for n in (3, 5))
    assert a.getOrDefault("weights") == b.getOrDefault("weights")
