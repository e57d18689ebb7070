"""Boosted trees against trees grown by trying every split, in one task and in several, and their number of jobs."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from leakproof.models import boosting, catalog, custom


def _grown(X, y, w, depth):
    """Predictions of a tree whose splits each lower the weighted squared error most."""
    mean = np.average(y, weights=w)
    best, found = 1e-12, None
    for f in range(X.shape[1] if depth else 0):
        for cut in np.unique(X[:, f])[:-1]:
            left = X[:, f] <= cut
            a, b = w[left].sum(), w[~left].sum()
            gain = a * b / (a + b) * (np.average(y[left], weights=w[left]) - np.average(y[~left], weights=w[~left])) ** 2
            if gain > best:
                best, found = gain, left
    out = np.full(len(y), mean)
    if found is not None:
        for side in (found, ~found):
            out[side] = _grown(X[side], y[side], w[side], depth - 1)
    return out


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: values of both signs, most of them zero; every second vector is dense.
    rng = np.random.default_rng(2)
    X = rng.integers(-4, 5, size=(300, 5)) * (rng.uniform(size=(300, 5)) < 0.4) / 2.0
    y = X @ [1.0, -2.0, 0.0, 0.5, 0.0] + np.abs(X[:, 2]) + rng.normal(size=300) * 0.1 + 3
    vector = lambda i, x: Vectors.dense(x.tolist()) if i % 2 else Vectors.sparse(5, np.flatnonzero(x).tolist(), x[x != 0].tolist())
    df = spark.createDataFrame([(i, vector(i, x), float(t)) for i, (x, t) in enumerate(zip(X, y))], ["id", "features", "y"]).repartition(4).cache()
    return X, y, df


def _predicted(model, df):
    return np.array([r["prediction"] for r in model.transform(df).orderBy("id").collect()])


@pytest.mark.parametrize("way", ["one task", "several tasks"])
def test_boosting_takes_the_best_splits(rows, monkeypatch, way):
    X, y, df = rows
    if way == "several tasks":
        monkeypatch.setattr(boosting, "ONE_TASK_BYTES", 8000)
    want = np.full(len(y), y.mean())
    for _ in range(7):
        want += 0.3 * _grown(X, y - want, np.ones(len(y)), 3)
    model = custom.gradient_boosting(df, "y", catalog.fit_stats(df, "y"), rounds=7, step=0.3)
    assert _predicted(model, df) == pytest.approx(want)
    errors = boosting.errors_by_round(model, df, "y")
    assert len(errors) == 7 and errors[-1] == pytest.approx(np.sqrt(np.mean((want - y) ** 2)))
    assert errors[2] == pytest.approx(np.sqrt(np.mean((_predicted(model.first(3), df) - y) ** 2)))


@pytest.mark.parametrize("way", ["one task", "several tasks"])
def test_reweighted_trees_vote_by_median(rows, monkeypatch, way):
    X, y, df = rows
    if way == "several tasks":
        monkeypatch.setattr(boosting, "ONE_TASK_BYTES", 8000)
    w, trees, votes = np.ones(len(y)), [], []
    for _ in range(7):
        trees.append(_grown(X, y, w, 3))
        e = np.abs(trees[-1] - y)
        loss = (w @ e) / e.max() / w.sum()
        beta = loss / (1 - loss)
        votes.append(0.5 * np.log(1 / beta))
        w = w * beta ** ((1 - e / e.max()) * 0.5)
    order = np.argsort(trees, axis=0)
    at = np.argmax(np.cumsum(np.array(votes)[order], axis=0) >= sum(votes) / 2, axis=0)
    want = np.array(trees)[order[at, np.arange(len(y))], np.arange(len(y))]
    model = custom.adaboost(df, "y", None, rounds=7, learning_rate=0.5)
    assert _predicted(model, df) == pytest.approx(want)


@pytest.mark.parametrize("name", ["gradient_boosting", "adaboost", "hist_gradient_boosting", "xgb_regressor", "lgbm_regressor", "catboost_regressor"])
def test_small_tables_take_few_jobs(spark, rows, name):
    _, y, df = rows
    sc = spark.sparkContext
    sc.setJobGroup(name, name)
    model = catalog.fit(name, df, "y")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(name)) < 15
    assert np.sqrt(np.mean((_predicted(model, df) - y) ** 2)) < 0.5 * y.std()


def test_rows_without_a_target_are_refused(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0]), 1.0), (Vectors.dense([2.0]), float("nan"))], ["features", "y"])
    with pytest.raises(Exception, match="not finite"):
        boosting.boosted_trees(df, "y", 1.0, "features", 1, 0.1, 1)


def test_joined_blocks_draw_and_split_like_single_ones(rows):
    _, _, df = rows
    bins, _, packed, _ = boosting.packed_rows(df, "features", "y", 32)
    blocks = [pickle.loads(b) for b in packed.collect()]
    joined = boosting.whole(blocks)
    assert len(blocks) > 1 and (np.diff(joined.bin) >= 0).all()
    draw = np.random.Generator.random
    assert joined.drawn(draw, 7).tolist() == [x for b in blocks for x in b.drawn(draw, 7)]
    plain = lambda rows, known: rows
    one, several = (boosting.Passes(held, bins, None, plain, []).tree(3, 7, 0.9) for held in ([joined], blocks))
    assert all(np.array_equal(a, b) for a, b in zip(one.levels, several.levels))
    assert one.values == pytest.approx(several.values)
