"""Trees and forests over sparse rows: against trees grown by trying every split, in one task and in several."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from leakproof.models import boosting, catalog
from leakproof.models import forest as module
from leakproof.models.forest import ForestScorer, Growth, RowEntries, forest, grown_whole
from leakproof.models.pipeline import fit_population_scaler


def _error(X, y, depth, leaf):
    """Squared error of a tree whose splits each lower it most."""
    best, found = 1e-9, None
    for f in range(X.shape[1] if depth else 0):
        for cut in np.unique(X[:, f])[:-1]:
            left = X[:, f] <= cut
            a, b = left.sum(), (~left).sum()
            gain = a * b / (a + b) * (y[left].mean() - y[~left].mean()) ** 2
            if min(a, b) >= leaf and gain > best:
                best, found = gain, left
    if found is None:
        return ((y - y.mean()) ** 2).sum()
    return sum(_error(X[side], y[side], depth - 1, leaf) for side in (found, ~found))


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: values of both signs, most of them zero; every second vector is dense.
    rng = np.random.default_rng(3)
    X = rng.integers(-4, 5, size=(300, 5)) * (rng.uniform(size=(300, 5)) < 0.4) / 2.0
    y = X @ [1.0, -2.0, 0.0, 0.5, 0.0] + np.abs(X[:, 2]) + rng.normal(size=300) * 0.1 + 3
    vector = lambda i, x: Vectors.dense(x.tolist()) if i % 2 else Vectors.sparse(5, np.flatnonzero(x).tolist(), x[x != 0].tolist())
    df = spark.createDataFrame([(i, vector(i, x), float(t)) for i, (x, t) in enumerate(zip(X, y))], ["id", "features", "y"]).repartition(4).cache()
    return X, y, df


def _predicted(model, df):
    return np.array([r["prediction"] for r in model.transform(df).orderBy("id").collect()])


@pytest.mark.parametrize("way", ["one task", "several tasks"])
@pytest.mark.parametrize("depth", [4, 24])
def test_a_tree_takes_the_best_splits(rows, monkeypatch, way, depth):
    X, y, df = rows
    if way == "several tasks":
        monkeypatch.setattr(boosting, "ONE_TASK_BYTES", 2000)
    model = forest(df, "y", "features", 1, Growth(depth, leaf=2, bootstrap=False))
    got = _predicted(model, df)
    assert ((got - y) ** 2).sum() == pytest.approx(_error(X, y, depth, 2))
    assert all(np.isclose(y[got == v].mean(), v) and (got == v).sum() >= 2 for v in np.unique(got))


@pytest.mark.parametrize("way", ["one task", "several tasks"])
@pytest.mark.parametrize("name", ["random_forest", "extra_trees", "bagging", "extra_tree"])
def test_forests_fit_in_few_jobs_and_can_be_saved(spark, rows, monkeypatch, tmp_path, name, way):
    _, y, df = rows
    if way == "several tasks":
        monkeypatch.setattr(boosting, "ONE_TASK_BYTES", 4000)
        monkeypatch.setattr(catalog, "forest", lambda train, label, features, trees, growth: forest(train, label, features, min(trees, 20), growth))
    sc = spark.sparkContext
    sc.setJobGroup(name + way, name)
    model = catalog.fit(name, df, "y")
    sc.setLocalProperty("spark.jobGroup.id", None)
    if way == "one task":
        assert len(sc.statusTracker().getJobIdsForGroup(name + way)) < 12
    got = _predicted(model, df)
    assert np.sqrt(np.mean((got - y) ** 2)) < (0.6 if name == "extra_tree" else 0.35) * y.std()
    model.save(str(tmp_path / "model"))
    assert np.array_equal(_predicted(ForestScorer.load(str(tmp_path / "model")), df), got)


@pytest.mark.parametrize("name", ["voting_regressor", "stacking_regressor"])
def test_trees_of_combined_models_take_the_features_before_scaling(rows, monkeypatch, name):
    _, y, df = rows
    seen = []
    monkeypatch.setattr(boosting, "packed_rows", lambda train, features, *rest, packed=boosting.packed_rows: seen.append(features) or packed(train, features, *rest))
    scaler = fit_population_scaler(df, center=True)
    scaled = scaler.transform(df).withColumn("material_id", F.col("id").cast("string"))
    model = catalog.fit(name, scaled, "y")
    assert set(seen) == {"features"}
    assert np.sqrt(np.mean((_predicted(model, scaled) - y) ** 2)) < 0.5 * y.std()


def test_sums_kept_for_large_nodes_give_the_same_trees(rows, monkeypatch):
    _, _, df = rows
    bins, _, packed, _ = boosting.packed_rows(df, "features", "y", 32)
    held = boosting.whole(map(pickle.loads, packed.collect()))
    entries = RowEntries(held)
    # Larger leaves leave no two splits that are equally good.
    for growth in (Growth(3, leaf=10), Growth(30, leaf=12), Growth(24, leaf=12, bootstrap=False)):
        trees = []
        for large in (1 << 30, 40):
            monkeypatch.setattr(module, "LARGE", large)
            trees.append(grown_whole(held, entries, bins, growth, 3))
        assert len(trees[0].at) > 10
        assert trees[1].at.tolist() == trees[0].at.tolist()
        assert trees[1].values == pytest.approx(trees[0].values)
