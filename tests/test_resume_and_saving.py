"""Stages continue where they were stopped; composite models survive saving; ranks and scalings are exact."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from leakproof.functions.text import parse_list_literal
from leakproof.functions.topk import sorted_rank
from leakproof.models import catalog, custom, linalg, nearest
from leakproof.operators import features, results, tokens
from leakproof.plans import stages


def test_a_stopped_stage_fits_only_what_is_left(spark, small_dir, tmp_path, monkeypatch):
    fitted = []

    class Stopped(BaseException):
        """Made up for the test: ends the stage from outside, as a lost driver would."""

    def fit(name, train, label, st=None, stop=("lasso",)):
        fitted.append(name)
        if name in stop:
            raise Stopped
        if name == "no_fit":
            raise ValueError("made-up failure " + "x" * 3000)
        return original("dummy_mean", train, label)

    original = catalog.fit
    monkeypatch.setattr(stages.C, "fit", fit)
    monkeypatch.setattr(stages.C, "spec", lambda name: catalog.CATALOG["dummy_mean"])
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", property(lambda _: 1))
    call = lambda: stages.run_holdout_stage(spark, small_dir, models=["ridge", "no_fit", "lasso"], targets=["density"],
                                            store=str(tmp_path), dataset_hash="made-up-hash")
    monkeypatch.setattr(stages, "run_results", lambda spark, data_dir, store=None: _only_stored(spark, data_dir, store))
    with pytest.raises(Stopped):
        call()
    monkeypatch.setattr(stages.C, "fit", lambda name, train, label, st=None: fit(name, train, label, st, ()))
    first = list(fitted)
    rows = {r["model"]: r for r in call().collect()}
    assert first == ["ridge", "no_fit", "lasso"] and fitted[3:] == ["no_fit", "lasso"]
    assert len(rows["no_fit"]["message"]) > 3000 and rows["lasso"]["message"] is None
    stored = _only_stored(spark, small_dir, str(tmp_path)).filter("model = 'ridge'").collect()
    assert len(stored) == 1 and stored[0]["dataset_hash"] == "made-up-hash" and stored[0]["run_id"] is not None


def _only_stored(spark, data_dir, store):
    """The result store without the rows of the given table."""
    from leakproof.sources.tables import run_results

    known = run_results(spark, data_dir).select("run_id")
    return run_results(spark, data_dir, store).join(known, "run_id", "left_anti")


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(f"m{i:03d}", x.tolist(), float(abs(x @ [1, 2, 0, -1]) + rng.normal() * 0.1)) for i, x in enumerate(rng.normal(size=(120, 4)))]
    df = spark.createDataFrame(rows, "material_id string, x array<double>, density double")
    return linalg.VectorSizeHint(inputCol="features", size=4).transform(df.select("material_id", array_to_vector("x").alias("features"), "density")).cache()


@pytest.mark.parametrize("fit", [
    lambda df, st: catalog._boost_from_mean(catalog._gbt("features", "density", 3, 0.1, 2), df, "density", st),
    lambda df, st: custom.adaboost(df, "density", st, rounds=12),
    lambda df, st: custom.gradient_boosting(df, "density", st, rounds=12),
    lambda df, st: custom.nystroem_ridge(df, "density", st, "features", components=20),
    lambda df, st: custom.mlp(df, "density", st, "features", hidden=3, max_iter=3),
    lambda df, st: custom.combined([custom.ridge_exact(df, "density", st, "features"), catalog.dummy_mean(df, "density", st)], "(__member0 + __member1) / 2"),
    lambda df, st: nearest.knn(df, "density", st, "features"),
], ids=["boosting", "adaboost", "stepped_boosting", "kernel", "mlp", "combined", "knn"])
def test_models_predict_the_same_after_reloading(vectors, tmp_path, fit):
    model = PipelineModel([fit(vectors, catalog.fit_stats(vectors, "density"))])
    model.write().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    scores = lambda m: [r[1] for r in m.transform(vectors).select("material_id", "prediction").orderBy("material_id").collect()]
    assert scores(model) == pytest.approx(scores(again)) and all(np.isfinite(scores(model)))


def test_very_many_features_give_the_same_linear_models(vectors, monkeypatch):
    st = catalog.fit_stats(vectors, "density")
    fits = [lambda: custom.ridge_exact(vectors, "density", st, "features"), lambda: custom.ols(vectors, "density", st),
            lambda: custom.pls(vectors, "density", st, "features", components=2), lambda: custom.lasso_exact(vectors, "density", st, "features", alpha=0.05)]
    weights = lambda m: m.getOrDefault(m.weights) + [m.getOrDefault(m.intercept)]
    dense = [weights(f()) for f in fits]
    monkeypatch.setattr(linalg, "MAX_GRAM_FEATURES", 3)    # so that four features are already too many for a matrix
    for want, fit in zip(dense, fits):
        assert weights(fit()) == pytest.approx(want, abs=1e-6)


def test_neighbours_at_distance_zero_and_repeated_ids(spark):
    # Made-up rows: ten identical fitting rows, and rows to score that share one id.
    fit = [(f"a{i}", [0.1, 0.7, 0.3], float(i)) for i in range(10)] + [(f"b{i}", [float(i), 1.0, 1.0], 100.0) for i in range(1, 9)]
    df = spark.createDataFrame(fit, "material_id string, x array<double>, density double").select("material_id", array_to_vector("x").alias("features"), "density")
    ask = spark.createDataFrame([("q", [0.1, 0.7, 0.3]), ("q", [5.0, 1.0, 1.0])], "material_id string, x array<double>") \
        .select("material_id", array_to_vector("x").alias("features"))
    got = sorted(r["prediction"] for r in nearest.knn(df, "density", None, "features", 7, block_rows=4).transform(ask).collect())
    assert got == [3.0, 100.0]


def test_ranks_of_many_rows_with_a_further_column(spark):
    df = spark.range(30_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), "id", F.rand(3).alias("more"))
    got = sorted_rank(df, ["k"], partitions=7).select("k", "rank").orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 30_001)) and all(a["k"] < b["k"] for a, b in zip(got, got[1:]))


def test_list_literals_are_read_only_if_they_are_whole(spark):
    cases = {"['a', \"b'c\",]": ["a", "b'c"], "['a'], ['b']": ["['a'], ['b']"], "[1]": ["[1]"], "('a', 'b')": ["('a', 'b')"], "[]": [], "['x\\\\y']": ["x\\y"],
             "[ 'a' , ' None ' ]": ["a"], "[Cu]": ["[Cu]"], "['a' 'b']": ["['a' 'b']"], "  ": [], None: []}
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, c string")
    assert [r[0] for r in df.orderBy("i").select(parse_list_literal(F.col("c"))).collect()] == list(cases.values())


def test_standardising_with_and_without_centre(spark):
    value = {("a", "f"): 3.0, ("b", "f"): 1.0, ("a", "g"): 0.1, ("b", "g"): 0.1, ("c", "g"): 0.1}
    matrix = spark.createDataFrame([(*k, v) for k, v in value.items()], "material_id string, feature string, value double")
    fit_ids = spark.createDataFrame([("a",), ("b",), ("c",)], "material_id string")
    names = spark.createDataFrame([("f",), ("g",)], "feature string")
    std = float(np.std([3, 1, 0]))
    read = lambda df: {(r["material_id"], r["feature"]): r["value_scaled"] for r in df.collect()}
    assert read(features.standardize_long(matrix, fit_ids)) == pytest.approx({k: v / (std if k[1] == "f" else 1) for k, v in value.items()})
    centred = {(i, f): ((value.get((i, f), 0) - 4 / 3) / std if f == "f" else 0.0) for i in "abc" for f in "fg"}
    assert read(features.standardize_long(matrix, fit_ids, True, names)) == pytest.approx(centred)


def test_empty_inputs_of_the_board_and_of_length_stats(spark, small_dir):
    from leakproof.plans.results import _results

    rows = _results(spark, small_dir)
    assert results.leaderboard(rows, rows).count() > 0
    assert results.leaderboard(rows, rows.limit(0)).count() == 0 and results.leaderboard(rows.limit(0), rows).count() == 0
    with pytest.raises(ValueError):
        tokens.length_stats(spark.createDataFrame([], "node_tokens array<string>, linker_tokens array<string>"))


def test_a_broken_off_stage_is_finished_without_refitting(spark, small_dir, tmp_path):
    from leakproof.models.linalg import new_notes

    models = ["dummy_mean", "ridge", "no_such_model", "linear_regression"]    # one of them made up, so that its fit fails
    got = {r["model"]: r for r in stages.resume_stage(spark, small_dir, 2, models, ["density"], str(tmp_path / "a")).collect()}
    assert set(got) == set(models)
    first = [m for m, r in got.items() if r["start_no"] == 1]
    assert len(first) >= 2 and all(got[m]["attempts"] == 1 and got[m]["message"] is None for m in first)
    assert got["no_such_model"]["start_no"] == 2 and got["no_such_model"]["message"] and got["no_such_model"]["validation_rmse"] is None
    whole = stages.run_holdout_stage(spark, small_dir, ["dummy_mean"], ["density"], str(tmp_path / "b"), "another-table").first()
    assert got["dummy_mean"]["validation_rmse"] == pytest.approx(whole["validation_rmse"], rel=1e-12)
    assert not spark.sparkContext.statusTracker().getActiveJobsIds()
    new_notes()


def test_result_rows_name_the_data_they_are_from(spark, small_dir, tmp_path):
    from leakproof.plans.quality import run_manifest

    stages.run_holdout_stage(spark, small_dir, ["dummy_mean"], ["density"], str(tmp_path))
    row, manifest = spark.read.parquet(f"{tmp_path}/*/*/store/*").first(), run_manifest(spark, small_dir).first()
    assert (row["dataset_hash"], row["split_hash"]) == (str(manifest["dataset_hash"]), str(manifest["split_hash"]))
    assert row["model_registry_version"] == manifest["model_registry_version"]


def test_diagnostics_of_fits(spark, small_dir, tmp_path):
    got = {r["model"]: r for r in stages.fit_diagnostics(spark, small_dir, ["ridge", "lasso", "bayesian_ridge", "selfies_transformer"], ["density"], str(tmp_path)).collect()}
    assert got["ridge"]["n_iter"] is None and got["ridge"]["convergence_reached"] and got["ridge"]["convergence_warnings"] == ""
    assert got["selfies_transformer"]["message"] and got["selfies_transformer"]["convergence_reached"] is None
    losses = spark.read.parquet(f"{tmp_path}/losses/*")
    for model in ("lasso", "bayesian_ridge"):
        trace = [r["loss"] for r in losses.filter(F.col("model") == model).orderBy("iteration").collect()]
        assert len(trace) == got[model]["n_iter"] > 0 and (got[model]["convergence_reached"] or got[model]["convergence_warnings"])
        assert trace[-1] <= trace[0]


def test_ensembles_may_hold_ensembles(vectors, tmp_path):
    st = catalog.fit_stats(vectors, "density")
    inner = custom.combined([custom.ridge_exact(vectors, "density", st, "features"), catalog.dummy_mean(vectors, "density", st)], "(__member0 + __member1) / 2")
    outer = PipelineModel([custom.combined([catalog.dummy_mean(vectors, "density", st), inner, custom.gradient_boosting(vectors, "density", st, rounds=3)], "__member1 * 2 - __member0 + 0 * __member2")])
    outer.write().save(str(tmp_path / "m"))
    ridge = custom.ridge_exact(vectors, "density", st, "features")
    scores = lambda m: [r[1] for r in m.transform(vectors).select("material_id", "prediction").orderBy("material_id").collect()]
    assert scores(outer) == pytest.approx(scores(ridge)) == scores(PipelineModel.load(str(tmp_path / "m")))
