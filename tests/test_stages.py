"""The holdout stage records exact baseline metrics and keeps failed fits as rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from leakproof.plans import stages
from leakproof.plans.quality import benchmark_rows


def test_holdout_stage_baseline_and_failures(spark, small_dir):
    # "no_such_model" is made up for the test: its fit must fail and be recorded.
    out = {r["model"]: r for r in stages.run_holdout_stage(
        spark, small_dir, models=["dummy_mean", "no_such_model"], targets=["density"]).collect()}
    assert set(out) == {"dummy_mean", "no_such_model"}
    failed = out["no_such_model"]
    assert failed["message"] and failed["validation_rmse"] is None and failed["train_rmse"] is None

    rows = benchmark_rows(spark, small_dir).filter(F.col("density").isNotNull() & ~F.isnan("density"))
    train = [r["density"] for r in rows.filter(F.col("split") == "train").select("density").collect()]
    valid = [r["density"] for r in rows.filter(F.col("split") == "validation").select("density").collect()]
    mean = sum(train) / len(train)
    dummy = out["dummy_mean"]
    assert math.isclose(dummy["train_rmse"], math.sqrt(sum((y - mean) ** 2 for y in train) / len(train)), rel_tol=1e-9)
    assert math.isclose(dummy["validation_rmse"], math.sqrt(sum((y - mean) ** 2 for y in valid) / len(valid)),
                        rel_tol=1e-9)
    assert math.isclose(dummy["rmse_gap"], dummy["validation_rmse"] - dummy["train_rmse"], abs_tol=1e-12)
    assert dummy["message"] is None


def test_kfold_stage_baseline_is_exact(spark, small_dir):
    import statistics

    from leakproof.operators.splits import kfold_assign

    out = stages.run_kfold_stage(spark, small_dir, models=["dummy_mean"], targets=["density"]).collect()
    assert len(out) == 1
    got = out[0]
    train = benchmark_rows(spark, small_dir).filter(F.col("split") == "train")
    folded = train.join(kfold_assign(train, k=5), "material_id").filter(F.col("density").isNotNull()
                                                                       & ~F.isnan("density"))
    rows = [(r["fold"], r["density"]) for r in folded.select("fold", "density").collect()]
    rmses = []
    for f in sorted({f for f, _ in rows}):
        fit = [y for g, y in rows if g != f]
        held = [y for g, y in rows if g == f]
        m = sum(fit) / len(fit)
        rmses.append(math.sqrt(sum((y - m) ** 2 for y in held) / len(held)))
    assert got["fold_count"] == len(rmses)
    assert math.isclose(got["cv_validation_rmse_mean"], statistics.fmean(rmses), rel_tol=1e-9)
    assert math.isclose(got["cv_validation_rmse_std"], statistics.stdev(rmses), rel_tol=1e-9)


def _labelled(spark, small_dir, target):
    rows = benchmark_rows(spark, small_dir)
    return rows.filter(F.col(target).isNotNull() & ~F.isnan(target))


def _rmse(ys, m):
    return math.sqrt(sum((y - m) ** 2 for y in ys) / len(ys))


def test_groupkfold_stage_baseline_is_exact_and_folds_keep_signatures(spark, small_dir):
    import statistics

    from leakproof.operators.splits import group_kfold_assign

    got = stages.run_groupkfold_stage(spark, small_dir, models=["dummy_mean"], targets=["density"]).collect()
    assert len(got) == 1 and got[0]["stage"] == "groupkfold"
    train = benchmark_rows(spark, small_dir).filter(F.col("split") == "train")
    folds = group_kfold_assign(train, k=5)
    per_sig = {}
    for r in folds.collect():
        per_sig.setdefault(r["input_signature"], set()).add(r["fold"])
    assert all(len(v) == 1 for v in per_sig.values())
    labelled = train.join(folds.select("material_id", "fold"), "material_id") \
        .filter(F.col("density").isNotNull() & ~F.isnan("density"))
    rows = [(r["fold"], r["density"]) for r in labelled.select("fold", "density").collect()]
    rmses = []
    for f in sorted({f for f, _ in rows}):
        fit = [y for g, y in rows if g != f]
        rmses.append(_rmse([y for g, y in rows if g == f], sum(fit) / len(fit)))
    assert got[0]["fold_count"] == len(rmses)
    assert math.isclose(got[0]["cv_validation_rmse_mean"], statistics.fmean(rmses), rel_tol=1e-9)
    assert math.isclose(got[0]["cv_validation_rmse_std"], statistics.stdev(rmses), rel_tol=1e-9)


def test_signature_leak_is_detected(spark):
    # Made-up fold rows: signature "a" sits in two folds.
    folded = spark.createDataFrame([("m1", "a", 1), ("m2", "a", 2), ("m3", "b", 2)],
                                   "material_id string, input_signature string, fold int")
    assert stages.signature_leaks(folded) == 1
    assert stages.signature_leaks(folded.filter(F.col("material_id") != "m2")) == 0


def test_learning_curve_baseline_is_exact_per_fraction(spark, small_dir):
    from leakproof.operators.splits import fraction_samples

    got = {r["train_fraction"]: r for r in stages.run_learning_curve_stage(
        spark, small_dir, models=["dummy_mean"], targets=["density"]).collect()}
    rows = _labelled(spark, small_dir, "density")
    train = benchmark_rows(spark, small_dir).filter(F.col("split") == "train")
    samples = fraction_samples(train).collect()
    valid = [r["density"] for r in rows.filter(F.col("split") == "validation").select("density").collect()]
    y = {r["material_id"]: r["density"] for r in rows.filter(F.col("split") == "train").collect()}
    fractions = sorted({r["train_fraction"] for r in samples})
    assert sorted(got) == fractions
    for frac in fractions:
        fit = [y[r["material_id"]] for r in samples if r["train_fraction"] == frac and r["material_id"] in y]
        m = sum(fit) / len(fit)
        row = got[frac]
        assert row["train_rows"] == len(fit)
        assert math.isclose(row["train_rmse"], _rmse(fit, m), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row["validation_rmse"], _rmse(valid, m), rel_tol=1e-9)


def test_final_test_baseline_is_exact(spark, small_dir):
    import statistics

    got = stages.run_final_test(spark, small_dir, models=["dummy_mean"], targets=["density"]).collect()
    assert len(got) == 1
    rows = _labelled(spark, small_dir, "density")
    fit = [r["density"] for r in rows.filter(F.col("split").isin("train", "validation")).collect()]
    test = [r["density"] for r in rows.filter(F.col("split") == "test").collect()]
    m = sum(fit) / len(fit)
    row = got[0]
    assert row["stage"] == "final_test" and row["test_n"] == len(test)
    assert math.isclose(row["train_validation_rmse"], _rmse(fit, m), rel_tol=1e-9)
    assert math.isclose(row["test_rmse"], _rmse(test, m), rel_tol=1e-9)
    assert math.isclose(row["test_mae"], sum(abs(v - m) for v in test) / len(test), rel_tol=1e-9)
    assert math.isclose(row["test_normalized_rmse"], _rmse(test, m) / statistics.stdev(fit), rel_tol=1e-9)


def test_benchmark_resumes_without_rerunning(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    kwargs = dict(store=store, stages=("holdout",), models=["ridge"], targets=["density"])

    def appended():
        try:
            return spark.read.parquet(f"{store}/holdout/*/store/*").filter(F.col("model") == "ridge").count()
        except Exception:
            return 0

    board = stages.run_benchmark(spark, small_dir, **kwargs)
    assert set(board.columns) == set(stages.BENCHMARK_COLUMNS)
    first = appended()
    assert first <= 1
    stages.run_benchmark(spark, small_dir, **kwargs)
    assert appended() == first
    from leakproof.sources.tables import run_results

    done = run_results(spark, small_dir, store).filter(
        (F.col("stage") == "holdout") & (F.col("target") == "density") & (F.col("model") == "ridge")
        & F.col("message").isNull())
    assert done.count() >= 1
