"""Operators on small rows built here, checked against brute-force Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from leakproof.functions.best_row import keep_best
from leakproof.functions.topk import smallest_k, sorted_rank
from leakproof.operators import metrics as M
from leakproof.operators import splits as S


def test_sorted_rank_is_a_global_order(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 20), f"id{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "k int, id string")
    got = sorted((r["rank"], r["k"], r["id"]) for r in sorted_rank(df, ["k", "id"], partitions=5).collect())
    want = [(i + 1, k, id_) for i, (k, id_) in enumerate(sorted(rows))]
    assert got == want


def test_smallest_k_per_group(spark):
    rng = random.Random(11)
    rows = [(rng.choice("xy"), rng.randint(0, 50)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: r["examples"] for r in smallest_k(df, ["g"], F.col("v"), 5, distinct=True).collect()}
    for g in "xy":
        assert got[g] == sorted({v for gg, v in rows if gg == g})[:5]


def test_regression_metrics_brute_force(spark):
    # Made-up predictions for the test, including a NaN and a null prediction.
    rows = [("kfold", "density", "m", 1, "validation", None, f"id{i}", float(i), float(i) + (0.5 if i % 2 else -0.25))
            for i in range(9)]
    rows += [("kfold", "density", "m", 1, "validation", None, "bad1", 1.0, float("nan")),
             ("kfold", "density", "m", 1, "validation", None, "bad2", 1.0, None),
             ("kfold", "density", "flat", 1, "validation", None, "f1", 2.0, 2.5),
             ("kfold", "density", "flat", 1, "validation", None, "f2", 2.0, 1.5)]
    df = spark.createDataFrame(rows, "stage string, target string, model string, fold int, role string, "
                                     "train_fraction double, material_id string, y_true double, y_pred double")
    got = {r["model"]: r for r in M.regression_metrics(df).collect()}
    ys = [float(i) for i in range(9)]
    es = [0.5 if i % 2 else -0.25 for i in range(9)]
    m = got["m"]
    assert m["n"] == 9 and m["n_dropped"] == 2
    assert math.isclose(m["mae"], statistics.fmean(abs(e) for e in es))
    assert math.isclose(m["rmse"], math.sqrt(statistics.fmean(e * e for e in es)))
    ybar = statistics.fmean(ys)
    assert math.isclose(m["r2"], 1 - sum(e * e for e in es) / sum((y - ybar) ** 2 for y in ys))
    assert math.isclose(m["median_absolute_error"], statistics.median(abs(e) for e in es))
    assert got["flat"]["r2"] is None


def test_split_sizes_and_determinism(spark):
    ids = spark.createDataFrame([(f"m{i:05d}",) for i in range(1001)] + [("m00001",)], "material_id string")
    a = {r["material_id"]: r["split"] for r in S.split_70_15_15(ids).collect()}
    b = {r["material_id"]: r["split"] for r in S.split_70_15_15(ids.repartition(7)).collect()}
    assert a == b and len(a) == 1001
    n_temp = math.ceil(0.3 * 1001)
    n_test = math.ceil(n_temp / 2)
    counts = {s: list(a.values()).count(s) for s in ("train", "validation", "test")}
    assert counts == {"train": 1001 - n_temp, "validation": n_temp - n_test, "test": n_test}


def test_extended_splits_match_brute_force(spark):
    # Made-up rows: signatures shared by labelled and new materials, two labels for one id, labels that don't count.
    rng = random.Random(4)
    inputs = {f"m{i:03d}": f"sig{rng.randrange(60)}" for i in range(300)}
    labels = [(m, rng.choice(["train", "train", "validation", "test", "Train", " test", None])) for m in inputs for _ in range(rng.choice([0, 1, 1, 1, 2]))] + [("gone", "test")]
    known = {m: {s for i, s in labels if i == m and s in ("train", "validation", "test")} for m in inputs}
    votes = defaultdict(Counter)
    for m, found in known.items():
        if len(found) == 1:
            votes[inputs[m]].update(found)
    want = {}
    for m, signature in inputs.items():
        u = int(hashlib.sha256(f"{signature}:42".encode()).hexdigest()[:8], 16) / 2**32
        drawn = "train" if u < 0.7 else "validation" if u < 0.85 else "test"
        most = max(("train", "validation", "test"), key=lambda s: votes[signature][s]) if votes[signature] else drawn
        want[m] = (min(known[m]), False) if len(known[m]) == 1 else (most, True)
    rows = spark.createDataFrame(list(inputs.items()), "material_id string, input_signature string")
    got = S.extend_splits(rows, spark.createDataFrame(labels, "material_id string, split string"))
    assert {r["material_id"]: (r["split"], r["is_new"]) for r in got.collect()} == want and {new for _, new in want.values()} == {True, False}
    again = S.extend_splits(rows, got.select("material_id", "split")).collect()
    assert {r["material_id"]: (r["split"], r["is_new"]) for r in again} == {m: (s, False) for m, (s, _) in want.items()}


def test_kfold_sizes(spark):
    rows = spark.createDataFrame([(f"m{i}",) for i in range(23)], "material_id string")
    folds = [r["fold"] for r in S.kfold_assign(rows, k=5).collect()]
    assert sorted({f: folds.count(f) for f in set(folds)}.values(), reverse=True) == [5, 5, 5, 4, 4]


def test_group_kfold_keeps_groups_together(spark):
    rng = random.Random(5)
    rows = [(f"m{i}", f"sig{rng.randint(0, 12)}") for i in range(120)]
    df = spark.createDataFrame(rows, "material_id string, input_signature string")
    out = S.group_kfold_assign(df, k=5).collect()
    assert len(out) == len(rows)
    by_sig = {}
    for r in out:
        by_sig.setdefault(r["input_signature"], set()).add(r["fold"])
    assert all(len(f) == 1 for f in by_sig.values())
    assert {f for fs in by_sig.values() for f in fs} == {1, 2, 3, 4, 5}


def test_keep_best_laws(spark):
    schema = ("run_id bigint, stage string, target string, model string, dataset_hash string, "
              "model_config_hash string, validation_rmse double, cv_validation_rmse_mean double, "
              "test_rmse double, train_rmse double, train_fraction double, training_seconds double, message string")
    rows = [
        (1, "holdout", "density", "ridge", "d", "c", 0.30, None, None, None, None, 2.0, None),
        (2, "holdout", "density", "ridge", "d", "c", 0.25, None, None, None, None, 5.0, None),
        (3, "holdout", "density", "ridge", "d", "c", 0.10, None, None, None, None, 1.0, "boom"),
        (4, "holdout", "density", "ridge", None, "c", None, None, None, None, 0.5, 1.0, None),
        (5, "holdout", "density", "ridge", None, "c", None, None, None, None, 1.0, 1.0, None),
    ]
    df = spark.createDataFrame(rows, schema)
    best = keep_best(df)
    got = sorted(r["run_id"] for r in best.collect())
    assert got == [2, 5]
    again = sorted(r["run_id"] for r in keep_best(best).collect())
    assert again == got
    worse = df.unionByName(spark.createDataFrame(
        [(9, "holdout", "density", "ridge", "d", "c", 0.9, None, None, None, None, 9.0, None)], schema))
    assert sorted(r["run_id"] for r in keep_best(worse).collect()) == got
