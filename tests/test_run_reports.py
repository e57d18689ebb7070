"""Model comparison, prediction intervals, refresh plan and manifest against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from leakproof.plans import evaluation, preparation, quality, results
from leakproof.sources.tables import MATERIAL_PREPARED, MATERIAL_RAW, PREDICTION_ROWS, load

finite = lambda x: x is not None and math.isfinite(x)


@pytest.fixture(scope="module")
def predictions(spark, mid_dir):
    return [r for r in load(spark, mid_dir, PREDICTION_ROWS).collect() if finite(r["y_true"]) and finite(r["y_pred"])]


def test_compare_models(spark, mid_dir, predictions):
    winner = {r["target"]: r["model"] for r in results.leaderboard(spark, mid_dir).collect() if r["rank"] == 1}
    errors = defaultdict(lambda: defaultdict(list))
    for r in predictions:
        if (r["stage"], r["role"]) == ("kfold", "validation"):
            errors[r["target"], r["model"]][r["material_id"]].append((r["y_pred"] - r["y_true"]) ** 2)
    want = {}
    for (target, model), own in errors.items():
        best = errors.get((target, winner.get(target)), {})
        if model != winner.get(target) and (shared := own.keys() & best.keys()):
            off = np.array([np.mean(own[m]) - np.mean(best[m]) for m in shared])
            want[target, model] = (winner[target], len(off), off.mean(), off.std(ddof=1) / len(off) ** 0.5 if len(off) > 1 else None, (off > 0).mean())
    got = {(r["target"], r["model"]): (r["winner"], r["n_materials"], r["mean_difference"], r["standard_error"], r["winner_better_share"])
           for r in evaluation.compare_models(spark, mid_dir).collect()}
    assert want and got.keys() == want.keys()
    for k in want:
        assert [v is None for v in got[k]] == [v is None for v in want[k]] and got[k][:2] == want[k][:2]
        assert [v or 0 for v in got[k][2:]] == pytest.approx([v or 0 for v in want[k][2:]], rel=1e-6)


@pytest.mark.parametrize("coverage", [90, 50, 99.9])
def test_prediction_intervals(spark, mid_dir, predictions, coverage):
    errors = defaultdict(list)
    for r in predictions:
        if (r["stage"], r["role"]) == ("kfold", "validation"):
            errors[r["target"], r["model"]].append(abs(r["y_pred"] - r["y_true"]))
    want = []
    for r in predictions:
        if (r["stage"], r["role"]) == ("final_test", "test"):
            own = sorted(errors.get((r["target"], r["model"]), []))
            k = math.ceil(coverage * (len(own) + 1) / 100)
            half = own[k - 1] if k <= len(own) else None
            want.append((r["target"], r["model"], r["material_id"], r["y_true"], r["y_pred"], half, half if half is None else abs(r["y_pred"] - r["y_true"]) <= half))
    got = [(r["target"], r["model"], r["material_id"], r["y_true"], r["y_pred"], r["half_width"], r["inside"])
           for r in evaluation.prediction_intervals(spark, mid_dir, coverage).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_plan_refresh(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lists = {(r["material_id"], i): r for i, r in enumerate(preparation.parse_list_literal(spark, data_dir).collect())}
    raw_rows = load(spark, data_dir, MATERIAL_RAW).collect()
    text = lambda v: None if v is None or v.strip(" ").lower() in ("", "nan", "none", "null", "-1") or v.startswith("__MISSING_") else v
    number = lambda v: v if finite(v) else None
    newest, new, old = {}, defaultdict(set), defaultdict(set)
    for r in raw_rows:
        newest[r["material_id"]] = max(newest.get(r["material_id"], r["exported_at"]), r["exported_at"])
    for r, p in zip(raw_rows, lists.values()):
        assert r["material_id"] == p["material_id"]
        if r["exported_at"] == newest[r["material_id"]]:
            new[r["material_id"]].add((tuple(p["node_smiles_list"]), tuple(p["linker_smiles_list"]), text(r["info_symmetry_pointgroup"]), text(r["info_topology"]),
                                       number(r["info_density"]), number(r["info_pld"]), number(r["info_lcd"])))
    for r in load(spark, data_dir, MATERIAL_PREPARED).collect():
        old[r["material_id"]].add((tuple(r["node_smiles_list"]), tuple(r["linker_smiles_list"]), text(r["point_group"]), text(r["topology"]),
                                   number(r["density"]), number(r["pld"]), number(r["lcd"])))
    want = {}
    for i in new.keys() | old.keys():
        a, b = new.get(i, set()), old.get(i, set())
        x, y = next(iter(a), None), next(iter(b), None)
        changed = [c for c, p, q in zip(preparation.COMPARED, x, y) if p != q] if x and y else []
        empty = x is not None and not (x[0] and x[1])
        action = ("conflict" if len(a) > 1 or len(b) > 1 else "unusable" if y is None and empty else "add" if y is None else "remove" if x is None or empty
                  else "encode" if set(changed) & set(preparation.COMPARED[:2]) else "update" if changed else "keep")
        want[i] = (action, changed if action in ("encode", "update") else [])
    got = {r["material_id"]: (r["action"], r["changed_columns"]) for r in preparation.plan_refresh(spark, data_dir).collect()}
    assert got == want and len({a for a, _ in want.values()}) > 2


def test_run_manifest(spark, mid_dir):
    row = quality.run_manifest(spark, mid_dir).collect()
    assert len(row) == 1
    rows = quality.benchmark_rows(spark, mid_dir).collect()
    assert row[0]["dataset_row_count"] == len(rows) and row[0]["train_rows"] == sum(r["split"] == "train" for r in rows)
    assert row[0]["dataset_hash"] == quality.dataset_hash(spark, mid_dir).first()["digest_sum"]
    assert row[0]["split_hash"] == quality.split_hash(spark, mid_dir).first()["digest_sum"]
    assert row[0]["enabled_algorithms"] == sorted(row[0]["enabled_algorithms"]) and "dummy_mean" not in row[0]["enabled_algorithms"]
