"""Sequence inputs: token ids, padding and masks against a brute-force build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leakproof.operators import tokens as TK


def _brute(tokens, vocab: dict, L: int):
    ids = [vocab.get(t, 1) for t in (tokens or [])]
    return (ids + [0] * L)[:L], [i < min(len(ids), L) for i in range(L)]


def test_ids_padding_and_masks_on_built_rows(spark):
    rows = [
        ("a", ["[C]", "[O]", "[C]"], ["[N]"]),
        ("b", [], ["[C]", "[C]", "[C]", "[C]", "[C]", "[C]"]),  # empty node side, linker longer than L
        ("c", ["[Xx]", "[C]"], []),                                # a token absent from the vocabulary
        ("c", ["[Xx]", "[C]"], []),                                # a repeated row stays a row
    ]
    df = spark.createDataFrame(rows, "material_id string, node_tokens array<string>, linker_tokens array<string>")
    vocab_rows = [("<PAD>", 0, 0), ("<UNK>", 1, 0), (".", 2, 0), ("[C]", 3, 5), ("[N]", 4, 1), ("[O]", 5, 1)]
    vocab = spark.createDataFrame(vocab_rows, "token string, token_id int, n bigint")
    lengths = {"node": 4, "linker": 3}
    out = TK.numericalize_and_pad(df, vocab, lengths).collect()
    assert len(out) == len(rows)
    v = {t: i for t, i, _ in vocab_rows}
    for r in out:
        src = next(x for x in rows if x[0] == r["material_id"])
        assert (r["node_ids"], r["node_mask"]) == tuple(_brute(src[1], v, 4))
        assert (r["linker_ids"], r["linker_mask"]) == tuple(_brute(src[2], v, 3))


def test_numericalize_query_matches_brute_force(spark, mid_dir):
    from leakproof.plans.quality import benchmark_rows
    from leakproof.plans.sequences import chosen_lengths, numericalize_and_pad

    rows = benchmark_rows(spark, mid_dir)
    train = rows.filter(F.col("split") == "train")
    vocab = {r["token"]: r["token_id"] for r in TK.build_vocab(spark, train).collect()}
    lengths = chosen_lengths(TK.length_stats(train))
    src = {r["material_id"]: r for r in rows.select("material_id", "node_tokens", "linker_tokens").collect()}
    out = numericalize_and_pad(spark, mid_dir).collect()
    assert out and len(out) == rows.count()
    for r in out:
        s = src[r["material_id"]]
        assert (r["node_ids"], r["node_mask"]) == tuple(_brute(s["node_tokens"], vocab, lengths["node"]))
        assert (r["linker_ids"], r["linker_mask"]) == tuple(_brute(s["linker_tokens"], vocab, lengths["linker"]))


def test_token_drift_matches_brute_force(spark, mid_dir):
    from collections import Counter

    from leakproof.plans.quality import benchmark_rows
    from leakproof.plans.sequences import token_drift

    rows = benchmark_rows(spark, mid_dir).filter(F.col("split").isin("train", "validation", "test")) \
        .select("split", "node_tokens", "linker_tokens").collect()
    sizes = Counter(r["split"] for r in rows)
    want = {}
    for r in rows:
        for side, col in (("node", "node_tokens"), ("linker", "linker_tokens")):
            for t in set(r[col] or []) - {None}:
                want.setdefault((side, t), Counter())[r["split"]] += 1
    got = {(r["side"], r["token"]): r for r in token_drift(spark, mid_dir).collect()}
    assert set(got) == set(want)
    n_held = sizes["validation"] + sizes["test"]
    for key, c in want.items():
        g = got[key]
        assert (g["train_rows"], g["validation_rows"], g["test_rows"]) == (c["train"], c["validation"], c["test"])
        assert abs(g["train_share"] - c["train"] / sizes["train"]) < 1e-12
        assert abs(g["heldout_share"] - (c["validation"] + c["test"]) / n_held) < 1e-12
        assert g["unseen_in_train"] == (c["train"] == 0 and c["validation"] + c["test"] > 0)


def test_signature_overlap_matches_brute_force(spark, mid_dir):
    import math

    from leakproof.plans.evaluation import signature_overlap
    from leakproof.plans.quality import benchmark_rows
    from leakproof.sources.tables import PREDICTION_ROWS, load

    rows = {r["material_id"]: r for r in benchmark_rows(spark, mid_dir).select("material_id", "split", "input_signature").collect()}
    held = {}
    for p in load(spark, mid_dir, PREDICTION_ROWS).collect():
        if p["role"] in ("validation", "test") and p["material_id"] in rows:
            held.setdefault((p["stage"], p["target"], p["model"], p["role"], p["fold"], p["train_fraction"]), []).append(p)
    want = {}
    for run, predictions in held.items():
        out = {p["material_id"] for p in predictions}
        splits = ("train", "validation") if run[0] == "final_test" else ("train",)
        fitted = {r["input_signature"] for i, r in rows.items() if r["split"] in splits and (i not in out or r["split"] != "train")}
        for p in predictions:
            if p["y_pred"] is None or p["y_true"] is None or math.isnan(p["y_pred"]) or math.isnan(p["y_true"]):
                continue
            want.setdefault((*run[:4], rows[p["material_id"]]["input_signature"] in fitted), []).append(p["y_pred"] - p["y_true"])
    got = {(r["stage"], r["target"], r["model"], r["role"], r["seen_in_train"]): r
           for r in signature_overlap(spark, mid_dir).collect()}
    assert set(got) == set(want) and any(k[-1] for k in want)
    for key, errs in want.items():
        g = got[key]
        assert g["n"] == len(errs)
        # Relative bounds: a diverged model's errors reach 1e10 or more.
        assert g["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errs) / len(errs)), rel=1e-9, abs=1e-9)
        assert g["mae"] == pytest.approx(sum(abs(e) for e in errs) / len(errs), rel=1e-9, abs=1e-9)
