"""A refreshed prepared table equals a full run, encodes only new strings, and needs no second refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leakproof.functions.text import MOL_SEP
from leakproof.plans import preparation
from leakproof.sources.tables import MATERIAL_PREPARED, MATERIAL_RAW, load


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_only_new_strings_are_encoded(spark, request, tmp_path, folder):
    def marked(smiles):
        """Made up for the test: shows which strings were encoded anew; those with a 2 fail."""
        return ("failed", None, "made-up failure") if "2" in smiles else ("strict", f"[new:{len(smiles)}]", None)

    data_dir = request.getfixturevalue(folder)
    prepared = load(spark, data_dir, MATERIAL_PREPARED)
    # A string that no prepared row has, made up for the test, in the first raw list of some materials.
    raw = load(spark, data_dir, MATERIAL_RAW).withColumn("info_smiles_nodes", F.when(F.crc32("material_id") % 7 == 0, F.lit("['[Zn]O[Qq]', '[Qq]2']")).otherwise(F.col("info_smiles_nodes")))
    got = {r["material_id"]: r for r in preparation.refreshed(raw, prepared, str(tmp_path / "a"), encoder=marked).collect()}
    plan = {r["material_id"]: r for r in preparation._refresh_plan(raw, prepared).collect()}
    assert set(got) == {m for m, r in plan.items() if r["action"] in ("add", "encode", "update", "keep")}

    old, known = {}, {}
    for r in prepared.collect():
        old[r["material_id"]] = r
        for side in ("node", "linker"):
            failed = {f["smiles"] for f in r[f"{side}_failures"]}
            for s, code in zip([s for s in r[f"{side}_smiles_list"] if s not in failed], r[f"{side}_selfies_list"]):
                known[s] = min(known.get(s) or code, code)
            for s in failed:
                known.setdefault(s, None)
    tokens_of = lambda code: [t + "]" for t in code.split("]")[:-1]]
    seen_new = 0
    for m, r in got.items():
        for side in ("node", "linker"):
            c = f"{side}_smiles_list"
            if r["action"] == "add" or c in plan[m]["changed_columns"]:
                codes = [known[s] if s in known else marked(s)[1] for s in r[c]]
                seen_new += any(s not in known for s in r[c])
                want = []
                for code in filter(None, codes):
                    want += ([MOL_SEP] if want else []) + tokens_of(code)
                assert r[f"{side}_tokens"] == want and r[c] == plan[m]["new"][c]
            else:
                assert r[f"{side}_tokens"] == old[m][f"{side}_tokens"]
        assert r["point_group"] and r["topology"] and r["density"] == r["density"]
    assert seen_new
    assert {r["item"] for r in spark.read.parquet(str(tmp_path / "a/new_encodings")).collect()}.isdisjoint(known)

    table = spark.read.parquet(str(tmp_path / "a/table"))
    assert set(prepared.columns) <= set(table.columns)
    again = preparation.refreshed(raw, table.drop("action"), str(tmp_path / "b"), str(tmp_path / "a/encodings"), marked).collect()
    assert {r["material_id"] for r in again if r["action"] == "keep"} == set(got)
    assert spark.read.parquet(str(tmp_path / "b/new_encodings")).isEmpty()
