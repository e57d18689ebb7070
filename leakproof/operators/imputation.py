"""Missing-data handling: categorical fill, flag repair, token text and policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.functions.text import (
    MISSING_LINKER_SMILES,
    MISSING_NODE_SMILES,
    MISSING_POINT_GROUP,
    MISSING_TOPOLOGY,
    is_missing_text,
)

TARGETS = ["density", "pld", "lcd"]
POLICIES = ["strict", "main", "full"]


def repaired_flag(topology, flag):
    """1 where topology is missing, else the stored flag with null as 0, clipped to 0..1."""
    stored = F.least(F.greatest(F.coalesce(flag.cast("int"), F.lit(0)), F.lit(0)), F.lit(1))
    return F.when(is_missing_text(topology), F.lit(1)).otherwise(stored).cast("int")


def fill_categoricals(df: DataFrame) -> DataFrame:
    """Fill point_group/topology with sentinels and repair topology_missing in place.

    A missing topology_missing column is created.  Targets are never touched.
    Running it twice changes nothing: sentinels are not missing text.
    """
    flag = F.col("topology_missing") if "topology_missing" in df.columns else F.lit(None)
    return (
        df.withColumn("topology_missing", repaired_flag(F.col("topology"), flag))
        .withColumn("point_group", F.when(is_missing_text(F.col("point_group")), F.lit(MISSING_POINT_GROUP))
                    .otherwise(F.col("point_group")))
        .withColumn("topology", F.when(is_missing_text(F.col("topology")), F.lit(MISSING_TOPOLOGY))
                    .otherwise(F.col("topology")))
    )


def impute_categoricals(prepared: DataFrame) -> DataFrame:
    return fill_categoricals(prepared).select(
        "material_id", "point_group", "topology", "topology_missing", *TARGETS
    )


def impute_report(prepared: DataFrame) -> DataFrame:
    """Per column: values the fill changes and the flag's positives after it; one pass."""
    pg, topo, flag = F.col("point_group"), F.col("topology"), F.col("topology_missing")
    new_flag = repaired_flag(topo, flag)
    changed_flag = flag.isNull() | (flag.cast("int") != new_flag)
    row = prepared.agg(
        F.count_if(is_missing_text(pg)).alias("pg"),
        F.count_if(is_missing_text(topo)).alias("topo"),
        F.count_if(changed_flag).alias("flag"),
        F.count_if(new_flag == 1).alias("pos"),
    )
    return row.select(F.inline(F.array(
        F.struct(F.lit("point_group").alias("column_name"), F.col("pg").alias("n_filled"),
                 F.lit(None).cast("bigint").alias("n_positive"), F.lit(False).alias("created")),
        F.struct(F.lit("topology").alias("column_name"), F.col("topo").alias("n_filled"),
                 F.lit(None).cast("bigint").alias("n_positive"), F.lit(False).alias("created")),
        F.struct(F.lit("topology_missing").alias("column_name"), F.col("flag").alias("n_filled"),
                 F.col("pos").alias("n_positive"), F.lit(False).alias("created")),
    )))


def ensure_token_text(prepared: DataFrame) -> DataFrame:
    """Token text from the stored text, else rebuilt from the token list."""
    node = F.coalesce(F.col("node_token_text"), F.array_join(F.col("node_tokens"), " "))
    linker = F.coalesce(F.col("linker_token_text"), F.array_join(F.col("linker_tokens"), " "))
    ok = node.isNotNull() & linker.isNotNull() & (F.trim(node) != "") & (F.trim(linker) != "")
    rebuilt = F.col("node_token_text").isNull().cast("int") + F.col("linker_token_text").isNull().cast("int")
    return prepared.select(
        "material_id", node.alias("node_text"), linker.alias("linker_text"),
        ok.alias("text_ok"), rebuilt.cast("int").alias("rebuilt"),
    )


def policy_filter(policy: str):
    missing = {c: is_missing_text(F.col(c)) for c in ("smiles_nodes", "smiles_linkers", "point_group", "topology")}
    if policy == "strict":
        return ~(missing["smiles_nodes"] | missing["smiles_linkers"] | missing["point_group"] | missing["topology"])
    if policy == "main":
        return ~(missing["smiles_nodes"] | missing["smiles_linkers"])
    if policy == "full":
        return F.lit(True)
    raise ValueError(f"unknown missing-data policy {policy!r}; expected one of {POLICIES}")


def apply_missing_policy(renamed: DataFrame, policy: str = "main") -> DataFrame:
    """Keep the rows a policy allows, flag missing topology and fill what it keeps."""
    kept = renamed.filter(policy_filter(policy))
    topo_missing = is_missing_text(F.col("topology"))
    out = kept.withColumn("topology_missing", topo_missing.cast("int")).withColumn(
        "topology", F.when(topo_missing, F.lit(MISSING_TOPOLOGY)).otherwise(F.col("topology")))
    if policy == "full":
        for col, sentinel in (("smiles_nodes", MISSING_NODE_SMILES), ("smiles_linkers", MISSING_LINKER_SMILES),
                              ("point_group", MISSING_POINT_GROUP)):
            out = out.withColumn(col, F.when(is_missing_text(F.col(col)), F.lit(sentinel)).otherwise(F.col(col)))
    return out.select("material_id", "smiles_nodes", "smiles_linkers", "point_group", "topology",
                      "topology_missing", *TARGETS)


def missing_policy_summary(raw: DataFrame) -> DataFrame:
    """Rows kept by each policy, in one pass over the raw export."""
    m = {c: is_missing_text(F.col(c)) for c in
         ("info_smiles_nodes", "info_smiles_linkers", "info_symmetry_pointgroup", "info_topology")}
    strict = ~(m["info_smiles_nodes"] | m["info_smiles_linkers"] | m["info_symmetry_pointgroup"] | m["info_topology"])
    main = ~(m["info_smiles_nodes"] | m["info_smiles_linkers"])
    row = raw.agg(F.count_if(strict).alias("strict"), F.count_if(main).alias("main"),
                  F.count(F.lit(1)).alias("full"))
    pct = lambda c: F.round(F.try_divide(F.lit(100.0) * F.col(c), F.col("full")), 2)
    return row.select(F.inline(F.array(
        F.struct(F.lit("strict").alias("policy"), F.col("strict").alias("rows"), pct("strict").alias("retained_pct")),
        F.struct(F.lit("main").alias("policy"), F.col("main").alias("rows"), pct("main").alias("retained_pct")),
        F.struct(F.lit("full").alias("policy"), F.col("full").alias("rows"), pct("full").alias("retained_pct")),
    )))
