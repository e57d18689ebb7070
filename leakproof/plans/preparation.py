"""Jobs over the raw export: reading, profiling, missing-data policies, preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.functions.text import MISSING_POINT_GROUP, MISSING_TOPOLOGY, is_missing_text
from leakproof.functions.text import parse_list_literal as parse_list
from leakproof.operators import imputation as I
from leakproof.operators import profiling as P
from leakproof.operators import tokens as TK
from leakproof.operators.encoding import Encoder, bracket_grammar_encoder, encode_items, stored_encodings
from leakproof.operators.encoding import encode_collection as encode_lists
from leakproof.session import fresh_path
from leakproof.sources.jsonl import PREPARED_SCHEMA, roundtrip_report, write_jsonl
from leakproof.sources.raw_export import latest_export as latest, read_raw, rename_raw
from leakproof.sources.tables import MATERIAL_PREPARED, load


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with a declared schema, benchmark columns under plain names."""
    return rename_raw(read_raw(spark, data_dir))


def latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest export of each material."""
    return latest(read_raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, null percent and distinct values of every raw column, most incomplete first."""
    return P.null_profile(read_raw(spark, data_dir)).orderBy(F.col("n_null").desc(), F.col("column_name"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max and nulls of the numeric raw columns."""
    return P.describe_numeric(read_raw(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most common combinations of missing raw inputs and targets."""
    return P.missing_patterns(read_raw(spark, data_dir))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with all inputs, all targets and both present."""
    return P.complete_cases(read_raw_export(spark, data_dir))


def missing_policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by the strict, main and full policies."""
    return I.missing_policy_summary(read_raw(spark, data_dir))


def apply_missing_policy(spark: SparkSession, data_dir: str, policy: str = "main") -> DataFrame:
    """Rows one policy keeps, flagged and filled; written as CSV with a header."""
    kept = I.apply_missing_policy(read_raw_export(spark, data_dir), policy)
    out = fresh_path(spark, f"missing_policy_{policy}")
    kept.write.option("header", True).csv(out)
    return kept


def parse_list_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure-string cells parsed into clean string arrays."""
    return TK.parse_structure_lists(read_raw(spark, data_dir))


def _side_lists(parsed: DataFrame) -> DataFrame:
    return parsed.select("material_id", F.explode(F.array(
        F.struct(F.lit("node").alias("side"), F.col("node_smiles_list").alias("items")),
        F.struct(F.lit("linker").alias("side"), F.col("linker_smiles_list").alias("items")),
    )).alias("__s")).select("material_id", "__s.side", "__s.items")


def encode_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodings, separator-joined tokens, counts and failures per material and side.

    Works on the latest export of each material so every material is encoded once.
    """
    parsed = TK.parse_structure_lists(latest(read_raw(spark, data_dir)))
    return encode_lists(_side_lists(parsed))


def prepared_from_raw(raw: DataFrame) -> DataFrame:
    """The prepared token table from the raw export (policy main on the latest export)."""
    renamed = rename_raw(latest(raw))
    kept = I.apply_missing_policy(renamed, "main")
    parsed = kept.select("*", parse_list(F.col("smiles_nodes")).alias("node_smiles_list"),
                         parse_list(F.col("smiles_linkers")).alias("linker_smiles_list"))
    enc = encode_lists(_side_lists(parsed))
    node = enc.filter(F.col("side") == "node").select(
        "material_id", F.col("selfies_list").alias("node_selfies_list"), F.col("tokens").alias("node_tokens"),
        F.col("relaxed_count").alias("node_relaxed_count"), F.col("failed_count").alias("node_failed_count"),
        F.col("failures").alias("node_failures"))
    linker = enc.filter(F.col("side") == "linker").select(
        "material_id", F.col("selfies_list").alias("linker_selfies_list"), F.col("tokens").alias("linker_tokens"),
        F.col("relaxed_count").alias("linker_relaxed_count"), F.col("failed_count").alias("linker_failed_count"),
        F.col("failures").alias("linker_failures"))
    j = parsed.join(node, "material_id").join(linker, "material_id")
    ok = (F.size("node_tokens") > 0) & (F.size("linker_tokens") > 0)
    return j.select(
        "material_id", "node_smiles_list", "linker_smiles_list", "node_selfies_list", "linker_selfies_list",
        "node_tokens", "linker_tokens", "node_relaxed_count", "node_failed_count", "linker_relaxed_count",
        "linker_failed_count", "node_failures", "linker_failures", ok.alias("selfies_encoding_ok"),
        F.array_join("node_tokens", " ").alias("node_token_text"),
        F.array_join("linker_tokens", " ").alias("linker_token_text"),
        "point_group", "topology", "topology_missing", "density", "pld", "lcd")


def prepare_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export -> prepared token table, written as JSON Lines and read back with its schema."""
    prepared = prepared_from_raw(read_raw(spark, data_dir))
    out = fresh_path(spark, "prepare_materials")
    write_jsonl(prepared, out)
    return spark.read.schema(PREPARED_SCHEMA).json(out)


def prepared_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared table as JSON Lines, read it back typed, and compare per column."""
    prepared = load(spark, data_dir, MATERIAL_PREPARED)
    out = fresh_path(spark, "prepared_roundtrip")
    write_jsonl(prepared, out)
    back = spark.read.schema(prepared.schema).json(out)
    return roundtrip_report(prepared, back)


# What a refresh compares, in the order in which changes are listed.
COMPARED = ["node_smiles_list", "linker_smiles_list", "point_group", "topology", "density", "pld", "lcd"]


def _comparable(df: DataFrame) -> DataFrame:
    """One row per material: its compared columns, missing values all null, and whether its rows differ in them."""
    text = lambda c: F.when(~is_missing_text(F.col(c)) & ~F.col(c).isin(MISSING_POINT_GROUP, MISSING_TOPOLOGY), F.col(c)).alias(c)
    number = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    values = F.struct(*COMPARED[:2], *map(text, COMPARED[2:4]), *map(number, COMPARED[4:]))
    return df.groupBy("material_id").agg(F.min(values).alias("row"), (~F.min(values).eqNullSafe(F.max(values))).alias("conflict"))


def _refresh_plan(raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """material_id, action, changed_columns, and the ``new`` values of the compared columns."""
    newest = raw.groupBy("material_id").agg(F.max("exported_at").alias("exported_at"))
    raw = raw.join(newest, ["material_id", "exported_at"]).select(
        "material_id", parse_list(F.col("info_smiles_nodes")).alias("node_smiles_list"), parse_list(F.col("info_smiles_linkers")).alias("linker_smiles_list"),
        F.col("info_symmetry_pointgroup").alias("point_group"), F.col("info_topology").alias("topology"),
        F.col("info_density").alias("density"), F.col("info_pld").alias("pld"), F.col("info_lcd").alias("lcd"))
    new = _comparable(raw).select("material_id", F.col("row").alias("new"), F.col("conflict").alias("new_conflict"))
    old = _comparable(prepared).select("material_id", F.col("row").alias("old"), F.col("conflict").alias("old_conflict"))
    both = new.join(old, "material_id", "full_outer")
    changed = F.filter(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in COMPARED]), lambda c: c.isNotNull())
    no_list = (F.size("new.node_smiles_list") == 0) | (F.size("new.linker_smiles_list") == 0)
    action = F.when(F.coalesce("new_conflict", F.lit(False)) | F.coalesce("old_conflict", F.lit(False)), "conflict") \
        .when(F.col("old").isNull() & no_list, "unusable").when(F.col("old").isNull(), "add").when(F.col("new").isNull() | no_list, "remove") \
        .when(F.arrays_overlap(changed, F.array(*map(F.lit, COMPARED[:2]))), "encode").when(F.size(changed) > 0, "update").otherwise("keep")
    return both.select("material_id", action.alias("action"), changed.alias("changed"), "new").select(
        "material_id", "action", F.when(F.col("action").isin("encode", "update"), F.col("changed")).otherwise(F.array().cast("array<string>")).alias("changed_columns"), "new")


def plan_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to do about each material, after a new export, so that only what changed is encoded again."""
    return _refresh_plan(read_raw(spark, data_dir), load(spark, data_dir, MATERIAL_PREPARED)).drop("new")


def refresh_materials(spark: SparkSession, data_dir: str, out: str | None = None, encodings: str | None = None,
                      encoder: Encoder = bracket_grammar_encoder) -> DataFrame:
    """The prepared table after a new export, as ``plan_refresh`` plans it; only new structure strings are encoded.

    Below ``out`` (by default a new folder) go the new prepared table (``table``), the materials that left
    it with the reason (``left_out``), the strings encoded now (``new_encodings``) and all that are known
    (``encodings``).  Give the last folder as ``encodings`` to the next run, and it won't encode again what
    the table no longer holds.
    """
    return refreshed(read_raw(spark, data_dir), load(spark, data_dir, MATERIAL_PREPARED), out or fresh_path(spark, "refresh_materials"), encodings, encoder)


def refreshed(raw: DataFrame, prepared: DataFrame, out: str, encodings: str | None = None, encoder: Encoder = bracket_grammar_encoder) -> DataFrame:
    spark, columns = raw.sparkSession, PREPARED_SCHEMA.fieldNames()
    _refresh_plan(raw, prepared).write.parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    stays = F.col("action").isin("add", "encode", "update", "keep")
    plan.filter(~stays).select("material_id", "action").write.parquet(f"{out}/left_out")
    is_new = lambda c: (F.col("action") == "add") | F.array_contains("changed_columns", c)

    # The strings to encode, and what is already known about them.
    sides = [F.when(is_new(f"{side}_smiles_list"), F.struct(F.lit(side).alias("side"), F.col(f"new.{side}_smiles_list").alias("items"))) for side in ("node", "linker")]
    lists = plan.filter(stays).select("material_id", F.explode(F.array_compact(F.array(*sides))).alias("s")).select("material_id", "s.*")
    known = stored_encodings(prepared)
    if encodings is not None:
        earlier = spark.read.schema(known.schema).parquet(encodings)
        known = known.unionByName(earlier.join(known, "item", "left_anti").dropDuplicates(["item"]))
    items = lists.select(F.explode("items").alias("item")).distinct()
    encode_items(items.join(known, "item", "left_anti"), encoder).write.parquet(f"{out}/new_encodings")
    known.unionByName(spark.read.schema(known.schema).parquet(f"{out}/new_encodings")).write.parquet(f"{out}/encodings")
    done = encode_lists(lists, codes=spark.read.schema(known.schema).parquet(f"{out}/encodings"))

    old = prepared.groupBy("material_id").agg(F.min(F.struct(*columns)).alias("old"))
    rows = plan.filter(stays).join(old, "material_id", "left")
    for side in ("node", "linker"):
        rows = rows.join(done.filter(F.col("side") == side).select("material_id", F.struct(
            F.col("selfies_list").alias(f"{side}_selfies_list"), F.col("tokens").alias(f"{side}_tokens"), F.array_join("tokens", " ").alias(f"{side}_token_text"),
            F.col("relaxed_count").alias(f"{side}_relaxed_count"), F.col("failed_count").alias(f"{side}_failed_count"),
            F.col("failures").alias(f"{side}_failures")).alias(side)), "material_id", "left")
    current = {c: F.when(is_new(c), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")) for c in COMPARED}
    encoded = lambda side, c: F.when(F.col(side).isNotNull(), F.col(f"{side}.{c}")).otherwise(F.col(f"old.{c}"))
    current |= {c: encoded(c.split("_")[0], c) for c in columns if c.startswith(("node_", "linker_")) and c not in COMPARED}
    for c, sentinel in (("point_group", MISSING_POINT_GROUP), ("topology", MISSING_TOPOLOGY)):
        current[c] = F.when(is_missing_text(current[c]), sentinel).otherwise(current[c])
    current |= {c: F.when(~F.isnan(current[c]), current[c]) for c in COMPARED[4:]}
    current["topology_missing"] = F.when(is_new("topology"), (current["topology"] == MISSING_TOPOLOGY).cast("int")).otherwise(F.col("old.topology_missing"))
    current["selfies_encoding_ok"] = (F.size(current["node_tokens"]) > 0) & (F.size(current["linker_tokens"]) > 0)
    rows.select("action", "material_id", *[current[c].alias(c) for c in columns if c != "material_id"]).write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table").select("material_id", "action", "node_smiles_list", "linker_smiles_list", "node_tokens", "linker_tokens", *COMPARED[2:])
