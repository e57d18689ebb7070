"""The benchmark table every stage reads, and the rows it quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.functions.hashing import joined_signature
from leakproof.functions.text import has_bad_token
from leakproof.operators.imputation import TARGETS, fill_categoricals
from leakproof.sources.raw_export import require_columns

# Columns the prepared table must carry.
REQUIRED_COLUMNS = [
    "material_id", "node_tokens", "linker_tokens", "node_token_text", "linker_token_text",
    "point_group", "topology", "topology_missing", "density", "pld", "lcd",
]

# Split labels in their report order.
SPLIT_LABELS = ["train", "validation", "test"]
UNASSIGNED = "unassigned"

BENCHMARK_COLUMNS = [
    "material_id", "node_tokens", "linker_tokens", "node_text", "linker_text", "point_group",
    "topology", "topology_missing", "density", "pld", "lcd", "input_signature", "split",
]


def token_texts(df: DataFrame) -> DataFrame:
    """node_text / linker_text: stored token text, else the tokens joined by one space."""
    return df.withColumn("node_text", F.coalesce(F.col("node_token_text"), F.array_join("node_tokens", " "))) \
             .withColumn("linker_text", F.coalesce(F.col("linker_token_text"), F.array_join("linker_tokens", " ")))


def signature_column(null_as: str | None = None):
    return joined_signature([F.col("node_text"), F.col("linker_text"), F.col("point_group"), F.col("topology")],
                            null_as=null_as)


def split_labels(splits: DataFrame) -> DataFrame:
    """One row per material: its stored label when it has exactly one legal row, else unassigned."""
    per_id = splits.groupBy("material_id").agg(F.count(F.lit(1)).alias("__n"), F.first("split").alias("__label"))
    label = F.when((F.col("__n") == 1) & F.col("__label").isin(SPLIT_LABELS), F.col("__label")).otherwise(UNASSIGNED)
    return per_id.select("material_id", label.alias("split"))


def quarantine_reason(need_targets: bool = True):
    tokens_bad = lambda c: F.col(c).isNull() | (F.size(c) == 0) | has_bad_token(F.col(c))
    return (
        F.when(F.col("__id_rows") > 1, F.lit("repeated_id"))
        .when(F.lit(need_targets) & (F.col("density").isNull() | F.col("pld").isNull() | F.col("lcd").isNull()), F.lit("null_target"))
        .when(tokens_bad("node_tokens"), F.lit("bad_node_tokens"))
        .when(tokens_bad("linker_tokens"), F.lit("bad_linker_tokens"))
    )


def benchmark_table(prepared: DataFrame, splits: DataFrame, need_targets: bool = True) -> tuple[DataFrame, DataFrame]:
    """Validated benchmark rows and quarantined rows (with a reason).

    Exact copies count once; rows whose id still repeats, whose targets are
    null or whose token lists are empty or hold null-like items are
    quarantined.  Categoricals are filled, the flag repaired, token text
    rebuilt where null, input signatures added and the stored split attached
    (``unassigned`` when absent, repeated or illegal).  Without ``need_targets``
    a null target is no reason to leave a row out.
    """
    require_columns(prepared, REQUIRED_COLUMNS)
    base = prepared.select(*REQUIRED_COLUMNS).dropDuplicates()
    id_rows = base.groupBy("material_id").agg(F.count(F.lit(1)).alias("__id_rows"))
    flagged = base.join(id_rows, "material_id", "left").withColumn("reason", quarantine_reason(need_targets))
    quarantine = flagged.filter(F.col("reason").isNotNull()).drop("__id_rows")
    good = flagged.filter(F.col("reason").isNull()).drop("__id_rows", "reason")
    good = token_texts(fill_categoricals(good)).withColumn("input_signature", signature_column())
    table = good.join(split_labels(splits), "material_id", "left") \
        .withColumn("split", F.coalesce(F.col("split"), F.lit(UNASSIGNED)))
    return table.select(*BENCHMARK_COLUMNS), quarantine


def all_rows_with_signature(prepared: DataFrame) -> DataFrame:
    """Every prepared row (no quarantine) after the fill and the token-text rule, with signatures.

    Null signature parts are written as ``None``.
    """
    filled = token_texts(fill_categoricals(prepared))
    return filled.withColumn("input_signature", signature_column(null_as="None"))


def targets_long(df: DataFrame, id_cols=("material_id",), extra=()) -> DataFrame:
    """One row per (row, target) with the target's value as y."""
    stacked = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("y"))
                                  for t in TARGETS]))
    return df.select(*id_cols, *extra, stacked.alias("__t")).select(*id_cols, *extra, "__t.target", "__t.y")
