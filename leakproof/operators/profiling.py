"""Profiles of the raw export and the prepared table, each in one or two passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakproof.functions.quantiles import exact_percentiles
from leakproof.functions.text import is_missing_number
from leakproof.operators.benchmark import SPLIT_LABELS, UNASSIGNED
from leakproof.operators.imputation import TARGETS
from leakproof.sources.tables import nan_to_null

RAW_NUMERIC = ["info_density", "info_pld", "info_lcd", "info_natoms"]
RAW_PATTERN_COLUMNS = ["info_smiles_nodes", "info_smiles_linkers", "info_symmetry_pointgroup", "info_topology",
                       "info_density", "info_pld", "info_lcd"]


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return is_missing_number(col)
    return col.isNull()


def _stack(row: DataFrame, structs: list) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def null_profile(raw: DataFrame) -> DataFrame:
    """Type, nulls (NaN included), null percent and distinct non-null values per column."""
    aggs = []
    for c in raw.columns:
        col = F.col(c)
        is_float = isinstance(raw.schema[c].dataType, (T.DoubleType, T.FloatType))
        distinct_src = F.when(~F.isnan(col), col) if is_float else col
        aggs += [F.count_if(_missing(raw, c)).alias(f"n_{c}"), F.countDistinct(distinct_src).alias(f"d_{c}")]
    row = raw.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(raw.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"n_{c}").alias("n_null"),
                        F.try_divide(F.lit(100.0) * F.col(f"n_{c}"), F.col("__rows")).alias("null_pct"),
                        F.col(f"d_{c}").alias("n_distinct")) for c in raw.columns]
    return _stack(row, structs)


def unpivot_numbers(df: DataFrame, columns: list[str], name: str = "column_name") -> DataFrame:
    """(column_name, value) rows with NaN as null."""
    v = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in columns]))
    out = df.select(v.alias("__u")).select(f"__u.{name}", "__u.value")
    return nan_to_null(out, ["value"])


def describe_numeric(raw: DataFrame) -> DataFrame:
    """count, mean, sample std, min, quartiles, max and nulls per numeric column."""
    long = unpivot_numbers(raw, RAW_NUMERIC)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("n_null"))
    q = exact_percentiles(long, ["column_name"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    return basic.join(q, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max", "n_null")


def duplicate_counts(df: DataFrame, table_name: str, id_cols: list[str]) -> DataFrame:
    """Rows, fully repeated rows (nulls and NaN equal) and repeated ids of one table, in one job."""
    row = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(F.struct(*[F.col(c) for c in df.columns])).alias("__rows"),
                 F.countDistinct(F.struct(*[F.col(c) for c in id_cols])).alias("__ids"))
    return row.select(F.lit(table_name).alias("table_name"), "n_rows",
                      (F.col("n_rows") - F.col("__rows")).alias("duplicate_rows"),
                      (F.col("n_rows") - F.col("__ids")).alias("duplicate_ids"))


def value_counts(prepared: DataFrame, columns=("point_group", "topology"), k: int = 20) -> DataFrame:
    """Top k exact values (null is a value) with counts per categorical column."""
    long = prepared.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                                for c in columns])).alias("__u")).select("__u.*")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per distinct value of a categorical column: ranked per column.
    w = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("value").asc_nulls_first())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k) \
        .select("column_name", "rank", "value", "n_rows")


def missing_patterns(raw: DataFrame, k: int = 15) -> DataFrame:
    """The k most common null-flag combinations (NaN is null, text not trimmed)."""
    flags = [_missing(raw, c).alias(c.replace("info_", "", 1)) for c in RAW_PATTERN_COLUMNS]
    names = [c.replace("info_", "", 1) for c in RAW_PATTERN_COLUMNS]
    counts = raw.select(*flags).groupBy(*names).agg(F.count(F.lit(1)).alias("n_rows"))
    # At most 2^7 combinations, so a global order is cheap.
    order = [F.col("n_rows").desc()] + [F.col(n).desc() for n in names]
    return counts.orderBy(*order).limit(k)


def complete_cases(renamed: DataFrame) -> DataFrame:
    """Rows with no missing value per column set (null and NaN missing, text untrimmed)."""
    inputs = ["smiles_nodes", "smiles_linkers", "point_group", "topology"]
    miss = lambda cols: reduce(lambda a, b: a | b, [_missing(renamed, c) for c in cols])
    row = renamed.agg(F.count_if(~miss(inputs)).alias("i"), F.count_if(~miss(TARGETS)).alias("t"),
                      F.count_if(~miss(inputs + TARGETS)).alias("a"), F.count(F.lit(1)).alias("n"))
    return _stack(row, [
        F.struct(F.lit("inputs").alias("column_set"), F.col("i").alias("n_complete"), F.col("n").alias("n_rows")),
        F.struct(F.lit("targets").alias("column_set"), F.col("t").alias("n_complete"), F.col("n").alias("n_rows")),
        F.struct(F.lit("all").alias("column_set"), F.col("a").alias("n_complete"), F.col("n").alias("n_rows")),
    ])


def token_length_profile(prepared: DataFrame) -> DataFrame:
    """count, mean, std, min, percentiles and max of token-list lengths per side."""
    long = prepared.select(F.explode(F.array(
        F.struct(F.lit("node").alias("side"), F.when(F.col("node_tokens").isNotNull(), F.size("node_tokens")).alias("len")),
        F.struct(F.lit("linker").alias("side"),
                 F.when(F.col("linker_tokens").isNotNull(), F.size("linker_tokens")).alias("len")),
    )).alias("__u")).select("__u.side", F.col("__u.len").cast("double").alias("len"))
    basic = long.groupBy("side").agg(F.count("len").alias("count"), F.avg("len").alias("mean"),
                                     F.stddev_samp("len").alias("std"), F.min("len").alias("min"),
                                     F.max("len").alias("max"))
    qs = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    q = exact_percentiles(long, ["side"], "len", qs).drop("n")
    return basic.join(q, "side", "left").select("side", "count", "mean", "std", "min", *qs, "max")


def encoding_status(prepared: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("selfies_encoding_ok"), F.lit(False))
    return prepared.agg(
        F.count_if(ok).alias("n_ok"), F.count_if(~ok).alias("n_failed"),
        F.round(F.try_divide(F.lit(100.0) * F.count_if(ok), F.count(F.lit(1))), 2).alias("ok_pct"),
        F.sum("node_relaxed_count").cast("bigint").alias("node_relaxed"),
        F.sum("linker_relaxed_count").cast("bigint").alias("linker_relaxed"),
        F.sum("node_failed_count").cast("bigint").alias("node_failed"),
        F.sum("linker_failed_count").cast("bigint").alias("linker_failed"))


def dataset_summary(rows: DataFrame) -> DataFrame:
    """Metric/value rows over all prepared rows after fill, token text and signatures."""
    rows = nan_to_null(rows, TARGETS)
    aggs = [F.count(F.lit(1)).alias("row_count"), F.countDistinct("material_id").alias("unique_material_id"),
            F.countDistinct("input_signature").alias("unique_input_signatures")]
    for t in TARGETS:
        aggs += [F.count_if(F.col(t).isNull()).alias(f"{t}_missing"), F.avg(t).alias(f"{t}_mean"),
                 F.stddev_samp(t).alias(f"{t}_std")]
    row = rows.agg(*aggs).withColumn("duplicate_material_id", F.col("row_count") - F.col("unique_material_id"))
    order = ["row_count", "unique_material_id", "duplicate_material_id", "unique_input_signatures"] + \
        [f"{t}_{s}" for t in TARGETS for s in ("missing", "mean", "std")]
    return _stack(row, [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in order])


def split_summary(table: DataFrame, spark) -> DataFrame:
    """Rows, unique ids and unique signatures per split label, zeros for empty labels."""
    labels = spark.createDataFrame([(s, i + 1) for i, s in enumerate(SPLIT_LABELS + [UNASSIGNED])],
                                   "split string, order_no int")
    per = table.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                     F.countDistinct("material_id").alias("unique_material_id"),
                                     F.countDistinct("input_signature").alias("unique_input_signatures"))
    return labels.join(per, "split", "left").select(
        "split", "order_no", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ("rows", "unique_material_id", "unique_input_signatures")])
