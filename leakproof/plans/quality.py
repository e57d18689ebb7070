"""Jobs over the prepared table: the benchmark table, its checks and profiles, hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.operators import benchmark as B
from leakproof.operators import identity as ID
from leakproof.operators import imputation as I
from leakproof.operators import profiling as P
from leakproof.operators import tokens as TK
from leakproof.operators import validation as V
from leakproof.operators.splits import group_kfold_assign
from leakproof.session import fresh_path
from leakproof.sources.raw_export import read_raw
from leakproof.sources.tables import MATERIAL_PREPARED, MODEL_CATALOG, PREDICTION_ROWS, SPLIT_ASSIGNMENTS, load


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, MATERIAL_PREPARED)


def splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SPLIT_ASSIGNMENTS)


def benchmark_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark table as a lazy plan (nothing written)."""
    table, _ = B.benchmark_table(prepared(spark, data_dir), splits(spark, data_dir))
    return table


def materialized_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark table written once to the shared folder (partitioned by split) and read back.

    Stages fit many models on it; reading the written table cuts the lineage
    so a lost executor recomputes from Parquet, not from the raw inputs.
    """
    out = fresh_path(spark, "benchmark_table")
    benchmark_rows(spark, data_dir).write.partitionBy("split").parquet(out)
    return spark.read.parquet(out).select(*B.BENCHMARK_COLUMNS)


def build_benchmark_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, fill, add signatures and splits; write quarantine and the table by split."""
    table, quarantine = B.benchmark_table(prepared(spark, data_dir), splits(spark, data_dir))
    out = fresh_path(spark, "build_benchmark_table")
    quarantine.write.parquet(f"{out}/quarantine")
    table.write.partitionBy("split").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table").select(*B.BENCHMARK_COLUMNS)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which required benchmark columns the prepared table lacks."""
    return V.check_schema(spark, prepared(spark, data_dir))


def check_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material ids on more than one prepared row."""
    return V.check_duplicate_ids(prepared(spark, data_dir))


def check_target_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing target values per target with example ids."""
    return V.check_target_nulls(spark, prepared(spark, data_dir))


def check_token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or empty token lists per column with example ids."""
    return V.check_token_lists(spark, prepared(spark, data_dir))


def check_token_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists holding blank or null-like items."""
    return V.check_token_values(prepared(spark, data_dir))


def check_split_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown, missing, repeated and illegally labelled rows of the split file."""
    return V.check_split_file(splits(spark, data_dir), prepared(spark, data_dir))


def check_group_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signatures on both sides of a group fold (empty when the folds are right)."""
    train = benchmark_rows(spark, data_dir).filter(F.col("split") == "train")
    return V.check_group_leakage(group_kfold_assign(train))


def negative_target_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative train target values that block the count model."""
    return V.negative_target_guard(spark, prepared(spark, data_dir), splits(spark, data_dir))


def impute_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentinel fill of the categoricals and a repaired flag."""
    return I.impute_categoricals(prepared(spark, data_dir))


def impute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values the fill changes per column and the flag's positives."""
    return I.impute_report(prepared(spark, data_dir))


def ensure_token_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token text rebuilt from the lists where missing, with a validity flag."""
    return I.ensure_token_text(prepared(spark, data_dir))


def input_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each material's model inputs."""
    return B.all_rows_with_signature(prepared(spark, data_dir)).select("material_id", "input_signature")


def dataset_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-free content hash of the benchmark table's model columns."""
    return ID.dataset_hash(benchmark_rows(spark, data_dir))


def split_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-free content hash of the split file."""
    return ID.split_hash(splits(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and repeated ids of the four input tables."""
    parts = [
        P.duplicate_counts(read_raw(spark, data_dir), "material_raw", ["material_id"]),
        P.duplicate_counts(prepared(spark, data_dir), "material_prepared", ["material_id"]),
        P.duplicate_counts(splits(spark, data_dir), "split_assignments", ["material_id"]),
        P.duplicate_counts(load(spark, data_dir, PREDICTION_ROWS), "prediction_rows",
                           ["stage", "target", "model", "fold", "role", "train_fraction", "material_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 values of each categorical input."""
    return P.value_counts(prepared(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, ids, signatures and target statistics as metric/value rows."""
    return P.dataset_summary(B.all_rows_with_signature(prepared(spark, data_dir)))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, ids and signatures per split label."""
    return P.split_summary(benchmark_rows(spark, data_dir), spark)


def encoding_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded and failed rows with relaxed and failed item totals."""
    return P.encoding_status(prepared(spark, data_dir))


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-list length statistics per side."""
    return P.token_length_profile(prepared(spark, data_dir))


def failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per failed structure string."""
    return TK.failure_rows(prepared(spark, data_dir))


def failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures by side and the ten most common errors."""
    return TK.failure_counts(TK.failure_rows(prepared(spark, data_dir)))


def relaxed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten materials by id that needed the relaxed grammar."""
    return TK.relaxed_examples(prepared(spark, data_dir))


# Reference SQL (DuckDB) for the prepared-table checks; the tests compare the jobs with it.
CHECK_DUPLICATE_IDS_SQL = """
SELECT material_id, count(*) AS n_rows, count(DISTINCT m) AS n_distinct_rows
FROM material_prepared AS m
GROUP BY material_id
HAVING count(*) > 1
"""

CHECK_TARGET_NULLS_SQL = """
WITH u AS (
  SELECT material_id, 'density' AS target, density AS v FROM material_prepared
  UNION ALL SELECT material_id, 'pld', pld FROM material_prepared
  UNION ALL SELECT material_id, 'lcd', lcd FROM material_prepared
)
SELECT target,
       count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_null,
       coalesce(list_slice(list_sort(list_distinct(
         list(material_id) FILTER (WHERE v IS NULL OR isnan(v)))), 1, 10), []) AS example_ids
FROM u
GROUP BY target
"""


def run_manifest(spark: SparkSession, data_dir: str, random_seed: int = 42) -> DataFrame:
    """What a benchmark run is made from, in one row, also written as one JSON object."""
    rows = benchmark_rows(spark, data_dir)
    sizes = rows.agg(F.count(F.lit(1)).alias("dataset_row_count"),
                     *[F.count_if(F.col("split") == s).alias(f"{s}_rows") for s in ("train", "validation", "test")])
    # Distinct names and versions of a fixed, small catalog.
    models = load(spark, data_dir, MODEL_CATALOG).agg(
        F.array_sort(F.collect_set(F.when(F.col("enabled"), F.col("name")))).alias("enabled_algorithms"),
        F.array_join(F.array_sort(F.collect_set("model_registry_version")), "|").alias("model_registry_version"))
    hashes = [d.select(F.col("digest_sum").cast("decimal(38,0)").alias(name)) for name, d in
              (("dataset_hash", ID.dataset_hash(rows)), ("split_hash", ID.split_hash(splits(spark, data_dir))))]
    # Each side is a single row.
    row = sizes.crossJoin(models).crossJoin(hashes[0]).crossJoin(hashes[1]).select(
        F.lit(random_seed).alias("random_seed"), "dataset_row_count", "dataset_hash", "split_hash", "train_rows", "validation_rows",
        "test_rows", "enabled_algorithms", "model_registry_version")
    out = fresh_path(spark, "run_manifest")
    row.write.json(out)
    return spark.read.schema(row.schema).json(out)
