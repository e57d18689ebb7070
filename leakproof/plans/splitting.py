"""Jobs that split, fold and sample the benchmark rows by hashed rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.operators import splits as S
from leakproof.plans.quality import benchmark_rows, prepared, splits
from leakproof.session import fresh_path


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmark_rows(spark, data_dir).filter(F.col("split") == "train")


def split_70_15_15(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Reproducible 70/15/15 split of the prepared materials."""
    return S.split_70_15_15(prepared(spark, data_dir), seed)


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """k near-equal folds of the train rows."""
    return S.kfold_assign(_train(spark, data_dir), k, seed)


def group_kfold_assign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Signature-grouped folds of the train rows."""
    return S.group_kfold_assign(_train(spark, data_dir), k)


def fraction_samples(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Nested learning-curve samples of the train rows."""
    return S.fraction_samples(_train(spark, data_dir), seed=seed)


def stratified_sample(spark: SparkSession, data_dir: str, k: int = 24, seed: int = 42) -> DataFrame:
    """Up to k rows per split."""
    return S.stratified_sample(benchmark_rows(spark, data_dir), k, seed)


def pool_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Background and explain pools of validation rows."""
    val = benchmark_rows(spark, data_dir).filter(F.col("split") == "validation")
    return S.pool_sample(val, seed=seed)


def split_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored split attached to each prepared row."""
    return S.split_reuse(prepared(spark, data_dir), splits(spark, data_dir))


def extend_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """A split for every material that the stored file doesn't cover, written as a new split file.

    Materials that had two different labels are written beside it, with both.
    """
    out = fresh_path(spark, "extend_splits")
    S.extend_splits(benchmark_rows(spark, data_dir), splits(spark, data_dir)).write.parquet(f"{out}/assigned")
    assigned = spark.read.parquet(f"{out}/assigned")
    assigned.filter(F.size("labels") > 1).select("material_id", "labels").write.parquet(f"{out}/two_labels")
    assigned.select("material_id", "split").write.parquet(f"{out}/split_assignments")
    return assigned.drop("labels")
