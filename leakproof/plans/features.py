"""Feature jobs: TF-IDF weights, one-hot indices, the named feature matrix and its scaling.

All definitions (vocabularies, document frequencies, categories, deviations)
come from the train rows of the benchmark table and are applied to every row.
The benchmark table is written once to the shared folder so the fitting and
applying branches read Parquet instead of recomputing the preparation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.operators import features as FE
from leakproof.plans.quality import materialized_benchmark
from leakproof.session import fresh_path


def _rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = materialized_benchmark(spark, data_dir)
    return rows, rows.filter(F.col("split") == "train")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row and side, L2-normalised TF-IDF weights of the train vocabulary (df >= 2)."""
    rows, fit = _rows(spark, data_dir)
    return FE.tfidf_weights(rows, fit.select("material_id"))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each row's point group and topology among the sorted train values; null when unseen."""
    rows, fit = _rows(spark, data_dir)
    return FE.one_hot_indices(rows, fit)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form matrix of non-zero named features; the feature name table is written beside it."""
    rows, fit = _rows(spark, data_dir)
    matrix, names = FE.feature_matrix(rows, fit)
    out = fresh_path(spark, "feature_matrix")
    names.write.parquet(f"{out}/feature_names")
    matrix.write.parquet(f"{out}/matrix")
    return spark.read.parquet(f"{out}/matrix")


def standardize_features(spark: SparkSession, data_dir: str, center: bool = False) -> DataFrame:
    """Matrix entries divided by each feature's population std over train rows, centred first if asked."""
    rows, fit = _rows(spark, data_dir)
    matrix, names = FE.feature_matrix(rows, fit)
    out = fresh_path(spark, "standardize_features")
    matrix.write.parquet(out)
    return FE.standardize_long(spark.read.parquet(out), fit.select("material_id"), center, names)
