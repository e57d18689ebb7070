"""Readers for the benchmark's Parquet tables.

Every table lives as ``<data_dir>/<name>.parquet``.  Reads are lazy, so the
columns and filters a job uses are pruned and pushed into the Parquet scan by
Catalyst; no job reads a column it does not need.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of the benchmark and what they hold.
MATERIAL_RAW = "material_raw"                  # wide export, one row per exported record
MATERIAL_PREPARED = "material_prepared"        # encoded token table
SPLIT_ASSIGNMENTS = "split_assignments"        # stored split file
RUN_RESULTS = "run_results"                    # result store rows
PREDICTION_ROWS = "prediction_rows"            # long-form predictions
FEATURE_ATTRIBUTIONS = "feature_attributions"  # per-feature contributions
MODEL_CATALOG = "model_catalog"                # the benchmark's models


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy read of one table."""
    return spark.read.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame, columns) -> DataFrame:
    """Turn NaN into SQL NULL in the given double columns (pandas made no difference)."""
    for c in columns:
        df = df.withColumn(c, F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)))
    return df


def run_results(spark: SparkSession, data_dir: str, store: str | None = None, given: bool = True) -> DataFrame:
    """The result store table, plus the rows stages appended below ``store`` when one is given.

    Stage rows carry a subset of the store's columns; the rest are null.  Without ``given``
    only the appended rows count.
    """
    base = load(spark, data_dir, RUN_RESULTS)
    if not given:
        base = base.filter(F.lit(False))
    if store is None:
        return base
    try:
        extra = spark.read.option("mergeSchema", "true").parquet(f"{store.rstrip('/')}/*/*/store/*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return base  # nothing appended yet
    return base.unionByName(extra, allowMissingColumns=True)
