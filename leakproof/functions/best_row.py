"""Ordering that picks the best row of a run identity in the result store.

Best row: a row without an error message first; then the smaller of the first
present metric among validation RMSE, CV validation RMSE mean, test RMSE and
train RMSE, or, for rows without any, the larger training fraction (missing
everything sorts last); then the shorter training time (missing last); then the
smaller run id so the choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns that identify one run in the result store.
RUN_IDENTITY = ["stage", "target", "model", "dataset_hash", "model_config_hash"]

# Metric columns tried in order when scoring a row.
SCORE_METRICS = ["validation_rmse", "cv_validation_rmse_mean", "test_rmse", "train_rmse"]


def _present(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return F.lit(None).cast("double")
    c = F.col(name).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def success_score(df: DataFrame) -> Column:
    """Smaller is better; null when no metric and no fraction is present."""
    parts = [_present(df, m) for m in SCORE_METRICS] + [-_present(df, "train_fraction")]
    return F.coalesce(*parts)


def best_row_order(df: DataFrame) -> list[Column]:
    failed = F.col("message").isNotNull() if "message" in df.columns else F.lit(False)
    seconds = _present(df, "training_seconds")
    return [failed.asc(), success_score(df).asc_nulls_last(), seconds.asc_nulls_last(), F.col("run_id").asc()]


def best_row_key(df: DataFrame) -> Column:
    """A struct whose minimum is the best row (null sorts are made explicit)."""
    failed = F.col("message").isNotNull() if "message" in df.columns else F.lit(False)
    score = success_score(df)
    seconds = _present(df, "training_seconds")
    return F.struct(
        failed.alias("k1"), score.isNull().alias("k2"), score.alias("k3"),
        seconds.isNull().alias("k4"), seconds.alias("k5"), F.col("run_id").alias("k6"),
    )


def keep_best(df: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """One best row per identity (null identity parts compare equal).

    Written as ``min(struct(key, row))`` per group rather than a window: the
    aggregate combines map-side, so an identity holding a large share of the
    rows never lands in a single task whole.
    """
    identity = identity or RUN_IDENTITY
    cols = df.columns
    packed = F.struct(best_row_key(df).alias("key"), F.struct(*[F.col(c) for c in cols]).alias("row"))
    best = df.groupBy(*identity).agg(F.min(packed).alias("__best"))
    return best.select(*[F.col(f"__best.row.{c}").alias(c) for c in cols])
