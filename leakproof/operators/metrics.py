"""Error metrics as group aggregates over the long-form predictions table.

Every run is a group of ``prediction_rows``; all runs are scored in one job.
Sums, counts and averages combine map-side, so a model holding a large share
of the rows does not concentrate in one task; exact medians go through
``functions.quantiles``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakproof.functions.quantiles import exact_percentiles

# Columns that identify one run and role of the predictions table.
RUN_KEYS = ["stage", "target", "model", "fold", "role", "train_fraction"]
RUN_NO_ROLE = ["stage", "target", "model", "fold", "train_fraction"]

# Models of the baseline comparison.
BASELINE_MODELS = ["dummy_mean", "linear_regression", "ridge", "random_forest", "gradient_boosting"]


def valid_prediction(c: Column = None) -> Column:
    c = F.col("y_pred") if c is None else c
    return c.isNotNull() & ~F.isnan(c)


def metric_sums(pred: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: n, n_dropped, mae, rmse, r2 from sums that combine map-side."""
    ok = valid_prediction()
    e = F.when(ok, F.col("y_pred") - F.col("y_true"))
    y = F.when(ok, F.col("y_true"))
    agg = pred.groupBy(*keys).agg(
        F.count_if(ok).alias("n"),
        F.count_if(~ok).alias("n_dropped"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("__sse"),
        (F.var_pop(y) * F.count(y)).alias("__sst"),
    )
    r2 = F.when(F.col("__sst") > 0, F.lit(1.0) - F.col("__sse") / F.col("__sst"))
    return agg.withColumn("r2", r2).drop("__sse", "__sst")


def regression_metrics(pred: DataFrame) -> DataFrame:
    """n, n_dropped, mae, rmse, r2 and median absolute error per run and role."""
    sums = metric_sums(pred, RUN_KEYS)
    abs_err = pred.filter(valid_prediction()).select(*RUN_KEYS, F.abs(F.col("y_pred") - F.col("y_true")).alias("ae"))
    med = exact_percentiles(abs_err, RUN_KEYS, "ae", {"median_absolute_error": 0.5}) \
        .select(*[F.col(k).alias(f"__m_{k}") for k in RUN_KEYS], "median_absolute_error")
    cond = [F.col(k).eqNullSafe(F.col(f"__m_{k}")) for k in RUN_KEYS]
    return sums.join(med, cond, "left").select(*RUN_KEYS, "n", "n_dropped", "mae", "rmse", "r2",
                                               "median_absolute_error")


def fitting_role(stage: Column) -> Column:
    return F.when(stage == "final_test", F.lit("train_validation")).otherwise(F.lit("train"))


def heldout_role(stage: Column) -> Column:
    return F.when(stage == "final_test", F.lit("test")).otherwise(F.lit("validation"))


def normalized_rmse(pred: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """rmse / sample std of y_true over the run's fitting rows, per run and role."""
    metrics = metrics if metrics is not None else metric_sums(pred, RUN_KEYS)
    fit = pred.filter(F.col("role") == fitting_role(F.col("stage"))) \
        .groupBy(*RUN_NO_ROLE).agg(F.stddev_samp("y_true").alias("train_std"))
    cond = [metrics[k].eqNullSafe(fit[k]) for k in RUN_NO_ROLE]
    joined = metrics.join(fit, cond, "left")
    nr = F.when(fit["train_std"] != 0, metrics["rmse"] / fit["train_std"])
    return joined.select(*[metrics[k] for k in RUN_KEYS], fit["train_std"], nr.alias("normalized_rmse"))


def generalization_gaps(metrics: DataFrame) -> DataFrame:
    """r2 drop and rmse rise between the fitting and held-out role of each run."""
    fit = metrics.filter(F.col("role") == fitting_role(F.col("stage"))) \
        .select(*RUN_NO_ROLE, F.col("r2").alias("fit_r2"), F.col("rmse").alias("fit_rmse"))
    held = metrics.filter(F.col("role") == heldout_role(F.col("stage"))) \
        .select(*RUN_NO_ROLE, F.col("r2").alias("held_r2"), F.col("rmse").alias("held_rmse"))
    cond = [fit[k].eqNullSafe(held[k]) for k in RUN_NO_ROLE]
    j = fit.join(held, cond, "inner")
    return j.select(*[fit[k] for k in RUN_NO_ROLE], (F.col("fit_r2") - F.col("held_r2")).alias("r2_gap"),
                    (F.col("held_rmse") - F.col("fit_rmse")).alias("rmse_gap"))


def fold_std(c: str) -> Column:
    return F.when(F.count(c) == 1, F.lit(0.0)).otherwise(F.stddev_samp(c))


def cv_summary(metrics: DataFrame) -> DataFrame:
    """Fold mean and sample std (0 for one fold) of rmse, r2 and mae per CV run and role."""
    cv = metrics.filter(F.col("stage").isin("kfold", "groupkfold"))
    return cv.groupBy("stage", "target", "model", "role").agg(
        F.countDistinct("fold").cast("int").alias("fold_count"),
        F.avg("rmse").alias("rmse_mean"), fold_std("rmse").alias("rmse_std"),
        F.avg("r2").alias("r2_mean"), fold_std("r2").alias("r2_std"),
        F.avg("mae").alias("mae_mean"), fold_std("mae").alias("mae_std"),
    )


def final_test_rows(pred: DataFrame) -> DataFrame:
    return pred.filter((F.col("stage") == "final_test") & (F.col("role") == "test") & valid_prediction())


def parity_table(pred: DataFrame, bins: int = 50) -> DataFrame:
    """Counts on a bins x bins grid of actual vs predicted, shared bounds per final-test run."""
    rows = final_test_rows(pred)
    bounds = rows.groupBy("target", "model").agg(
        F.least(F.min("y_true"), F.min("y_pred")).alias("lo"),
        F.greatest(F.max("y_true"), F.max("y_pred")).alias("hi"))
    j = rows.join(F.broadcast(bounds), ["target", "model"])

    def bin_of(v):
        span = F.col("hi") - F.col("lo")
        return F.when(span == 0, F.lit(0)).otherwise(
            F.least(F.lit(bins - 1), F.floor(F.lit(float(bins)) * (v - F.col("lo")) / span))).cast("int")

    return j.groupBy("target", "model", "lo", "hi", bin_of(F.col("y_true")).alias("true_bin"),
                     bin_of(F.col("y_pred")).alias("pred_bin")).agg(F.count(F.lit(1)).alias("n"))


def residual_histogram(pred: DataFrame, bins: int = 40) -> DataFrame:
    """Histogram of actual minus predicted per final-test run, with mean prediction per bin."""
    rows = final_test_rows(pred).withColumn("residual", F.col("y_true") - F.col("y_pred"))
    bounds = rows.groupBy("target", "model").agg(F.min("residual").alias("lo"), F.max("residual").alias("hi"))
    j = rows.join(F.broadcast(bounds), ["target", "model"])
    span = F.col("hi") - F.col("lo")
    b = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.floor(F.lit(float(bins)) * (F.col("residual") - F.col("lo")) / span))).cast("int")
    return j.groupBy("target", "model", "lo", "hi", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("y_pred").alias("mean_predicted"))


def learning_curve_table(metrics: DataFrame) -> DataFrame:
    """Train and validation rmse per fraction, with the fraction's step within (target, model)."""
    lc = metrics.filter(F.col("stage") == "learning_curve")
    per = lc.groupBy("target", "model", "train_fraction").agg(
        F.max(F.when(F.col("role") == "train", F.col("rmse"))).alias("train_rmse"),
        F.max(F.when(F.col("role") == "validation", F.col("rmse"))).alias("validation_rmse"))
    step = F.row_number().over(Window.partitionBy("target", "model").orderBy(F.col("train_fraction").asc_nulls_last()))
    return per.select("target", "model", "train_fraction", step.cast("int").alias("step"), "train_rmse",
                      "validation_rmse")


def baseline_table(metrics: DataFrame) -> DataFrame:
    """Validation metrics of the baseline models per target, numbered in report order."""
    rows = metrics.filter((F.col("stage") == "holdout") & (F.col("role") == "validation")
                          & F.col("model").isin(BASELINE_MODELS))
    # Small by construction: at most targets x 5 models (x folds/fractions, which holdout has none of).
    w = Window.orderBy(F.col("target").asc_nulls_last(), F.col("rmse").asc_nulls_last(), F.col("model"))
    return rows.select("target", "model", "n", "mae", "rmse", "r2", F.row_number().over(w).cast("int").alias("sort_no"))


def approx_distinct_materials(pred: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct-material estimate per stage, model and role."""
    return pred.groupBy("stage", "model", "role").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("material_id", rsd).alias("approx_materials"))


def approx_error_quantiles(pred: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based q50/q90/q99 of |error| per target, model and role (rank error < 1 %)."""
    ae = F.abs(F.col("y_pred") - F.col("y_true"))
    q = F.percentile_approx(ae, [0.5, 0.9, 0.99], accuracy)
    return pred.filter(valid_prediction()).groupBy("target", "model", "role").agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")
    ).select("target", "model", "role", "n", F.col("__q")[0].alias("q50"), F.col("__q")[1].alias("q90"),
             F.col("__q")[2].alias("q99"))
