"""Jobs over the long-form predictions table: metrics, CV summaries and plot feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakproof.functions.quantiles import exact_percentiles
from leakproof.operators import metrics as M
from leakproof.plans.results import leaderboard_frame
from leakproof.session import fresh_path
from leakproof.sources.tables import MATERIAL_PREPARED, PREDICTION_ROWS, load


def _pred(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, PREDICTION_ROWS)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """mae, rmse, r2 and median absolute error of every run and role in one job."""
    return M.regression_metrics(_pred(spark, data_dir))


def error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of every stage, target, model and role within each point group and each topology.

    Shows where models fail: per category value the row count, mae, rmse and
    the rmse relative to the same run's rmse over all its rows.  Categories
    come from the prepared table, one row per material (the smallest value
    when a material id repeats), joined on the material id; a missing
    category is its own group.  Sums and counts combine map-side, so a
    category holding most rows is never gathered in one task.
    """
    cats = load(spark, data_dir, MATERIAL_PREPARED).groupBy("material_id").agg(
        F.min("point_group").alias("point_group"), F.min("topology").alias("topology"))
    ok = F.col("y_pred").isNotNull() & ~F.isnan("y_pred") & F.col("y_true").isNotNull() & ~F.isnan("y_true")
    pred = _pred(spark, data_dir).filter(ok).select(
        "stage", "target", "model", "role", "material_id", (F.col("y_pred") - F.col("y_true")).alias("e"))
    both = pred.join(cats, "material_id")
    long = both.select("stage", "target", "model", "role", "e", F.explode(F.array(
        F.struct(F.lit("point_group").alias("category"), F.col("point_group").alias("value")),
        F.struct(F.lit("topology").alias("category"), F.col("topology").alias("value")))).alias("c")) \
        .select("stage", "target", "model", "role", "c.category", "c.value", "e")
    g = long.groupBy("stage", "target", "model", "role", "category", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("e")).alias("mae"), F.sum(F.col("e") * F.col("e")).alias("sse"))
    run = Window.partitionBy("stage", "target", "model", "role", "category")
    run_rmse = F.sqrt(F.sum("sse").over(run) / F.sum("n").over(run))
    rmse = F.sqrt(F.col("sse") / F.col("n"))
    return g.select("stage", "target", "model", "role", "category", "value", "n", "mae", rmse.alias("rmse"),
                    F.when(run_rmse > 0, rmse / run_rmse).alias("rmse_ratio"))


def fold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each model's per-fold validation rmse rank across the k-fold and group k-fold stages.

    Within every (stage, target, fold) the models are ranked by validation
    rmse (1 = best, ties share the lower rank); per target and model the job
    reports how many folds it was ranked in and the mean, sample std, best and
    worst rank, so a leader that wins on average but not fold by fold stands out.
    """
    m = M.regression_metrics(_pred(spark, data_dir)).filter(
        F.col("stage").isin("kfold", "groupkfold") & (F.col("role") == "validation") & F.col("rmse").isNotNull())
    fold = Window.partitionBy("stage", "target", "fold").orderBy("rmse")
    ranked = m.select("stage", "target", "model", "fold", F.rank().over(fold).alias("r"))
    return ranked.groupBy("target", "model").agg(
        F.count(F.lit(1)).alias("n_folds"), F.avg("r").alias("rank_mean"),
        F.coalesce(F.stddev_samp("r"), F.lit(0.0)).alias("rank_std"),
        F.min("r").alias("rank_best"), F.max("r").alias("rank_worst"))


def signature_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of rows whose inputs also occur in the run's fitting rows, against its other held-out rows.

    A held-out row with the same input signature as some fitting row is an easy
    case (near leakage).  Fitting rows are the train materials, for the final
    test the validation ones too, less those that the run's own fold holds out.
    Per stage, target, model and role the job gives row count, mae and rmse of
    both kinds.
    """
    from leakproof.plans.quality import benchmark_rows

    rows = benchmark_rows(spark, data_dir).groupBy("material_id").agg(
        F.min("input_signature").alias("signature"), F.min("split").alias("split"))
    fit_counts = rows.groupBy("signature").agg(F.count_if(F.col("split") == "train").alias("train"),
                                               F.count_if(F.col("split").isin("train", "validation")).alias("both"))
    ok = F.col("y_pred").isNotNull() & ~F.isnan("y_pred") & F.col("y_true").isNotNull() & ~F.isnan("y_true")
    run = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("stage", "target", "model", "role", "fold", "train_fraction")])
    held = _pred(spark, data_dir).filter(F.col("role").isin("validation", "test")).join(rows, "material_id").select(
        "stage", "target", "model", "role", run.alias("run"), "material_id", "signature", "split", ok.alias("ok"), (F.col("y_pred") - F.col("y_true")).alias("e"))
    own = held.groupBy("run", "signature").agg(F.countDistinct(F.when(F.col("split") == "train", F.col("material_id"))).alias("own"))
    fitted = F.when(F.col("stage") == "final_test", F.col("both")).otherwise(F.col("train"))
    return held.filter("ok").join(own, ["run", "signature"]).join(fit_counts, "signature") \
        .groupBy("stage", "target", "model", "role", (fitted > F.col("own")).alias("seen_in_train")).agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.abs("e")).alias("mae"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))


def normalized_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE over the sample std of the target on the run's fitting rows."""
    return M.normalized_rmse(_pred(spark, data_dir))


def generalization_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 drop and RMSE rise from fitting to held-out rows per run."""
    return M.generalization_gaps(M.metric_sums(_pred(spark, data_dir), M.RUN_KEYS))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold means and standard deviations of the CV stages."""
    return M.cv_summary(M.metric_sums(_pred(spark, data_dir), M.RUN_KEYS))


def parity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned actual-versus-predicted counts of each final-test run."""
    return M.parity_table(_pred(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual histogram of each final-test run."""
    return M.residual_histogram(_pred(spark, data_dir))


def learning_curve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation RMSE per training fraction."""
    return M.learning_curve_table(M.metric_sums(_pred(spark, data_dir), M.RUN_KEYS))


def baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout validation metrics of the five baseline models per target."""
    pred = _pred(spark, data_dir).filter((F.col("stage") == "holdout") & (F.col("role") == "validation")
                                         & F.col("model").isin(M.BASELINE_MODELS))
    return M.baseline_table(M.metric_sums(pred, M.RUN_KEYS))


def approx_distinct_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct materials per stage, model and role."""
    return M.approx_distinct_materials(_pred(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate absolute-error quantiles per target, model and role."""
    return M.approx_error_quantiles(_pred(spark, data_dir))


def winner_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction rows of each target's rank-1 model."""
    winners = leaderboard_frame(spark, data_dir).filter(F.col("rank") == 1).select("target", "model")
    # At most one winner per target: a handful of rows, safe to broadcast.
    return _pred(spark, data_dir).join(F.broadcast(winners), ["target", "model"], "left_semi")


def _finite(c: str) -> Column:
    return F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each target's winner really beats the other models in cross-validation.

    Models are compared on the materials that both have predicted as held-out
    rows, by the difference of their mean squared errors there: its mean, the
    standard error of that mean, and the share of materials where the winner is
    strictly better.  A mean difference within two standard errors is no proof.
    """
    winners = leaderboard_frame(spark, data_dir).filter(F.col("rank") == 1).select("target", F.col("model").alias("winner"))
    held = _pred(spark, data_dir).filter((F.col("stage") == "kfold") & (F.col("role") == "validation") & _finite("y_true") & _finite("y_pred"))
    errors = held.groupBy("target", "model", "material_id").agg(F.avg((F.col("y_pred") - F.col("y_true")) ** 2).alias("error"))
    # At most one winner per target.
    errors = errors.join(F.broadcast(winners), "target")
    best = errors.filter("model = winner").select("target", "material_id", F.col("error").alias("best"))
    both = errors.filter("model <> winner").join(best, ["target", "material_id"])
    off = F.col("error") - F.col("best")
    return both.groupBy("target", "model", "winner").agg(
        F.count(F.lit(1)).alias("n_materials"), F.avg(off).alias("mean_difference"),
        (F.stddev_samp(off) / F.sqrt(F.count(F.lit(1)))).alias("standard_error"),
        F.avg((F.col("best") < F.col("error")).cast("double")).alias("winner_better_share"))


def prediction_intervals(spark: SparkSession, data_dir: str, coverage: float = 90) -> DataFrame:
    """Final-test predictions with an interval that should hold the true value in ``coverage`` percent of cases.

    The half width is an order statistic of the same model's absolute errors on
    held-out rows of the cross-validation (split conformal prediction), null
    where there are too few of them.  The share of rows that do lie inside, per
    target and model, is written beside the job's other files.
    """
    pred = _pred(spark, data_dir).filter(_finite("y_true") & _finite("y_pred")).withColumn("error", F.abs(F.col("y_pred") - F.col("y_true")))
    widths = exact_percentiles(pred.filter((F.col("stage") == "kfold") & (F.col("role") == "validation")), ["target", "model"], "error",
                               {"half_width": lambda n: F.ceil(F.lit(float(coverage)) * (n + 1) / 100) - 1})
    # One row per target and model.
    rows = pred.filter((F.col("stage") == "final_test") & (F.col("role") == "test")) \
        .join(F.broadcast(widths.select("target", "model", "half_width")), ["target", "model"], "left")
    out = rows.select("target", "model", "material_id", "y_true", "y_pred", "half_width", (F.col("y_pred") - F.col("half_width")).alias("lower"),
                      (F.col("y_pred") + F.col("half_width")).alias("upper"), (F.col("error") <= F.col("half_width")).alias("inside"))
    out.groupBy("target", "model").agg(F.avg(F.col("inside").cast("double")).alias("share_inside")) \
        .write.parquet(fresh_path(spark, "interval_coverage"))
    return out


# Reference SQL (DuckDB, tables as views under their names) stating what the
# metric jobs return; the tests compare the Spark jobs with it.
REGRESSION_METRICS_SQL = """
WITH p AS (
  SELECT *, (y_pred IS NOT NULL AND NOT isnan(y_pred)) AS ok FROM prediction_rows
), v AS (
  SELECT stage, target, model, fold, role, train_fraction, ok,
         CASE WHEN ok THEN y_pred - y_true END AS e,
         CASE WHEN ok THEN y_true END AS y,
         avg(CASE WHEN ok THEN y_true END)
           OVER (PARTITION BY stage, target, model, fold, role, train_fraction) AS ybar
  FROM p
)
SELECT stage, target, model, fold, role, train_fraction,
       count(*) FILTER (WHERE ok) AS n,
       count(*) FILTER (WHERE NOT ok) AS n_dropped,
       avg(abs(e)) AS mae,
       sqrt(avg(e * e)) AS rmse,
       CASE WHEN sum((y - ybar) * (y - ybar)) > 0
            THEN 1 - sum(e * e) / sum((y - ybar) * (y - ybar)) END AS r2,
       median(abs(e)) AS median_absolute_error
FROM v
GROUP BY stage, target, model, fold, role, train_fraction
"""

CV_SUMMARY_SQL = f"""
WITH m AS ({REGRESSION_METRICS_SQL})
SELECT stage, target, model, role,
       CAST(count(DISTINCT fold) AS INTEGER) AS fold_count,
       avg(rmse) AS rmse_mean,
       CASE WHEN count(rmse) = 1 THEN 0.0 ELSE stddev_samp(rmse) END AS rmse_std,
       avg(r2) AS r2_mean,
       CASE WHEN count(r2) = 1 THEN 0.0 ELSE stddev_samp(r2) END AS r2_std,
       avg(mae) AS mae_mean,
       CASE WHEN count(mae) = 1 THEN 0.0 ELSE stddev_samp(mae) END AS mae_std
FROM m
WHERE stage IN ('kfold', 'groupkfold')
GROUP BY stage, target, model, role
"""

# Reference SQL (DuckDB) for error_by_category; the tests compare the job with it.
ERROR_BY_CATEGORY_SQL = """
WITH c AS (
  SELECT material_id, min(point_group) AS point_group, min(topology) AS topology
  FROM material_prepared GROUP BY material_id
), p AS (
  SELECT p.stage, p.target, p.model, p.role, p.y_pred - p.y_true AS e, c.point_group, c.topology
  FROM prediction_rows p JOIN c ON p.material_id = c.material_id
  WHERE p.y_pred IS NOT NULL AND NOT isnan(p.y_pred) AND p.y_true IS NOT NULL AND NOT isnan(p.y_true)
), u AS (
  SELECT stage, target, model, role, 'point_group' AS category, point_group AS value, e FROM p
  UNION ALL
  SELECT stage, target, model, role, 'topology' AS category, topology AS value, e FROM p
), g AS (
  SELECT stage, target, model, role, category, value, count(*) AS n, avg(abs(e)) AS mae, sum(e * e) AS sse
  FROM u GROUP BY stage, target, model, role, category, value
)
SELECT stage, target, model, role, category, value, n, mae, sqrt(sse / n) AS rmse,
       CASE WHEN sum(sse) OVER w > 0 THEN sqrt(sse / n) / sqrt(sum(sse) OVER w / sum(n) OVER w) END AS rmse_ratio
FROM g
WINDOW w AS (PARTITION BY stage, target, model, role, category)
"""

# Reference SQL (DuckDB) for fold_stability; the tests compare the job with it.
FOLD_STABILITY_SQL = f"""
WITH m AS ({REGRESSION_METRICS_SQL}), r AS (
  SELECT target, model, rank() OVER (PARTITION BY stage, target, fold ORDER BY rmse) AS r
  FROM m WHERE stage IN ('kfold', 'groupkfold') AND role = 'validation' AND rmse IS NOT NULL
)
SELECT target, model, count(*) AS n_folds, avg(r) AS rank_mean, coalesce(stddev_samp(r), 0.0) AS rank_std,
       min(r) AS rank_best, max(r) AS rank_worst
FROM r GROUP BY target, model
"""
