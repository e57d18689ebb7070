"""Result-store logic: dedup, resume bookkeeping, leaderboards and reports.

The store holds one row per attempt of a run.  Everything here is a plain
aggregate, join or small window over it; per-target windows rank at most the
catalog's models, so they never grow with the predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakproof.functions.best_row import RUN_IDENTITY, keep_best

TARGETS = ["density", "pld", "lcd"]
PLANNED_STAGES = ["holdout", "kfold"]
STAGES = ["holdout", "kfold", "groupkfold", "learning_curve", "final_test"]


def most_frequent(df: DataFrame, column: str):
    """Most frequent non-null value of a column, ties by the smaller value (a scalar parameter)."""
    row = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc()).limit(1).collect())
    return row[0][0] if row else None


def dedup_best_run(results: DataFrame) -> DataFrame:
    return keep_best(results, RUN_IDENTITY)


def _current_match(results: DataFrame, catalog: DataFrame, dataset_hash: str | None) -> DataFrame:
    """Successful rows of enabled models that match the current hashes or are legacy."""
    enabled = catalog.filter(F.col("enabled")).select(F.col("name").alias("model"),
                                                      F.col("model_config_hash").alias("__current_cfg"))
    ok = results.filter(F.col("message").isNull())
    # The catalog is a fixed, small table: one row per benchmark model.
    j = ok.join(F.broadcast(enabled), "model", "inner")
    exact = (F.col("dataset_hash") == F.lit(dataset_hash)) & (F.col("model_config_hash") == F.col("__current_cfg"))
    legacy = F.col("dataset_hash").isNull() | F.col("model_config_hash").isNull()
    return j.withColumn("__exact", F.coalesce(exact, F.lit(False))).filter(F.col("__exact") | legacy)


def completed_runs(results: DataFrame, catalog: DataFrame, dataset_hash: str | None) -> DataFrame:
    m = _current_match(results, catalog, dataset_hash)
    return m.groupBy("stage", "target", "model").agg(
        F.when(F.max(F.col("__exact").cast("int")) == 1, F.lit("exact")).otherwise(F.lit("legacy")).alias("how"))


def remaining_runs(spark: SparkSession, results: DataFrame, catalog: DataFrame, dataset_hash: str | None,
                   stages=None, targets=None) -> DataFrame:
    """Planned (stage, target, enabled model) grid minus completed runs."""
    stages = stages or PLANNED_STAGES
    targets = targets or TARGETS
    models = catalog.filter(F.col("enabled")).select(F.col("name").alias("model"))
    grid = models.select(
        F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage"), "model"
    ).select("stage", F.explode(F.array(*[F.lit(t) for t in targets])).alias("target"), "model")
    done = completed_runs(results, catalog, dataset_hash).select("stage", "target", "model")
    return grid.join(done, ["stage", "target", "model"], "left_anti")


def current_results(results: DataFrame, catalog: DataFrame, dataset_hash: str | None, stage: str = "kfold") -> DataFrame:
    """Best current (or legacy) row per (target, model) of one stage."""
    m = _current_match(results.filter(F.col("stage") == stage), catalog, dataset_hash).drop("__exact", "__current_cfg")
    return keep_best(m, ["target", "model"])


def leaderboard(kfold_current: DataFrame, holdout_current: DataFrame) -> DataFrame:
    """Empty when either input is.  Per target: CV rmse asc, CV r2 desc, holdout rmse asc, CV rmse std asc (nulls last), model."""
    cv = kfold_current.select("target", "model", "cv_validation_rmse_mean", "cv_validation_r2_mean",
                              "cv_validation_rmse_std", "cv_validation_normalized_rmse_mean")
    ho = holdout_current.select("target", "model", "validation_rmse", "validation_r2")
    # At most one row for each target and model of the fixed catalog; without any holdout results there is no board.
    both = cv.withColumn("__cv", F.lit(True)).join(ho.withColumn("__held", F.lit(True)), ["target", "model"], "full_outer")
    j = both.withColumn("__held", F.max("__held").over(Window.partitionBy())).filter("__cv and __held").drop("__cv", "__held")
    w = Window.partitionBy("target").orderBy(
        F.col("cv_validation_rmse_mean").asc_nulls_last(), F.col("cv_validation_r2_mean").desc_nulls_last(),
        F.col("validation_rmse").asc_nulls_last(), F.col("cv_validation_rmse_std").asc_nulls_last(),
        F.col("model").asc())
    return j.withColumn("rank", F.row_number().over(w).cast("int"))


LEADERBOARD_COLUMNS = ["target", "rank", "model", "cv_validation_rmse_mean", "cv_validation_r2_mean",
                       "cv_validation_rmse_std", "validation_rmse", "validation_r2"]


def top_models(board: DataFrame, k: int = 5) -> DataFrame:
    return board.filter(F.col("rank") <= k).select("target", "rank", "model")


def top5_per_target(board: DataFrame) -> DataFrame:
    return board.filter(F.col("rank") <= 5).select(
        "target", F.col("rank").alias("target_rank"), "model", "cv_validation_rmse_mean",
        "cv_validation_rmse_std", "cv_validation_r2_mean")


def overall_ranking(board: DataFrame) -> DataFrame:
    per = board.groupBy("model").agg(
        F.countDistinct("target").cast("int").alias("n_targets"),
        F.avg("rank").alias("mean_rank"),
        F.avg("cv_validation_normalized_rmse_mean").alias("mean_normalized_rmse"),
        F.avg("cv_validation_r2_mean").alias("mean_r2"))
    # One row per catalog model: small by construction.
    w = Window.orderBy(F.col("mean_rank").asc(), F.col("mean_normalized_rmse").asc_nulls_last(), F.col("model"))
    return per.withColumn("overall_rank", F.row_number().over(w).cast("int"))


def union_by_name(results: DataFrame, spark: SparkSession) -> DataFrame:
    """Split the store by stage, keep each stage's non-null columns, union the parts by name."""
    always = ["run_id", "stage", "target", "model"]
    others = [c for c in results.columns if c not in always]
    present = results.groupBy("stage").agg(*[F.count(c).alias(c) for c in others]).collect()
    parts = []
    for row in present:
        keep = always + [c for c in others if row[c] > 0]
        parts.append(results.filter(F.col("stage").eqNullSafe(row["stage"])).select(*keep))
    if not parts:
        return results
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*[c for c in results.columns if c in out.columns])


def failure_summary(results: DataFrame) -> DataFrame:
    failed = results.filter(F.col("message").isNotNull())
    latest = F.max_by(F.col("message"), F.struct(F.col("recorded_at"), F.col("run_id")))
    return failed.groupBy("stage", "model", "exception_type").agg(
        F.count(F.lit(1)).alias("n_failures"), latest.alias("last_message"),
        F.min("recorded_at").alias("first_at"), F.max("recorded_at").alias("last_at"))


def cv_text_summary(results: DataFrame) -> DataFrame:
    kf = results.filter((F.col("stage") == "kfold") & F.col("message").isNull())
    warnings = F.array_join(F.array_sort(F.collect_set("convergence_warnings")), "|")
    iters = F.transform(
        F.array_sort(F.collect_list(F.when(F.col("n_iter").isNotNull(),
                                           F.struct("recorded_at", "run_id", "n_iter")))),
        lambda s: s["n_iter"])
    return kf.groupBy("target", "model").agg(
        F.when(F.size(F.collect_set("convergence_warnings")) > 0, warnings).alias("warnings"),
        F.bool_and("convergence_reached").alias("all_converged"),
        iters.alias("n_iter_list"))


def final_test_report(results: DataFrame) -> DataFrame:
    ft = results.filter((F.col("stage") == "final_test") & F.col("test_rmse").isNotNull())
    latest = lambda c: F.max_by(F.col(c), F.struct("recorded_at", "run_id")).alias(c)
    final = ft.groupBy("target").agg(latest("model"), latest("test_rmse"), latest("test_r2"), latest("test_mae"))
    kf = results.filter((F.col("stage") == "kfold") & F.col("cv_validation_rmse_mean").isNotNull())
    cv = kf.groupBy("target", "model").agg(
        F.max_by(F.struct("cv_validation_rmse_mean", "cv_validation_rmse_std", "cv_validation_r2_mean"),
                 F.struct("recorded_at", "run_id")).alias("__cv"))
    j = final.join(cv, ["target", "model"], "left")
    cv_rmse, cv_std, cv_r2 = (F.col("__cv.cv_validation_rmse_mean"), F.col("__cv.cv_validation_rmse_std"),
                              F.col("__cv.cv_validation_r2_mean"))
    diff = F.col("test_rmse") - cv_rmse
    return j.select("target", "model", "test_rmse", "test_r2", "test_mae", cv_rmse.alias("cv_rmse"),
                    cv_std.alias("cv_rmse_std"), cv_r2.alias("cv_r2"), diff.alias("rmse_diff"),
                    F.try_divide(F.lit(100.0) * diff, cv_rmse).alias("rmse_diff_pct"),
                    (F.col("test_r2") - cv_r2).alias("r2_diff"))


def compat_reason(dataset_hash: str | None, split_hash: str | None) -> Column:
    """First failing reason of a result row (dataset_hash, split_hash or identity), null when it may merge."""
    bad_ds = F.col("dataset_hash").isNull() | (F.col("dataset_hash") != F.lit(dataset_hash)) \
        if dataset_hash is not None else F.lit(True)
    bad_sp = F.col("split_hash").isNull() | (F.col("split_hash") != F.lit(split_hash)) \
        if split_hash is not None else F.lit(True)
    bad_id = F.col("stage").isNull() | F.col("target").isNull() | F.col("model").isNull()
    return F.when(bad_ds, "dataset_hash").when(bad_sp, "split_hash").when(bad_id, "identity")


def check_result_compat(results: DataFrame, dataset_hash: str | None, split_hash: str | None) -> DataFrame:
    """First failing reason per row: dataset_hash, split_hash or identity."""
    reason = compat_reason(dataset_hash, split_hash)
    return results.select("run_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def upsert_results(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Union a batch into the store and keep the best row per identity."""
    return keep_best(store.unionByName(batch), RUN_IDENTITY)


def merge_result_tables(results: DataFrame, dataset_hash: str | None, split_hash: str | None):
    """Merge ``incoming/`` candidates into the store; returns (merged store, rejected candidates)."""
    is_candidate = F.col("source_file").startswith("incoming/")
    cands = results.filter(is_candidate)
    store = results.filter(~is_candidate)
    bad = F.col("dataset_hash").isNull() | F.col("split_hash").isNull() \
        | (F.col("dataset_hash") != F.lit(dataset_hash)) | (F.col("split_hash") != F.lit(split_hash))
    reason = F.when(F.col("dataset_hash").isNull() | (F.col("dataset_hash") != F.lit(dataset_hash)), "dataset_hash") \
        .otherwise("split_hash")
    rejected = cands.filter(bad).withColumn("reason", reason)
    accepted = cands.filter(~bad)
    body = [c for c in results.columns if c not in ("run_id", "source_file")]
    union = store.unionByName(accepted).drop("source_file")
    # Rows equal in every column but run_id and source_file count once (the smallest run id stays).
    once = union.groupBy(*body).agg(F.min("run_id").alias("run_id")).select(
        *[c for c in results.columns if c != "source_file"])
    return keep_best(once, RUN_IDENTITY), rejected
