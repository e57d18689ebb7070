"""Jobs over the result store: dedup, resume bookkeeping, leaderboards, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.operators import results as R
from leakproof.session import fresh_path
from leakproof.sources.results_csv import read_results_csv, write_results_csv
from leakproof.sources.tables import MODEL_CATALOG, RUN_RESULTS, load, run_results


def _results(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return run_results(spark, data_dir, store)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, MODEL_CATALOG)


def current_hashes(spark: SparkSession, data_dir: str) -> tuple[str | None, str | None]:
    """Default current dataset and split hashes: the most frequent of each in the store."""
    res = _results(spark, data_dir)
    return R.most_frequent(res, "dataset_hash"), R.most_frequent(res, "split_hash")


def dedup_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One best row per run identity."""
    return R.dedup_best_run(_results(spark, data_dir))


def completed_runs(spark: SparkSession, data_dir: str, dataset_hash: str | None = None) -> DataFrame:
    """Runs already done for the current dataset and model configurations."""
    res = _results(spark, data_dir)
    ds = dataset_hash if dataset_hash is not None else R.most_frequent(res, "dataset_hash")
    return R.completed_runs(res, _catalog(spark, data_dir), ds)


def remaining_runs(spark: SparkSession, data_dir: str, dataset_hash: str | None = None) -> DataFrame:
    """Planned holdout/kfold runs not yet completed."""
    res = _results(spark, data_dir)
    ds = dataset_hash if dataset_hash is not None else R.most_frequent(res, "dataset_hash")
    return R.remaining_runs(spark, res, _catalog(spark, data_dir), ds)


def current_results(spark: SparkSession, data_dir: str, stage: str = "kfold",
                    dataset_hash: str | None = None) -> DataFrame:
    """Best current or legacy row per (target, model) of one stage."""
    res = _results(spark, data_dir)
    ds = dataset_hash if dataset_hash is not None else R.most_frequent(res, "dataset_hash")
    return R.current_results(res, _catalog(spark, data_dir), ds, stage).select(
        "run_id", "target", "model", "cv_validation_rmse_mean", "cv_validation_r2_mean", "cv_validation_rmse_std")


def leaderboard_frame(spark: SparkSession, data_dir: str, dataset_hash: str | None = None,
                      store: str | None = None) -> DataFrame:
    res = _results(spark, data_dir, store)
    cat = _catalog(spark, data_dir)
    ds = dataset_hash if dataset_hash is not None else R.most_frequent(res, "dataset_hash")
    return R.leaderboard(R.current_results(res, cat, ds, "kfold"), R.current_results(res, cat, ds, "holdout"))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-target ranking of models; rank 1 is the winner."""
    return leaderboard_frame(spark, data_dir).select(*R.LEADERBOARD_COLUMNS)


def top_models(spark: SparkSession, data_dir: str, k: int = 5, store: str | None = None) -> DataFrame:
    """The k best models per target."""
    return R.top_models(leaderboard_frame(spark, data_dir, store=store), k)


def top5_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best models per target with their CV figures."""
    return R.top5_per_target(leaderboard_frame(spark, data_dir))


def overall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked over all targets by mean leaderboard rank."""
    return R.overall_ranking(leaderboard_frame(spark, data_dir))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-stage result tables combined by column name."""
    return R.union_by_name(_results(spark, data_dir), spark)


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs per stage, model and exception type."""
    return R.failure_summary(_results(spark, data_dir))


def cv_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings, convergence and iteration counts of the k-fold runs."""
    return R.cv_text_summary(_results(spark, data_dir))


def final_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-test figures of each target's winner against its CV figures."""
    return R.final_test_report(_results(spark, data_dir))


def check_result_compat(spark: SparkSession, data_dir: str, dataset_hash: str | None = None,
                        split_hash: str | None = None) -> DataFrame:
    """Rows that may not be merged, with the first failing reason."""
    res = _results(spark, data_dir)
    ds = dataset_hash if dataset_hash is not None else R.most_frequent(res, "dataset_hash")
    sp = split_hash if split_hash is not None else R.most_frequent(res, "split_hash")
    return R.check_result_compat(res, ds, sp)


def upsert_results(spark: SparkSession, data_dir: str, cutoff: str = "2025-07-01") -> DataFrame:
    """Add the rows recorded on or after ``cutoff`` to the store; write the new store to a fresh path."""
    res = _results(spark, data_dir)
    is_new = F.col("recorded_at") >= F.to_timestamp(F.lit(cutoff))
    merged = R.upsert_results(res.filter(~is_new), res.filter(is_new))
    out = fresh_path(spark, "upsert_results")
    merged.write.parquet(out)
    return spark.read.parquet(out).select("run_id", "stage", "target", "model", "dataset_hash", "model_config_hash")


def merge_result_tables(spark: SparkSession, data_dir: str, dataset_hash: str | None = None,
                        split_hash: str | None = None) -> DataFrame:
    """Merge incoming result rows after hash checks; rejected rows are reported beside the store."""
    res = _results(spark, data_dir)
    ds = dataset_hash if dataset_hash is not None else R.most_frequent(res, "dataset_hash")
    sp = split_hash if split_hash is not None else R.most_frequent(res, "split_hash")
    merged, rejected = R.merge_result_tables(res, ds, sp)
    out = fresh_path(spark, "merge_result_tables")
    rejected.write.parquet(f"{out}/rejected")
    merged.write.parquet(f"{out}/store")
    return spark.read.parquet(f"{out}/store")


def scan_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store as quoted CSV (texts with newlines and quotes) and read it back typed."""
    res = _results(spark, data_dir)
    out = fresh_path(spark, "scan_result_table")
    write_results_csv(res, out)
    return read_results_csv(spark, out, res.schema)


# Reference SQL (DuckDB) for failure_summary; the tests compare the job with it.
FAILURE_SUMMARY_SQL = """
SELECT stage, model, exception_type, count(*) AS n_failures,
       arg_max(message, struct_pack(t := recorded_at, r := run_id)) AS last_message,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM run_results
WHERE message IS NOT NULL
GROUP BY stage, model, exception_type
"""
