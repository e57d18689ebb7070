"""Benchmark stages that fit catalog models and record their results.

``run_holdout_stage``: per target, every enabled catalog model plus the
train-mean baseline is fitted on the train rows and scores the train and
validation rows.  The feature steps are fitted once on the train rows and
their vectors checkpointed to the shared folder, so all targets and models
reuse them.  Runs already completed for the current dataset and model
configuration hashes are skipped; a fit that fails becomes a result row with
its message and null metrics.

``run_kfold_stage``: five folds over the train rows; for each fold the
feature steps are refitted on the other folds, every pending run is fitted
there and scores both sides, and the result row holds fold means and sample
standard deviations of every metric.

``run_groupkfold_stage``: the same cross-validation for each target's five
best leaderboard models, with folds made of whole input-signature groups and a
check that no signature spans two folds.

``run_learning_curve_stage``: each target's three best models refitted on
nested fractions of the train rows, with train and validation errors per
fraction.

``run_final_test``: each target's leaderboard winner refitted on train and
validation rows, saved, reloaded and scored once on the test rows.

As soon as a run ends, its prediction rows are written to a folder of their own,
its metrics are computed from those written rows with the same aggregates as
``regression_metrics``, and its result row is stored.  So result rows always agree
with the stored predictions, and a stage that is stopped and called again with the
same ``store`` fits only what is left, failed runs included.  A stage that ends early
cancels the jobs of its running fits, which leave no row.

Result rows carry the hashes of the benchmark table and the split file that the runs were
fitted on, the model's configuration hash and the registry version, as ``run_manifest``
gives them.  So new data or settings make a stage fit again.

``resume_stage`` breaks a holdout stage off and finishes it; ``fit_diagnostics`` reports
iterations, convergence and losses of its fits.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.models import catalog as C
from leakproof.models.linalg import new_notes
from leakproof.operators import identity as ID
from leakproof.operators import metrics as M
from leakproof.operators import results as R
from leakproof.operators.imputation import TARGETS
from leakproof.operators.splits import fraction_samples, group_kfold_assign, kfold_assign
from leakproof.plans.final import fit_final_pipeline
from leakproof.plans.modeling import FeatureSet
from leakproof.plans.quality import benchmark_rows, materialized_benchmark, splits
from leakproof.plans.results import leaderboard_frame
from leakproof.plans.side_by_side import SideBySide
from leakproof.session import checkpoint_root, cut_lineage, fresh_path
from leakproof.sources.tables import MODEL_CATALOG, load, run_results

BASELINE_MODEL = "dummy_mean"
METRICS = ["mae", "rmse", "r2", "median_absolute_error", "normalized_rmse"]

RESULT_COLUMNS = (
    ["stage", "target", "model"]
    + [f"{role}_{m}" for role in ("train", "validation") for m in METRICS]
    + ["r2_gap", "rmse_gap", "training_seconds", "message"]
)
# Types of result columns that aren't numbers with a fraction.
COLUMN_TYPES = {"stage": "string", "target": "string", "model": "string", "message": "string", "exception_type": "string",
                "convergence_warnings": "string", "convergence_reached": "boolean", "n_iter": "string",
                "model_registry_version": "string", "fold_count": "int",
                "train_rows": "bigint", "test_n": "bigint"}


@dataclass(frozen=True)
class Stage:
    """One call of a stage: where it writes, and what its result rows say they were made from."""

    spark: SparkSession
    name: str
    out: str
    columns: list[str]
    dataset_hash: str
    split_hash: str
    config_hashes: dict[str, str]
    registry_version: str
    fits: SideBySide
    stop_after: int | None = None    # break off once so many runs have succeeded
    succeeded: list[str] = field(default_factory=list)
    lock: threading.Lock = field(default_factory=threading.Lock)

    def write_predictions(self, scored: DataFrame, part: str, target: str, model: str, fold=None, train_fraction=None) -> None:
        """Append scored rows to the run's own folder, so that runs of several threads never share one."""
        scored.select(F.lit(self.name).alias("stage"), F.lit(target).alias("target"), F.lit(model).alias("model"),
                      F.lit(fold).cast("int").alias("fold"), "role", F.lit(train_fraction).cast("double").alias("train_fraction"),
                      "material_id", "y_true", "y_pred", F.lit(self.dataset_hash).cast("string").alias("dataset_hash"),
                      F.current_timestamp().alias("scored_at")).write.mode("append").parquet(f"{self.out}/predictions/{part}")

    def store(self, part: str, metrics: Callable[[DataFrame], DataFrame], error: Exception | None, **values) -> None:
        """Write the run's result row: metrics of its written predictions, or nulls and the error's whole message.

        A run that was broken off has neither succeeded nor failed, so it leaves no row.
        """
        if self.fits.stopped.is_set():
            return
        if error is None:
            row = metrics(self.spark.read.parquet(f"{self.out}/predictions/{part}"))
        else:
            row = self.spark.range(1).select()
            values |= {"message": f"{type(error).__name__}: {error}", "exception_type": type(error).__name__}
        values |= {"stage": self.name, "dataset_hash": self.dataset_hash, "split_hash": self.split_hash,
                   "model_config_hash": self.config_hashes.get(values["model"]), "model_registry_version": self.registry_version}
        for name in dict.fromkeys([*self.columns, *values, "message", "exception_type"]):
            if name in values or name not in row.columns:
                kind = COLUMN_TYPES.get(name, "string" if name.endswith("_hash") else "double")
                row = row.withColumn(name, F.lit(values.get(name)).cast(kind))
        row.withColumn("run_id", F.lit(uuid.uuid4().int >> 65)).withColumn("recorded_at", F.current_timestamp()) \
            .write.parquet(f"{self.out}/store/{part}")
        if error is None:
            with self.lock:
                self.succeeded.append(part)
                if len(self.succeeded) == self.stop_after:
                    self.fits.stopped.set()

    def run_all(self, one: Callable, runs: list) -> DataFrame:
        """Runs ``one`` for each run, as many at a time as there are cores, and returns the stored rows."""
        self.fits.run(one, runs)
        if not runs:
            return self.spark.createDataFrame([], ", ".join(f"{c} {COLUMN_TYPES.get(c, 'double')}" for c in self.columns))
        return self.spark.read.parquet(f"{self.out}/store/*").select(*self.columns)


def _open_stage(spark: SparkSession, data_dir: str, rows: DataFrame, name: str, columns: list[str], store: str | None,
                dataset_hash: str | None, stop_after: int | None = None) -> Stage:
    """``dataset_hash`` defaults to that of ``rows``, the benchmark table that the stage fits on."""
    digest = lambda table: str(int(table.first()["digest_sum"]))
    catalog = load(spark, data_dir, MODEL_CATALOG).select("name", "enabled", "model_config_hash", "model_registry_version").collect()
    out = fresh_path(spark, f"run_{name}_stage") if store is None else f"{store.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    return Stage(spark, name, out, columns, dataset_hash or digest(ID.dataset_hash(rows)), digest(ID.split_hash(splits(spark, data_dir))),
                 {r["name"]: r["model_config_hash"] for r in catalog if r["enabled"]},
                 "|".join(sorted({r["model_registry_version"] for r in catalog if r["model_registry_version"] is not None})),
                 SideBySide(spark, name), stop_after)


def _pending(stage: Stage, results: DataFrame, runs: list, extra: tuple[str, ...] = ()) -> list:
    """The runs (target, model and the values of ``extra``) without a successful result for the current hashes."""
    keys = ["target", "model", *extra]
    rows = results.filter((F.col("stage") == stage.name) & F.col("message").isNull())
    config = stage.spark.createDataFrame([*stage.config_hashes.items(), (BASELINE_MODEL, None)], "model string, __current string")
    # The catalog is a fixed, small table; the baseline has no settings and so no hash.
    rows = rows.join(F.broadcast(config), "model").filter(
        F.col("dataset_hash").isNull() | F.col("model_config_hash").isNull() & (F.col("model") != BASELINE_MODEL)
        | (F.col("dataset_hash") == F.lit(stage.dataset_hash)) & F.col("model_config_hash").eqNullSafe(F.col("__current")))
    done = {tuple(r) for r in rows.select(*keys).distinct().collect()}
    return [r for r in runs if tuple(r) not in done]


def _all_runs(stage: Stage, models, targets) -> list:
    names = [BASELINE_MODEL, *sorted(stage.config_hashes)] if models is None else list(models)
    return [(t, m) for t in targets for m in names]


def _top_runs(stage: Stage, data_dir: str, k: int, models, targets, store: str | None) -> list:
    """Each target's k best leaderboard models, or the given models."""
    if models is not None:
        return _all_runs(stage, models, targets)
    best = R.top_models(_board(stage, data_dir, store), k).select("target", "model").collect()
    return [tuple(r) for r in best if r["target"] in targets]


def _board(stage: Stage, data_dir: str, store: str | None) -> DataFrame:
    """The leaderboard of the stage's data; if that has no cross-validation yet, of the data that most stored rows are from."""
    own = run_results(stage.spark, data_dir, store).filter((F.col("stage") == "kfold") & (F.col("dataset_hash") == stage.dataset_hash) & F.col("message").isNull())
    return leaderboard_frame(stage.spark, data_dir, None if own.isEmpty() else stage.dataset_hash, store)


def _fit_and_score(fs: FeatureSet, name: str, target: str) -> DataFrame:
    """Scores of the fitting rows (role train) and all others (validation)."""
    data = fs.with_scaling(C.spec(name).scaling).filter(F.col(target).isNotNull() & ~F.isnan(F.col(target)))
    model = C.fit(name, data.filter("__fit"), target)
    role = F.when(F.col("__fit"), F.lit("train")).otherwise(F.lit("validation"))
    return model.transform(data).select(role.alias("role"), "material_id", F.col(target).alias("y_true"),
                                        F.col("prediction").cast("double").alias("y_pred"))


def _fit_parts(stage: Stage, target: str, name: str, parts: list[tuple[FeatureSet, dict]], metrics) -> None:
    """Fit one run on each of its feature sets, write the scores, and store its result row."""
    part, error, told = uuid.uuid4().hex, None, []
    start = time.perf_counter()
    try:
        for fs, keys in parts:
            told.append(new_notes())
            stage.write_predictions(_fit_and_score(fs, name, target), part, target, name, **keys)
    except Exception as failed:  # recorded as the run's result
        error = failed
    warned = sorted({w for notes in told for w in notes.warnings})
    fraction = parts[0][1].get("train_fraction")
    stage.store(part, metrics, error, target=target, model=name, training_seconds=time.perf_counter() - start, convergence_reached=None if error else not warned,
                convergence_warnings="|".join(warned) or None, n_iter=" | ".join(str(n.n_iter) for n in told if n.n_iter is not None) or None,
                **({} if fraction is None else {"train_fraction": fraction}))


def stage_metrics(pred: DataFrame) -> DataFrame:
    """One row per (stage, target, model): train_* and validation_* metrics and the two gaps."""
    base = M.regression_metrics(pred)
    norm = M.normalized_rmse(pred).select(*[F.col(k).alias(f"__n_{k}") for k in M.RUN_KEYS], "normalized_rmse")
    both = base.join(norm, [F.col(k).eqNullSafe(F.col(f"__n_{k}")) for k in M.RUN_KEYS], "left")
    aggs = [F.max(F.when(F.col("role") == role, F.col(m))).alias(f"{role}_{m}")
            for role in ("train", "validation") for m in METRICS]
    wide = both.groupBy("stage", "target", "model").agg(*aggs)
    return wide.withColumn("r2_gap", F.col("train_r2") - F.col("validation_r2")) \
        .withColumn("rmse_gap", F.col("validation_rmse") - F.col("train_rmse"))


def run_holdout_stage(spark: SparkSession, data_dir: str, models=None, targets=None, store: str | None = None,
                      dataset_hash: str | None = None) -> DataFrame:
    """Fit on train, score train and validation, one result row per (target, model) run."""
    rows = materialized_benchmark(spark, data_dir)
    stage = _open_stage(spark, data_dir, rows, "holdout", RESULT_COLUMNS, store, dataset_hash)
    return _holdout(stage, rows, _pending(stage, run_results(spark, data_dir, store), _all_runs(stage, models, targets or TARGETS)))


def _holdout(stage: Stage, rows: DataFrame, runs: list) -> DataFrame:
    fs = FeatureSet(rows.filter(F.col("split").isin("train", "validation")), F.col("split") == "train")
    return stage.run_all(lambda target, name: _fit_parts(stage, target, name, [(fs, {})], stage_metrics), runs)


def resume_stage(spark: SparkSession, data_dir: str, stop_after: int = 10, models=None, targets=None, store: str | None = None) -> DataFrame:
    """A holdout stage that is broken off after ``stop_after`` successful runs, and started again to fit the rest.

    ``start_no`` says which start a run's result is from, and ``attempts`` how many results or failures
    it left; only runs that failed are tried twice.  ``store`` (by default a new folder) starts empty.
    """
    store, stored = store or fresh_path(spark, "resumed_stage"), []
    rows = materialized_benchmark(spark, data_dir)
    for limit in (stop_after, None):
        stage = _open_stage(spark, data_dir, rows, "holdout", RESULT_COLUMNS, store, None, limit)
        planned = _all_runs(stage, models, targets or TARGETS)
        runs = _pending(stage, run_results(spark, data_dir, store, given=False), planned)
        stored.append(_holdout(stage, rows, runs).withColumn("start_no", F.lit(len(stored) + 1)) if runs else None)
    results = stored[0] if stored[1] is None else stored[0].unionByName(stored[1])
    last = F.max_by(F.struct("start_no", "validation_rmse", "message"), "start_no").alias("last")
    return results.groupBy("target", "model").agg(F.count(F.lit(1)).cast("int").alias("attempts"), last) \
        .select("target", "model", "last.start_no", "attempts", "last.validation_rmse", "last.message")


DIAGNOSTICS = "target string, model string, n_iter int, convergence_reached boolean, convergence_warnings string, message string"


def fit_diagnostics(spark: SparkSession, data_dir: str, models=None, targets=None, out: str | None = None) -> DataFrame:
    """Iterations, convergence and warnings of each fit of the holdout stage, all fitted anew.

    The training loss after each iteration goes to ``losses`` below ``out`` (by default a new folder),
    one row an iteration.  Losses are on the scale of what the model minimises.
    """
    rows = materialized_benchmark(spark, data_dir).filter(F.col("split") == "train")
    fs, out = FeatureSet(rows, F.lit(True)), out or fresh_path(spark, "fit_diagnostics")
    enabled = models or [r["name"] for r in load(spark, data_dir, MODEL_CATALOG).filter("enabled").select("name").collect()]
    fits, found = SideBySide(spark, "fit_diagnostics"), []

    def one(target: str, name: str) -> None:
        told = new_notes(trace=True)
        try:
            C.fit(name, fs.with_scaling(C.spec(name).scaling).filter(F.col(target).isNotNull() & ~F.isnan(F.col(target))), target)
        except Exception as failed:  # reported as the fit's message
            found.append((target, name, None, None, None, f"{type(failed).__name__}: {failed}"))
            return
        found.append((target, name, told.n_iter, not told.warnings, "; ".join(sorted(set(told.warnings))), None))
        losses = [(target, name, i, loss) for i, loss in enumerate(told.losses, 1)]
        if losses:
            spark.createDataFrame(losses, "target string, model string, iteration int, loss double").coalesce(1).write.mode("append").parquet(f"{out}/losses/{uuid.uuid4().hex}")

    fits.run(one, [(t, m) for t in targets or TARGETS for m in enabled])
    return spark.createDataFrame(found, DIAGNOSTICS)


CV_FOLDS = 5


def _fold_std(c: str):
    return F.when(F.count(c) == 1, F.lit(0.0)).otherwise(F.stddev_samp(c))


def cv_stage_metrics(pred: DataFrame) -> DataFrame:
    """Per (stage, target, model): fold count and fold mean and sample std of every metric and side."""
    base = M.regression_metrics(pred)
    norm = M.normalized_rmse(pred).select(*[F.col(k).alias(f"__n_{k}") for k in M.RUN_KEYS], "normalized_rmse")
    both = base.join(norm, [F.col(k).eqNullSafe(F.col(f"__n_{k}")) for k in M.RUN_KEYS], "left")
    per_fold = both.groupBy("stage", "target", "model", "fold").agg(
        *[F.max(F.when(F.col("role") == side, F.col(m))).alias(f"{side}_{m}")
          for side in ("train", "validation") for m in METRICS])
    aggs = [F.countDistinct("fold").cast("int").alias("fold_count")]
    for side in ("train", "validation"):
        for m in METRICS:
            aggs += [F.avg(f"{side}_{m}").alias(f"cv_{side}_{m}_mean"), _fold_std(f"{side}_{m}").alias(f"cv_{side}_{m}_std")]
    return per_fold.groupBy("stage", "target", "model").agg(*aggs)


CV_RESULT_COLUMNS = (
    ["stage", "target", "model", "fold_count"]
    + [f"cv_{side}_{m}_{a}" for side in ("train", "validation") for m in METRICS for a in ("mean", "std")]
    + ["convergence_warnings", "training_seconds", "message"]
)


def _cross_validate(stage: Stage, folded: DataFrame, runs: list) -> DataFrame:
    """Fit every run on each fold's complement and score both sides; features are refitted per fold."""
    folds = [r["fold"] for r in folded.select("fold").distinct().orderBy("fold").collect()] if runs else []
    sets = [(FeatureSet(folded, F.col("fold") != fold), {"fold": int(fold)}) for fold in folds]
    return stage.run_all(lambda target, name: _fit_parts(stage, target, name, sets, cv_stage_metrics), runs)


def run_kfold_stage(spark: SparkSession, data_dir: str, models=None, targets=None, k: int = CV_FOLDS, store: str | None = None,
                    dataset_hash: str | None = None) -> DataFrame:
    """Five-fold cross-validation on train rows; features refitted per fold; one result row per run."""
    rows = materialized_benchmark(spark, data_dir)
    stage = _open_stage(spark, data_dir, rows, "kfold", CV_RESULT_COLUMNS, store, dataset_hash)
    runs = _pending(stage, run_results(spark, data_dir, store), _all_runs(stage, models, targets or TARGETS))
    train = rows.filter(F.col("split") == "train")
    return _cross_validate(stage, cut_lineage(train.join(kfold_assign(train, k=k), "material_id")), runs)


def signature_leaks(folded: DataFrame) -> int:
    """Number of input signatures placed in more than one fold, so seen on both sides of some fold."""
    return folded.groupBy("input_signature").agg(F.countDistinct("fold").alias("__folds")) \
        .filter(F.col("__folds") > 1).count()


GROUP_TOP_K = 5


def run_groupkfold_stage(spark: SparkSession, data_dir: str, models=None, targets=None, k: int = CV_FOLDS, store: str | None = None,
                         dataset_hash: str | None = None) -> DataFrame:
    """Group five-fold CV of each target's five best models; every input signature stays inside one fold.

    Before any fit the job checks that no signature spans two folds and stops if one does.
    """
    rows = materialized_benchmark(spark, data_dir)
    stage = _open_stage(spark, data_dir, rows, "groupkfold", CV_RESULT_COLUMNS, store, dataset_hash)
    runs = _pending(stage, run_results(spark, data_dir, store), _top_runs(stage, data_dir, GROUP_TOP_K, models, targets or TARGETS, store))
    train = rows.filter(F.col("split") == "train")
    folded = cut_lineage(train.join(group_kfold_assign(train, k=k).select("material_id", "fold"), "material_id"))
    leaks = signature_leaks(folded)
    if leaks:
        raise ValueError(f"group folds leak: {leaks} input signatures fall into more than one fold")
    return _cross_validate(stage, folded, runs)


CURVE_TOP_K = 3
CURVE_COLUMNS = ["stage", "target", "model", "train_fraction", "train_rows", "train_rmse", "train_r2",
                 "validation_rmse", "validation_r2"]


def curve_metrics(pred: DataFrame) -> DataFrame:
    """One row per (stage, target, model, train_fraction): fitting row count and train and validation errors."""
    base = M.regression_metrics(pred)
    aggs = [F.max(F.when(F.col("role") == "train", F.col("n"))).cast("long").alias("train_rows")]
    aggs += [F.max(F.when(F.col("role") == side, F.col(m))).alias(f"{side}_{m}")
             for side in ("train", "validation") for m in ("rmse", "r2")]
    return base.groupBy("stage", "target", "model", "train_fraction").agg(*aggs)


def run_learning_curve_stage(spark: SparkSession, data_dir: str, models=None, targets=None, fractions=None, store: str | None = None,
                             dataset_hash: str | None = None) -> DataFrame:
    """Refit each target's three best models on nested train fractions; errors per fraction.

    For every fraction the feature steps are refitted on that fraction's train
    rows only and all validation rows are scored.  Each fraction of a run is
    stored, and after a failure tried again, by itself.
    """
    rows = materialized_benchmark(spark, data_dir)
    stage = _open_stage(spark, data_dir, rows, "learning_curve", CURVE_COLUMNS, store, dataset_hash)
    top = _top_runs(stage, data_dir, CURVE_TOP_K, models, targets or TARGETS, store)
    train, validation = (rows.filter(F.col("split") == s) for s in ("train", "validation"))
    samples = cut_lineage(fraction_samples(train, fractions))
    levels = [r["train_fraction"] for r in samples.select("train_fraction").distinct().orderBy("train_fraction").collect()]
    runs = _pending(stage, run_results(spark, data_dir, store), [(t, m, f) for f in levels for t, m in top], ("train_fraction",))
    sets = {}
    for f in sorted({f for _, _, f in runs}):
        fit_rows = train.join(samples.filter(F.col("train_fraction") == f).select("material_id"), "material_id")
        sets[f] = FeatureSet(fit_rows.unionByName(validation), F.col("split") == "train")
    return stage.run_all(lambda target, name, f: _fit_parts(stage, target, name, [(sets[f], {"train_fraction": float(f)})], curve_metrics), runs)


FINAL_COLUMNS = ["stage", "target", "model", "test_n", "train_validation_rmse", "train_validation_r2",
                 "test_mae", "test_rmse", "test_r2", "test_median_absolute_error", "test_normalized_rmse"]


def final_metrics(pred: DataFrame) -> DataFrame:
    """One row per (stage, target, model): fitting-row and test-row metrics of a final run."""
    base = M.regression_metrics(pred)
    norm = M.normalized_rmse(pred).select(*[F.col(k).alias(f"__n_{k}") for k in M.RUN_KEYS], "normalized_rmse")
    both = base.join(norm, [F.col(k).eqNullSafe(F.col(f"__n_{k}")) for k in M.RUN_KEYS], "left")
    aggs = [F.max(F.when(F.col("role") == "test", F.col("n"))).cast("long").alias("test_n")]
    aggs += [F.max(F.when(F.col("role") == role, F.col(m))).alias(f"{role}_{m}")
             for role in ("train_validation", "test") for m in METRICS]
    return both.groupBy("stage", "target", "model").agg(*aggs)


def run_final_test(spark: SparkSession, data_dir: str, models=None, targets=None, store: str | None = None,
                   dataset_hash: str | None = None) -> DataFrame:
    """Refit each target's leaderboard winner on train and validation rows and score the test rows once.

    The fitted feature steps, scaling and model are saved as one pipeline,
    loaded back, and the loaded copy scores the test rows, so the recorded
    metrics belong to the model on disk.  Targets already completed for the
    current dataset and configuration hashes are skipped.
    """
    rows = materialized_benchmark(spark, data_dir)
    stage = _open_stage(spark, data_dir, rows, "final_test", FINAL_COLUMNS, store, dataset_hash)
    runs = _pending(stage, run_results(spark, data_dir, store), _top_runs(stage, data_dir, 1, models, targets or TARGETS, store))
    fit_rows = rows.filter(F.col("split").isin("train", "validation"))
    test_rows = rows.filter(F.col("split") == "test")

    def one(target: str, name: str) -> None:
        part, error, start = uuid.uuid4().hex, None, time.perf_counter()
        try:
            model = fit_final_pipeline(fit_rows, name, target)
            path = f"{stage.out}/models/{target}"
            model.write().save(path)
            labelled = F.col(target).isNotNull() & ~F.isnan(F.col(target))
            for role, data, scorer in (("train_validation", fit_rows, model), ("test", test_rows, PipelineModel.load(path))):
                stage.write_predictions(scorer.transform(data.filter(labelled)).select(
                    F.lit(role).alias("role"), "material_id", F.col(target).alias("y_true"),
                    F.col("prediction").cast("double").alias("y_pred")), part, target, name)
        except Exception as failed:  # recorded as the run's result
            error = failed
        stage.store(part, final_metrics, error, target=target, model=name, training_seconds=time.perf_counter() - start)

    return stage.run_all(one, runs)


BENCHMARK_STAGES = ("holdout", "kfold", "groupkfold", "learning_curve", "final_test")
BENCHMARK_COLUMNS = ["target", "rank", "model", "cv_validation_rmse_mean", "cv_validation_r2_mean",
                     "validation_rmse", "test_rmse", "test_r2"]


def run_benchmark(spark: SparkSession, data_dir: str, store: str | None = None, stages=BENCHMARK_STAGES,
                  models=None, targets=None) -> DataFrame:
    """The whole benchmark: validate the inputs, run the chosen stages in order, rank, and test the winners.

    Every stage appends its result rows below ``store`` (by default a fixed
    folder under the shared checkpoint folder), and every stage reads the
    given result table together with those rows.  A later stage therefore
    ranks on what earlier stages produced, and a call after a stop skips each
    run that is already complete for the current dataset and model hashes.
    The table it returns is the final leaderboard with the winners' test
    errors.
    """
    from leakproof.plans import quality

    missing = quality.check_schema(spark, data_dir).filter(~F.col("present")).count()
    if missing:
        raise ValueError(f"prepared table lacks {missing} required benchmark columns")
    if quality.check_group_leakage(spark, data_dir).count():
        raise ValueError("group folds of the train rows leak input signatures")
    store = store or f"{checkpoint_root(spark)}/leakproof/benchmark_store"
    runners = {
        "holdout": lambda: run_holdout_stage(spark, data_dir, models=models, targets=targets, store=store),
        "kfold": lambda: run_kfold_stage(spark, data_dir, models=models, targets=targets, store=store),
        "groupkfold": lambda: run_groupkfold_stage(spark, data_dir, targets=targets, store=store),
        "learning_curve": lambda: run_learning_curve_stage(spark, data_dir, targets=targets, store=store),
        "final_test": lambda: run_final_test(spark, data_dir, targets=targets, store=store),
    }
    for stage in stages:
        runners[stage]().count()
    current = _open_stage(spark, data_dir, benchmark_rows(spark, data_dir), "final_test", FINAL_COLUMNS, store, None)
    board = _board(current, data_dir, store)
    tests = run_results(spark, data_dir, store).filter((F.col("stage") == "final_test") & F.col("message").isNull()) \
        .groupBy("target", "model").agg(F.max_by("test_rmse", "recorded_at").alias("test_rmse"),
                                        F.max_by("test_r2", "recorded_at").alias("test_r2"))
    return board.join(tests, ["target", "model"], "left").select(*BENCHMARK_COLUMNS)
