"""Chooses a model's settings by cross-validation on the train rows.

Each fold's feature steps are fitted on the other folds only, as in the k-fold stage.  All values of
a setting are tried on the same folds and scored in one pass over the held-out rows.  Validation rows
only measure the chosen models; test rows are never read.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakproof.models import catalog as C
from leakproof.models.custom import add_member_predictions
from leakproof.operators.imputation import TARGETS
from leakproof.operators.splits import kfold_assign
from leakproof.plans.final import fit_final_pipeline
from leakproof.plans.modeling import FeatureSet
from leakproof.plans.quality import materialized_benchmark
from leakproof.session import cut_lineage, fresh_path


def _rmses(scored: DataFrame, predictions: list[str], target: str) -> list[float]:
    return list(scored.agg(*[F.sqrt(F.avg((F.col(p) - F.col(target)) ** 2)) for p in predictions]).first())


def tune_model(spark: SparkSession, data_dir: str, name: str = "ridge", setting: str = "alpha",
               values: Sequence[float] = (1.0, 10.0, 100.0, 1000.0, 10000.0), targets: Sequence[str] = tuple(TARGETS), k: int = 5) -> DataFrame:
    """Held-out error of each value of a model's setting per target, and the best one's validation error.

    ``rank`` orders a target's values by their mean error over the folds, equal ones by value.  The
    model with the best value is refitted on all train rows and saved with its feature steps.
    """
    rows = materialized_benchmark(spark, data_dir).filter(F.col("split").isin("train", "validation"))
    train, validation = (rows.filter(F.col("split") == s) for s in ("train", "validation"))
    folded = cut_lineage(train.join(kfold_assign(train, k=k), "material_id"))
    folds = [r["fold"] for r in folded.select("fold").distinct().orderBy("fold").collect()]

    def fold_errors(run: tuple[int, str]) -> list[tuple]:
        fold, target = run
        data = sets[fold].with_scaling(C.spec(name).scaling)
        models = C.fit_grid(name, data.filter("__fit"), target, setting, list(values))
        scored, predictions = add_member_predictions(data.filter("not __fit"), models)
        return [(target, float(v), int(fold), e) for v, e in zip(values, _rmses(scored, predictions, target))]

    def refit(best) -> tuple:
        model = fit_final_pipeline(train, name, best["target"], **{setting: best[setting]})
        model.write().save(f"{saved}/{best['target']}")
        return best["target"], 1, _rmses(model.transform(validation), ["prediction"], best["target"])[0]

    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        sets = dict(zip(folds, pool.map(lambda fold: FeatureSet(folded, F.col("fold") != fold), folds)))
        errors = [row for part in pool.map(fold_errors, [(f, t) for f in folds for t in targets]) for row in part]
        order = Window.partitionBy("target").orderBy("cv_rmse_mean", setting)
        tried = spark.createDataFrame(errors, f"target string, {setting} double, fold int, rmse double") \
            .groupBy("target", setting).agg(F.avg("rmse").alias("cv_rmse_mean"), F.stddev_samp("rmse").alias("cv_rmse_std")) \
            .withColumn("rank", F.row_number().over(order))
        saved = fresh_path(spark, "tuned_models")
        chosen = list(pool.map(refit, tried.filter("rank = 1").collect()))
    return tried.join(spark.createDataFrame(chosen, "target string, rank int, validation_rmse double"), ["target", "rank"], "left") \
        .select("target", setting, "cv_rmse_mean", "cv_rmse_std", "rank", "validation_rmse")
