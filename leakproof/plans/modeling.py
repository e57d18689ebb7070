"""Model jobs: fit each catalog model on train rows, score validation rows, per target.

The feature pipeline is fitted once on the fitting rows and its vectors are
checkpointed to the shared folder, so every target and model reuses them and
a lost executor recomputes from the checkpoint.  Targets are fitted
concurrently from driver threads; each fit is an ordinary Spark job.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.models import catalog as C
from leakproof.models.pipeline import fit_feature_pipeline, fit_population_scaler
from leakproof.operators.imputation import TARGETS
from leakproof.plans.quality import materialized_benchmark
from leakproof.session import cut_lineage, fresh_path

PREDICTION_SCHEMA = "target string, material_id string, y_true double, y_pred double"


class FeatureSet:
    """Feature vectors of some rows, fitted on the fitting rows only, with lazily added scalings."""

    def __init__(self, rows: DataFrame, fit_filter, min_df: int = 2):
        fit_rows = rows.filter(fit_filter)
        self.pipeline = fit_feature_pipeline(fit_rows, min_df)
        vecs = self.pipeline.transform(rows).select(
            "material_id", "split", *TARGETS, "features",
            F.when(fit_filter, True).otherwise(False).alias("__fit"))
        self.vectors = cut_lineage(vecs)
        self._lock = threading.Lock()    # fits of several threads share one scaling
        self._scaled: dict[str, DataFrame] = {}
        self._scalers: dict[str, object] = {}

    def with_scaling(self, scaling: str | None) -> DataFrame:
        if scaling is None:
            return self.vectors
        with self._lock:
            if scaling not in self._scaled:
                scaler = fit_population_scaler(self.vectors.filter("__fit"), center=(scaling == "centre"))
                self._scalers[scaling] = scaler
                self._scaled[scaling] = cut_lineage(scaler.transform(self.vectors))
            return self._scaled[scaling]

    def scaler(self, scaling: str | None):
        self.with_scaling(scaling)
        return self._scalers.get(scaling)


def fit_and_score(fs: FeatureSet, name: str, target: str, score_filter) -> DataFrame:
    spec = C.spec(name)
    data = fs.with_scaling(spec.scaling)
    train = data.filter("__fit")
    model = C.fit(name, train, target)
    scored = model.transform(data.filter(score_filter))
    return scored.select(F.lit(target).alias("target"), "material_id", F.col(target).alias("y_true"),
                         F.col("prediction").cast("double").alias("y_pred"))


def holdout_model_predictions(spark: SparkSession, data_dir: str, name: str, targets=None) -> DataFrame:
    """Validation predictions of one model for every target (fitted on train rows).

    A target whose fit fails (the count model on a negative target, or an online
    model that diverges) contributes no rows; why it failed is written beside
    the job's other files, as target, model, exception type and message.
    """
    targets = targets or TARGETS
    rows = materialized_benchmark(spark, data_dir).filter(F.col("split").isin("train", "validation"))
    fs = FeatureSet(rows, F.col("split") == "train")

    def one(t):
        try:
            return cut_lineage(fit_and_score(fs, name, t, F.col("split") == "validation"))
        except (C.NegativeTargetError, FloatingPointError) as failed:
            spark.createDataFrame([(t, name, type(failed).__name__, str(failed))],
                                  "target string, model string, exception_type string, message string") \
                .write.parquet(fresh_path(spark, "failed_fits"))
            return None

    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        parts = [p for p in pool.map(one, targets) if p is not None]
    if not parts:
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_dummy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train mean of each target for every validation material."""
    return holdout_model_predictions(spark, data_dir, "dummy_mean")


def model_linear(spark, data_dir):
    """Ordinary least squares per target."""
    return holdout_model_predictions(spark, data_dir, "linear_regression")


def model_ridge(spark, data_dir):
    """Ridge regression (penalty 1) on population-scaled features."""
    return holdout_model_predictions(spark, data_dir, "ridge")


def model_lasso(spark, data_dir):
    """Lasso (penalty 0.001) on population-scaled features."""
    return holdout_model_predictions(spark, data_dir, "lasso")


def model_elastic_net(spark, data_dir):
    """Elastic net (penalty 0.001, mixing 0.5) on population-scaled features."""
    return holdout_model_predictions(spark, data_dir, "elastic_net")


def model_huber(spark, data_dir):
    """Huber-loss linear regression on centred, scaled features."""
    return holdout_model_predictions(spark, data_dir, "huber_regressor")


def model_poisson(spark, data_dir):
    """Log-link Poisson regression; targets with negative train values give no rows."""
    return holdout_model_predictions(spark, data_dir, "poisson_regressor")


def model_bayesian_ridge(spark, data_dir):
    """Bayesian ridge with evidence-maximised precisions."""
    return holdout_model_predictions(spark, data_dir, "bayesian_ridge")


def model_pls(spark, data_dir):
    """Partial least squares with 8 components."""
    return holdout_model_predictions(spark, data_dir, "pls_regression")


def model_nystroem_ridge(spark, data_dir):
    """Ridge on 512 Nystroem radial-kernel features."""
    return holdout_model_predictions(spark, data_dir, "nystroem_ridge")


def model_kernel_svr(spark, data_dir):
    """Radial-kernel SVR through 512 kernel features."""
    return holdout_model_predictions(spark, data_dir, "svr_rbf")


def model_linear_svr(spark, data_dir):
    """Linear SVR, C = 1."""
    return holdout_model_predictions(spark, data_dir, "linear_svr")


def model_mlp(spark, data_dir):
    """One-hidden-layer ReLU network (100 units) fitted by full-batch L-BFGS."""
    return holdout_model_predictions(spark, data_dir, "mlp_regressor")


def model_sgd(spark, data_dir):
    """Elastic-net linear regression by averaged stochastic passes."""
    return holdout_model_predictions(spark, data_dir, "sgd_regressor")


def model_passive_aggressive(spark, data_dir):
    """Passive-aggressive regression by averaged online passes."""
    return holdout_model_predictions(spark, data_dir, "passive_aggressive_regressor")


def model_knn(spark, data_dir):
    """Exact 7-nearest-neighbour regression with inverse-distance weights."""
    return holdout_model_predictions(spark, data_dir, "kneighbors_regressor")


def model_decision_tree(spark, data_dir):
    """Regression tree, depth at most 24, at least 2 rows per node."""
    return holdout_model_predictions(spark, data_dir, "decision_tree")


def model_extra_tree(spark, data_dir):
    """Single randomised regression tree."""
    return holdout_model_predictions(spark, data_dir, "extra_tree")


def model_random_forest(spark, data_dir):
    """Random forest of 200 trees over all features."""
    return holdout_model_predictions(spark, data_dir, "random_forest")


def model_extra_trees(spark, data_dir):
    """200 randomised trees on all train rows."""
    return holdout_model_predictions(spark, data_dir, "extra_trees")


def model_bagging(spark, data_dir):
    """Bagging of 80 trees of depth at most 12."""
    return holdout_model_predictions(spark, data_dir, "bagging")


def model_adaboost(spark, data_dir):
    """AdaBoost.R2, 150 rounds, learning rate 0.05."""
    return holdout_model_predictions(spark, data_dir, "adaboost")


def model_gbt(spark, data_dir):
    """Gradient boosting: 150 depth-3 trees, step 0.05."""
    return holdout_model_predictions(spark, data_dir, "gradient_boosting")


def model_hist_gbt(spark, data_dir):
    """Histogram boosting: 150 trees over 255 bins."""
    return holdout_model_predictions(spark, data_dir, "hist_gradient_boosting")


def model_xgb_preset(spark, data_dir):
    """Boosting preset: 250 depth-6 trees, 90 % row and feature subsampling."""
    return holdout_model_predictions(spark, data_dir, "xgb_regressor")


def model_lgbm_preset(spark, data_dir):
    """Boosting preset: 250 trees of depth at most 5."""
    return holdout_model_predictions(spark, data_dir, "lgbm_regressor")


def model_catboost_preset(spark, data_dir):
    """Boosting preset: 250 depth-6 trees."""
    return holdout_model_predictions(spark, data_dir, "catboost_regressor")


def model_voting(spark, data_dir):
    """Mean of ridge, a 60-tree forest and gradient boosting."""
    return holdout_model_predictions(spark, data_dir, "voting_regressor")


def model_stacking(spark, data_dir):
    """Ridge over 3-fold out-of-fold predictions of ridge, 40 randomised trees and boosting."""
    return holdout_model_predictions(spark, data_dir, "stacking_regressor")
