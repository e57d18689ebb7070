"""The benchmark's regressors on Spark.

Each entry names the feature scaling it needs (``None``, ``"plain"`` = divide
by the population std, ``"centre"`` = centre then divide) and a fit function
``fit(train, label, stats) -> Transformer`` whose output column is
``prediction``.  ``stats`` holds the fitting rows' count, target mean and
sample std, which several parameter conversions need.

Linear least-squares models are solved exactly from one distributed Gram
pass (``custom.ols``, ``ridge_exact``, ``lasso_exact``, ``elastic_net_exact``).

Single trees and forests (``forest``) and boosted trees (``boosting``) are grown over
sparse rows.  The randomised trees try a random third of the features at each node.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.models import custom, linalg, nearest, online
from leakproof.models.boosting import boosted_trees
from leakproof.models.forest import Growth, forest

SEED = 42
MAX_TREE_DEPTH = 30


@dataclass
class FitStats:
    n: int
    mean: float
    std: float
    min: float


def fit_stats(train: DataFrame, label: str) -> FitStats:
    r = train.agg(F.count(label).alias("n"), F.avg(label).alias("m"), F.stddev_samp(label).alias("s"),
                  F.min(label).alias("lo")).first()
    return FitStats(int(r["n"]), float(r["m"] or 0.0), float(r["s"] or 0.0), float(r["lo"] if r["lo"] is not None else 0.0))


@dataclass(frozen=True)
class ModelSpec:
    name: str
    scaling: str | None
    fit: Callable


def _features(scaling):
    return "features" if scaling is None else "scaled"


def dummy_mean(train, label, st: FitStats, features="features"):
    return SQLTransformer(statement=f"SELECT *, CAST({st.mean!r} AS DOUBLE) AS prediction FROM __THIS__")


class NegativeTargetError(ValueError):
    pass


def poisson(train, label, st, features="scaled", alpha=1.0):
    if st.min < 0:
        raise NegativeTargetError(f"poisson model needs non-negative {label}; minimum is {st.min}")
    return custom.poisson_newton(train, label, st, features, alpha)


def decision_tree(train, label, st, features="features"):
    return forest(train, label, features, 1, Growth(24, leaf=2, bootstrap=False, seed=SEED))


def extra_tree(train, label, st, features="features"):
    return forest(train, label, features, 1, Growth(MAX_TREE_DEPTH, leaf=2, subset=1 / 3, bootstrap=False, seed=SEED))


def random_forest(train, label, st, features="features", trees=200):
    return forest(train, label, features, trees, Growth(MAX_TREE_DEPTH, leaf=2, seed=SEED))


def extra_trees(train, label, st, features="features", trees=200):
    return forest(train, label, features, trees, Growth(MAX_TREE_DEPTH, subset=1 / 3, bootstrap=False, seed=SEED))


def bagging(train, label, st, features="features"):
    return forest(train, label, features, 80, Growth(12, seed=SEED))


def _gbt(features, label, iters, step, depth, rate=1.0, subset=1.0, bins=32):
    return partial(boosted_trees, label=label, features=features, rounds=iters, step=step, depth=depth, rate=rate, subset=subset, bins=bins, seed=SEED)


def _boost_from_mean(fit, train, label, st):
    """Boosted trees fitted to residuals from the target mean: prediction = mean + trees."""
    return fit(train, label=label, mean=st.mean)


def boosting_member(train, label, st, features="features"):
    """The boosted trees that voting and stacking combine with other models."""
    return _boost_from_mean(_gbt(features, label, 100, 0.1, 3), train, label, st)


def hist_gradient_boosting(train, label, st, features="features"):
    return _boost_from_mean(_gbt(features, label, 150, 0.1, 5, bins=255), train, label, st)


def xgb_preset(train, label, st, features="features"):
    return _boost_from_mean(_gbt(features, label, 250, 0.3, 6, rate=0.9, subset=0.9), train, label, st)


def lgbm_preset(train, label, st, features="features"):
    return _boost_from_mean(_gbt(features, label, 250, 0.1, 5), train, label, st)


def catboost_preset(train, label, st, features="features"):
    return _boost_from_mean(_gbt(features, label, 250, 0.1, 6), train, label, st)


def unscaled(train: DataFrame, features: str) -> str:
    """The features for trees, which scaling doesn't change: the ones before it where they are there, as most of them are zero."""
    return "features" if "features" in train.columns else features


def voting(train, label, st, features="scaled"):
    sparse = unscaled(train, features)
    members = linalg.together(lambda: custom.ridge_exact(train, label, st, features), lambda: random_forest(train, label, st, sparse, trees=60),
                              lambda: boosting_member(train, label, st, sparse))
    linalg.not_iterative()
    return custom.combined(members, "(__member0 + __member1 + __member2) / 3")


def sequence_model(train, label, st, features="features"):
    raise NotImplementedError("attention models over token sequences need a deep-learning library, which this one doesn't use; "
                              "take the inputs from sequence_rows")


CATALOG: dict[str, ModelSpec] = {
    "dummy_mean": ModelSpec("dummy_mean", None, dummy_mean),
    "linear_regression": ModelSpec("linear_regression", None, custom.ols),
    "ridge": ModelSpec("ridge", "plain", custom.ridge_exact),
    "lasso": ModelSpec("lasso", "plain", custom.lasso_exact),
    "elastic_net": ModelSpec("elastic_net", "plain", custom.elastic_net_exact),
    "bayesian_ridge": ModelSpec("bayesian_ridge", "centre", custom.bayesian_ridge),
    "huber_regressor": ModelSpec("huber_regressor", "centre", custom.huber_exact),
    "sgd_regressor": ModelSpec("sgd_regressor", "plain", online.sgd_regressor),
    "passive_aggressive_regressor": ModelSpec("passive_aggressive_regressor", "plain", online.passive_aggressive),
    "kneighbors_regressor": ModelSpec("kneighbors_regressor", "plain", nearest.knn),
    "linear_svr": ModelSpec("linear_svr", "plain", custom.linear_svr),
    "mlp_regressor": ModelSpec("mlp_regressor", "plain", custom.mlp),
    "selfies_transformer": ModelSpec("selfies_transformer", None, sequence_model),
    "poisson_regressor": ModelSpec("poisson_regressor", "plain", poisson),
    "svr_rbf": ModelSpec("svr_rbf", "plain", custom.kernel_svr),
    "nu_svr": ModelSpec("nu_svr", "plain", custom.kernel_svr),
    "nystroem_ridge": ModelSpec("nystroem_ridge", "centre", custom.nystroem_ridge),
    "pls_regression": ModelSpec("pls_regression", "centre", custom.pls),
    "decision_tree": ModelSpec("decision_tree", None, decision_tree),
    "extra_tree": ModelSpec("extra_tree", None, extra_tree),
    "random_forest": ModelSpec("random_forest", None, random_forest),
    "extra_trees": ModelSpec("extra_trees", None, extra_trees),
    "gradient_boosting": ModelSpec("gradient_boosting", None, custom.gradient_boosting),
    "hist_gradient_boosting": ModelSpec("hist_gradient_boosting", None, hist_gradient_boosting),
    "adaboost": ModelSpec("adaboost", None, custom.adaboost),
    "bagging": ModelSpec("bagging", None, bagging),
    "voting_regressor": ModelSpec("voting_regressor", "centre", voting),
    "stacking_regressor": ModelSpec("stacking_regressor", "centre", custom.stacking),
    "xgb_regressor": ModelSpec("xgb_regressor", None, xgb_preset),
    "lgbm_regressor": ModelSpec("lgbm_regressor", None, lgbm_preset),
    "catboost_regressor": ModelSpec("catboost_regressor", None, catboost_preset),
}


def spec(name: str) -> ModelSpec:
    if name not in CATALOG:
        raise KeyError(f"model {name!r} is not built on Spark; known models: {sorted(CATALOG)}")
    return CATALOG[name]


def fit(name: str, train: DataFrame, label: str, st: FitStats | None = None, **settings):
    s = spec(name)
    st = st or fit_stats(train, label)
    return s.fit(train, label, st, features=_features(s.scaling), **settings)


def fit_grid(name: str, train: DataFrame, label: str, setting: str, values) -> list:
    """One fitted model for each value of a setting.  Ridge penalties share one pass over the rows."""
    if (name, setting) == ("ridge", "alpha"):
        return custom.ridge_path(train, label, values, _features(spec(name).scaling))
    st = fit_stats(train, label)
    return [fit(name, train, label, st, **{setting: value}) for value in values]
