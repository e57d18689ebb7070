"""Regressors Spark ML lacks, written as distributed jobs plus small driver-side algebra.

* Gram models (Bayesian ridge, PLS, ridge on Nystroem features): one
  distributed covariance pass, then p x p algebra on the driver.
* Gradient models (linear and kernel SVR, Huber, Poisson, the network): full-batch
  optimisers whose loss and gradient are summed over packed rows (``passes``).
* Gradient boosting and AdaBoost.R2: trees over binned, sparse rows (``boosting``).
* Stacking: out-of-fold member predictions combined by ridge.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.functions.ranking import hashed_rank
from leakproof.models.boosting import boosted_trees, reweighted_trees
from leakproof.models.linalg import LinearScorer, centred_gram, iterated, largest_eigenvalue, lbfgs, not_converged, not_iterative, solve_shifted, together
from leakproof.models.passes import over_rows
from leakproof.session import cut_lineage

SEED = 42


def combined(models, expression: str) -> PipelineModel:
    """Several fitted models as one: ``expression`` is SQL over their predictions ``__member0``, ``__member1``, ...

    Only stages that Spark ML can save are used, so the result can be saved whenever its members can.
    The predictions' columns have names of their own in each call, so a member may itself be a combined model.
    """
    own = f"__{uuid.uuid4().hex[:12]}_"
    stages = []
    for i, m in enumerate(models):
        stages += [m, SQLTransformer(statement=f"SELECT * EXCEPT (prediction), prediction AS {own}{i} FROM __THIS__")]
    members = ", ".join(f"{own}{i}" for i in range(len(models)))
    return PipelineModel([*stages, SQLTransformer(
        statement=f"SELECT * EXCEPT ({members}), CAST({expression.replace('__member', own)} AS DOUBLE) AS prediction FROM __THIS__")])


def add_member_predictions(df: DataFrame, models) -> tuple[DataFrame, list[str]]:
    out = df
    cols = []
    for i, m in enumerate(models):
        out = m.transform(out).withColumnRenamed("prediction", f"__held_out{i}")
        cols.append(f"__held_out{i}")
    return out, cols


def _n_features(df: DataFrame, features: str) -> int:
    return df.select(features).first()[0].size


# ---------------------------------------------------------------- Gram models

def bayesian_ridge(train, label, st, features="scaled", max_iter=300, tol=1e-3):
    """Evidence maximisation of noise (alpha) and weight (lambda) precisions on centred data."""
    g = centred_gram(train, features, label)
    if not isinstance(g.xtx, np.ndarray):
        raise ValueError(f"evidence maximisation needs all eigenvalues, which {len(g.xty)} features are too many for")
    ev, V = np.linalg.eigh(g.xtx)
    ev = np.maximum(ev, 0.0)
    vty = V.T @ g.xty
    a1 = a2 = l1 = l2 = 1e-6
    var_y = g.yty / max(g.n, 1)
    alpha = 1.0 / (var_y + np.finfo(float).eps)
    lam = 1.0
    w, losses = np.zeros_like(g.xty), []
    for _ in range(max_iter):
        coef = V @ (vty / (ev + lam / alpha))
        rss = g.yty - 2 * coef @ g.xty + coef @ g.xtx @ coef
        gamma = float(np.sum(alpha * ev / (lam + alpha * ev)))
        lam = (gamma + 2 * l1) / (coef @ coef + 2 * l2)
        alpha = (g.n - gamma + 2 * a1) / (max(rss, 0.0) + 2 * a2)
        done = np.sum(np.abs(coef - w)) < tol
        w = coef
        losses.append(max(rss, 0.0) / g.n)
        if done:
            break
    else:
        not_converged(f"evidence maximisation stopped after {max_iter} iterations")
    iterated(losses)
    b = g.y_mean - g.x_mean @ w
    return LinearScorer(w, b, features)


def pls(train, label, st, features="scaled", components=8):
    """PLS1 with the kernel algorithm on X'X and X'y (centred), then least squares on the scores."""
    g = centred_gram(train, features, label)
    p = len(g.xty)
    a_max = min(components, p, max(g.n - 1, 1))
    xty = g.xty.copy()
    R, P, Q = [], [], []
    for _ in range(a_max):
        norm = np.linalg.norm(xty)
        if norm < 1e-12:
            break
        w = xty / norm
        r = w.copy()
        for rj, pj in zip(R, P):
            r = r - (pj @ w) * rj
        gr = g.xtx @ r
        tt = float(r @ gr)
        if tt <= 1e-12:
            break
        pv = gr / tt
        q = float(r @ xty) / tt
        xty = xty - pv * q * tt
        R.append(r)
        P.append(pv)
        Q.append(q)
    coef = np.sum([r * q for r, q in zip(R, Q)], axis=0) if R else np.zeros(p)
    return LinearScorer(coef, g.y_mean - g.x_mean @ coef, features)


class KernelFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """RBF features against landmarks mapped through K_LL^(-1/2), in an Arrow-batched pandas UDF."""

    landmarks = Param(Params._dummy(), "landmarks", "landmark vectors, one after the other", TypeConverters.toListFloat)
    width = Param(Params._dummy(), "width", "length of a landmark vector", TypeConverters.toInt)
    gamma = Param(Params._dummy(), "gamma", "kernel width", TypeConverters.toFloat)
    features = Param(Params._dummy(), "features", "input vector column", TypeConverters.toString)
    output = Param(Params._dummy(), "output", "kernel feature column", TypeConverters.toString)

    def __init__(self, landmarks: np.ndarray | None = None, gamma: float = 1.0, features: str = "features", output: str = "__kf"):
        super().__init__()
        L = np.zeros((0, 1)) if landmarks is None else landmarks
        self._set(landmarks=L.ravel().tolist(), width=int(L.shape[1]), gamma=float(gamma), features=features, output=output)

    def _transform(self, df):
        L = np.array(self.getOrDefault(self.landmarks)).reshape(-1, self.getOrDefault(self.width))
        gamma, features, output = (self.getOrDefault(p) for p in (self.gamma, self.features, self.output))
        ev, V = np.linalg.eigh(np.exp(-gamma * _sq_dist(L, L)))
        M = V @ np.diag(1.0 / np.sqrt(np.maximum(ev, 1e-12))) @ V.T

        @F.pandas_udf("array<double>")
        def kernel(xs: pd.Series) -> pd.Series:
            if len(xs) == 0:
                return pd.Series([], dtype=object)
            X = np.vstack(xs.to_numpy())
            Z = np.exp(-gamma * _sq_dist(X, L)) @ M
            return pd.Series(list(Z))

        out = df.withColumn(output, array_to_vector(kernel(vector_to_array(F.col(features)))))
        # The UDF's vectors carry no size metadata; later assemblers need it.
        return VectorSizeHint(inputCol=output, size=int(M.shape[1]), handleInvalid="error").transform(out)


def _sq_dist(A: np.ndarray, B: np.ndarray) -> np.ndarray:
    d = (A * A).sum(1)[:, None] + (B * B).sum(1)[None, :] - 2 * A @ B.T
    return np.maximum(d, 0.0)


def _landmarks(train, features, k):
    ranked = hashed_rank(train.select("material_id", features), "material_id", SEED, limit=k)
    rows = ranked.select(vector_to_array(F.col(features)).alias("x")).collect()
    return np.array([r["x"] for r in rows], dtype=float)


def nystroem_ridge(train, label, st, features="scaled", components=512, alpha=1.0):
    L = _landmarks(train, features, components)
    kf = KernelFeatures(L, 1.0 / L.shape[1], features)
    return PipelineModel([kf, ridge_exact(kf.transform(train), label, st, "__kf", alpha)])


# ------------------------------------------------------------ gradient models

def _eps_insensitive(eps: float, C: float, delta: float = 1e-3):
    """Smoothed C * max(0, |r| - eps): quadratic within delta of the kink."""
    def loss_grad(X, y, params):
        w, b = params[:-1], params[-1]
        r = X @ w + b - y
        a = np.abs(r) - eps
        lo = np.where(a <= 0, 0.0, np.where(a < delta, a * a / (2 * delta), a - delta / 2))
        d = np.where(a <= 0, 0.0, np.where(a < delta, a / delta, 1.0)) * np.sign(r)
        g = np.concatenate([X.T @ d, [d.sum()]]) * C
        return C * float(lo.sum()), g
    return loss_grad


def _fit_linear(train, features, label, loss_grad, l2: float, max_iter=200):
    p = _n_features(train, features)

    def solve(total):
        def fun(params):
            lo, g = total(0, params)
            w = params[:-1]
            return lo + 0.5 * l2 * float(w @ w), g + np.concatenate([l2 * w, [0.0]])

        return lbfgs(fun, np.zeros(p + 1), max_iter=max_iter)[0]

    params = over_rows(train, features, label, [loss_grad], solve)
    return params[:-1], params[-1]


def linear_svr(train, label, st, features="scaled", C=1.0, epsilon=0.0):
    w, b = _fit_linear(train, features, label, _eps_insensitive(epsilon, C), 1.0)
    return LinearScorer(w, b, features)


def _overall_variance(train, features) -> float:
    from pyspark.ml.stat import Summarizer
    s = train.select(Summarizer.metrics("mean", "variance", "count").summary(F.col(features)).alias("s")) \
        .select("s.mean", "s.variance", "s.count").first()
    n = float(s["count"])
    mean = s["mean"].toArray()
    ex2 = s["variance"].toArray() * ((n - 1) / n if n > 1 else 0.0) + mean ** 2
    return float(ex2.mean() - mean.mean() ** 2)


def kernel_svr(train, label, st, features="scaled", components=512, C=1.0, epsilon=0.1):
    """RBF SVR through 512 kernel features (gamma = 1 / (p * Var X)) and an epsilon-insensitive fit."""
    L = _landmarks(train, features, components)
    var = _overall_variance(train, features)
    gamma = 1.0 / (L.shape[1] * var) if var > 0 else 1.0 / L.shape[1]
    kf = KernelFeatures(L, gamma, features)
    w, b = _fit_linear(kf.transform(train), "__kf", label, _eps_insensitive(epsilon, C), 1.0)
    return PipelineModel([kf, LinearScorer(w, b, "__kf")])


# -------------------------------------------------------------- boosted trees

def adaboost(train, label, st, features="features", rounds=150, learning_rate=0.05, depth=3):
    """AdaBoost.R2 with linear loss on weighted depth-3 trees; prediction = weighted median."""
    return reweighted_trees(train, label, features, rounds, learning_rate, depth)


def gradient_boosting(train, label, st, features="features", rounds=150, step=0.05, depth=3):
    """The target's mean plus depth-3 trees, each fitted to what is left of the target and added with the same step."""
    return boosted_trees(train, label, st.mean, features, rounds, step, depth)


# ------------------------------------------------------------------- stacking

def stacking(train, label, st, features="scaled", folds=3, alpha=1.0):
    """ridge + 40 randomised trees + boosting, combined by ridge on 3-fold out-of-fold predictions."""
    from leakproof.models import catalog as C
    from leakproof.operators.splits import kfold_assign

    def members(df):
        s, sparse = C.fit_stats(df, label), C.unscaled(df, features)
        return [lambda: ridge_exact(df, label, s, features), lambda: C.extra_trees(df, label, s, sparse, trees=40),
                lambda: C.boosting_member(df, label, s, sparse)]

    assigned = cut_lineage(train.join(kfold_assign(train.select("material_id"), folds), "material_id"))
    parts = [assigned.filter(F.col("fold") != f) for f in range(1, folds + 1)]
    fitted = together(*members(train), *[fit for part in parts for fit in members(part)])
    oof = None
    for f in range(1, folds + 1):
        scored, cols = add_member_predictions(assigned.filter(F.col("fold") == f), fitted[3 * f:3 * f + 3])
        part = scored.select(label, *cols)
        oof = part if oof is None else oof.unionByName(part)
    meta = VectorAssembler(inputCols=cols, outputCol="__meta").transform(oof)
    blend = ridge_exact(meta, label, st, "__meta", alpha)
    w, b = blend.getOrDefault(blend.weights), blend.getOrDefault(blend.intercept)
    not_iterative()
    return combined(fitted[:3], " + ".join([f"{float(b)!r}D", *(f"{float(x)!r}D * __member{i}" for i, x in enumerate(w))]))


# ---------------------------------------------------- exact linear solvers

def ols(train, label, st, features="features"):
    """Least squares with intercept; the minimum-norm minimiser where X'X is singular."""
    g = centred_gram(train, features, label)
    if not isinstance(g.xtx, np.ndarray):
        w = solve_shifted(g.xtx, 0.0, g.xty)
        return LinearScorer(w, g.y_mean - g.x_mean @ w, features)
    ev, V = np.linalg.eigh(g.xtx)
    keep = ev > ev.max(initial=0.0) * 1e-12
    w = V[:, keep] @ ((V[:, keep].T @ g.xty) / ev[keep])
    return LinearScorer(w, g.y_mean - g.x_mean @ w, features)


def ridge_exact(train, label, st, features="scaled", alpha=1.0):
    """argmin ||y - Xw - b||^2 + alpha ||w||^2 by a direct solve on the centred Gram matrix."""
    return ridge_path(train, label, [alpha], features)[0]


def ridge_path(train, label, alphas, features="scaled") -> list[LinearScorer]:
    """One ridge model for each penalty, all solved from the same Gram matrix."""
    g = centred_gram(train, features, label)
    weights = [solve_shifted(g.xtx, alpha, g.xty) for alpha in alphas]
    return [LinearScorer(w, g.y_mean - g.x_mean @ w, features) for w in weights]


def coordinate_descent(g, l1: float, l2: float, max_iter: int = 50000, tol: float = 1e-10) -> np.ndarray:
    """argmin (1/2n) RSS + l1 |w|_1 + (l2/2) |w|^2 on centred data.

    Accelerated proximal gradient (FISTA with adaptive restart): every step is
    one product with the Gram matrix, which for very many features is a pass
    over the rows instead.  The objective is convex, so
    the minimiser (and for lasso with p > n, the fitted values) is the one any
    exact solver reaches.
    """
    n = float(g.n)
    c = g.xty / n
    L = largest_eigenvalue(g.xtx, len(c)) / n + l2
    if L <= 0:
        return np.zeros_like(c)
    w = np.zeros_like(c)
    z = w.copy()
    gw = gz = np.zeros_like(c)    # X'X times w and z
    t, losses = 1.0, []
    for _ in range(max_iter):
        grad = gz / n - c + l2 * z
        u = z - grad / L
        new = np.sign(u) * np.maximum(np.abs(u) - l1 / L, 0.0)
        gnew = g.xtx @ new
        losses.append((0.5 * (g.yty + new @ gnew) - new @ g.xty) / n + l1 * np.abs(new).sum() + 0.5 * l2 * (new @ new))
        if (z - new) @ (new - w) > 0:  # momentum points uphill: restart
            t = 1.0
        t_next = (1.0 + np.sqrt(1.0 + 4.0 * t * t)) / 2.0
        z, gz = (a + ((t - 1.0) / t_next) * (a - b) for a, b in ((new, w), (gnew, gw)))
        delta = np.abs(new - w).max(initial=0.0)
        w, gw, t = new, gnew, t_next
        if delta <= tol * max(np.abs(w).max(initial=0.0), 1e-12):
            break
    else:
        not_converged(f"proximal gradient stopped after {max_iter} iterations")
    iterated(losses)
    return w


def lasso_exact(train, label, st, features="scaled", alpha=0.001):
    g = centred_gram(train, features, label)
    w = coordinate_descent(g, alpha, 0.0)
    return LinearScorer(w, g.y_mean - g.x_mean @ w, features)


def elastic_net_exact(train, label, st, features="scaled", alpha=0.001, l1_ratio=0.5):
    g = centred_gram(train, features, label)
    w = coordinate_descent(g, alpha * l1_ratio, alpha * (1 - l1_ratio))
    return LinearScorer(w, g.y_mean - g.x_mean @ w, features)


def _huber_terms(eps: float):
    """Per-row part of sum_i (s + H(r_i/s) s) with s = exp(log_s), and its gradient in (w, b, log_s)."""
    def loss_grad(X, y, params):
        w, b, s = params[:-2], params[-2], np.exp(params[-1])
        r = X @ w + b - y
        z = np.abs(r) / s
        inner = z <= eps
        lo = np.where(inner, s + r * r / s, s + 2 * eps * np.abs(r) - eps * eps * s)
        dr = np.where(inner, 2 * r / s, 2 * eps * np.sign(r))
        ds = np.where(inner, 1 - (r / s) ** 2, 1 - eps * eps)
        g = np.concatenate([X.T @ dr, [dr.sum(), (ds * s).sum()]])
        return float(lo.sum()), g
    return loss_grad


def huber_exact(train, label, st, features="scaled", alpha=1e-4, epsilon=1.35):
    """sum_i (s + H(r_i/s) s) + alpha |w|^2, jointly in weights, intercept and scale (L-BFGS)."""
    p = _n_features(train, features)

    def solve(total):
        def fun(params):
            lo, g = total(0, params)
            w = params[:-2]
            g = g.copy()
            g[:-2] += 2 * alpha * w
            return lo + alpha * float(w @ w), g

        x0 = np.zeros(p + 2)
        x0[-2] = st.mean
        x0[-1] = np.log(max(st.std, 1e-6))
        return lbfgs(fun, x0, max_iter=500, tol=1e-9)[0]

    params = over_rows(train, features, label, [_huber_terms(epsilon)], solve)
    return LinearScorer(params[:-2], params[-2], features)


def poisson_newton(train, label, st, features="scaled", alpha=1.0, max_iter=100, tol=1e-7) -> PipelineModel:
    """exp(b + x.w) that minimises the mean of exp(b + x.w) - y (b + x.w) plus alpha / 2 |w|^2.

    Newton steps whose systems are solved by conjugate gradients: each of their iterations is one pass
    over the rows, and no matrix of features is formed, so their number isn't limited.
    """
    penalty = np.append(np.full(_n_features(train, features), alpha), 0.0)

    def value(X, y, params):
        eta = X @ params[:-1] + params[-1]
        off = np.exp(eta) - y
        return float((np.exp(eta) - y * eta).sum()), np.append(X.T @ off, off.sum())

    def product(X, y, params, v):
        bent = np.exp(X @ params[:-1] + params[-1]) * (X @ v[:-1] + v[-1])
        return 0.0, np.append(X.T @ bent, bent.sum())

    def solve(total):
        def fun(params):
            loss, gradient = total(0, params)
            return loss / st.n + 0.5 * float(penalty @ params**2), gradient / st.n + penalty * params

        x, losses = np.append(np.zeros(len(penalty) - 1), np.log(max(st.mean, 1e-12))), []
        f, g = fun(x)
        for _ in range(max_iter):
            size = float(np.linalg.norm(g))
            if size <= tol:
                break
            # The closer to the minimum, the more exactly the step is solved for.
            step, left = np.zeros_like(x), -g
            d, rr = left.copy(), size * size
            for _ in range(len(x)):
                hd = total(1, x, d)[1] / st.n + penalty * d
                a = rr / float(d @ hd)
                step, left = step + a * d, left - a * hd
                rr, before = float(left @ left), rr
                if rr <= (min(0.1, size) * size) ** 2:
                    break
                d = left + rr / before * d
            length = 1.0
            while True:
                new_f, new_g = fun(x + length * step)
                if new_f <= f + 1e-4 * length * float(g @ step) + 1e-14 * abs(f) or length < 1e-10:
                    break
                length /= 2
            x, f, g = x + length * step, new_f, new_g
            losses.append(f)
        else:
            not_converged(f"Newton's method stopped after {max_iter} iterations")
        iterated(losses)
        return x

    x = over_rows(train, features, label, [value, product], solve)
    return PipelineModel([LinearScorer(x[:-1], x[-1], features, "__log_mean"),
                          SQLTransformer(statement="SELECT * EXCEPT (__log_mean), exp(__log_mean) AS prediction FROM __THIS__")])


# ------------------------------------------------------------------------ MLP

# One hidden layer of 100 ReLU units, squared loss, L2 penalty 1e-4 on the
# weights, full-batch L-BFGS for at most 200 iterations.
MLP_HIDDEN = 100
MLP_ALPHA = 1e-4
MLP_MAX_ITER = 200


def mlp_unpack(params: np.ndarray, p: int, h: int):
    """(W1 p x h, b1 h, w2 h, b2) from the flat parameter vector."""
    W1 = params[: p * h].reshape(p, h)
    b1 = params[p * h: p * h + h]
    w2 = params[p * h + h: p * h + 2 * h]
    return W1, b1, w2, params[-1]


def mlp_loss_grad(p: int, h: int):
    """Half squared error of a one-hidden-layer ReLU network and its gradient, summed over a batch."""
    def loss_grad(X, y, params):
        X = np.asarray(X)
        W1, b1, w2, b2 = mlp_unpack(params, p, h)
        Z = X @ W1 + b1
        H = np.maximum(Z, 0.0)
        r = H @ w2 + b2 - y
        dZ = np.outer(r, w2) * (Z > 0)
        g = np.concatenate([(X.T @ dZ).ravel(), dZ.sum(axis=0), H.T @ r, [r.sum()]])
        return 0.5 * float(r @ r), g
    return loss_grad


class MLPScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """prediction = relu(x W1 + b1) . w2 + b2, on Arrow batches inside the tasks."""

    weights = Param(Params._dummy(), "weights", "all parameters, flat", TypeConverters.toListFloat)
    inputs = Param(Params._dummy(), "inputs", "number of features", TypeConverters.toInt)
    hidden = Param(Params._dummy(), "hidden", "number of hidden units", TypeConverters.toInt)
    features = Param(Params._dummy(), "features", "input vector column", TypeConverters.toString)

    def __init__(self, params=None, p: int = 0, h: int = 0, features: str = "features"):
        super().__init__()
        self._set(weights=[] if params is None else params.tolist(), inputs=p, hidden=h, features=features)

    def _transform(self, df):
        W1, b1, w2, b2 = mlp_unpack(np.array(self.getOrDefault(self.weights)), self.getOrDefault(self.inputs), self.getOrDefault(self.hidden))

        @F.pandas_udf("double")
        def forward(xs: pd.Series) -> pd.Series:
            if len(xs) == 0:
                return pd.Series([], dtype=float)
            X = np.vstack(xs.to_numpy())
            return pd.Series(np.maximum(X @ W1 + b1, 0.0) @ w2 + b2)

        return df.withColumn("prediction", forward(vector_to_array(F.col(self.getOrDefault(self.features)))))


def mlp(train, label, st, features="scaled", hidden=MLP_HIDDEN, alpha=MLP_ALPHA, max_iter=MLP_MAX_ITER):
    """Fit the network on all fitting rows; each loss and gradient is one distributed pass."""
    p = _n_features(train, features)
    n, mean_y = train.agg(F.count(F.lit(1)), F.avg(F.col(label).cast("double"))).first()
    rng = np.random.default_rng(SEED)
    lim1, lim2 = np.sqrt(6.0 / (p + hidden)), np.sqrt(6.0 / (hidden + 1))
    x0 = np.concatenate([rng.uniform(-lim1, lim1, p * hidden), rng.uniform(-lim1, lim1, hidden),
                         rng.uniform(-lim2, lim2, hidden), [float(mean_y or 0.0)]])
    n_weights = p * hidden

    def solve(total):
        def fun(params):
            lo, g = total(0, params)
            W = np.concatenate([params[:n_weights], params[n_weights + hidden: n_weights + 2 * hidden]])
            pen = np.zeros_like(params)
            pen[:n_weights] = alpha * params[:n_weights]
            pen[n_weights + hidden: n_weights + 2 * hidden] = alpha * params[n_weights + hidden: n_weights + 2 * hidden]
            return (lo + 0.5 * alpha * float(W @ W)) / n, (g + pen) / n

        return lbfgs(fun, x0, max_iter=max_iter)[0]

    return MLPScorer(over_rows(train, features, label, [mlp_loss_grad(p, hidden)], solve), p, hidden, features)
