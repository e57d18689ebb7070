"""Quality scores by a linear support vector machine on naive Bayes features.

Features say which n-grams a text has.  Besides words, n-grams run over the words' shapes: letter
case, digits, closing marks, and whether the word repeats the one before.  Shapes carry over to words
and languages that the training rows lack.  Each indicator is scaled by the log ratio of its rates in
the two classes, a hinge-loss model is fitted to the result by dual coordinate descent, and its
margins are turned into probabilities on rows that it wasn't fitted to.

Labels are learned from at most ``SAMPLE_ROWS`` rows that aren't held out; every text is scored whole.

Defined results: a null or blank text has no n-grams and gets the score of the bias; without labels
of both classes every score is their smoothed share; rows are scored one by one, so repeated ones get
equal scores; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from leakproof.llm.training import SAMPLE_ROWS, collect_features, distinct_features, labelled_sample, scored, sigmoid
from leakproof.llm.words import Texts, mix, runs, whole_runs, words

FEATURES = 1 << 18
THRESHOLD = 0.3
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_SMALL = np.array([97 <= b <= 122 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text: single words, and up to three shapes in a row."""
    found = words(texts)
    if not len(found.hash):
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[texts.data])])
        return total[found.end] - total[found.start]

    upper, small, digits, marks = map(count, (_UPPER, _SMALL, _DIGIT, _MARK))
    last = texts.data[found.end - 1]
    again = np.zeros(len(last), np.int64)
    again[1:] = found.hash[1:] == found.hash[:-1]
    again[found.first[:-1][np.diff(found.first) > 0]] = 0
    shape = np.minimum(upper, 2)
    for part, size in ((np.minimum(small, 2), 3), (np.minimum(digits, 1), 2), (np.minimum(marks, 3), 4), (np.where(_MARK[last], last, 0), 128), (again, 2)):
        shape = shape * size + part
    owner = found.text_of()
    owners, grams = [owner], [mix(found.hash)]
    shapes = mix(shape.astype(np.uint64) + np.uint64(1))
    for n in (1, 2, 3):
        inside = np.flatnonzero(whole_runs(type(found)(found.first, found.start, found.end, shapes), n))
        owners.append(owner[inside])
        grams.append(runs(shapes, n)[inside] + np.uint64(n))
    return distinct_features(np.concatenate(owners), np.concatenate(grams) % np.uint64(FEATURES), FEATURES)


def log_ratios(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """For each feature the log ratio of its smoothed rates in class 1 and class 0; zero for those in few rows."""
    good, bad = (np.bincount(np.concatenate([r for r, label in zip(rows, y) if label == k] or [np.empty(0, np.int64)]), minlength=FEATURES) for k in (1, 0))
    ratio = np.log((good + 1) / (y.sum() + 2)) - np.log((bad + 1) / (len(y) - y.sum() + 2))
    return np.where(good + bad >= 3, ratio, 0.0)


def hinge_model(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, cost: float = 0.1, passes: int = 12, seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the squared norm plus ``cost`` times the hinge losses.

    Dual coordinate descent: each row's multiplier is set to its best value between 0 and ``cost``
    with all others fixed, row after row in random order.
    """
    weights, bias = np.zeros(len(scale)), 0.0
    sign, alpha = np.where(y == 1, 1.0, -1.0), np.zeros(len(rows))
    values = [scale[r] for r in rows]
    norm = np.array([v @ v + 1 for v in values])
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - slope / norm[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return weights, bias


def fit(rows: list[np.ndarray], y: np.ndarray) -> tuple[np.ndarray, float]:
    """A weight for each feature and a bias whose sum is the log odds of class 1."""
    if y.min(initial=1) >= y.max(initial=0):
        return np.zeros(FEATURES), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    # Every fourth row only calibrates.
    use = np.arange(len(y)) % 4 != 0 if len(y) >= 40 else np.ones(len(y), bool)
    train = [r for r, u in zip(rows, use) if u]
    scale = log_ratios(train, y[use])
    weights, bias = hinge_model(train, y[use], scale)
    weights = weights * scale
    rest = use if use.all() else ~use
    margin = np.array([weights[r].sum() + bias for r, u in zip(rows, rest) if u])
    # The slope and shift of the logistic curve through the margins, by Newton steps.
    a, b, target = 1.0, 0.0, y[rest]
    for _ in range(50):
        p = sigmoid(a * margin + b)
        spread, off = p * (1 - p) + 1e-9, p - target
        hessian = np.array([[spread @ margin**2 + 0.1, spread @ margin], [spread @ margin, spread.sum() + 0.1]])
        step = np.linalg.solve(hessian, [off @ margin + 0.1 * (a - 1), off.sum() + 0.1 * b])
        a, b = a - step[0], b - step[1]
        if abs(step).max() < 1e-6:
            break
    return a * weights, float(a * bias + b)


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, the probability that ``label`` is 1, and whether it reaches ``threshold``."""
    weights, bias = fit(*collect_features(labelled_sample(docs, labels, label, sample_rows), features))
    weights = weights.astype(np.float32)

    def score(texts: Texts) -> np.ndarray:
        owner, found = features(texts)
        return sigmoid(np.bincount(owner, weights[found], len(texts)) + bias)

    return scored(docs, score, threshold)
