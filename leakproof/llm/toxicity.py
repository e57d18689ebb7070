"""Toxicity scores by weak supervision.

1. Terms.  Whole words and word beginnings that toxic training rows use far more often than others.
   Beginnings also catch inflected and compound forms.  The ``MOST_TERMS`` with the strongest evidence count.
2. Voters.  Terms of one length are dealt into ``SPLITS`` lists.  Each list of whole words is a lexicon
   voter, each list of beginnings a pattern voter; it votes "toxic" on a text that has any of its terms.
3. Label model.  Whether a row is toxic is taken as unknown, and expectation maximisation finds how
   often each voter fires on either kind of row.  Voters that still agree within a kind look at the
   same words, so each one's evidence is divided by how much of it its companions repeat.  The given
   label is one more voter, right in ``LABEL_ACCURACY`` of all cases.
4. Classifier.  A logistic regression on the terms learns the model's posterior and scores every text.

Labels are learned from at most ``SAMPLE_ROWS`` rows that aren't held out; every text is scored whole.

Defined results: a null, blank or wordless text has no terms and gets the lowest score there is;
without toxic training rows no term is found and every score is small; rows are scored one by one, so
repeated ones get equal scores; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.llm.training import SAMPLE_ROWS, collect_features, distinct_features, labelled_sample, logistic, scored, sigmoid
from leakproof.llm.words import Texts, mix, slices, span_hashes, words

BEGINNINGS = (3, 4, 5, 6, 8)     # bytes
WHOLE = 0
MOST_TERMS = 4096
SPLITS = 3
THRESHOLD = 0.5
LABEL_ACCURACY = 0.98
# Least log-likelihood ratio of a term, which chance alone reaches for about one term in a thousand.
EVIDENCE = 10.0


def _forms(texts: Texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of term its hashes and the texts they come from."""
    found = words(texts, lower=True, letters=True)
    if not len(found.start):
        return
    owner = found.text_of()
    yield WHOLE, owner, found.hash
    data = np.where((texts.data >= 65) & (texts.data <= 90), texts.data + 32, texts.data).astype(np.uint8)
    sizes = found.end - found.start
    for length, hashes in zip(BEGINNINGS, span_hashes(data, found.start, [np.minimum(found.start + k, found.end) for k in BEGINNINGS])):
        longer = sizes > length
        yield length, owner[longer], mix(hashes[longer] + np.uint64(length))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for texts in slices(batch.column("text")):
            own = labels[texts.first:texts.first + len(texts)]
            for length, owner, hashes in _forms(texts):
                terms, number = np.unique(hashes, return_inverse=True)
                texts_with, number = distinct_features(owner, number, len(terms))
                toxic = np.bincount(number, own[texts_with], len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(np.full(len(terms), length, np.int32)), pa.array(toxic),
                     pa.array(np.bincount(number, minlength=len(terms)) - toxic)], names=["term", "length", "toxic", "clean"])


def find_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the most telling terms, sorted, and the number of each one's voter."""
    totals = sample.agg(F.sum("label"), F.count(F.lit(1))).first()
    share = (totals[0] or 0) / max(totals[1], 1)
    if not 0 < share < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    counts = sample.mapInArrow(_term_counts, "term bigint, length int, toxic bigint, clean bigint") \
        .groupBy("term", "length").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter("toxic >= 3")
    n = F.col("toxic") + F.col("clean")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0))
    best = counts.withColumn("evidence", ratio).filter((F.col("toxic") > n * share) & (F.col("evidence") > EVIDENCE)) \
        .orderBy(F.desc("evidence"), "term").limit(MOST_TERMS).select("term", "length").collect()
    lengths = (WHOLE, *BEGINNINGS)
    dealt = {k: 0 for k in lengths}
    voters = []
    for row in best:
        voters.append(lengths.index(row["length"]) * SPLITS + dealt[row["length"]] % SPLITS)
        dealt[row["length"]] += 1
    terms = np.array([row["term"] for row in best], np.int64).view(np.uint64)
    order = np.argsort(terms)
    return terms[order], np.array(voters, np.int64)[order]


class TermFinder:
    """Finds which terms each text has.  A table of the hashes' first bits passes over most words at once."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.known = np.zeros(1 << 20, bool)
        self.known[terms >> np.uint64(44)] = True

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        owners, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for _, owner, hashes in _forms(texts) if len(self.terms) else ():
            maybe = np.flatnonzero(self.known[hashes >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.terms, hashes[maybe]), len(self.terms) - 1)
            right = self.terms[at] == hashes[maybe]
            owners.append(owner[maybe[right]])
            found.append(at[right])
        return distinct_features(np.concatenate(owners), np.concatenate(found), max(len(self.terms), 1))


def label_model(votes: np.ndarray, labels: np.ndarray, passes: int = 30) -> np.ndarray:
    """The probability that each row is toxic, given a 0/1 vote of each voter and the given label."""
    toxic = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    told = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * np.where(labels == 1, 1, -1)
    for _ in range(passes):
        before = toxic
        rates, alike = [], 0.0
        for share in (toxic, 1 - toxic):
            rate = (share @ votes + 0.5) / (share.sum() + 1)
            off = votes - rate
            spread = (off * share[:, None]).T @ off / (share.sum() + 1)
            size = np.sqrt(np.diag(spread)) + 1e-9
            alike = np.maximum(alike, np.abs(spread / np.outer(size, size)))
            rates.append(rate)
        np.fill_diagonal(alike, 1)
        weight = 1 / alike.sum(0)
        on, off = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        prior = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
        toxic = sigmoid(prior + told + votes @ (on * weight) + (1 - votes) @ (off * weight))
        if np.abs(toxic - before).max(initial=0) < 1e-6:
            break
    return toxic


def toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS):
    """A function that gives each text of a slice its score."""
    sample = labelled_sample(docs, labels, label, sample_rows)
    terms, voters = find_terms(sample)
    finder = TermFinder(terms)
    rows, y = collect_features(sample, finder)
    votes = np.zeros((len(rows), (len(BEGINNINGS) + 1) * SPLITS))
    for vote, row in zip(votes, rows):
        vote[voters[row]] = 1
    weights, bias = logistic(rows, label_model(votes, y), max(len(terms), 1), penalty=0.1)

    def score(texts: Texts) -> np.ndarray:
        owner, found = finder(texts)
        return sigmoid(np.bincount(owner, weights[found], len(texts)) + bias)

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", threshold: float = THRESHOLD, **settings) -> DataFrame:
    """doc_id, held_out, the probability that a text is toxic, and whether it reaches ``threshold``."""
    return scored(docs, toxicity_model(docs, labels, label, **settings), threshold)


def drop_toxic(docs: DataFrame, labels: DataFrame, label: str = "toxic", threshold: float = THRESHOLD, **settings) -> DataFrame:
    """The rows of ``docs`` whose texts score below ``threshold``, all columns as they were."""
    score = toxicity_model(docs, labels, label, **settings)

    @F.pandas_udf("double")
    def score_text(column: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([score(texts) for texts in slices(pa.array(column, pa.string()))] or [np.empty(0)]))

    return docs.filter(score_text(F.col("text")) < threshold)
