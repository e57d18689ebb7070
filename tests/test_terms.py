"""Term vectors from the distributed dictionary equal those of Spark ML's own stages, term by term."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from leakproof.models.terms import TermVectors, fit_terms
from leakproof.operators.features import unigrams_and_bigrams


def test_vectors_equal_the_built_in_ones(spark, tmp_path):
    texts = ["a b a c", "a  b", "c\td a b", "", None, "x", "a b a c", "B b a", "d c"]
    df = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "id int, words string, index double")
    fit = df.filter("id < 7 and words is not null")
    model = fit_terms(fit, "words", "v", 2)
    model.write().save(str(tmp_path / "m"))
    rows = TermVectors.load(str(tmp_path / "m")).transform(df).orderBy("id").collect()
    assert [r["v"] for r in rows] == [r["v"] for r in model.transform(df).orderBy("id").collect()]
    terms = [r["term"] for r in spark.read.parquet(str(tmp_path / "m/terms")).orderBy("index").collect()]
    assert terms == sorted(terms) and len(terms) == rows[0]["v"].size

    split = df.withColumn("terms", unigrams_and_bigrams(F.col("words")))
    counter = CountVectorizer(inputCol="terms", outputCol="tf", minDF=2.0).fit(split.filter("id < 7 and words is not null"))
    idf = IDF(inputCol="tf", outputCol="x").fit(counter.transform(split.filter("id < 7 and words is not null"))).idf.toArray() + 1
    assert sorted(counter.vocabulary) == terms
    order = [counter.vocabulary.index(t) for t in terms]
    for got, tf in zip(rows, counter.transform(split).orderBy("id").collect()):
        want = (tf["tf"].toArray() * idf)[order]
        assert got["v"].toArray() == pytest.approx(want / (np.linalg.norm(want) or 1))


def test_texts_without_any_known_term(spark):
    df = spark.createDataFrame([("a",), ("b",)], "words string")
    rows = fit_terms(df, "words", "v", 2).transform(df).collect()
    assert len(rows) == 2 and all(r["v"].size == 0 for r in rows)
