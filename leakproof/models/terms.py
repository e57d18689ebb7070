"""TF-IDF vectors of a text column whose dictionary is a table, not a list on the driver.

Fitting counts in how many texts each word and pair of words occurs, keeps those of ``min_df`` texts and
more, and numbers them by code point.  Applying it splits each distinct text once, joins its terms with
the dictionary and gathers what belongs to a text into a sparse vector.  So only the number of terms
reaches the driver, and a dictionary of any size is joined as Spark sees fit.
"""

from __future__ import annotations

import json

from pyspark.ml import Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakproof.functions.topk import sorted_rank
from leakproof.operators.features import unigrams_and_bigrams
from leakproof.session import fresh_path

_VECTOR = T.StructType([T.StructField("v", VectorUDT())])


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """A vector from ascending indices and their values."""
    # Spark has no function for this, but its JSON reader knows the type.
    parts = F.struct(F.lit(0).alias("type"), F.lit(size).alias("size"), indices.alias("indices"), values.alias("values"))
    return F.from_json(F.to_json(F.struct(parts.alias("v"))), _VECTOR)["v"]


class _TermsWriter(MLWriter):
    def __init__(self, instance: TermVectors) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        m = self.instance
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, extraMetadata={"size": m.size, "text": m.text, "output": m.output})
        self.sparkSession.read.parquet(m.terms).write.mode("overwrite" if self.shouldOverwrite else "errorifexists").parquet(f"{path}/terms")


class _TermsReader(MLReader):
    def load(self, path: str) -> TermVectors:
        meta = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return TermVectors(f"{path}/terms", meta["size"], meta["text"], meta["output"])._resetUid(meta["uid"])


class TermVectors(Transformer, MLWritable, MLReadable):
    """Adds ``output``, the L2-normalised TF-IDF vector of ``text``.

    ``terms`` is the folder of the dictionary: term, index and idf.  A saved model holds a copy.
    Null texts and texts without a known term get a vector of zeros.
    """

    def __init__(self, terms: str, size: int, text: str, output: str) -> None:
        super().__init__()
        self.terms, self.size, self.text, self.output = terms, size, text, output

    def write(self) -> MLWriter:
        return _TermsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TermsReader()

    def _transform(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("__text", F.sha2(F.col(self.text), 256))
        texts = keyed.filter(F.col("__text").isNotNull()).groupBy("__text").agg(F.first(self.text).alias("text"))
        counts = texts.select("__text", F.explode(unigrams_and_bigrams(F.col("text"))).alias("term")).groupBy("__text", "term").agg(F.count(F.lit(1)).alias("tf"))
        found = counts.join(df.sparkSession.read.parquet(self.terms), "term").groupBy("__text").agg(
            F.sort_array(F.collect_list(F.struct("index", (F.col("tf") * F.col("idf")).alias("weight")))).alias("found"))
        norm = F.sqrt(F.aggregate("found", F.lit(0.0), lambda s, x: s + x["weight"] * x["weight"]))
        vectors = found.withColumn("norm", norm).select("__text", sparse_vector(
            self.size, F.col("found")["index"], F.transform("found", lambda x: x["weight"] / F.col("norm"))).alias("__vector"))
        none = F.from_json(F.lit(json.dumps({"v": {"type": 0, "size": self.size, "indices": [], "values": []}})), _VECTOR)["v"]
        # Later stages read the vectors' length from the column's metadata.
        vector = F.coalesce("__vector", none).alias(self.output, metadata={"ml_attr": {"num_attrs": self.size}})
        return keyed.join(vectors, "__text", "left").select(*[F.col(f"`{c}`") for c in df.columns if c != self.output], vector)


def fit_terms(rows: DataFrame, text: str, output: str, min_df: int) -> TermVectors:
    """Words and pairs of neighbours in at least ``min_df`` of the texts, with idf = ln((1 + n) / (1 + df)) + 1."""
    n = rows.count()
    terms = rows.select(F.explode(F.array_distinct(unigrams_and_bigrams(F.col(text)))).alias("term")) \
        .groupBy("term").agg(F.count(F.lit(1)).alias("df")).filter(F.col("df") >= min_df)
    path = fresh_path(rows.sparkSession, "terms")
    sorted_rank(terms, ["term"]).select("term", (F.col("rank") - 1).cast("int").alias("index"), (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + 1).alias("idf")) \
        .write.parquet(path)
    return TermVectors(path, rows.sparkSession.read.parquet(path).count(), text, output)
