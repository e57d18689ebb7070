"""The feature pipeline for model fitting, made of stages that Spark ML can save.

Per fitting set (a split or a fold) the pipeline is fitted once and shared by
every target and model:

* node/linker text: TF-IDF vectors of whitespace tokens (case kept) and their
  bigrams in at least ``min_df`` fitting documents (``models.terms``);
* point_group/topology: code-point ordered indices with an unseen bucket that
  the one-hot encoder drops, so unseen categories are all zeros;
* topology_missing as a number; everything assembled into ``features``.

An optional population scaler (divide by the fitting rows' population
standard deviation, 1 where it is 0; centre first for dense models) follows.
A fitted ``PipelineModel`` saves and loads with the model at its end.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.models.terms import fit_terms

TEXT_SIDES = {"node": "node_text", "linker": "linker_text"}
CATEGORICALS = ["point_group", "topology"]


def fit_feature_pipeline(fit_rows: DataFrame, min_df: int = 2) -> PipelineModel:
    """Fit the feature stages on ``fit_rows`` only; returns a PipelineModel producing ``features``."""
    stages = [fit_terms(fit_rows, text, f"{side}_tfidf", min_df) for side, text in TEXT_SIDES.items()]
    indexer = StringIndexer(inputCols=CATEGORICALS, outputCols=[f"__{c}_idx" for c in CATEGORICALS],
                            stringOrderType="alphabetAsc", handleInvalid="keep").fit(fit_rows)
    encoder = OneHotEncoder(inputCols=[f"__{c}_idx" for c in CATEGORICALS], outputCols=[f"{c}_onehot" for c in CATEGORICALS],
                            dropLast=True, handleInvalid="keep").fit(indexer.transform(fit_rows))
    flag = SQLTransformer(statement="SELECT *, CAST(topology_missing AS DOUBLE) AS __flag FROM __THIS__")
    assembler = VectorAssembler(inputCols=["node_tfidf", "linker_tfidf", "point_group_onehot", "topology_onehot", "__flag"],
                                outputCol="features", handleInvalid="keep")
    return PipelineModel(stages=stages + [indexer, encoder, flag, assembler])


def fit_population_scaler(fit_features: DataFrame, center: bool, input_col: str = "features",
                          output_col: str = "scaled") -> PipelineModel:
    """Stages that divide by the population std of the fitting rows (std 0 -> 1), centring first if asked.

    Mean and variance come from one distributed ``Summarizer`` pass; only the
    two length-p vectors reach the driver.
    """
    stats = fit_features.select(Summarizer.metrics("mean", "variance", "count").summary(F.col(input_col)).alias("s")) \
        .select("s.mean", "s.variance", "s.count").first()
    n = float(stats["count"])
    var = stats["variance"].toArray() * ((n - 1.0) / n if n > 1 else 0.0)
    std = np.sqrt(np.maximum(var, 0.0))
    inv = np.where(std > 0, 1.0 / np.where(std > 0, std, 1.0), 1.0)
    stages = []
    col = input_col
    if center:
        centerer = StandardScaler(withMean=True, withStd=False, inputCol=col, outputCol="__centred").fit(fit_features)
        stages.append(centerer)
        col = "__centred"
    stages.append(ElementwiseProduct(scalingVec=Vectors.dense(inv), inputCol=col, outputCol=output_col))
    return PipelineModel(stages=stages)
