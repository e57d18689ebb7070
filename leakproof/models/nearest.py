"""Exact nearest-neighbour regression that measures distances only where neighbours can lie.

Fitting rows are grouped by the nearest of a few hundred pivots, and each group
is cut into shells by distance to its pivot.  By the triangle inequality, a
row at distance d from a pivot is at least ``d - high`` and ``low - d`` away from
all rows of a shell that reaches from ``low`` to ``high``.  Each row to score first
searches the shells nearest to it that hold k rows between them; the k-th
distance found there then rules out all shells that begin farther away.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakproof.functions.ranking import hashed_rank
from leakproof.session import cut_lineage

SEED = 42
MAX_PIVOTS = 256
MAX_SHELLS = 64      # of one pivot
ROUNDING = 1e-6      # of the longest vectors' length: more than distances can be off by


def _squared(A: np.ndarray, B: np.ndarray) -> np.ndarray:
    return np.maximum((A * A).sum(1)[:, None] + (B * B).sum(1)[None, :] - 2 * A @ B.T, 0.0)


class _Writer(MLWriter):
    """Saves the settings as params metadata and the fitting rows as Parquet below the model folder."""

    def __init__(self, instance: "NearestRows"):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        m = self.instance
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession,
                                         extraMetadata={"features": m.features, "k": m.k, "block_rows": m.block_rows})
        m.ref.write.mode("overwrite" if self.shouldOverwrite else "errorifexists").parquet(f"{path}/ref")


class _Reader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> "NearestRows":
        meta = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.cls(self.sparkSession.read.parquet(f"{path}/ref"), meta["features"], meta["k"], meta["block_rows"])
        return model._resetUid(meta["uid"])


class NearestRows(Transformer, MLWritable, MLReadable):
    """Mean target of the k nearest fitting rows (Euclidean, ties by material_id), weighted by inverse distance.

    ``ref`` holds the fitting rows as ``material_id``, ``__x`` (features) and ``__y`` (target).  Tasks compare blocks
    of at most about ``block_rows`` rows on each side, so a shell that holds many rows, or that many rows search, is
    shared out.  Rows at distance zero alone decide where there are any.  Without fitting rows predictions are null.
    After ``transform``, ``searched`` is the share of all pairs of rows and shells that had to be searched.
    """

    def __init__(self, ref: DataFrame, features: str, k: int = 7, block_rows: int = 4096):
        super().__init__()
        self.ref, self.features, self.k, self.block_rows = ref, features, k, block_rows
        self.searched = 1.0
        self._index = None

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)

    def _indexed(self) -> tuple[DataFrame, np.ndarray, pd.DataFrame]:
        """Fitting rows with their shell, the pivots, and each shell's pivot, size and range of distances."""
        if self._index is not None:
            return self._index
        pivots = min(MAX_PIVOTS, -(-self.ref.count() // self.block_rows))
        chosen = hashed_rank(self.ref.select("material_id", "__x"), "material_id", SEED, limit=pivots).select("__x").collect()
        P = np.array([r["__x"] for r in chosen], dtype=float)

        def place(frames):
            for pdf in frames:
                if len(pdf):
                    X = np.vstack(pdf["__x"].to_numpy())
                    group = _squared(X, P).argmin(1)
                    yield pdf.assign(__group=group.astype("int32"), __far=np.sqrt(((X - P[group]) ** 2).sum(1)))

        columns = ["material_id", "__x", "__y"]
        placed = cut_lineage(self.ref.select(*columns).mapInPandas(
            place, "material_id string, __x array<double>, __y double, __group int, __far double"))
        # At most MAX_PIVOTS rows, one for each group.
        groups = placed.groupBy("__group").agg(F.max("__far").alias("__most"), F.least(
            F.lit(MAX_SHELLS), F.ceil(F.count(F.lit(1)) / self.block_rows)).alias("__shells"))
        ring = F.when(F.col("__most") > 0, F.least(F.floor(F.col("__far") / F.col("__most") * F.col("__shells")), F.col("__shells") - 1)) \
            .otherwise(0)
        rows = placed.join(F.broadcast(groups), "__group").withColumn("__shell", (F.col("__group") * MAX_SHELLS + ring).cast("int"))
        shells = rows.groupBy("__shell").agg(F.count(F.lit(1)).alias("n"), F.min("__far").alias("low"), F.max("__far").alias("high")) \
            .orderBy("__shell").toPandas()
        self._index = rows.select(*columns, "__shell"), P, shells
        return self._index

    def _visits(self, rows: DataFrame) -> DataFrame:
        """The shells that each row has to search: the nearest ones where ``__limit`` is null, else the others within it."""
        _, P, shells = self._indexed()
        k, number = self.k, shells["__shell"].to_numpy()
        size, low, high = (shells[c].to_numpy() for c in ("n", "low", "high"))
        longest = np.sqrt((P * P).sum(1).max()) + high.max()

        def choose(frames):
            for pdf in frames:
                if len(pdf) == 0:
                    continue
                Q = np.vstack(pdf["__qx"].to_numpy())
                away = np.sqrt(_squared(Q, P))[:, number // MAX_SHELLS]
                least = np.maximum(np.maximum(away - high, low - away), 0.0)
                # By least distance, then by the pivot's; a row first takes as many shells as hold k rows.
                order = np.lexsort((away, least), axis=1)
                before = np.cumsum(size[order], axis=1) - size[order]
                first = np.zeros(least.shape, dtype=bool)
                np.put_along_axis(first, order, before < k, axis=1)
                limit = pdf["__limit"].to_numpy(dtype=float)
                slack = ROUNDING * (longest + np.sqrt((Q * Q).sum(1)))
                within = ~first & (least <= (limit + slack)[:, None])
                row, shell = np.nonzero(np.where(np.isnan(limit)[:, None], first, within))
                yield pd.DataFrame({"__row": pdf["__row"].to_numpy()[row], "__shell": number[shell]})

        return rows.select("__row", "__qx", "__limit").mapInPandas(choose, "__row long, __shell int")

    def _search(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """The k nearest fitting rows of each row within each block of its shells, and how many shells were searched."""
        ref, _, shells = self._indexed()
        k = self.k
        visits = cut_lineage(self._visits(rows))
        # One row for each shell, of which there are at most MAX_PIVOTS * MAX_SHELLS.
        asked = visits.groupBy("__shell").agg(F.count(F.lit(1)).alias("n")).toPandas().merge(shells, on="__shell", suffixes=("_rows", ""))
        if asked.empty:
            return rows.sparkSession.createDataFrame([], "__row long, __d double, __rid string, __y double"), 0
        cuts = rows.sparkSession.createDataFrame(pd.DataFrame({
            "__shell": asked["__shell"], "__qs": -(-asked["n_rows"] // self.block_rows), "__rs": -(-asked["n"] // self.block_rows)}))

        def blocks(df: DataFrame, own: str, other: str, key: str) -> DataFrame:
            """Each row in a random block of its own side, once for every block of the other."""
            return df.join(F.broadcast(cuts), "__shell").withColumn(f"{own}b", F.pmod(F.xxhash64(key), F.col(own))) \
                .withColumn(f"{other}b", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).drop("__qs", "__rs")

        asking = blocks(visits, "__qs", "__rs", "__row").join(rows.select("__row", "__qx"), "__row")
        held = blocks(ref.withColumn("__n", F.monotonically_increasing_id()), "__rs", "__qs", "__n").drop("__n")

        def best(qpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
            out = {"__row": [], "__d": [], "__rid": [], "__y": []}
            if len(qpdf) and len(rpdf):
                Q, R = np.vstack(qpdf["__qx"].to_numpy()), np.vstack(rpdf["__x"].to_numpy())
                rid, ry = rpdf["material_id"].to_numpy(), rpdf["__y"].to_numpy()
                rough, last = _squared(Q, R), min(k, len(rid)) - 1
                # The product form is off by rounding; whatever it can't rule out is measured again by subtraction.
                slack = 1e-9 * ((Q * Q).sum(1) + (R * R).sum(1).max())
                for i, row in enumerate(qpdf["__row"].to_numpy()):
                    near = np.flatnonzero(rough[i] <= np.partition(rough[i], last)[last] + slack[i])
                    exact = np.sqrt(((R[near] - Q[i]) ** 2).sum(1))
                    order = np.lexsort((rid[near], exact))[:k]
                    out["__row"] += [row] * len(order)
                    out["__d"] += exact[order].tolist()
                    out["__rid"] += rid[near[order]].tolist()
                    out["__y"] += ry[near[order]].tolist()
            return pd.DataFrame(out).astype({"__row": "int64", "__d": "float64", "__y": "float64"})

        keys = ["__shell", "__qsb", "__rsb"]
        found = asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(best, "__row long, __d double, __rid string, __y double")
        return found, int(asked["n_rows"].sum())

    def _nearest(self, found: DataFrame) -> DataFrame:
        w = Window.partitionBy("__row").orderBy("__d", "__rid")
        return found.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= self.k).drop("__r")

    def _transform(self, df: DataFrame) -> DataFrame:
        # Ids may repeat, so each row to score gets a number of its own, written down with it.
        df = cut_lineage(df.withColumn("__row", F.monotonically_increasing_id()))
        if self.ref.isEmpty() or df.isEmpty():
            return df.drop("__row").withColumn("prediction", F.lit(None).cast("double"))
        rows = df.select("__row", vector_to_array(F.col(self.features)).alias("__qx"), F.lit(None).cast("double").alias("__limit"))
        shells = len(self._indexed()[2])
        found, searched = self._search(rows)
        top = self._nearest(found)
        if shells > 1:
            top = cut_lineage(top)
            # With fewer than k rows found there are no others.
            limits = top.groupBy("__row").agg(F.max("__d").alias("__limit"))
            more, others = self._search(rows.drop("__limit").join(limits, "__row"))
            top, searched = self._nearest(top.unionByName(more)), searched + others
        self.searched = searched / (shells * df.count())
        zero = F.col("__d") == 0
        pred = top.groupBy("__row").agg(
            F.count_if(zero).alias("__nz"), F.avg(F.when(zero, F.col("__y"))).alias("__zy"),
            F.sum(F.when(~zero, F.col("__y") / F.col("__d"))).alias("__num"),
            F.sum(F.when(~zero, 1.0 / F.col("__d"))).alias("__den"))
        pred = pred.select("__row", F.when(F.col("__nz") > 0, F.col("__zy")).otherwise(F.col("__num") / F.col("__den")).alias("prediction"))
        return df.join(pred, "__row", "left").drop("__row")


def knn(train: DataFrame, label: str, st, features: str = "scaled", k: int = 7, block_rows: int = 4096) -> NearestRows:
    rows = train.select("material_id", vector_to_array(F.col(features)).alias("__x"), F.col(label).cast("double").alias("__y"))
    return NearestRows(rows, features, k, block_rows)
