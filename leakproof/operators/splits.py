"""Splits, folds and samples by hashed rank (see ``functions.ranking``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakproof.functions.ranking import fold_of_rank, hashed_rank
from leakproof.operators.benchmark import SPLIT_LABELS

# Learning-curve fractions of the train rows.
LEARNING_FRACTIONS = [0.10, 0.25, 0.50, 0.75, 1.00]


def split_70_15_15(ids: DataFrame, seed: int = 42) -> DataFrame:
    """train/validation/test by hashed rank of distinct ids.

    With n ids: n_temp = ceil(0.30 n), n_test = ceil(n_temp / 2) in exact
    integer arithmetic; ranks up to n - n_temp are train, up to n - n_test
    validation, the rest test.
    """
    distinct = ids.select("material_id").distinct()
    ranked = hashed_rank(distinct, "material_id", seed, total_col="__n")
    n = F.col("__n")
    n_temp = F.floor((n * 3 + 9) / 10)
    n_test = F.floor((n_temp + 1) / 2)
    r = F.col("rank")
    split = F.when(r <= n - n_temp, "train").when(r <= n - n_test, "validation").otherwise("test")
    return ranked.select("material_id", split.alias("split"))


def kfold_assign(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Folds 1..k of near-equal size (the first n mod k one larger) by hashed rank.

    k is replaced by max(2, min(k, n)).
    """
    ranked = hashed_rank(rows.select("material_id"), "material_id", seed, total_col="__n")
    n = F.col("__n")
    kk = F.greatest(F.lit(2), F.least(F.lit(k), n))
    return ranked.select("material_id", fold_of_rank(F.col("rank"), n, kk).alias("fold"))


def group_kfold_assign(rows: DataFrame, k: int = 5) -> DataFrame:
    """Whole signature groups per fold, balanced in a snake order by group size.

    Groups are sorted by size descending then signature; group i (0-based)
    goes to fold i mod k + 1 on even passes (i div k) and k - (i mod k) on odd
    ones, with k = min(k, groups).  No folds when there are fewer than 2
    groups.  The position i is computed without a single-partition window:
    groups are ranked by signature within their size class (signatures are
    uniform hex, so the bucketed rank applies) and offset by the number of
    groups in larger size classes, a table with one row per distinct size.
    """
    sizes = rows.groupBy("input_signature").agg(F.count(F.lit(1)).alias("__size"))
    ranked = hashed_rank(sizes, "input_signature", groups=("__size",), rank_col="__r", hash_key=False)
    per_size = sizes.groupBy("__size").agg(F.count(F.lit(1)).alias("__groups"))
    by_size = Window.orderBy(F.col("__size").desc())
    size_offsets = per_size.select(
        "__size",
        F.coalesce(F.sum("__groups").over(by_size.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
        F.sum("__groups").over(Window.partitionBy()).alias("__g"),
    )
    positioned = ranked.join(F.broadcast(size_offsets), "__size")
    kk = F.least(F.lit(k), F.col("__g"))
    i = F.col("__off") + F.col("__r") - 1
    pos = i % kk
    fold = F.when(F.floor(i / kk) % 2 == 0, pos + 1).otherwise(kk - pos)
    groups = positioned.filter(F.col("__g") >= 2).select("input_signature", fold.cast("int").alias("fold"))
    return rows.join(groups, "input_signature", "inner").select("material_id", "input_signature", "fold")


def fraction_samples(rows: DataFrame, fractions=None, seed: int = 42) -> DataFrame:
    """Nested samples: rank r belongs to fraction f when r <= max(2, round(n f))."""
    fractions = fractions or LEARNING_FRACTIONS
    ranked = hashed_rank(rows.select("material_id"), "material_id", seed, total_col="__n")
    fr = F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("train_fraction")
    expanded = ranked.select("material_id", "rank", "__n", fr)
    size = F.greatest(F.lit(2), F.round(F.col("__n") * F.col("train_fraction"), 0))
    return expanded.filter(F.col("rank") <= size).select("train_fraction", "material_id")


def stratified_sample(rows: DataFrame, k: int = 24, seed: int = 42) -> DataFrame:
    """Up to k rows of each split by hashed rank."""
    ranked = hashed_rank(rows.select("split", "material_id"), "material_id", seed, groups=("split",), limit=k)
    return ranked.select("split", "material_id", F.col("rank").cast("int"))


def explain_pools(train: DataFrame, validation: DataFrame, n_background: int = 100, n_explain: int = 500, seed: int = 42) -> DataFrame:
    """Train rows as background and validation rows to explain, each the first by hashed rank."""
    first = lambda rows, n, role: hashed_rank(rows.select("material_id"), "material_id", seed, limit=n) \
        .select("material_id", F.lit(role).alias("role"), F.col("rank").cast("int"))
    return first(train, n_background, "background").unionByName(first(validation, n_explain, "explain"))


def pool_sample(validation: DataFrame, n_background: int = 100, n_explain: int = 500, seed: int = 42) -> DataFrame:
    """Disjoint background (ranks 1..100) and explain (101..600) pools of validation rows."""
    ranked = hashed_rank(validation.select("material_id"), "material_id", seed, limit=n_background + n_explain)
    role = F.when(F.col("rank") <= n_background, "background").otherwise("explain")
    return ranked.select("material_id", role.alias("role"), F.col("rank").cast("int"))


def split_reuse(prepared: DataFrame, splits: DataFrame) -> DataFrame:
    """Stored label per prepared row: null when absent; null with conflict when repeated."""
    per_id = splits.groupBy("material_id").agg(F.count(F.lit(1)).alias("__n"), F.first("split").alias("__label"))
    rows = prepared.dropDuplicates().select("material_id")
    joined = rows.join(per_id, "material_id", "left")
    return joined.select(
        "material_id",
        F.when(F.col("__n") == 1, F.col("__label")).alias("split"),
        F.coalesce(F.col("__n") > 1, F.lit(False)).alias("conflict"),
    )


def extend_splits(rows: DataFrame, splits: DataFrame, seed: int = 42) -> DataFrame:
    """A split for each of ``rows``: material_id, split, is_new, and the different ``labels`` its id had.

    A material with one stored label keeps it.  Each other one goes where most labelled materials with
    the same inputs are, or, if there are none, where a hash of its inputs puts it.  So new materials
    with equal inputs stay together, and neither row order nor other new ones matter.
    """
    labels = splits.filter(F.col("split").isin(SPLIT_LABELS)).groupBy("material_id").agg(F.array_sort(F.collect_set("split")).alias("labels"))
    known = rows.select("material_id", "input_signature").join(labels, "material_id", "left") \
        .withColumn("kept", F.when(F.size("labels") == 1, F.col("labels")[0]))
    votes = known.filter("kept is not null").groupBy("input_signature").agg(*[F.count_if(F.col("kept") == s).alias(s) for s in SPLIT_LABELS])
    most = F.greatest(*SPLIT_LABELS)
    shared = F.coalesce(*[F.when(F.col(s) == most, F.lit(s)) for s in SPLIT_LABELS])
    draw = F.conv(F.substring(F.sha2(F.concat("input_signature", F.lit(f":{seed}")), 256), 1, 8), 16, 10).cast("double") / 2.0**32
    drawn = F.when(draw < 0.70, "train").when(draw < 0.85, "validation").otherwise("test")
    return known.join(votes, "input_signature", "left").select(
        "material_id", F.coalesce("kept", shared, drawn).alias("split"), F.col("kept").isNull().alias("is_new"), "labels")
