"""Train-only features in long form: TF-IDF terms, one-hot indices, the named feature matrix.

Everything is fitted on the fitting rows only (document frequencies, the term
vocabulary, category lists, means and deviations) and then applied to every
row, so no held-out row leaks into a feature definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakproof.functions.topk import sorted_rank

TEXT_SIDES = {"node": "node_text", "linker": "linker_text"}
CATEGORICALS = ["point_group", "topology"]
FLAG = "topology_missing"
MIN_DF = 2

# Feature blocks in matrix order, with the long-form side/column they come from.
BLOCKS = ["node_tfidf", "linker_tfidf", "point_group", "topology", "topology_missing"]


def words(text: Column) -> Column:
    """Whitespace tokens, case kept."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)


def unigrams_and_bigrams(text: Column) -> Column:
    w = words(text)
    n = F.greatest(F.size(w) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(w, bigrams)


def term_counts(rows: DataFrame) -> DataFrame:
    """(material_id, side, term, tf) for every row and side."""
    parts = [rows.select("material_id", F.lit(side).alias("side"), F.explode(unigrams_and_bigrams(F.col(col))).alias("term"))
             for side, col in TEXT_SIDES.items()]
    return parts[0].unionByName(parts[1]).groupBy("material_id", "side", "term").agg(F.count(F.lit(1)).alias("tf"))


def fit_idf(tf: DataFrame, fit_ids: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """(side, term, idf) over the fitting rows: terms in at least ``min_df`` documents, idf = ln((1+n)/(1+df)) + 1."""
    n = fit_ids.count()
    fit_tf = tf.join(fit_ids, "material_id", "left_semi")
    df = fit_tf.groupBy("side", "term").agg(F.count(F.lit(1)).alias("df")).filter(F.col("df") >= min_df)
    return df.select("side", "term", "df", (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + 1).alias("idf"))


def tfidf_weights(rows: DataFrame, fit_ids: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """L2-normalised TF-IDF weights of vocabulary terms per row and side (non-zero only)."""
    tf = term_counts(rows)
    idf = fit_idf(tf, fit_ids, min_df)
    raw = tf.join(idf.select("side", "term", "idf"), ["side", "term"], "inner") \
        .withColumn("__w", F.col("tf") * F.col("idf"))
    # The norm is per (row, side): a window over one row's terms.
    norm = F.sqrt(F.sum(F.col("__w") * F.col("__w")).over(Window.partitionBy("material_id", "side")))
    return raw.select("material_id", "side", "term", (F.col("__w") / norm).alias("weight"))


def one_hot_indices(rows: DataFrame, fit_rows: DataFrame) -> DataFrame:
    """0-based code-point index of each categorical among its fitting-row values; null when unseen."""
    out = rows.select("material_id", *CATEGORICALS)
    for c in CATEGORICALS:
        cats = sorted_rank(fit_rows.select(F.col(c).alias("__v")).filter(F.col("__v").isNotNull()).distinct(),
                           ["__v"], "__i").select(F.col("__v").alias(c), (F.col("__i") - 1).cast("int").alias(f"{c}_index"))
        out = out.join(cats, c, "left")
    return out.select("material_id", *[f"{c}_index" for c in CATEGORICALS])


def feature_names(rows: DataFrame, fit_rows: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """The feature table (feature_index, feature, block) in matrix order."""
    fit_ids = fit_rows.select("material_id")
    idf = fit_idf(term_counts(fit_rows), fit_ids, min_df)
    names = idf.select(F.concat(F.col("side"), F.lit("_tfidf")).alias("block"),
                       F.concat(F.col("side"), F.lit("_tfidf__"), F.col("term")).alias("feature"))
    for c in CATEGORICALS:
        names = names.unionByName(fit_rows.select(F.lit(c).alias("block"),
                                                  F.concat(F.lit(f"{c}__"), F.col(c)).alias("feature"))
                                  .filter(F.col("feature").isNotNull()).distinct())
    names = names.unionByName(fit_rows.sparkSession.createDataFrame([(FLAG, FLAG)], "block string, feature string"))
    order = F.array_position(F.array(*[F.lit(b) for b in BLOCKS]), F.col("block"))
    ranked = sorted_rank(names.withColumn("__o", order), ["__o", "feature"], "__i")
    return ranked.select((F.col("__i") - 1).cast("int").alias("feature_index"), "feature", "block")


def feature_matrix(rows: DataFrame, fit_rows: DataFrame, min_df: int = MIN_DF) -> tuple[DataFrame, DataFrame]:
    """(long matrix, feature table): one row per (material_id, feature) with a non-zero value."""
    fit_ids = fit_rows.select("material_id")
    tfidf = tfidf_weights(rows, fit_ids, min_df).select(
        "material_id", F.concat(F.col("side"), F.lit("_tfidf__"), F.col("term")).alias("feature"),
        F.col("weight").alias("value"))
    parts = [tfidf]
    for c in CATEGORICALS:
        parts.append(rows.select("material_id", F.concat(F.lit(f"{c}__"), F.col(c)).alias("feature"),
                                 F.lit(1.0).alias("value")))
    parts.append(rows.select("material_id", F.lit(FLAG).alias("feature"), F.col(FLAG).cast("double").alias("value")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    names = feature_names(rows, fit_rows, min_df)
    matrix = long.filter(F.col("value") != 0).join(names.select("feature", "feature_index"),
                                                   "feature", "inner")
    return matrix.select("material_id", "feature_index", "feature", "value"), names


def standardize_long(matrix: DataFrame, fit_ids: DataFrame, center: bool = False, names: DataFrame | None = None) -> DataFrame:
    """Scale each feature by its population std over the fitting rows (absent entries are 0; std 0 -> 1).

    Without centring, only present entries change, so the output stays sparse.
    With ``center`` every row has an entry for every feature of ``names``, the
    feature table, since absent entries become non-zero too; that is a dense
    matrix, as large as rows times features.
    """
    n = fit_ids.count()
    fitted = matrix.join(fit_ids, "material_id", "left_semi")
    means = fitted.groupBy("feature").agg((F.sum("value") / n).alias("__mean"))
    # Squared deviations, absent entries included; a difference of squares would give constants a tiny std.
    off = F.col("value") - F.col("__mean")
    spread = fitted.join(means, "feature").groupBy("feature", "__mean").agg(F.sum(off * off).alias("__ss"), F.count(F.lit(1)).alias("__c"))
    var = (F.col("__ss") + (F.lit(n) - F.col("__c")) * F.col("__mean") * F.col("__mean")) / n
    stats = spread.select("feature", "__mean", F.sqrt(var).alias("__s")) \
        .withColumn("__std", F.when(F.col("__s") > F.abs("__mean") * 1e-12, F.col("__s")).otherwise(1.0))
    if not center:
        scaled = matrix.join(stats, "feature", "left")
        return scaled.select("material_id", "feature", (F.col("value") / F.coalesce("__std", F.lit(1.0))).alias("value_scaled"))
    # One array of all features, joined to the rows' ids, spells out the dense matrix.
    listed = names.select("feature").join(stats, "feature", "left").select("feature", F.coalesce("__mean", F.lit(0.0)).alias("m"), F.coalesce("__std", F.lit(1.0)).alias("s"))
    every = listed.agg(F.collect_list(F.struct("feature", "m", "s")).alias("__all"))
    dense = matrix.select("material_id").distinct().join(F.broadcast(every)).select("material_id", F.explode("__all").alias("f")).select("material_id", "f.*")
    return dense.join(matrix.select("material_id", "feature", "value"), ["material_id", "feature"], "left") \
        .select("material_id", "feature", ((F.coalesce("value", F.lit(0.0)) - F.col("m")) / F.col("s")).alias("value_scaled"))
