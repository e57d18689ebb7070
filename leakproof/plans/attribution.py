"""Jobs over the feature-attribution table of the winning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakproof.operators import attribution as A
from leakproof.sources.tables import FEATURE_ATTRIBUTIONS, load


def _attr(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, FEATURE_ATTRIBUTIONS)


def feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input group of every explained feature name."""
    return A.feature_groups(_attr(spark, data_dir))


def attribution_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input group's share of the total mean absolute attribution per target and model."""
    return A.attribution_groups(_attr(spark, data_dir))


def attribution_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 features with the largest mean absolute attribution per target and model."""
    return A.attribution_top(_attr(spark, data_dir))


def attribution_additivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far base value plus attributions is from each explained prediction."""
    return A.attribution_additivity(_attr(spark, data_dir))


def attribution_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, median and highest explained prediction with their 15 largest contributions."""
    return A.attribution_examples(_attr(spark, data_dir))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact attributions of a unit-weight linear scorer over the explained feature values."""
    return A.linear_attribution(_attr(spark, data_dir))


# Reference SQL (DuckDB) for the attribution jobs; the tests compare the jobs with it.
_GROUP_SQL = """CASE split_part(feature, '__', 1)
    WHEN 'node_tfidf' THEN 'node_selfies' WHEN 'linker_tfidf' THEN 'linker_selfies'
    ELSE split_part(feature, '__', 1) END"""

FEATURE_GROUPS_SQL = f"""
SELECT DISTINCT feature, {_GROUP_SQL} AS feature_group FROM feature_attributions
"""

ATTRIBUTION_GROUPS_SQL = f"""
WITH ne AS (
  SELECT target, model, count(DISTINCT material_id) AS n FROM feature_attributions GROUP BY target, model
), f AS (
  SELECT target, model, feature, sum(abs(phi)) AS s FROM feature_attributions GROUP BY target, model, feature
), g AS (
  SELECT f.target, f.model, {_GROUP_SQL} AS feature_group,
         CAST(count(DISTINCT feature) AS INTEGER) AS n_features_in_group, sum(s / ne.n) AS sum_mean_abs
  FROM f JOIN ne ON f.target = ne.target AND f.model = ne.model
  GROUP BY f.target, f.model, feature_group
)
SELECT target, model, feature_group, n_features_in_group, sum_mean_abs,
       CASE WHEN sum(sum_mean_abs) OVER (PARTITION BY target, model) > 0
            THEN 100 * sum_mean_abs / sum(sum_mean_abs) OVER (PARTITION BY target, model)
            ELSE 0.0 END AS pct_of_total
FROM g
"""

ATTRIBUTION_TOP_SQL = """
WITH ne AS (
  SELECT target, model, count(DISTINCT material_id) AS n FROM feature_attributions GROUP BY target, model
), f AS (
  SELECT a.target, a.model, feature, sum(abs(phi)) / max(ne.n) AS mean_abs, min(phi) AS min_phi,
         max(phi) AS max_phi, count(*) AS n_rows
  FROM feature_attributions a JOIN ne ON a.target = ne.target AND a.model = ne.model
  GROUP BY a.target, a.model, feature
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY target, model ORDER BY mean_abs DESC, feature) AS INTEGER) AS rank
  FROM f
)
SELECT target, model, rank, feature, mean_abs, min_phi, max_phi, n_rows FROM r WHERE rank <= 20
"""

ATTRIBUTION_ADDITIVITY_SQL = """
WITH m AS (
  SELECT target, model, material_id, abs(max(base_value) + sum(phi) - max(prediction)) AS gap
  FROM feature_attributions GROUP BY target, model, material_id
)
SELECT target, model, count(*) AS n_explained, max(gap) AS max_gap,
       count(*) FILTER (WHERE gap > 1e-6) AS n_over
FROM m GROUP BY target, model
"""

LINEAR_ATTRIBUTION_SQL = """
WITH x AS (
  SELECT target, model, material_id, feature, max(feature_value) AS v
  FROM feature_attributions GROUP BY target, model, material_id, feature
), ne AS (
  SELECT target, model, count(DISTINCT material_id) AS n FROM feature_attributions GROUP BY target, model
), mu AS (
  SELECT x.target, x.model, feature, sum(v) / max(ne.n) AS mean_v
  FROM x JOIN ne ON x.target = ne.target AND x.model = ne.model
  GROUP BY x.target, x.model, feature
)
SELECT x.target, x.model, x.material_id, x.feature, x.v - mu.mean_v AS phi
FROM x JOIN mu ON x.target = mu.target AND x.model = mu.model AND x.feature = mu.feature
"""
