"""Each SQL-expressible job against its DuckDB reference query on the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from leakproof.plans import attribution, evaluation, quality, results, sequences

TABLES = ["prediction_rows", "material_prepared", "run_results", "feature_attributions"]

CASES = [
    ("regression_metrics", evaluation.regression_metrics, evaluation.REGRESSION_METRICS_SQL),
    ("cv_summary", evaluation.cv_summary, evaluation.CV_SUMMARY_SQL),
    ("error_by_category", evaluation.error_by_category, evaluation.ERROR_BY_CATEGORY_SQL),
    ("fold_stability", evaluation.fold_stability, evaluation.FOLD_STABILITY_SQL),
    ("check_duplicate_ids", quality.check_duplicate_ids, quality.CHECK_DUPLICATE_IDS_SQL),
    ("check_target_nulls", quality.check_target_nulls, quality.CHECK_TARGET_NULLS_SQL),
    ("token_counts", sequences.token_counts, sequences.TOKEN_COUNTS_SQL),
    ("failure_summary", results.failure_summary, results.FAILURE_SUMMARY_SQL),
    ("feature_groups", attribution.feature_groups, attribution.FEATURE_GROUPS_SQL),
    ("attribution_groups", attribution.attribution_groups, attribution.ATTRIBUTION_GROUPS_SQL),
    ("attribution_top", attribution.attribution_top, attribution.ATTRIBUTION_TOP_SQL),
    ("attribution_additivity", attribution.attribution_additivity, attribution.ATTRIBUTION_ADDITIVITY_SQL),
    ("linear_attribution", attribution.linear_attribution, attribution.LINEAR_ATTRIBUTION_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _compare(spark, folder, fn, sql):
    df = fn(spark, folder)
    cols, expected = _duck(folder, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert set(df.columns) == set(cols)
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert _same(g, w), (g, w)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, small_dir, name, fn, sql):
    _compare(spark, small_dir, fn, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, fn, sql):
    _compare(spark, odd_dir, fn, sql)
