"""Each query against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from barlake import catalog
from barlake.operators import indicators_sql as ISQL
from barlake.operators import model_sql as MSQL
from barlake.operators import reports_sql as RSQL

TABLES = ["csv_quotes", "api_payloads", "hot_posts", "staged_quotes", "model_versions", "raw_objects"]

CASES = {
    "technical_features": (catalog.technical_features, ISQL.TECHNICAL_FEATURES_SQL),
    "daily_return": (catalog.daily_return, ISQL.INDICATOR_SQL["daily_return"]),
    "ma_5": (catalog.ma_5, ISQL.INDICATOR_SQL["ma_5"]),
    "ma_20": (catalog.ma_20, ISQL.INDICATOR_SQL["ma_20"]),
    "volatility_20": (catalog.volatility_20, ISQL.INDICATOR_SQL["volatility_20"]),
    "rsi_14": (catalog.rsi_14, ISQL.INDICATOR_SQL["rsi_14"]),
    "volume_ratio": (catalog.volume_ratio, ISQL.INDICATOR_SQL["volume_ratio"]),
    "hl_range": (catalog.hl_range, ISQL.INDICATOR_SQL["hl_range"]),
    "gap": (catalog.gap, ISQL.INDICATOR_SQL["gap"]),
    "filter_complete_features": (catalog.filter_complete_features, ISQL.FEATURE_MARKS_SQL),
    "feature_funnel": (catalog.feature_funnel, ISQL.FEATURE_FUNNEL_SQL),
    "most_volatile_days": (catalog.most_volatile_days, ISQL.MOST_VOLATILE_DAYS_SQL),
    "curated_profile": (catalog.curated_profile, ISQL.CURATED_PROFILE_SQL),
    "latest_quote": (catalog.latest_quote, ISQL.LATEST_QUOTE_SQL),
    "recent_history": (catalog.recent_history, ISQL.RECENT_HISTORY_SQL),
    "model_features": (catalog.model_features, ISQL.MODEL_FEATURES_SQL),
    "standardize_features": (catalog.standardize_features, MSQL.STANDARDIZE_FEATURES_SQL),
    "reconstruction_score": (catalog.reconstruction_score, MSQL.RECONSTRUCTION_SCORE_SQL),
    "flag_anomalies": (catalog.flag_anomalies, MSQL.FLAG_ANOMALIES_SQL),
    "scoring_summary": (catalog.scoring_summary, MSQL.SCORING_SUMMARY_SQL),
    "anomaly_threshold": (catalog.anomaly_threshold, MSQL.ANOMALY_THRESHOLD_SQL),
    "error_profile": (catalog.error_profile, MSQL.ERROR_PROFILE_SQL),
    "top_anomalies": (catalog.top_anomalies, MSQL.TOP_ANOMALIES_SQL),
    "top_anomalous_tickers": (catalog.top_anomalous_tickers, MSQL.TOP_ANOMALOUS_TICKERS_SQL),
    "curated_stats": (catalog.curated_stats, MSQL.CURATED_STATS_SQL),
    "training_sample": (catalog.training_sample, MSQL.TRAINING_SAMPLE_SQL),
    "staging_rows_by_source": (catalog.staging_rows_by_source, RSQL.STAGING_ROWS_BY_SOURCE_SQL),
    "staging_profile": (catalog.staging_profile, RSQL.STAGING_PROFILE_SQL),
    "staging_read": (catalog.staging_read, RSQL.STAGING_READ_SQL),
    "staging_page": (catalog.staging_page, RSQL.STAGING_PAGE_SQL),
    "raw_inventory": (catalog.raw_inventory, RSQL.RAW_INVENTORY_SQL),
    "raw_stats": (catalog.raw_stats, RSQL.RAW_STATS_SQL),
    "raw_reconcile": (catalog.raw_reconcile, RSQL.RAW_RECONCILE_SQL),
    "normalize_tickers": (catalog.normalize_tickers, RSQL.NORMALIZE_TICKERS_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_py"):
        v = v.as_py()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "is_finite") and not isinstance(v, float):  # Decimal
        return float(v)
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    fn, sql = CASES[name]
    got_df = fn(spark, sf001)
    cur = duck.execute(sql)
    cols = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    got = [tuple(_norm(r[c]) for c in cols) for r in got_df.collect()]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
