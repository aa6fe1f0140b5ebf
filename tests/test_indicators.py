import datetime as dt

import pytest

from barlake.operators.indicators import feature_marks, technical_features, with_indicators, as_doubles

COLS = "ticker string, quote_date timestamp_ntz, open double, high double, low double, close double, volume bigint, source string"


def golden(n=41, source="dataset", ticker="GLD"):
    d0 = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(n):
        close = 100.0 + i + 3 * (i % 3)
        rows.append((ticker, d0 + dt.timedelta(days=i), close - 1, close + 2, close - 3, close, 1000 + 100 * (i % 7), source))
    return rows


def test_golden_series(spark):
    feats = {r["quote_date"].day + (r["quote_date"].month - 1) * 31: r for r in technical_features(spark.createDataFrame(golden(), COLS)).collect()}
    rows = sorted(technical_features(spark.createDataFrame(golden(), COLS)).collect(), key=lambda r: r["quote_date"])
    assert len(rows) == 21
    first, last = rows[0], rows[-1]
    expect_20 = dict(daily_return=0.032787, ma_5=121.6, ma_20=113.65, volatility_20=0.037450, rsi_14=66.666667,
                     volume_ratio=1.216730, hl_range=0.039683, gap=0.024590)
    expect_40 = dict(daily_return=0.028777, ma_5=140.4, ma_20=133.35, volatility_20=0.033148, rsi_14=59.016393,
                     volume_ratio=1.167315, hl_range=0.034965, gap=0.021583)
    for k, v in expect_20.items():
        assert first[k] == pytest.approx(v, abs=1e-6), k
    for k, v in expect_40.items():
        assert last[k] == pytest.approx(v, abs=1e-6), k
    assert feats


@pytest.mark.parametrize("n,expected", [(20, 0), (21, 1), (25, 5)])
def test_warm_up(spark, n, expected):
    assert technical_features(spark.createDataFrame(golden(n), COLS)).count() == expected


def test_sources_never_mix(spark):
    rows = golden(15, "dataset") + [r[:-1] + ("api",) for r in golden(30)[15:]]
    assert technical_features(spark.createDataFrame(rows, COLS)).count() == 0


@pytest.mark.parametrize("step,expected", [(0.0, 100.0), (1.0, 100.0), (-1.0, 0.0)])
def test_rsi_shapes(spark, step, expected):
    d0 = dt.datetime(2020, 1, 1)
    rows = [("R", d0 + dt.timedelta(days=i), 50 + step * i, 51 + step * i, 49 + step * i, 50 + step * i, 10, "api") for i in range(16)]
    out = with_indicators(as_doubles(spark.createDataFrame(rows, COLS))).collect()
    last = max(out, key=lambda r: r["quote_date"])
    assert last["rsi_14"] == pytest.approx(expected)


def test_zero_volumes_drop_the_row(spark):
    d0 = dt.datetime(2020, 1, 1)
    rows = [("Z", d0 + dt.timedelta(days=i), 10.0 + i, 12.0 + i, 9.0 + i, 11.0 + i, 0, "dataset") for i in range(25)]
    marks = feature_marks(spark.createDataFrame(rows, COLS)).collect()
    assert all(not r["kept"] for r in marks)
    assert {r["reason"] for r in marks} == {"warm_up"}


def test_ticker_filter_commutes(spark, sf0001):
    from barlake.sources import tables
    staged = tables.staged_quotes(spark, sf0001)
    t = staged.select("ticker").first()["ticker"]
    a = sorted(map(tuple, technical_features(staged).where(f"ticker = '{t}'").collect()))
    b = sorted(map(tuple, technical_features(staged.where(f"ticker = '{t}'")).collect()))
    assert a == b and a


def test_long_series_go_through_in_batches_without_windows(spark):
    # A window over rows would go through its whole frame again for every row.
    staged = spark.createDataFrame(golden() + golden(30, ticker="OTH") + golden(25, ticker=None), COLS)
    whole = sorted(map(repr, technical_features(staged).collect()))
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "7")
    try:
        features = technical_features(staged)
        assert "Window" not in features._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(map(repr, features.collect())) == whole
    finally:
        spark.conf.set(batch, before)
    assert len(whole) == 21 + 10 + 5
