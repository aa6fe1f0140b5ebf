import datetime as dt
import json
import random

import pytest

from barlake.operators import hot as H
from barlake.operators.model import Model

CURATED = "ticker string, quote_date timestamp_ntz, source string, close double, volume bigint"
POSTS = "request_id bigint, received_at timestamp, endpoint string, body string"
NAMES = ["daily_return", "volatility_20", "rsi_norm", "volume_ratio", "hl_range", "gap", "ma_ratio", "price_to_ma20"]


def golden_history(spark, ticker="GLD", n=20):
    d0 = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(20, 20 + n):
        close = 100.0 + i + 3 * (i % 3)
        rows.append((ticker, d0 + dt.timedelta(days=i), "dataset", close, 1000 + 100 * (i % 7)))
    return spark.createDataFrame(rows, CURATED)


def quote(ticker, day, i=40):
    close = 100.0 + i + 3 * (i % 3)
    return {"ticker": ticker, "date": day, "open": close - 1, "high": close + 2, "low": close - 3, "close": close,
            "volume": 1000 + 100 * (i % 7)}


def post(rid, quotes, endpoint="/ingest_fast"):
    return (rid, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), endpoint, json.dumps({"data": {"quotes": quotes}}))


def test_hot_golden_vector(spark):
    posts = spark.createDataFrame([post(1, [quote("GLD", "2020-02-10")])], POSTS)
    q = H.accepted_quotes(posts)
    x = H.with_hot_vector(H.history_join(q, golden_history(spark))).collect()[0]["x"]
    assert x[0] == pytest.approx(0.028777, abs=1e-6)
    assert x[1] == pytest.approx(0.033148, abs=1e-6)
    assert 100 * x[2] == pytest.approx(59.705471, abs=1e-6)
    assert x[3] == pytest.approx(1.162791, abs=1e-6)
    assert x[4] == pytest.approx(0.034965, abs=1e-6)
    assert x[5] == pytest.approx(0.021583, abs=1e-6)
    close = 140.0 + 3 * (40 % 3)
    ma20 = close / x[7]
    assert ma20 == pytest.approx(133.35, abs=1e-6)
    assert x[6] * ma20 == pytest.approx(140.4, abs=1e-6)


def test_short_or_unknown_history_gives_no_vector(spark):
    posts = spark.createDataFrame([post(1, [quote("GLD", "2020-02-10"), quote("gld", "2020-02-10")])], POSTS)
    q = H.accepted_quotes(posts)
    rows = H.with_hot_vector(H.history_join(q, golden_history(spark, n=19))).collect()
    assert all(r["x"] is None for r in rows)
    assert {r["n"] for r in rows} == {19, 0}


def test_validation_reasons(spark):
    bad_volume = dict(quote("A", "2025-01-02"), volume=12.5)
    zero_price = dict(quote("A", "2025-01-02"), open=0)
    long_ticker = quote("ABCDEFGHIJK", "2025-01-02")
    bad_date = quote("A", "2025-02-30")
    string_price = dict(quote("A", "2025-01-02"), close="12.5")
    rows = [
        post(1, [quote("A", "2025-01-02"), dict(quote("b", "2025-01-02"), high=1.0)]),
        (2, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), "/ingest", '{"data": {"quotes": [{"ticker": '),
        (3, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), "/ingest", '{"quotes": []}'),
        post(4, []),
        post(5, [quote("A", "2025-01-02"), bad_volume]),
        post(6, [zero_price]),
        post(7, [long_ticker]),
        post(8, [bad_date]),
        post(9, [string_price]),
        post(10, [dict(quote("A", "2025-01-02"), volume=12.0)]),
        post(11, [quote("A", "2025-01-02T99:99")]),
        post(12, [quote("A", "2025-01-02 24:00")]),
        post(13, [quote("A", "2025-01-02T23:59:59.5"), dict(quote("A", "2025-01-02"), volume=2**53 + 1)]),
        post(14, [dict(quote("A", "2025-01-02"), volume=2**63)]),
    ]
    v = {r["request_id"]: (r["reason"], r["bad_position"], r["quotes"]) for r in H.validate_posts(spark.createDataFrame(rows, POSTS)).collect()}
    assert v[1] == (None, None, 2)
    assert v[2][0] == "invalid_json"
    assert v[3][0] == "no_quotes"
    assert v[4] == ("empty_batch", None, 0)
    assert v[5] == ("invalid_quote", 1, 2)
    assert v[6][0] == v[7][0] == v[8][0] == v[9][0] == "invalid_quote"
    assert v[10][0] is None
    assert [v[i][0] for i in (11, 12, 13, 14)] == ["invalid_quote", "invalid_quote", None, "invalid_quote"]
    volumes = H.accepted_quotes(spark.createDataFrame(rows, POSTS)).where("request_id = 13").orderBy("position")
    assert [r["volume"] for r in volumes.collect()][1] == 2**53 + 1


def test_upsert_last_quote_wins(spark):
    a = quote("A", "2025-01-02")
    b = dict(a, close=a["close"] + 1, high=a["high"] + 1)
    posts = spark.createDataFrame([post(1, [a, b]), post(2, [dict(a, ticker="a")])], POSTS)
    up = H.upsert_winners(H.accepted_quotes(posts)).collect()
    assert len(up) == 2
    win = [r for r in up if r["ticker"] == "A"][0]
    assert win["close"] == b["close"] and win["position"] == 1


def _model():
    ws = [[[0.0] * b for _ in range(a)] for a, b in [(8, 6), (6, 3), (3, 6), (6, 8)]]
    bs = [[0.0] * b for b in [6, 3, 6, 8]]
    return Model(1, NAMES, [0.0] * 8, [1.0] * 8, ws, bs, 1.0, 0.01, None, 1)


@pytest.mark.parametrize("rule", ["snapshot", "sequential", "endpoint"])
def test_replay_of_a_long_ticker_matches_a_plain_one(spark, rule):
    """One ticker over many small Arrow batches; request ids too large for floats."""
    rng, first = random.Random(3), 2**53 + 1
    start = dt.datetime(2020, 1, 1)
    quotes = []
    for rid in range(first, first + 40):
        endpoint = rng.choice(["/ingest", "/ingest_fast"])
        for position in range(rng.choice([1, 3, 30])):
            close = 100 + rng.random()
            day = start + dt.timedelta(days=rng.randrange(15, 80))
            quotes.append((rid, position, endpoint, rng.choice(["GLD", "GLD", "NEW"]), day, close, close + 1, close - 1, close, rng.randrange(999)))
    known = golden_history(spark)
    points = {(r["quote_date"], r["source"]): r["close"] for r in known.collect()}
    want, seen, request = [], dict(points), None
    for rid, position, endpoint, ticker, day, *_, close, _volume in quotes:
        if ticker != "GLD":
            continue
        if rid != request:
            request, seen = rid, dict(points)
        at_once = rule == "sequential" or (rule == "endpoint" and endpoint == "/ingest")
        history = [c for _, c in sorted((points if at_once else seen).items())][-20:]
        want.append((rid, position, close / history[-1] - 1, close / (sum(history[1:] + [close]) / 20)))
        points[day, "ingest"] = close
    schema = "request_id long, position int, endpoint string, ticker string, quote_date timestamp_ntz, open double, high double, low double, close double, volume long"
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = H.replay(spark.createDataFrame(quotes, schema).repartition(3), known, rule).orderBy("request_id", "position").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [(r["request_id"], r["position"]) for r in got] == [w[:2] for w in want]
    assert [v for r in got for v in (r["x"][0], r["x"][7])] == pytest.approx([v for w in want for v in w[2:]])


def test_a_filter_on_the_vector_does_not_work_it_out_again(spark):
    posts = spark.createDataFrame([post(1, [quote("GLD", "2020-02-10")])], POSTS)
    rows = H.with_hot_vector(H.history_join(H.accepted_quotes(posts), golden_history(spark))).where("x IS NOT NULL")
    fields = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(fields)
    spark.conf.set(fields, "1000")
    try:
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(fields, before)
    assert plan.count("forall(") == 1
    assert rows.count() == 1
