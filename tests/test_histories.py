"""Period bars, bar versions, lineage and peers against plain computations; all quotes are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from barlake.operators import histories as HI

START = dt.datetime(2024, 1, 1)
STAGED = "ticker string, quote_date timestamp_ntz, source string, open double, high double, low double, close double, volume long"
VALID = "ticker string, quote_date timestamp, source string, open double, high double, low double, close double, volume long, _arrival timestamp, origin_key string, position long"


def staged(spark, rows):
    exact = [f"cast({c} as decimal(14,4)) {c}" for c in ("open", "high", "low", "close")]
    rows = spark.createDataFrame(rows, STAGED)
    return rows.selectExpr("ticker", "quote_date", "source", *exact, "volume")


def test_period_bars_add_up_and_ignore_splits(spark):
    rng, rows = random.Random(2), []
    for ticker in ("AAA", "BBB"):
        for k in range(0, 120, 1 if ticker == "AAA" else 3):
            # AAA is split in two on day 70.
            n = 2 if ticker == "AAA" and k >= 70 else 1
            close = 40 + rng.random()
            rows.append((ticker, START + dt.timedelta(k), "api", 40.5 / n, 42 / n, 39 / n, round(close, 4) / n, 1000 * n + k))
    got = defaultdict(dict)
    for r in HI.period_bars(staged(spark, rows)).collect():
        got[r["ticker"], r["period"]][r["start"]] = r
    for (ticker, period), bars in got.items():
        groups = defaultdict(list)
        for t, day, _, o, h, lo, c, v in rows:
            if t == ticker:
                f = 2 if ticker == "AAA" and (day - START).days < 70 else 1
                start = (day - dt.timedelta(day.weekday()) if period == "week" else day.replace(day=1)).date()
                groups[start].append((o / f, h / f, lo / f, c / f, v * f))
        assert bars.keys() == groups.keys()
        before = None
        for start in sorted(groups):
            r, g = bars[start], groups[start]
            assert (r["open"], r["high"], r["low"], r["close"]) == pytest.approx((g[0][0], max(x[1] for x in g), min(x[2] for x in g), g[-1][3]), abs=1e-4)
            assert (r["volume"], r["days"]) == (sum(x[4] for x in g), len(g))
            assert r["bar_return"] == (None if before is None else pytest.approx(r["close"] / before - 1))
            before = r["close"]
    assert len(got) == 4


def report(day, close, hour, key="k1", position=0, ticker="AAA", source="api", volume=100):
    arrival = None if hour is None else START + dt.timedelta(hours=hour)
    return ticker, START + dt.timedelta(day), source, 10.0, 99.0, 1.0, close, volume, arrival, key, position


def test_bar_versions(spark):
    rows = [
        report(0, 10.0, 1), report(0, 10.0, 2), report(0, 11.0, 3), report(0, 11.0, 3), report(0, 10.0, 5), report(0, 12.0, None),
        report(0, 10.5, 5, "k2"), report(1, 10.0, 4), report(1, 10.0, 6, volume=101),
    ]
    random.Random(1).shuffle(rows)
    got = HI.bar_versions(spark.createDataFrame(rows, VALID)).orderBy("quote_date", "version").collect()

    def at(hour):
        return hour if hour is None else START + dt.timedelta(hours=hour)

    want = [(0, 1, 10.0, 1, 3, 2), (0, 2, 11.0, 3, 5, 2), (0, 3, 10.0, 5, 5, 1), (0, 4, 10.5, 5, None, 1), (1, 1, 10.0, 4, 6, 1), (1, 2, 10.0, 6, None, 1)]
    assert [((r["quote_date"] - START).days, r["version"], r["close"], r["valid_from"], r["valid_to"], r["reports"]) for r in got] == [
        (day, v, c, at(a), at(b), n) for day, v, c, a, b, n in want
    ]


def test_lineage(spark):
    raw = [
        report(0, 10.00004, 1), report(0, 10.0, 2, position=5), report(1, 9.0, 1), report(1, 10.0, 2, "k2"), report(1, 10.0, 3, "k3"),
        report(2, 9.0, 1), report(2, 9.0, 1), report(3, 10.0, 1, source="dataset"),
    ]
    rows = [("AAA", START + dt.timedelta(k), "api", 10.0, 99.0, 1.0, 10.0, 100) for k in range(4)]
    got = HI.staging_lineage(staged(spark, rows), spark.createDataFrame(raw, VALID)).orderBy("quote_date").collect()
    assert [tuple(r)[3:] for r in got] == [
        ("first", 2, 2, "k1", 0, 10.00004), ("later", 3, 2, "k2", 0, 9.0), ("changed", 2, 0, None, None, 9.0), ("untraced", 0, 0, None, None, None),
    ]


@pytest.mark.parametrize("block", [1_000, 6])
def test_peers_match_pairwise_correlations(spark, monkeypatch, block):
    monkeypatch.setattr(HI, "BLOCK", block)
    rng, rows, series = np.random.default_rng(5), [], {}
    market = rng.normal(size=90) / 100
    for t in range(20):
        price, returns, last = 50.0, {}, None
        for k in range(90):
            if t % 4 == 3 and rng.random() < 0.4:
                continue
            # T5 never moves; T7 is short.
            price *= 1 if t == 5 else 1 + market[k] * (t % 3) + rng.normal() / 200
            close = float(round(price, 4))
            if t == 7 and k > 30:
                break
            rows.append((f"T{t}", START + dt.timedelta(k), "api", close, close, close, close, 10))
            if last:
                returns[k] = close / last - 1
            last = close
        series[f"T{t}"] = returns
    quotes = staged(spark, rows)
    got = defaultdict(dict)
    for r in HI.ticker_peers(quotes, k=4, min_days=40).collect():
        got[r["ticker"]][r["rank"]] = (r["peer"], r["correlation"], r["days"])
    for ticker, mine in series.items():
        found = []
        for peer, theirs in series.items():
            days = sorted(mine.keys() & theirs.keys())
            a, b = [mine[d] for d in days], [theirs[d] for d in days]
            if peer != ticker and len(days) >= 40 and np.ptp(a) and np.ptp(b):
                found.append((-round(np.corrcoef(a, b)[0, 1], 9), peer, len(days)))
        want = [(peer, pytest.approx(-c, abs=2e-9), days) for c, peer, days in sorted(found)[:4]]
        assert [got[ticker][k] for k in sorted(got[ticker])] == want
    assert not got["T5"] and not got["T7"]
    assert HI.ticker_peers(quotes.limit(0)).count() == 0
