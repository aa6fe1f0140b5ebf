"""Causes, episodes and shocks against plain computations over the sample lake and small made-up series."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from barlake import catalog
from barlake.operators import anomalies as A
from barlake.operators import indicators as I
from barlake.operators import model as M
from barlake.sources import tables as T

START = dt.datetime(2024, 1, 1)
QUOTES = "ticker string, quote_date timestamp_ntz, source string, open double, high double, low double, close double, volume long"


def reconstruct(model, z):
    for i, (w, b) in enumerate(zip(model.weights, model.biases)):
        z = z @ np.array(w) + np.array(b)
        z = np.maximum(z, 0) if i < len(model.weights) - 1 else z
    return z


def test_causes_match_a_plain_reconstruction(spark, sf0001):
    model = M.select_model(T.model_versions(spark, sf0001))
    rows = M.model_features(I.technical_features(T.staged_quotes(spark, sf0001))).collect()
    vectors = {(r["ticker"], r["quote_date"], r["source"]): np.array(r["x"]) for r in rows}
    flagged = {(r["ticker"], r["quote_date"], r["source"]) for r in catalog.flag_anomalies(spark, sf0001).where("is_anomaly").collect()}
    got = {(r["ticker"], r["quote_date"], r["source"]): r for r in catalog.anomaly_causes(spark, sf0001).collect()}
    assert got.keys() == flagged and got
    mean, scale = np.array(model.mean), np.array(model.scale)
    for key, r in got.items():
        z = (vectors[key] - mean) / scale
        out = reconstruct(model, z)
        parts = (z - out) ** 2 / ((z - out) ** 2).sum()
        first, second = np.argsort(-parts, kind="stable")[:2]
        assert r["parts"] == pytest.approx(parts) and sum(r["parts"]) == pytest.approx(1)
        assert (r["cause"], r["second_cause"]) == (model.features[first], model.features[second])
        assert (r["share"], r["second_share"]) == pytest.approx((parts[first], parts[second]))
        assert (r["actual"], r["expected"]) == pytest.approx((vectors[key][first], out[first] * scale[first] + mean[first]))


def test_a_score_of_zero_has_no_cause(spark):
    shapes = [(8, 6), (6, 3), (3, 6), (6, 8)]
    model = M.Model(1, M.MODEL_FEATURES, [0.0] * 8, [1.0] * 8, [np.zeros(s).tolist() for s in shapes], [[0.0] * s[1] for s in shapes], -1.0, 0.01, None, 1)
    row = {"daily_return": 0.0, "volatility_20": 0.0, "rsi_14": 0.0, "volume_ratio": 0.0, "hl_range": 0.0, "gap": 0.0, "ma_5": 2.0, "ma_20": 4.0, "close": 0.0}
    rows = spark.createDataFrame([("A", START, "api", *row.values()), ("B", START, "api", *({**row, "ma_5": 1e-200, "close": 0.0}).values())], f"ticker string, quote_date timestamp_ntz, source string, {', '.join(f'{c} double' for c in row)}")
    got = {r["ticker"]: r for r in A.anomaly_causes(rows, model).collect()}
    assert (got["A"]["cause"], got["A"]["share"], got["A"]["second_share"]) == ("ma_ratio", 1.0, 0.0) and got["A"]["second_cause"] == "daily_return"
    assert got["B"]["score"] == 0 and all(got["B"][c] is None for c in ("cause", "share", "actual", "expected", "second_cause", "second_share", "parts"))


def test_episodes_match_a_plain_walk(spark, sf0001):
    staged = defaultdict(list)
    for r in I.as_doubles(T.staged_quotes(spark, sf0001)).orderBy("quote_date").collect():
        staged[r["ticker"], r["source"]].append((r["quote_date"], r["close"]))
    scores = {(r["ticker"], r["source"], r["quote_date"]): r["score"] for r in catalog.flag_anomalies(spark, sf0001).where("is_anomaly").collect()}
    want = {}
    for series, rows in staged.items():
        runs = []
        for k, (day, _) in enumerate(rows):
            if (*series, day) in scores:
                runs[-1].append(k) if runs and k - runs[-1][-1] <= 20 else runs.append([k])
        for run in runs:
            peak = min(run, key=lambda k: (-scores[(*series, rows[k][0])], k))
            before = rows[run[0] - 1][1]
            want[(*series, rows[run[0]][0])] = (
                rows[run[-1]][0], len(run), run[-1] - run[0] + 1, rows[peak][0], scores[(*series, rows[peak][0])], rows[run[0]][1] / before - 1, rows[run[-1]][1] / before - 1,
            )
    got = {(r["ticker"], r["source"], r["first_date"]): tuple(r)[3:] for r in catalog.anomaly_episodes(spark, sf0001).collect()}
    assert got.keys() == want.keys() and got
    for key, r in got.items():
        assert r[:4] == want[key][:4] and r[4:] == pytest.approx(want[key][4:])


def test_shocks_match_series_that_moved_so(spark, sf0001):
    models = [M.Model.from_row(r) for r in T.model_versions(spark, sf0001).collect()]
    rng = np.random.default_rng(4)
    closes = 50 + rng.normal(size=28).cumsum()
    rows = [("AAA", START + dt.timedelta(k), "api", c + rng.normal() / 5, c + 1.5, c - 1.5, c, int(1000 + 90 * rng.random())) for k, c in enumerate(map(float, closes))]
    rows = [(*r[:3], float(r[3]), *r[4:]) for r in rows]
    moved = []
    for k in range(20, 28):
        for p in A.SHOCKS:
            for i, r in enumerate(rows):
                close = r[6] * (1 + p / 100) if i == k else r[6]
                moved.append((f"{k}:{p}", *r[1:4], max(r[4], close), min(r[5], close), close, r[7]))
    features = M.model_features(I.technical_features(spark.createDataFrame(moved, QUOTES)))
    want = defaultdict(list)
    for m in models:
        for r in M.score_with_model(features, m).collect():
            k, p = map(int, r["ticker"].split(":"))
            if r["quote_date"] == START + dt.timedelta(k):
                want[m.version, p].append((r["score"], r["score"] > m.threshold))
    got = {(r["version"], r["shock_pct"]): r for r in A.model_shock_test(spark.createDataFrame(rows, QUOTES), models).collect()}
    assert got.keys() == want.keys() and len(got) == 27
    for key, r in got.items():
        assert (r["tested"], r["flagged"]) == (8, sum(f for _, f in want[key]))
        assert r["mean_score"] == pytest.approx(np.mean([s for s, _ in want[key]])) and r["detection_rate"] == r["flagged"] / 8
    none = A.model_shock_test(spark.createDataFrame(rows[:20], QUOTES), models).collect()
    assert len(none) == 27 and {(r["tested"], r["flagged"], r["detection_rate"], r["mean_score"]) for r in none} == {(0, 0, None, None)}


def test_without_a_shock_models_flag_what_they_flag(spark, sf0001):
    still = {r["version"]: r for r in catalog.model_shock_test(spark, sf0001).where("shock_pct = 0").collect()}
    for v, r in still.items():
        flags = catalog.flag_anomalies(spark, sf0001, version=v)
        assert (r["tested"], r["flagged"]) == (flags.count(), flags.where("is_anomaly").count())
