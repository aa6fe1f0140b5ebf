"""Studies and restatements against plain Python over small series made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from barlake import catalog
from barlake.operators import cleaning as C
from barlake.operators import indicators as I
from barlake.operators import model as M
from barlake.operators import studies as ST
from barlake.plans import hourly
from barlake.schemas import FEATURES, KEY
from barlake.session import run_time
from barlake.sources import tables as T

START = dt.datetime(2024, 1, 1)
QUOTES = "ticker string, quote_date timestamp_ntz, source string, open decimal(14,4), high decimal(14,4), low decimal(14,4), close decimal(14,4), volume long, loaded_at timestamp"


def series(spark, closes, ticker="AAA", loaded_at=START, opens=None):
    """A staged series of daily rows with the given closes."""
    rows = []
    for k, c in enumerate(closes):
        o = (opens or {}).get(k, c)
        rows.append((ticker, START + dt.timedelta(k), "api", o, max(o, c) + 1, min(o, c) - 0.5, c, 1000 + 7 * k, loaded_at))
    from decimal import Decimal

    return spark.createDataFrame([(*r[:3], *(Decimal(str(x)) for x in r[3:7]), *r[7:]) for r in rows], QUOTES)


def test_missing_ranges_match_a_plain_search(spark):
    rng, rows = random.Random(3), []
    for t in range(7):
        a = rng.randrange(10)
        b = a + rng.randrange(20)
        rows += [(f"T{t}", START + dt.timedelta(d), rng.choice(["x"])) for d in range(a, b + 1) if rng.random() < 0.6]
    rows += rows[:3]
    got = {tuple(r) for r in ST.missing_ranges(spark.createDataFrame(rows, "ticker string, quote_date timestamp_ntz, source string")).collect()}
    dates = defaultdict(set)
    for t, d, _ in rows:
        dates[t].add(d.date())
    days = sorted({d for ds in dates.values() for d in ds})
    trading = [d for d in days if 2 * sum(d in ds for ds in dates.values()) >= sum(min(ds) <= d <= max(ds) for ds in dates.values())]
    want = set()
    for t, ds in dates.items():
        run = []
        for d in [x for x in trading if min(ds) <= x <= max(ds)] + [None]:
            if d is not None and d not in ds:
                run.append(d)
            elif run:
                want.add((t, "x", run[0], run[-1], len(run)))
                run = []
    assert got == want and got


def test_rows_are_completed_by_the_load_that_gives_their_history(spark):
    rng = random.Random(5)
    staged = series(spark, [20 + rng.random() * 5 for _ in range(48)])
    loads = {START + dt.timedelta(k): hourly.BEFORE if k < 12 else rng.choice([1, 2, 3, hourly.LAST]) for k in range(48)}
    table = spark.createDataFrame(list(loads.items()), "quote_date timestamp_ntz, load long")
    rows = I.as_doubles(staged.join(table, "quote_date"), "load").persist()
    got = {r["quote_date"]: r for r in hourly.completed_rows(rows).collect()}
    want = {}
    for load in sorted(set(loads.values())):
        for r in I.technical_features(rows.where(F.col("load") <= load)).collect():
            want.setdefault(r["quote_date"], (load, [r[f] for f in FEATURES]))
    assert got.keys() == want.keys() and len(got) > 20
    for day, (load, features) in want.items():
        assert got[day]["load"] == load
        assert [got[day][f] for f in FEATURES] == pytest.approx(features)


def test_hourly_loads_stage_what_one_load_does_and_repeat_nothing(spark, sf001, tmp_path):
    root = str(tmp_path / "hourly")
    first = catalog.hourly_api_refresh(spark, sf001, root=root).collect()
    staged = spark.read.parquet(f"{root}/staging")
    whole = catalog.load_raw_to_staging(spark, sf001, sources="api")
    assert first and sorted(map(tuple, staged.select(*KEY).collect())) == sorted(map(tuple, whole.select(*KEY).collect()))
    stored = spark.read.parquet(f"{root}/curated")
    assert stored.count() == len(first)
    assert stored.where("anomaly IS NOT NULL").count() == sum(r["score"] is not None for r in first)
    assert catalog.hourly_api_refresh(spark, sf001, root=root).count() == 0


def test_splits_adjust_what_lies_before_them(spark, sf0001):
    rng = random.Random(1)
    closes = [100 + rng.random() for _ in range(29)] + [100.0] + [50 + rng.random() / 2 for _ in range(30)]
    # Twice the open is exactly 95% of the close before.
    staged = series(spark, [round(c, 4) for c in closes], opens={30: 47.5})
    plain = series(spark, [round(100 + rng.random(), 4) for _ in range(40)], "BBB")
    model = M.select_model(T.model_versions(spark, sf0001))
    out = {(r["ticker"], (r["quote_date"] - START).days): r for r in ST.split_adjusted(staged.unionByName(plain), model, run_time(None)).collect()}
    assert [out["AAA", k]["factor"] for k in (29, 30, 59)] == [2, 1, 1]
    assert out["AAA", 29]["close"] == pytest.approx(closes[29] / 2, abs=1e-4)
    assert out["AAA", 29]["volume"] == 2 * (1000 + 7 * 29)
    assert abs(out["AAA", 30]["daily_return"]) < 0.05
    assert {r["factor"] for (t, _), r in out.items() if t == "BBB"} == {1}
    assert all(r["raw_is_anomaly"] == r["is_anomaly"] for (t, _), r in out.items() if t == "BBB")


def test_market_days_and_event_returns_match_plain_sums(spark, sf0001):
    staged, model = T.staged_quotes(spark, sf0001), M.select_model(T.model_versions(spark, sf0001))
    flags = catalog._flags(spark, sf0001, keep=["daily_return"])[0].collect()
    days = defaultdict(list)
    for r in flags:
        days[r["quote_date"], r["source"]].append(r)
    got = catalog.market_stress_days(spark, sf0001).collect()
    assert sorted(r["stress_rank"] for r in got) == list(range(1, len(days) + 1))
    for r in got:
        rows = days[r["quote_date"], r["source"]]
        assert (r["scored"], r["anomalies"]) == (len(rows), sum(x["is_anomaly"] for x in rows))
        assert r["median_return"] == pytest.approx(median(x["daily_return"] for x in rows))
        assert r["top_ticker"] == min(rows, key=lambda x: (-x["score"], x["ticker"]))["ticker"]
    ranked = [(-r["anomaly_share"], -r["anomalies"], r["quote_date"], r["source"]) for r in sorted(got, key=lambda r: r["stress_rank"])]
    assert ranked == sorted(ranked)

    lines = defaultdict(list)
    for r in staged.orderBy("quote_date").collect():
        lines[r["ticker"], r["source"]].append((r["quote_date"], float(r["close"])))
    place = {(*s, d): k for s, line in lines.items() for k, (d, _) in enumerate(line)}
    outcomes = defaultdict(list)
    for r in flags:
        line, k = lines[r["ticker"], r["source"]], place[r["ticker"], r["source"], r["quote_date"]]
        side = "up" if r["daily_return"] > 0 else "down" if r["daily_return"] < 0 else "flat"
        for h in range(1, 21):
            outcomes[side, h, r["is_anomaly"]] += [line[k + h][1] / line[k][1] - 1] if k + h < len(line) else []
    for r in ST.anomaly_event_study(staged, model).collect():
        for n, on in (("flagged", True), ("ordinary", False)):
            want = outcomes[r["direction"], r["horizon"], on]
            assert r[n] == len(want)
            assert r[f"{n}_return"] == (pytest.approx(mean(want)) if want else None)


def test_drift_counts_agree_between_versions(spark, sf0001):
    got = {(r["version"], r["month"]): r for r in catalog.model_drift(spark, sf0001).collect()}
    flagged = {}
    for v in (1, 2, 3):
        rows = catalog.flag_anomalies(spark, sf0001, version=v).where("is_anomaly").collect()
        flagged[v] = {(r["ticker"], r["source"], r["quote_date"]) for r in rows}
    for (v, month), r in got.items():
        now, before = ({k for k in flagged.get(x, ()) if k[2].date().replace(day=1) == month} for x in (v, v - 1))
        assert r["anomalies"] == len(now) and r["scored"] == got[1, month]["scored"]
        want = (None,) * 3 if v == 1 else (len(now & before), len(now - before), len(before - now))
        assert (r["both"], r["gained"], r["lost"]) == want


def test_batch_features_of_pushed_quotes(spark, sf001):
    rows = {(r["request_id"], r["position"]): r for r in catalog.hot_batch_skew(spark, sf001).collect()}
    docs = catalog.hot_documents(spark, sf001).collect()
    assert len(rows) == len(docs) > 0
    history = {(r["request_id"], r["position"]): r for r in catalog.hot_history_join(spark, sf001).collect()}
    for d in docs:
        r, h = rows[d["request_id"], d["position"]], history[d["request_id"], d["position"]]
        prices, volumes = [*h["closes"], d["close"]], [*h["volumes"], d["volume"]]
        steps = [b - a for a, b in zip(prices[-15:], prices[-14:])]
        gain, loss = sum(s for s in steps if s > 0), -sum(s for s in steps if s < 0)
        assert r["batch_rsi"] == pytest.approx(100 - 100 / (1 + gain / loss) if loss else 100)
        assert r["batch_volume_ratio"] == pytest.approx(d["volume"] / mean(volumes[-20:]))
        assert (r["hot_score"], r["hot_anomaly"]) == (pytest.approx(d["score"]), d["is_anomaly"])
        assert r["flag_differs"] == (r["hot_anomaly"] != r["batch_anomaly"])


def test_texts_at_fault_add_up_to_the_funnel(spark):
    # Invented dirty lines: one is missing two cells, one has a bad price text, two share a key.
    good = ("2024-01-02", "10", "11", "9", "10", "5", "AAA")
    lines = [good, good[:3] + (None, "NA") + good[5:], ("2024-01-03", "ten") + good[2:], good, ("2024-01-04", "12") + good[2:], ("2024-01-05", "0", "11", "-1") + good[4:]]
    rows = spark.createDataFrame([("f.csv", k + 2, *r) for k, r in enumerate(lines)], "file_key string, line_no long, date string, open string, high string, low string, close string, volume string, Name string")
    cleaning = C.Cleaning(rows, None)
    got = {(r["rule"], r["field"], r["text"]): (r["rows"], r["rule_rows"]) for r in cleaning.fault_profile().collect()}
    assert got == {
        ("missing", "low", None): (1, 1), ("missing", "close", "NA"): (1, 1), ("typing", "open", "ten"): (1, 1),
        ("duplicate", "ticker", "AAA"): (1, 1), ("duplicate", "quote_date", "2024-01-02"): (1, 1),
        ("ohlc", "high", "11"): (1, 1), ("price", "open", "0"): (1, 1), ("price", "low", "-1"): (1, 1),
    }


def test_refresh_report_and_its_repetition(spark, sf0001, tmp_path):
    root = str(tmp_path / "lake")
    first, again = ({r["source"]: r.asDict() for r in catalog.lake_refresh_report(spark, sf0001, root=root).collect()} for _ in range(2))
    clean = Counter(r["source"] for r in catalog.clean_quotes(spark, sf0001).collect())
    for source, r in first.items():
        assert r["raw_rows"] - sum(r[rule] for rule in C.RULES) == clean[source]
        assert again[source] == {**r, "staged_new": 0, "curated_new": 0}
    assert sum(r["staged_new"] for r in first.values()) > 0


def test_restated_lake_compares_with_the_refresh(spark, sf001, tmp_path):
    rows = catalog.lake_restatement(spark, sf001, root=str(tmp_path / "lake")).collect()
    restated = [r for r in rows if r["restated"]]
    assert restated and {r["source"] for r in restated} == {"api"}
    before = {tuple(r[k] for k in KEY): r["score"] for r in catalog.lake_batch_refresh(spark, sf001).collect()}
    assert all(r["old_score"] == before.get(tuple(r[k] for k in KEY)) for r in rows)
