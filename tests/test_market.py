import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake.sources import envelopes as E
from barlake.sources import market


def _service():
    # Made up for the test: a two-symbol market-data service; "BAD" raises, "NONE" has no bars.
    def fetch(symbol):
        if symbol == "BAD":
            raise RuntimeError("service error")
        if symbol == "NONE":
            return pd.DataFrame({c: [] for c in ["date", "open", "high", "low", "close", "volume"]})
        n = {"AAA": 3, "BBB": 2}[symbol]
        return pd.DataFrame(
            {
                "date": pd.date_range("2024-01-02", periods=n, freq="D"),
                "open": [10.0 + i for i in range(n)],
                "high": [11.0 + i for i in range(n)],
                "low": [9.0 + i for i in range(n)],
                "close": [10.5 + i for i in range(n)],
                "volume": [1000.7 + i for i in range(n)],
            }
        )

    return fetch


def test_fetch_bars_skips_failing_symbols_and_formats_records(spark):
    rows = market.fetch_bars(spark, " aaa, bad,NONE, ,bbb", _service(), tasks=3).collect()
    got = sorted((r["Name"], r["date"], r["volume"]) for r in rows)
    assert got == [
        ("AAA", "2024-01-02 00:00:00", 1000),
        ("AAA", "2024-01-03 00:00:00", 1001),
        ("AAA", "2024-01-04 00:00:00", 1002),
        ("BBB", "2024-01-02 00:00:00", 1000),
        ("BBB", "2024-01-03 00:00:00", 1001),
    ]


def test_fetch_to_raw_writes_envelopes_once_per_record(spark, tmp_path):
    when = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)
    folder = market.fetch_to_raw(spark, ["AAA", "BBB", "BAD"], _service(), str(tmp_path), when)
    assert folder.startswith(str(tmp_path) + "/source_api/")
    flat = E.read_written_envelopes(spark, folder)
    assert flat.count() == 5
    assert flat.select(F.countDistinct("Name", "date")).first()[0] == 5
    assert {r["ingested_at"] for r in flat.select("ingested_at").distinct().collect()} == {when.isoformat()}
    env = spark.read.json(folder)
    assert env.where(F.col("record_count") != F.size("records")).count() == 0
    assert sorted(env.first()["params"]["tickers"]) == ["AAA", "BAD", "BBB"]


def test_fetch_to_raw_writes_nothing_without_bars(spark, tmp_path):
    when = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    assert market.fetch_to_raw(spark, ["BAD", "NONE"], _service(), str(tmp_path), when) is None
    assert list(tmp_path.iterdir()) == []


def test_hourly_polls_go_on_where_they_stopped(spark, tmp_path):
    now = tmp_path / "now"

    def clock():
        return float(now.read_text())

    def poll(hours):
        now.write_text(str(hours * 3600 + 59))
        market.poll_to_raw(spark, "AAA,BBB,BAD", _service(), str(tmp_path), clock).awaitTermination()
        return sorted(os.listdir(tmp_path / "source_api"))

    assert len(poll(1000)) == 1
    # A restart within the hour asks nothing; the next hour is asked once.
    assert len(poll(1000.5)) == 1
    polls = poll(1003)
    assert len(polls) == 2
    for name in polls:
        flat = E.read_written_envelopes(spark, str(tmp_path / "source_api" / name))
        assert flat.count() == 5 and flat.select(F.count_distinct("Name", "date")).first()[0] == 5


def test_a_failed_write_leaves_no_envelope(spark, tmp_path):
    records = market.fetch_bars(spark, "AAA,BBB", _service()).repartition(4, "date")
    when = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    # Made up for the test: one record fails only when it is written, after others are.
    late = F.when(F.col("date").startswith("2024-01-04") & (F.col("close") > 0), F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("high"))
    for name in (None, "poll_1"):
        with pytest.raises(Exception, match="stopped"):
            E.write_envelopes(records.withColumn("high", late), str(tmp_path), ["AAA"], when, records_per_envelope=1, name=name)
    assert spark.read.option("recursiveFileLookup", "true").schema("ingested_at string").json(str(tmp_path)).count() == 0
    for _ in range(2):
        folder = E.write_envelopes(records, str(tmp_path), ["AAA"], when, records_per_envelope=1, name="poll_1")
        assert E.read_written_envelopes(spark, folder).count() == 5


def test_long_ticker_lists_are_not_repeated_in_every_envelope(spark, tmp_path):
    # Made up for the test: 2,500 shares with one bar each.
    names = [f"S{i}" for i in range(2500)]
    bars = spark.range(2500).selectExpr("'2024-01-02 00:00:00' date", "1D open", "1D high", "1D low", "1D close", "id volume", "concat('S', id) Name")
    when = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    folder = E.write_envelopes(bars, str(tmp_path), names, when)
    found = spark.read.json(folder).select("params.tickers", "records.Name").collect()
    assert sorted(t for r in found for t in r["tickers"]) == sorted(names)
    assert all(set(r["Name"]) <= set(r["tickers"]) for r in found)
    assert E.read_written_envelopes(spark, folder).count() == 2500
