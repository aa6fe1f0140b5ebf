"""Features kept up to date load by load against full rebuilds."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barlake import catalog
from barlake.operators.indicators import technical_features
from barlake.plans import upkeep
from barlake.schemas import KEY, STAGING
from barlake.sources import tables as T

START = dt.datetime(2024, 1, 1)


def bars(rng, ticker, days):
    """Random bars made up for the tests."""
    rows = []
    for d in days:
        close = round(50 + 10 * rng.random(), 4)
        rows.append((ticker, START + dt.timedelta(d), close, close + 1, close - 1, close, rng.randrange(1, 999), "api", None))
    return rows


def table(spark, rows):
    layout = STAGING.simpleString()[7:-1].replace("decimal(14,4)", "double").replace(":", " ")
    df = spark.createDataFrame(rows, layout)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STAGING.fields])


def by_key(df):
    return {tuple(r[k] for k in KEY): [r[c] for c in upkeep.VALUES] for r in df.collect()}


def same(got, want):
    assert set(got) == set(want) and want
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-9)


def test_new_days_need_the_tails_only_and_late_rows_revise(spark, tmp_path):
    rng = random.Random(1)
    old = bars(rng, "AAA", range(60)) + bars(rng, "BBB", [d for d in range(60) if d != 30]) + bars(rng, "NEW", range(15))
    staged = table(spark, old)
    store = upkeep.FeatureStore(spark, str(tmp_path / "features"))
    store.build(staged)
    same(by_key(store.features()), by_key(technical_features(staged)))

    day = bars(rng, "AAA", [60, 61]) + bars(rng, "BBB", [60]) + bars(rng, "NEW", range(15, 22)) + bars(rng, "LAST", range(3))
    # Any read of staging would fail.
    unread = staged.withColumn("ticker", F.raise_error(F.lit("staging was read")).cast("string"))
    changed = store.extend(table(spark, day), unread)
    assert changed.count() == 5
    same(by_key(store.features()), by_key(technical_features(table(spark, old + day))))

    late = bars(rng, "BBB", [30]) + bars(rng, "AAA", [62]) + bars(rng, "LAST", [3])
    changed = store.extend(table(spark, late), table(spark, old + day))
    assert changed.where("ticker = 'BBB'").count() == 21 and changed.count() == 22
    same(by_key(store.features()), by_key(technical_features(table(spark, old + day + late))))


def test_each_load_leaves_what_a_rebuild_would(spark):
    rng = random.Random(7)
    rows = bars(rng, "AAA", range(70)) + bars(rng, "BBB", range(40))
    loads = [upkeep.BEFORE if i % 70 < 15 else rng.choice([1, 2, 3]) for i in range(len(rows))]
    frame = table(spark, rows)
    marks = spark.createDataFrame([(r[0], r[1], n) for r, n in zip(rows, loads)], "ticker string, quote_date timestamp_ntz, load long")
    quotes = upkeep.I.as_doubles(frame).join(marks, ["ticker", "quote_date"])
    got = upkeep.touched_rows(quotes).cache()
    state = by_key(technical_features(table(spark, [r for r, n in zip(rows, loads) if n == upkeep.BEFORE])))
    for load in (1, 2, 3):
        for k, kept in {tuple(r[k] for k in KEY): r["kept"] for r in got.where(F.col("load") == load).collect()}.items():
            if not kept:
                state.pop(k, None)
        state |= by_key(got.where((F.col("load") == load) & F.col("kept")))
        same(state, by_key(technical_features(table(spark, [r for r, n in zip(rows, loads) if n <= load]))))


def test_hourly_repairs_end_in_a_full_rebuild_and_repeat_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path / "lake")
    changes = catalog.feature_repair(spark, sf0001, root=root).cache()
    assert changes.count() == changes.select(*KEY, "load_hour").distinct().count() > 0
    assert changes.where("change = 'added' AND old_score IS NOT NULL OR change = 'removed' AND score IS NOT NULL").count() == 0
    staging = catalog.S.staging_table(spark, T.staged_quotes(spark, sf0001), root)
    stored = catalog.S.flatten_documents(spark.read.parquet(f"{root}/curated_repaired").drop("snapshot"))
    same(by_key(stored), by_key(technical_features(staging)))
    assert catalog.feature_repair(spark, sf0001, root=root).count() == 0
