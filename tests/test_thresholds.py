"""Thresholds from stored sketches against sorted errors."""

import datetime as dt

import numpy as np
import pytest

from barlake import catalog
from barlake.plans import thresholds as TH


@pytest.mark.parametrize("size", [4096, 16])
def test_merged_sketches_lead_to_the_exact_threshold(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(TH, "SKETCH", size)
    rng = np.random.default_rng(size)
    loads = [np.concatenate([rng.exponential(size=n), np.full(n // 3, 0.5)]) for n in (900, 30, 2500)]
    start, seen = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), np.empty(0)
    for k, values in enumerate(loads):
        rows = spark.createDataFrame([(start + dt.timedelta(hours=k), float(v)) for v in values] + [(start, None)], "load timestamp, score double")
        sketches = TH.keep_sketches(rows, str(tmp_path))
        seen = np.concatenate([seen, values])
        errors = spark.createDataFrame([(float(v),) for v in seen], "score double")
        for share in (0.01, 0.5, 0.999):
            assert TH.exact_threshold(sketches, errors, share) == pytest.approx(np.quantile(seen, 1 - share), rel=1e-12)
    running = TH.running_thresholds(sketches).orderBy("load").collect()
    assert [r["errors"] for r in running] == [len(x) for x in loads] and running[-1]["all_errors"] == len(seen)
    if size == 4096:
        assert abs((seen <= running[-1]["threshold"]).mean() - 0.99) < 0.003
    assert TH.exact_threshold(sketches.limit(0), errors.limit(0)) is None


def test_threshold_after_the_last_load_covers_every_error(spark, sf0001):
    rows = catalog.threshold_history(spark, sf0001).orderBy("all_errors").collect()
    assert rows[0]["load"] is None and len(rows) > 1 and [r["exact_threshold"] for r in rows[:-1]] == [None] * (len(rows) - 1)
    assert rows[-1]["exact_threshold"] == pytest.approx(rows[-1]["threshold"], rel=0.2)
    assert sum(r["errors"] for r in rows) == rows[-1]["all_errors"]
