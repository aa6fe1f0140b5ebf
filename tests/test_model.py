import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.operators import model as M
from barlake.operators import quantiles as Q
from barlake.operators.ranking import global_rank
from barlake.operators import training as TR


def vectors(spark, rows):
    return spark.createDataFrame(
        [("T", i, "dataset", [float(v) for v in r]) for i, r in enumerate(rows)],
        "ticker string, quote_date bigint, source string, x array<double>",
    )


def zero_model(threshold=1.0):
    ws = [np.zeros((a, b)).tolist() for a, b in [(8, 6), (6, 3), (3, 6), (6, 8)]]
    bs = [[0.0] * b for b in [6, 3, 6, 8]]
    return ws, bs


def test_zero_network_scores_mean_square(spark):
    rows = [[1, 2, 3, 4, 5, 6, 7, 8], [0, 0, 0, 0, 0, 0, 0, 1]]
    ws, bs = zero_model()
    out = M.with_score(vectors(spark, rows), [0.0] * 8, [2.0] * 8, ws, bs).orderBy("quote_date").collect()
    for row, x in zip(out, rows):
        z = np.array(x) / 2.0
        assert row["score"] == pytest.approx(float((z**2).mean()))


def test_score_matches_numpy_forward_pass(spark):
    rng = np.random.default_rng(3)
    theta = TR.glorot_init(7)
    ws, bs = TR.unflatten(theta)
    rows = rng.normal(size=(50, 8))
    mean, scale = rng.normal(size=8).tolist(), (rng.random(8) + 0.5).tolist()
    got = M.with_score(vectors(spark, rows.tolist()), mean, scale, [w.tolist() for w in ws], [b.tolist() for b in bs])
    got = [r["score"] for r in got.orderBy("quote_date").collect()]
    z = (rows - np.array(mean)) / np.array(scale)
    assert got == pytest.approx(TR.scores(theta, z).tolist(), rel=1e-12)


def test_filter_on_score_plans_and_runs(spark):
    ws, bs = zero_model()
    scored = M.with_score(vectors(spark, [[1] * 8, [3] * 8]), [0.0] * 8, [1.0] * 8, ws, bs)
    assert scored.where(F.col("score") > 2.0).count() == 1


def test_threshold_example(spark):
    errors = spark.createDataFrame([(float(i * i),) for i in range(1, 101)], "score double")
    t = Q.interpolated_quantile(errors, "score", 0.99)
    assert t == pytest.approx(9802.99)
    assert errors.where(F.col("score") > t).count() == 1


def test_order_statistics_match_numpy_with_repeats(spark, monkeypatch):
    monkeypatch.setattr(Q, "ACCURACY", 50)
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.normal(size=3000), np.full(2000, 0.25), rng.exponential(size=1000)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(5)
    s = np.sort(vals)
    ranks = [0, 1, 1234, 2999, 3500, 4500, 5999]
    got = Q.order_statistics(df, "v", ranks)
    assert [got[r] for r in ranks] == [s[r] for r in ranks]
    for q in [0.5, 0.99, 0.01]:
        assert Q.interpolated_quantile(df, "v", q) == pytest.approx(float(np.quantile(vals, q)), rel=1e-12)


def test_global_rank_matches_sort(spark):
    rng = np.random.default_rng(5)
    rows = [(int(a), int(b)) for a, b in zip(rng.integers(0, 50, 500), range(500))]
    df = spark.createDataFrame(rows, "a int, b int")
    ranked = global_rank(df, ["a", "b"], rows_per_range=60).collect()
    expect = {r: i + 1 for i, r in enumerate(sorted(rows))}
    assert {(r["a"], r["b"]): r["rank"] for r in ranked} == expect


def test_scaler_constant_column_scale_one(spark):
    rows = [[i, 5, 0, 0, 0, 0, 0, 0] for i in range(4)]
    sc = {r["feature"]: r for r in M.fit_scaler(vectors(spark, rows)).collect()}
    assert sc["volatility_20"]["scale"] == 1.0 and sc["volatility_20"]["mean"] == 5.0
    assert sc["daily_return"]["scale"] == pytest.approx(np.std([0, 1, 2, 3]))


def test_strictly_above_threshold(spark):
    ws, bs = zero_model()
    model = M.Model(1, ["daily_return", "volatility_20", "rsi_norm", "volume_ratio", "hl_range", "gap", "ma_ratio", "price_to_ma20"],
                    [0.0] * 8, [1.0] * 8, ws, bs, 1.0, 0.01, None, 1)
    scored = M.score_with_model(vectors(spark, [[1] * 8, [2] * 8]), model)
    flags = {r["quote_date"]: r["is_anomaly"] for r in M.flag(scored, model, None).collect()}
    assert flags == {0: False, 1: True}


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    theta = TR.glorot_init(1)
    z = rng.normal(size=(30, 8))

    def loss(th):
        out = TR.forward(th, z)[-1]
        ws, _ = TR.unflatten(th)
        return 0.5 * ((out - z) ** 2).sum() / len(z) + 0.5 * TR.L2 * sum((w**2).sum() for w in ws) / len(z)

    g = TR.gradient(theta, z)
    for i in rng.choice(len(theta), 25, replace=False):
        e = np.zeros_like(theta)
        e[i] = 1e-6
        assert g[i] == pytest.approx((loss(theta + e) - loss(theta - e)) / 2e-6, rel=1e-4, abs=1e-7)


def test_training_beats_the_mean_and_repeats(spark):
    rng = np.random.default_rng(2)
    latent = rng.normal(size=(4000, 2))
    x = np.hstack([latent, latent @ rng.normal(size=(2, 6))]) + 0.05 * rng.normal(size=(4000, 8))
    v = vectors(spark, x.tolist())
    mean, scale = x.mean(axis=0).tolist(), x.std(axis=0).tolist()
    fit = TR.train(v, mean, scale, seed=42, max_passes=25, rows_per_shard=1800)
    assert fit.holdout_error < 1.0
    again = TR.train(v, mean, scale, seed=42, max_passes=25, rows_per_shard=1800)
    assert np.allclose(fit.theta, again.theta)


@pytest.mark.parametrize("size", [1, 37, 400, 10_000])
def test_sampled_rows_are_the_sampled_keys_with_their_copies(spark, size):
    # Made up for the test: 300 keys, one of them present three times as copies.
    rows = [("T%02d" % (i % 7), f"2024-01-{1 + i % 28:02d}", "dataset" if i % 2 else "api", float(i)) for i in range(300)]
    rows += [rows[5], rows[5]]
    curated = spark.createDataFrame(rows, "ticker string, quote_date string, source string, close double").withColumn(
        "quote_date", F.to_timestamp("quote_date")
    )
    keys = ["ticker", "quote_date", "source"]
    want = curated.join(TR.training_sample(curated, size, 7).select(*keys), keys, "left_semi")
    got, n = TR.sampled_rows(curated, size, 7)
    assert n == min(size, curated.count())
    assert sorted(got.collect()) == sorted(want.collect())
