import datetime as dt

from pyspark.sql import functions as F

from barlake.operators import model as M
from barlake.operators.indicators import technical_features
from barlake.plans import lake
from barlake.schemas import ANOMALY, KEY
from barlake.sources import store as S
from barlake.sources import tables as T

WHEN = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def _docs_with_old_blocks(spark, base):
    docs = S.curated_documents(technical_features(T.staged_quotes(spark, base)), WHEN)
    old = F.struct(
        F.lit(-1.0).alias("score"), F.lit(False).alias("is_anomaly"), F.lit(0.0).alias("threshold"), F.lit(None).alias("scored_at")
    ).cast(ANOMALY)
    return docs.withColumn("anomaly", F.when(F.xxhash64(*KEY) % 3 == 0, old).otherwise(F.col("anomaly"))).persist()


def test_scoring_in_place_equals_patching_by_join(spark, sf001):
    docs = _docs_with_old_blocks(spark, sf001)
    model = M.select_model(T.model_versions(spark, sf001))
    tickers = [r["ticker"] for r in docs.select("ticker").distinct().orderBy("ticker").limit(3).collect()]
    for chosen in (None, tickers, []):
        result = lake.apply_anomaly_model(docs, model, WHEN, None, chosen)
        flags = lake.score_documents(S.flatten_documents(docs), model, WHEN, chosen)
        by_join = S.set_anomaly(docs, flags)
        got = result.reports["patched"]
        assert got.count() == docs.count()
        assert got.exceptAll(by_join).count() == 0 and by_join.exceptAll(got).count() == 0
        assert result.output.exceptAll(flags).count() == 0


def test_refresh_rows_carry_their_own_scores(spark, sf001):
    features = technical_features(T.staged_quotes(spark, sf001)).persist()
    model = M.select_model(T.model_versions(spark, sf001))
    scored = M.score_in_place(features, model, WHEN)
    flags = M.flag(M.score_with_model(M.model_features(features), model).select(*KEY, "score"), model, WHEN)
    assert scored.count() == features.count()
    cols = [*KEY, "score", "is_anomaly", "threshold", "scored_at"]
    kept = scored.where(F.col("score").isNotNull()).select(*cols)
    assert kept.exceptAll(flags.select(*cols)).count() == 0 and flags.select(*cols).exceptAll(kept).count() == 0
    unscored = scored.where(F.col("score").isNull())
    assert unscored.where((F.col("ma_5") != 0) & (F.col("ma_20") != 0)).count() == 0
    assert unscored.where(F.col("threshold").isNotNull() | F.col("is_anomaly").isNotNull()).count() == 0
