import glob
import json
import os
import shutil
import time

from pyspark.sql import functions as F

from barlake.operators import model as M
from barlake.operators.indicators import technical_features
from barlake.plans import lake
from barlake.sources import tables as T
from barlake.streaming.api_refresh import ApiRefresh

KEY = ["ticker", "quote_date", "source"]


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` files, one write after another in ``order``, so files arrive in that order."""
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order) <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return f"{folder}/*.parquet"


def test_api_stream_inserts_the_batch_keys_and_restarts_cleanly(spark, sf001, tmp_path):
    payloads = T.read_table(spark, sf001, "api_payloads")
    folder = str(tmp_path / "payloads")
    payloads.repartitionByRange(3, "object_key").write.parquet(folder)
    glob = f"{folder}/*.parquet"
    staged = T.staged_quotes(spark, sf001)
    model = M.select_model(T.model_versions(spark, sf001))
    root = str(tmp_path / "lake")
    job = ApiRefresh(spark, staged, model, root)
    job.run(glob, str(tmp_path / "ck"), max_files_per_trigger=1)
    streamed = job.inserted_rows()
    batch = lake.load_raw_to_staging(None, payloads, staged, None, None, "api", write=False).output
    assert streamed.count() == streamed.select(*KEY).distinct().count()
    assert sorted(map(tuple, streamed.select(*KEY).collect())) == sorted(map(tuple, batch.select(*KEY).collect()))
    curated = spark.read.parquet(f"{root}/curated")
    assert curated.join(streamed.select(*KEY), KEY, "left_anti").count() == 0
    flags = spark.read.parquet(f"{root}/anomaly_flags")
    assert flags.count() <= curated.count()
    before = streamed.count()
    ApiRefresh(spark, staged, model, root).run(glob, str(tmp_path / "ck"), max_files_per_trigger=1)
    assert job.inserted_rows().count() == before


def test_a_key_sent_again_is_curated_only_by_the_batch_that_staged_it(spark, sf0001, tmp_path):
    def envelope(key, days):
        # Bars made up for the test: one share, rising by a cent a day.
        bars = [{"date": f"2024-03-{d:02d} 00:00:00", "open": 10.0, "high": 11.0, "low": 9.0, "close": 10 + d / 100, "volume": 100 + d, "Name": "NEWX"} for d in days]
        return key, json.dumps({"ingested_at": "2024-04-01T00:00:00+00:00", "source": "api", "params": {}, "record_count": len(bars), "records": bars})

    job = ApiRefresh(spark, T.staged_quotes(spark, sf0001), M.select_model(T.model_versions(spark, sf0001)), str(tmp_path / "lake"))
    job.process(spark.createDataFrame([envelope("a", range(2, 22))], "object_key string, body string"), 0)
    assert job.inserted_rows().count() == 20 and job.curated().count() == 0
    # The late first day completes the history of the 21st, which is staged already.
    job.process(spark.createDataFrame([envelope("b", [1, 21])], "object_key string, body string"), 1)
    assert job.inserted_rows().count() == 21 and job.curated().count() == 0
    job.process(spark.createDataFrame([envelope("c", [21, 22])], "object_key string, body string"), 2)
    assert [r["quote_date"].day for r in job.curated().collect()] == [22]
