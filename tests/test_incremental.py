"""Later loads, restarted streams and further fits on top of what is stored already."""


import pytest
from pyspark.sql import functions as F

from barlake import catalog
from barlake.operators import hot as H
from barlake.operators import model as M
from barlake.operators import training as TR
from barlake.operators.indicators import technical_features
from barlake.plans import lake
from barlake.schemas import KEY
from barlake.session import run_time
from barlake.sources import tables as T
from barlake.streaming import hot_stream
from barlake.streaming.api_refresh import ApiRefresh
from barlake.streaming.hot_stream import HotStream


def keys(df):
    return sorted(map(tuple, df.select(*KEY).collect()))


def test_a_second_load_returns_and_stores_its_own_new_rows(spark, sf0001, tmp_path):
    payloads, staged = T.api_payloads(spark, sf0001), T.staged_quotes(spark, sf0001)
    middle = payloads.orderBy("object_key").collect()
    cut = middle[len(middle) // 2]["object_key"]
    root, when = str(tmp_path / "lake"), run_time(None)
    first = lake.load_raw_to_staging(None, payloads.where(F.col("object_key") < cut), staged, root, when, "api").output
    second = lake.load_raw_to_staging(None, payloads.where(F.col("object_key") >= cut), staged, root, when, "api").output
    whole = lake.load_raw_to_staging(None, payloads, staged, None, when, "api", write=False).output
    assert first.count() and second.count()
    assert sorted(keys(first) + keys(second)) == keys(whole) == keys(spark.read.parquet(f"{root}/staging"))


def test_counts_of_a_second_insert_are_zero(spark, sf0001, tmp_path):
    for query, folder in ((catalog.staging_insert_new, "staging"), (catalog.curated_insert_new, "curated")):
        root = str(tmp_path / folder)
        first, second = ({r["source"]: r for r in query(spark, sf0001, root=root).collect()} for _ in range(2))
        assert sum(r["inserted"] for r in first.values()) > 0
        assert {r["inserted"] for r in second.values()} == {0}
        stored = spark.read.parquet(f"{root}/{folder}")
        assert stored.count() == stored.select(*KEY).distinct().count() == sum(r["inserted"] for r in first.values())


def test_every_micro_batch_is_curated_and_scored(spark, sf0001, tmp_path):
    payloads, staged = T.read_table(spark, sf0001, "api_payloads"), T.staged_quotes(spark, sf0001)
    model, root = M.select_model(T.model_versions(spark, sf0001)), str(tmp_path / "lake")
    job = ApiRefresh(spark, staged, model, root)
    batches = [r["object_key"] for r in payloads.select("object_key").orderBy("object_key").collect()]
    want, seen = [], 0
    for k, at in enumerate(range(0, len(batches), len(batches) // 2 + 1)):
        job.process(payloads.where(F.col("object_key").isin(batches[at : at + len(batches) // 2 + 1])), k)
        rows = job.inserted_rows()
        fresh = rows.count() - seen
        seen += fresh
        features = technical_features(job.staging()).join(rows.select(*KEY), KEY, "left_semi")
        assert fresh and keys(job.curated()) == keys(features)
        want.append(len(keys(features)))
    assert want[0] < want[-1]
    flags = spark.read.parquet(job.flags_path)
    assert keys(flags) == keys(M.model_features(features))


@pytest.mark.parametrize("stopped_at", ["log_path", "done_path"])
def test_hot_stream_stopped_between_writes_gives_the_same_rows(spark, sf0001, tmp_path, monkeypatch, stopped_at):
    posts = T.read_table(spark, sf0001, "hot_posts").withColumn("request_id", F.col("request_id") + 2**53 + 1)
    posts.coalesce(1).write.parquet(str(tmp_path / "posts"))
    source = str(tmp_path / "posts/*.parquet")
    curated = technical_features(T.staged_quotes(spark, sf0001))
    model = M.select_model(T.model_versions(spark, sf0001))
    jobs = [HotStream(spark, curated, model, str(tmp_path / n)) for n in ("whole", "stopped")]
    jobs[0].run(source, posts.schema)
    path = getattr(jobs[1], stopped_at)
    # The mark of the micro-batch is looked up as missing, and one of the writes fails.
    monkeypatch.setattr(hot_stream, "read_if_any", lambda *_: None)
    setattr(jobs[1], stopped_at, "nowhere://fails")
    with pytest.raises(Exception, match="nowhere"):
        jobs[1].run(source, posts.schema)
    monkeypatch.undo()
    again = HotStream(spark, curated, model, str(tmp_path / "stopped"))
    assert getattr(again, stopped_at) == path and again.log().count() == 0
    again.run(source, posts.schema)
    rows = [sorted(map(str, j.log().select(*sorted(j.log().columns)).collect())) for j in (jobs[0], again)]
    assert rows[0] == rows[1] and rows[0]
    ids = {r["request_id"] for r in posts.collect()}
    assert {r["request_id"] for r in again.log().collect()} <= ids
    assert again.rejected().count() == jobs[0].rejected().count()


def test_posts_of_other_json_types_have_no_quotes(spark):
    bodies = ['{"data": 5}', '{"data": {"quotes": {}}}', "[1]", '{"data": {"quotes": []}}', '{"data": {"quo']
    posts = spark.createDataFrame([(i, "/ingest", b) for i, b in enumerate(bodies)], "request_id long, endpoint string, body string")
    reasons = {r["request_id"]: r["reason"] for r in H.validate_posts(posts).collect()}
    assert [reasons[i] for i in range(5)] == ["no_quotes"] * 3 + ["empty_batch", "invalid_json"]


def test_each_retraining_stores_its_version_and_rescored_documents(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(TR, "PATIENCE", 0)
    monkeypatch.setattr(TR, "TOLERANCE", 10.0)
    root = str(tmp_path / "models")
    last = T.model_versions(spark, sf0001).agg(F.max("version")).first()[0]
    for k in (1, 2):
        rows = catalog.retrain_and_rescore(spark, sf0001, sample_size=500, root=root).collect()
        assert {r["version"] for r in rows} == {last + k}
    for name in ("curated_scored", "error_profile", "scoring_summary"):
        assert spark.read.parquet(f"{root}/{name}").select("snapshot").distinct().count() == 2
    newest = {(r["score"], r["threshold"]) for r in rows}
    stored = spark.read.parquet(f"{root}/curated_scored").where("anomaly IS NOT NULL").select("anomaly.*")
    assert stored.count() == 2 * len(rows)
    assert newest <= {(r["score"], r["threshold"]) for r in stored.collect()}


def test_rollout_scores_curated_and_pushed_rows_with_the_new_version(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(TR, "PATIENCE", 0)
    monkeypatch.setattr(TR, "TOLERANCE", 10.0)
    root = str(tmp_path / "rollout")
    last = T.model_versions(spark, sf0001).agg(F.max("version")).first()[0]
    for k in (1, 2):
        rows = catalog.retrain_and_serve(spark, sf0001, sample_size=500, root=root)
        assert {r["version"] for r in rows.where("score IS NOT NULL").collect()} == {last + k}
        assert rows.count() == rows.select(*KEY).distinct().count()
    pushed = catalog.hot_ingest_fast(spark, sf0001)
    assert keys(rows) == sorted(keys(technical_features(T.staged_quotes(spark, sf0001))) + keys(pushed))
    threshold = {r["threshold"] for r in catalog.apply_anomaly_model(spark, sf0001, root=root).collect()}
    assert threshold == {r["threshold"] for r in rows.where("score IS NOT NULL").collect()}
