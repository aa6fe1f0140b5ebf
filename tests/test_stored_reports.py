"""What jobs keep beside their result, read back."""

from pyspark.sql import functions as F

from barlake import catalog
from barlake.schemas import KEY
from barlake.sources import store as S
from barlake.sources import tables as T


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_cleaning_keeps_its_funnel_and_every_rejected_row(spark, sf0001, tmp_path):
    root = str(tmp_path / "cleaning")
    clean = catalog.clean_quotes(spark, sf0001, root=root)
    # The stored funnel was counted while the rows were written; the query counts them anew.
    assert same_rows(catalog.cleaning_funnel(spark, sf0001), spark.read.parquet(f"{root}/reports/funnel"))
    kept = spark.read.parquet(f"{root}/quarantine")
    assert same_rows(catalog._cleaning(spark, sf0001).quarantine(), kept)
    assert clean.count() + kept.count() == catalog.conform_schema(spark, sf0001).count()
    assert same_rows(catalog.rejected_rows_quarantine(spark, sf0001), kept)


def test_scored_documents_are_stored_with_all_others(spark, sf0001, tmp_path):
    root = str(tmp_path / "scoring")
    ticker = catalog.latest_quote(spark, sf0001).agg(F.min("ticker")).first()[0]
    rows = catalog.curated_set_anomaly(spark, sf0001, tickers=[ticker], root=root)
    stored = spark.read.parquet(f"{root}/curated_scored")
    curated = catalog._curated(spark, sf0001)
    assert same_rows(rows, stored) and same_rows(curated.select(*KEY), stored)
    assert {r["ticker"] for r in stored.where("anomaly IS NOT NULL").collect()} == {ticker}
    assert same_rows(S.flatten_documents(stored), curated)


def test_rejected_posts_are_set_aside_with_their_reason(spark, sf0001, tmp_path):
    root = str(tmp_path / "posts")
    verdicts = catalog.hot_validate(spark, sf0001, root=root)
    aside = spark.read.parquet(f"{root}/posts_rejected")
    assert same_rows(verdicts.where("NOT accepted"), aside)
    bodies = {r["request_id"]: r["body"] for r in T.hot_posts(spark, sf0001).collect()}
    assert all(r["body"] == bodies[r["request_id"]] for r in aside.collect())
