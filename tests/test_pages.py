"""Pages of the paged layout against pages of the plain table."""

import glob

import pytest
from pyspark.sql import functions as F

from barlake import catalog
from barlake.sources import tables as T
from barlake.sources.pages import PagedStaging


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_page_is_read_from_its_own_files(spark, sf0001, tmp_path):
    staged = T.staged_quotes(spark, sf0001)
    n = staged.count()
    pages = PagedStaging(spark, str(tmp_path / "pages")).build(staged, rows_per_range=max(n // 9, 1))
    ticker = staged.groupBy("ticker").count().orderBy(F.desc("count")).first()["ticker"]
    asked = [dict(offset=0), dict(offset=n // 2, limit=700), dict(offset=n - 20), dict(offset=n + 5), dict(ticker=f" {ticker.lower()}", offset=30), dict(source="api", offset=10), dict(ticker="?")]
    for page in asked:
        assert rows(pages.page(**page)) == rows(catalog.staging_page(spark, sf0001, **page))
    assert pages.count() == n and rows(catalog.staging_first_days(spark, sf0001)) == rows(catalog.staging_page(spark, sf0001, offset=n - 50))
    with pytest.raises(ValueError):
        pages.page(limit=0)
    want = rows(pages.page(offset=n - 20))
    for file in glob.glob(str(tmp_path / "pages/rows/range=[0-6]/*.parquet")):
        # Spoilt for the test: reading any of these files would fail.
        with open(file, "r+b") as f:
            f.write(b"spoilt" * 4)
            f.truncate(24)
    spark.catalog.clearCache()
    assert rows(PagedStaging(spark, str(tmp_path / "pages")).page(offset=n - 20)) == want
