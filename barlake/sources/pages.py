"""Staging rows laid out for paging, newest first.

A page deep in a large table costs a sort of everything before it.  Here the
rows lie in ranges of the page order, and a small table counts the rows of each
ticker and source in each range.  These counts tell in which ranges a page
lies, and only their files are read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import reports as R
from barlake.schemas import STAGING

#: Rows in a range, on average.
ROWS_PER_RANGE = 500_000


class PagedStaging:
    """The paged copy of a staging table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.rows, self.counts = spark, f"{root.rstrip('/')}/rows", f"{root.rstrip('/')}/counts"

    def build(self, staged: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> PagedStaging:
        """Lay out ``staged``; ``root`` must not hold a copy yet."""
        order = [F.desc("quote_date"), F.asc("ticker"), F.asc("source")]
        ranges = max(1, math.ceil(staged.count() / rows_per_range))
        laid = staged.select(*STAGING.fieldNames()).repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id())
        laid.sortWithinPartitions("range", *order).write.partitionBy("range").parquet(self.rows)
        found = self.spark.read.parquet(self.rows).groupBy("ticker", "source", "range").agg(F.count(F.lit(1)).alias("rows"))
        # By ticker, so that the counts of one lie together.
        found.repartitionByRange("ticker").sortWithinPartitions("ticker").write.parquet(self.counts)
        return self

    def page(self, ticker: str | None = None, source: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
        """The page that :func:`barlake.operators.reports.staging_page` gives, read from the ranges it lies in."""
        counts = self.spark.read.parquet(self.counts)
        if ticker is not None:
            counts = counts.where(F.col("ticker") == ticker.strip().upper())
        if source is not None:
            counts = counts.where(F.col("source") == source)
        # One row a range.
        sizes = counts.groupBy("range").agg(F.sum("rows").alias("rows"))
        sizes = sizes.withColumn("end", F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)))
        needed = sizes.where((F.col("end") > offset) & (F.col("end") - F.col("rows") < offset + limit)).collect()
        before = min((r["end"] - r["rows"] for r in needed), default=0)
        # A given schema spares reading a file for it.
        layout = T.StructType([*STAGING.fields, T.StructField("range", T.IntegerType())])
        rows = self.spark.read.schema(layout).parquet(self.rows).where(F.col("range").isin([r["range"] for r in needed])).drop("range")
        page = R.staging_page(rows, ticker, source, limit, max(offset - before, 0))
        return page.withColumn("rn", F.col("rn") + before)

    def count(self) -> int:
        """Rows in the table, from the counts alone."""
        return self.spark.read.parquet(self.counts).agg(F.sum("rows")).first()[0] or 0
