"""Global ranks over a distributed order, without a single-partition window."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.session import cut_lineage

ROWS_PER_RANGE = 200_000


def global_rank(df: DataFrame, order: list[str], name: str = "rank", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add a 1-based rank of every row in ``order`` (which must be a total order).

    Rows are range-partitioned on ``order``; each range is numbered on its
    own and shifted by the sizes of the ranges before it.  Only one count
    per range reaches the driver.
    """
    n = df.count()
    ranges = max(1, math.ceil(n / rows_per_range))
    ranged = cut_lineage(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))
    sizes = sorted((r["_range"], r["count"]) for r in ranged.groupBy("_range").count().collect())
    offsets, run = [], 0
    for rid, size in sizes:
        offsets.append((rid, run))
        run += size
    schema = T.StructType([T.StructField("_range", T.IntegerType()), T.StructField("_offset", T.LongType())])
    off = df.sparkSession.createDataFrame(offsets, schema)
    w = Window.partitionBy("_range").orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(w))
    return local.join(F.broadcast(off), "_range").select(
        *df.columns, (F.col("_local") + F.col("_offset")).cast("long").alias(name)
    )
