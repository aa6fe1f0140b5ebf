"""Reading the lake's landed tables from a folder of Parquet files.

The raw zone arrives as tables: ``csv_quotes`` (one row per landed CSV data
line), ``api_payloads`` (one row per JSON object), ``hot_posts`` (pushed
batches), ``staged_quotes`` (the staging table), ``model_versions`` and
``raw_objects`` (the object-store listing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import compile_all


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    compile_all(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    Parsing raw text is row-local CPU work; a file stored as one or two row
    groups would otherwise be parsed by one or two tasks.  Large inputs
    already arrive in many splits and are returned unchanged, so they never
    pay for the extra round-robin exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def csv_quotes(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "csv_quotes"))


def api_payloads(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "api_payloads"))


def hot_posts(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "hot_posts"))


def staged_quotes(spark: SparkSession, base: str) -> DataFrame:
    """The staging table, with ``quote_date`` as wall-clock TIMESTAMP_NTZ."""
    df = read_table(spark, base, "staged_quotes")
    if dict(df.dtypes).get("quote_date") != "timestamp_ntz":
        df = df.withColumn("quote_date", F.col("quote_date").cast("timestamp_ntz"))
    return df


def model_versions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_versions")


def raw_objects(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_objects")
