"""The lake's stored tables: staging, curated, quarantine and model versions.

Tables are Parquet folders.  Parquet has no unique key and no MERGE, so the
writes follow two patterns:

* append-only inserts of unseen keys (a left anti join against what is
  stored), which make a replay insert nothing and let the first stored
  value win;
* patches written as a new snapshot folder, never over a path being read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.model import Model, select_model
from barlake.schemas import ANOMALY, CURATED, FEATURES, KEY, MODEL, STAGING

PRICE_TYPE = "decimal(14,4)"


def staging_rows(clean: DataFrame, loaded_at) -> DataFrame:
    """Clean quotes in the staging layout.

    Prices are stored to four decimals, rounded half away from zero (a
    positive price under 0.00005 is stored as 0); ``loaded_at`` is the run
    time.
    """
    return clean.select(
        "ticker",
        F.col("quote_date").cast("timestamp_ntz").alias("quote_date"),
        *[F.col(p).try_cast(PRICE_TYPE).alias(p) for p in ["open", "high", "low", "close"]],
        F.col("volume").cast("long").alias("volume"),
        "source",
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )


def unseen(candidates: DataFrame, existing: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Candidates whose key is absent from ``existing`` (a left anti join)."""
    key = key or KEY
    return candidates.join(existing.select(*key), key, "left_anti")


def read_or_empty(spark: SparkSession, path: str | None, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema``."""
    if path is None:
        return spark.createDataFrame([], schema)
    found = read_if_any(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def read_if_any(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to the Parquet table at ``path``."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_snapshot(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new snapshot folder ``<root>/<name>/snapshot=<id>``; return its path."""
    path = f"{root.rstrip('/')}/{name}/snapshot={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def staging_table(spark: SparkSession, seed: DataFrame | None, root: str | None) -> DataFrame:
    """Staging as it stands: the seed rows plus everything appended under ``root``.

    Rows restated by a later correction replace the first stored ones.
    """
    rows = read_or_empty(spark, f"{root.rstrip('/')}/staging" if root else None, STAGING).select(*STAGING.fieldNames())
    if seed is not None:
        rows = seed.select(*STAGING.fieldNames()).unionByName(rows)
    restated = read_if_any(spark, restated_path(root), STAGING) if root else None
    if restated is None:
        return rows
    values = [c for c in STAGING.fieldNames() if c not in KEY]
    last = restated.groupBy(*KEY).agg(F.max_by(F.struct(*values), "loaded_at").alias("_last"))
    # The columns keep their places: the restated values where there are any.
    return rows.join(last, KEY, "left").select(
        *[c if c in KEY else F.coalesce(F.col("_last")[c], F.col(c)).alias(c) for c in STAGING.fieldNames()]
    )


def restated_path(root: str) -> str:
    return f"{root.rstrip('/')}/staging_restated"


# ---------------------------------------------------------------- curated


def curated_documents(
    features: DataFrame, computed_at, origin: str = "mysql_staging", anomaly: Column | None = None
) -> DataFrame:
    """Nest feature rows into curated documents; the anomaly block is empty (null) unless given."""
    return features.select(
        *KEY,
        F.struct(*[F.col(c) for c in ["open", "high", "low", "close", "volume"]]).alias("ohlcv"),
        F.struct(*[F.col(f) for f in FEATURES]).alias("features"),
        F.struct(
            F.lit(origin).alias("origin"),
            F.lit(computed_at).cast("timestamp").alias("computed_at"),
        ).alias("metadata"),
        (F.lit(None) if anomaly is None else anomaly).cast(ANOMALY).alias("anomaly"),
    )


def _flat_columns():
    return [
        *[F.col(f"ohlcv.{c}").alias(c) for c in ["open", "high", "low", "close", "volume"]],
        *[F.col(f"features.{f}").alias(f) for f in FEATURES],
    ]


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Curated documents back as flat feature rows (key, ohlcv fields, eight features)."""
    return docs.select(*KEY, *_flat_columns())


def with_flat_columns(docs: DataFrame) -> DataFrame:
    """Curated documents with their ohlcv fields and features also as top-level columns."""
    return docs.select("*", *_flat_columns())


def set_anomaly(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Replace the anomaly block of scored documents; leave all others as they were.

    ``flags`` holds key, score, is_anomaly, threshold and scored_at.  A left
    join on the key keeps every document; an unscored one keeps its block.
    """
    block = flags.select(
        *KEY,
        F.struct("score", "is_anomaly", "threshold", "scored_at").cast(ANOMALY).alias("_new"),
    )
    joined = docs.join(block, KEY, "left")
    return joined.select(
        *[c for c in CURATED.fieldNames() if c != "anomaly"],
        F.coalesce(F.col("_new"), F.col("anomaly")).alias("anomaly"),
    )


# ---------------------------------------------------------------- models


def save_model(model_row: DataFrame, root: str) -> str:
    """Save a one-row model version under ``<root>/models/version=<v>``.

    Saving never overwrites another version: an existing folder is an error.
    """
    v = model_row.select("version").first()["version"]
    path = f"{root.rstrip('/')}/models/version={int(v)}"
    model_row.select(*MODEL.fieldNames()).drop("version").coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def load_models(spark: SparkSession, root: str) -> DataFrame:
    """All saved model versions under ``<root>/models``."""
    path = f"{root.rstrip('/')}/models"
    df = spark.read.parquet(path)
    return df.select(*MODEL.fieldNames())


def known_models(given: DataFrame, root: str | None) -> DataFrame:
    """The given model versions and those saved under ``root``."""
    saved = read_if_any(given.sparkSession, f"{root.rstrip('/')}/models", MODEL) if root else None
    given = given.select(*MODEL.fieldNames())
    return given if saved is None else given.unionByName(saved.select(*MODEL.fieldNames()))


def current_model(given: DataFrame, root: str | None) -> Model:
    """The newest of the given versions and those saved under ``root``."""
    return select_model(known_models(given, root))
