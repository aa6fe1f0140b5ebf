"""Market-data API envelopes: parsing, flattening and writing.

An envelope is one JSON object holding ingestion metadata and a ``records``
array of daily bars.  Parsing uses ``from_json`` with a fixed schema; record
fields are read as text so that cleaning can judge every value.
"""

from __future__ import annotations

import datetime as dt
import json
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.text import json_number_text
from barlake.schemas import API_ENVELOPE, RAW_FIELDS

_CORRUPT = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}

# The bar layout inside an envelope's ``records``.
RECORD_SCHEMA = "date string, open double, high double, low double, close double, volume bigint, Name string"

#: Tickers of one request, about: longer lists are asked for in several, as every envelope names those of its request.
TICKERS_PER_REQUEST = 1000


def parse_envelope(body: Column) -> Column:
    """Parse a body into the envelope struct; ``_corrupt_record`` marks bad JSON."""
    return F.from_json(body, API_ENVELOPE, _CORRUPT)


def envelope_status(env: Column) -> Column:
    """'invalid_json', 'no_records' or 'ok' for a parsed envelope."""
    return (
        F.when(env.isNull() | env["_corrupt_record"].isNotNull(), F.lit("invalid_json"))
        .when(F.coalesce(F.size(env["records"]), F.lit(0)) <= 0, F.lit("no_records"))
        .otherwise(F.lit("ok"))
    )


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """One row per object: key, body, parsed envelope and its status."""
    env = parse_envelope(F.col("body"))
    return payloads.select("object_key", "body", env.alias("env")).withColumn(
        "status", envelope_status(F.col("env"))
    )


def flatten_envelopes(payloads: DataFrame) -> DataFrame:
    """One row per record of every valid envelope with a non-empty ``records``.

    Truncated bodies, empty ``records`` and stray ``{"quotes": ...}`` archives
    give no rows.  Values keep their literal text; JSON ``NaN`` reads as
    'NaN' and JSON null as null.
    """
    p = parsed_payloads(payloads).where(F.col("status") == "ok")
    rec = p.select(
        "object_key",
        F.col("env.ingested_at").alias("ingested_at"),
        F.posexplode("env.records").alias("position", "r"),
    )
    return rec.select(
        "object_key",
        "ingested_at",
        F.col("position").cast("long").alias("position"),
        *[json_number_text(F.col("r")[c]).alias(c) for c in RAW_FIELDS],
    )


def records_layout(quotes: DataFrame) -> DataFrame:
    """Clean quotes in the API record layout: text date, integer volume, ``Name``."""
    return quotes.select(
        F.date_format("quote_date", "yyyy-MM-dd HH:mm:ss").alias("date"),
        F.col("open").cast("double").alias("open"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("close").cast("double").alias("close"),
        F.col("volume").cast("long").alias("volume"),
        F.col("ticker").alias("Name"),
    )


def _written(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds envelopes already."""
    try:
        return not spark.read.schema("ingested_at string").json(folder).isEmpty()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def _requests(tickers: list[str]) -> list[list[str]]:
    """``tickers`` dealt to requests by a hash of the ticker, so that a record's name tells its request."""
    requests = [[] for _ in range(max(1, -(-len(tickers) // TICKERS_PER_REQUEST)))]
    for t in tickers:
        requests[zlib.crc32(t.encode()) % len(requests)].append(t)
    return requests


def write_envelopes(
    records: DataFrame,
    root: str,
    tickers: list[str],
    ingested_at: dt.datetime,
    records_per_envelope: int = 5000,
    period: str = "5d",
    interval: str = "1d",
    name: str | None = None,
) -> str | None:
    """Wrap records into JSON envelopes under ``<root>/source_api/`` and write them.

    Records are split into envelopes of at most ``records_per_envelope`` by a
    hash of their name and date, so no single object or task holds an
    unbounded list; for the same reason long ``tickers`` are split into several
    requests, each with envelopes of its own.  The folder is named by the ingestion time to the
    microsecond, so a run never overwrites an earlier one.  Envelopes become
    visible all at once when the write ends; a failed one leaves none.  A
    repeated write under a given ``name`` that is complete changes nothing.
    Returns the folder written, or ``None`` when there were no records
    (nothing is written).
    """
    if records.isEmpty():
        return None
    stamp = ingested_at.astimezone(dt.timezone.utc)
    iso = stamp.isoformat()
    folder = f"{root.rstrip('/')}/source_api/{name or 'bars_' + stamp.strftime('%Y%m%dT%H%M%S%fZ')}"
    if name and _written(records.sparkSession, folder):
        return folder
    n = records.count()
    requests = _requests(tickers)
    shards = max(1, -(-n // (records_per_envelope * len(requests))))
    asked = F.array(*[F.lit(json.dumps(r)) for r in requests])
    rec = F.struct(*[F.col(c) for c in ["date", "open", "high", "low", "close", "volume", "Name"]])
    envelopes = (
        records.withColumn("_request", F.coalesce(F.crc32("Name") % len(requests), F.lit(0)).cast("int"))
        .withColumn("_shard", F.pmod(F.xxhash64("Name", "date"), F.lit(shards)))
        .groupBy("_request", "_shard")
        .agg(F.collect_list(rec).alias("records"))
        .select(
            F.lit(iso).alias("ingested_at"),
            F.lit("quotes_api").alias("source"),
            F.struct(
                F.from_json(F.get(asked, F.col("_request")), "array<string>").alias("tickers"),
                F.lit(period).alias("period"),
                F.lit(interval).alias("interval"),
            ).alias("params"),
            F.size("records").cast("long").alias("record_count"),
            F.col("records"),
        )
    )
    # Under a given name, a write that failed may have left an empty folder.
    envelopes.repartition(shards * len(requests)).write.mode("append" if name else "errorifexists").json(folder)
    return folder


def read_written_envelopes(spark, folder: str) -> DataFrame:
    """Read envelopes written by :func:`write_envelopes` back as flat records."""
    rec = T.StructType(
        [
            T.StructField("date", T.StringType()),
            T.StructField("open", T.DoubleType()),
            T.StructField("high", T.DoubleType()),
            T.StructField("low", T.DoubleType()),
            T.StructField("close", T.DoubleType()),
            T.StructField("volume", T.LongType()),
            T.StructField("Name", T.StringType()),
        ]
    )
    schema = T.StructType(
        [
            T.StructField("ingested_at", T.StringType()),
            T.StructField("record_count", T.LongType()),
            T.StructField("records", T.ArrayType(rec)),
        ]
    )
    env = spark.read.schema(schema).json(folder)
    return env.select("ingested_at", "record_count", F.explode("records").alias("r")).select(
        "r.Name", "r.date", "r.open", "r.high", "r.low", "r.close", "r.volume", "ingested_at", "record_count"
    )
