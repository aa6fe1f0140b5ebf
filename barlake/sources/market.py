"""Fetching recent daily bars from a market-data service into the raw zone.

The symbol list is spread over tasks, and each task calls the service for
its own symbols, so fetches run in parallel across executors and no bar
passes through the driver.  The service is reached through a caller-supplied
function ``fetch(symbol) -> pandas.DataFrame`` with columns ``date``,
``open``, ``high``, ``low``, ``close`` and ``volume``; a symbol whose fetch
fails or returns nothing gives no rows and does not stop the others.  Batches
and streams read it as a data source; a stream remembers the hour of its last
poll.  Formatting into the record layout happens JVM-side after the fetch.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from barlake.functions.text import normalize_ticker_list
from barlake.session import cut_lineage, ship_package
from barlake.sources import envelopes as E

_VALUES = ["open", "high", "low", "close", "volume"]
_RAW = "date timestamp_ntz, open double, high double, low double, close double, volume double, Name string"
#: Name under which a service's bars can be read.
FORMAT = "market_bars"


@dataclass
class Symbols(InputPartition):
    """The symbols that one task asks the service for."""

    names: list[str]


def bars_of(fetch: Callable, symbol: str) -> Iterator[tuple]:
    """The dated bars that the service has for a symbol; none if it fails."""
    import pandas as pd

    try:
        bars = fetch(symbol)
    except Exception:
        return
    if bars is None or len(bars) == 0 or any(c not in bars.columns for c in ["date", *_VALUES]):
        return
    days = pd.to_datetime(bars["date"], errors="coerce").dt.tz_localize(None)
    values = [pd.to_numeric(bars[c], errors="coerce").astype("float64") for c in _VALUES]
    for day, *numbers in zip(days, *values):
        if day is not pd.NaT:
            yield day.to_pydatetime(), *(None if x != x else x for x in numbers), symbol


def market_source(fetch: Callable, clock: Callable[[], float] = time.time) -> type[DataSource]:
    """A data source over a service, to be registered with ``spark.dataSource.register``.

    Options: ``tickers`` (comma-separated) and ``tasks``, how many ask at the
    same time.  A batch read asks for every symbol once.  A stream asks once
    in each hour that it runs in; its offset is the last hour asked in, so a
    restarted stream neither asks twice in an hour nor misses the next one.
    """

    def parts(options: dict) -> list[Symbols]:
        names = sorted(set(normalize_ticker_list(options.get("tickers", "")) or []))
        tasks = min(int(options.get("tasks", len(names))), len(names))
        return [Symbols(names[k::tasks]) for k in range(tasks)]

    def ask(partition: Symbols) -> Iterator[tuple]:
        for name in partition.names:
            yield from bars_of(fetch, name)

    class Once(DataSourceReader):
        def __init__(self, options: dict):
            self.parts = parts(options)

        def partitions(self) -> list[Symbols]:
            return self.parts

        def read(self, partition: Symbols) -> Iterator[tuple]:
            return ask(partition)

    class Hourly(DataSourceStreamReader):
        def __init__(self, options: dict):
            self.parts = parts(options)

        def initialOffset(self) -> dict:
            return {"hour": -1}

        def latestOffset(self) -> dict:
            return {"hour": int(clock() // 3600)}

        def partitions(self, start: dict, end: dict) -> list[Symbols]:
            return self.parts if start["hour"] < end["hour"] else []

        def read(self, partition: Symbols) -> Iterator[tuple]:
            return ask(partition)

    class MarketBars(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return _RAW

        def reader(self, schema) -> DataSourceReader:
            return Once(self.options)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return Hourly(self.options)

    return MarketBars


def as_records(bars: DataFrame) -> DataFrame:
    """Bars of a service in the API record layout: text date, integer volume, ``Name``."""
    return bars.select(F.date_format("date", "yyyy-MM-dd HH:mm:ss").alias("date"), *_VALUES[:4], F.col("volume").cast("long").alias("volume"), "Name")


def fetch_bars(spark: SparkSession, tickers, fetch: Callable, tasks: int | None = None) -> DataFrame:
    """Bars for ``tickers`` in the API record layout: text date, integer volume, ``Name``.

    ``tickers`` is a list or comma-separated text; it is normalised and
    deduplicated, then dealt to ``tasks`` tasks (default: the cluster's
    parallelism, at most one per symbol).
    """
    symbols = sorted(set(normalize_ticker_list(tickers) or []))
    if not symbols:
        return spark.createDataFrame([], E.RECORD_SCHEMA)
    ship_package(spark)
    spark.dataSource.register(market_source(fetch))
    n = tasks or spark.sparkContext.defaultParallelism
    return as_records(spark.read.format(FORMAT).option("tickers", ",".join(symbols)).option("tasks", n).load())


def poll_to_raw(spark: SparkSession, tickers, fetch: Callable, root: str, clock: Callable[[], float] = time.time, trigger: dict | None = None):
    """Ask the service every hour and write what it has as new envelopes under ``<root>/source_api/``.

    Starts a stream and returns it; its checkpoint lies under ``root``.
    ``trigger`` is passed on to it: by default one poll is made, if none was
    made this hour, and the stream ends.  An envelope is named by its poll, so
    a poll repeated after a stop replaces no other and is written once.
    """
    ship_package(spark)
    spark.dataSource.register(market_source(fetch, clock))
    names = sorted(set(normalize_ticker_list(tickers) or []))
    bars = spark.readStream.format(FORMAT).option("tickers", ",".join(names)).option("tasks", spark.sparkContext.defaultParallelism).load()

    def write(batch: DataFrame, poll: int) -> None:
        at = dt.datetime.fromtimestamp(clock(), dt.timezone.utc)
        E.write_envelopes(cut_lineage(as_records(batch)), root, names, at, name=f"poll_{poll:09d}")

    query = bars.writeStream.foreachBatch(write).option("checkpointLocation", f"{root.rstrip('/')}/_polls")
    return query.trigger(**(trigger or {"availableNow": True})).start()


def fetch_to_raw(
    spark: SparkSession,
    tickers,
    fetch: Callable,
    root: str,
    ingested_at: dt.datetime,
    period: str = "5d",
    interval: str = "1d",
) -> str | None:
    """Fetch bars for ``tickers`` and write them as new envelopes under ``<root>/source_api/``.

    Returns the folder written, or ``None`` when no symbol gave a bar.  The
    fetched bars are kept in reliable storage first, so the service is
    called once per symbol however many actions the write needs.
    """
    bars = cut_lineage(fetch_bars(spark, tickers, fetch))
    names = sorted(set(normalize_ticker_list(tickers) or []))
    return E.write_envelopes(bars, root, names, ingested_at, period=period, interval=interval)
