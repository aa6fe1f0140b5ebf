"""Rolling technical indicators per (ticker, source) series.

A series is ordered by ``quote_date``; frames count rows, not days, include
the current row and yield a value only when full.  Spark deals the
rows by (ticker, source) and sorts them once; each task then works out all
eight indicators for whole batches of rows at a time, and keeps only the last
20 rows of a batch for the next, however long a series is.

A zero divisor gives null, never an error or an infinity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.schemas import FEATURES, KEY, PRICES, SERIES
from barlake.session import ship_package

MA_SHORT = 5
MA_LONG = 20
VOLATILITY_WINDOW = 20
RSI_WINDOW = 14
VOLUME_WINDOW = 20
#: Earlier rows that a row's indicators depend on.
LOOK_BACK = 20


def as_doubles(staged: DataFrame, *keep: str) -> DataFrame:
    """Staging rows with prices as doubles (stored decimals are exact to 4 places), and the columns to ``keep``."""
    return staged.select(
        *KEY,
        *[F.col(p).cast("double").alias(p) for p in ["open", "high", "low", "close"]],
        F.col("volume").cast("long").alias("volume"),
        *keep,
    )


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values as doubles, 0 where missing, and which are there."""
    values = column.fill_null(0).to_numpy(zero_copy_only=False).astype(float)
    return values, column.is_valid().to_numpy(zero_copy_only=False)


def _series_starts(table: pa.Table) -> np.ndarray:
    """Which rows begin a series, in rows sorted by series; missing names are equal to each other."""
    starts = np.zeros(table.num_rows, dtype=bool)
    starts[:1] = True
    for name in SERIES:
        column = table[name].combine_chunks()
        differs = pc.not_equal(column[1:], column[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
        there = column.is_valid().to_numpy(zero_copy_only=False)
        starts[1:] |= differs | (there[1:] != there[:-1])
    return starts


def _frames(values: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """The oldest value of every row's last ``n``, then the next, up to the row's own; rows before the n-th see zeros."""
    padded = np.concatenate([np.zeros(n - 1), values])
    return (padded[k : k + len(values)] for k in range(n))


def _mean(values: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(len(values))
    for v in _frames(values, n):
        total = total + v
    return total / n


def _deviation(values: np.ndarray, n: int) -> np.ndarray:
    """Sample standard deviation of the last ``n`` values, by updates of mean and squares, which lose no digits."""
    mean, squares = np.zeros(len(values)), np.zeros(len(values))
    for k, v in enumerate(_frames(values, n), 1):
        delta = v - mean
        mean = mean + delta / k
        squares = squares + delta * (delta - delta / k)
    return np.sqrt(squares / (n - 1))


def _indicators(rows: pa.Table) -> dict[str, pa.Array]:
    """The eight indicators of rows sorted by series and date."""
    at, starts = np.arange(rows.num_rows), _series_starts(rows)
    (o, has_o), (h, has_h), (lo, has_lo), (c, has_c), (v, has_v) = (
        _numbers(rows[f].combine_chunks()) for f in ["open", "high", "low", "close", "volume"]
    )

    def full(valid: np.ndarray, n: int) -> np.ndarray:
        """Whether the last ``n`` rows are of one series and all valid."""
        broken = np.maximum(np.where(valid, -1, at), np.where(starts, at - 1, -1))
        return at - np.maximum.accumulate(broken) >= n

    prev = np.concatenate([[0.0], c[:-1]])
    has_prev = np.concatenate([[False], has_c[:-1]]) & ~starts
    moved = has_c & has_prev
    delta = np.where(moved, c - prev, 0.0)
    returned = moved & (prev != 0)
    returns = np.where(returned, c / prev - 1.0, 0.0)
    gain, loss = _mean(np.maximum(delta, 0.0), RSI_WINDOW), _mean(np.maximum(-delta, 0.0), RSI_WINDOW)
    volume = _mean(v, VOLUME_WINDOW)
    found = {
        "daily_return": (returns, returned),
        "ma_5": (_mean(c, MA_SHORT), full(has_c, MA_SHORT)),
        "ma_20": (_mean(c, MA_LONG), full(has_c, MA_LONG)),
        "volatility_20": (_deviation(returns, VOLATILITY_WINDOW), full(returned, VOLATILITY_WINDOW)),
        "rsi_14": (np.where(loss == 0, 100.0, 100.0 - 100.0 / (1.0 + gain / loss)), full(moved, RSI_WINDOW)),
        "volume_ratio": (v / volume, full(has_v, VOLUME_WINDOW) & (volume != 0)),
        "hl_range": ((h - lo) / c, has_h & has_lo & has_c & (c != 0)),
        "gap": ((o - prev) / prev, has_o & has_prev & (prev != 0)),
    }
    return {name: pa.array(values, mask=~valid, from_pandas=False) for name, (values, valid) in found.items()}


def _indicated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of rows sorted by series and date, with the indicators; the last rows of a batch go before the next."""
    used, before = [*SERIES, *PRICES, "volume"], None
    for batch in batches:
        rows = pa.Table.from_batches([batch]).select(used)
        known = 0 if before is None else before.num_rows
        rows = rows if before is None else pa.concat_tables([before, rows])
        with np.errstate(all="ignore"):
            found = _indicators(rows)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(found[f][known:] for f in FEATURES)], names=[*batch.schema.names, *FEATURES]
        )
        before = rows.slice(max(0, rows.num_rows - LOOK_BACK))


def with_indicators(quotes: DataFrame) -> DataFrame:
    """Add the eight indicators to every row of ``quotes`` (prices as doubles).

    ``quotes`` needs ticker, quote_date, source, open, high, low, close and
    volume.  Rows are never dropped here.
    """
    ship_package(quotes.sparkSession)
    layout = T.StructType([*quotes.schema.fields, *(T.StructField(f, T.DoubleType()) for f in FEATURES)])
    return quotes.repartition(*SERIES).sortWithinPartitions(*SERIES, "quote_date").mapInArrow(_indicated, layout)


def _is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def completeness(indicated: DataFrame) -> DataFrame:
    """Mark each row kept, or dropped as 'warm_up' (an indicator missing) or 'infinite'."""
    present = F.lit(True)
    finite = F.lit(True)
    for f in FEATURES:
        c = F.col(f)
        present = present & c.isNotNull() & ~F.isnan(c)
        finite = finite & _is_finite(c)
    reason = F.when(~present, F.lit("warm_up")).when(~finite, F.lit("infinite"))
    return indicated.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def technical_features(staged: DataFrame) -> DataFrame:
    """Feature rows: staged rows whose eight indicators all exist and are finite.

    Indicators are computed over the full series before any row is dropped,
    so a healthy series of n rows yields ``max(n - 20, 0)`` rows.
    """
    marked = completeness(with_indicators(as_doubles(staged)))
    return marked.where(F.col("kept")).select(
        *KEY, "open", "high", "low", "close", "volume", *FEATURES
    )


def indicator(staged: DataFrame, name: str) -> DataFrame:
    """One indicator for every staged row (null where it is not defined)."""
    if name not in FEATURES:
        raise ValueError(f"unknown indicator {name!r}")
    return with_indicators(as_doubles(staged)).select(*KEY, name)


def feature_marks(staged: DataFrame) -> DataFrame:
    """Per staged row: kept, or the reason it is not a feature row."""
    return completeness(with_indicators(as_doubles(staged))).select(*KEY, "kept", "reason")


def feature_funnel(staged: DataFrame) -> DataFrame:
    """Distinct tickers, input rows, rows with full history, warm-up rows, feature rows."""
    marks = completeness(with_indicators(as_doubles(staged)))
    return marks.agg(
        F.count_distinct("ticker").alias("tickers"),
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.coalesce(F.col("reason") != "warm_up", F.lit(True))).alias("full_history"),
        F.count_if(F.col("reason") == "warm_up").alias("warm_up"),
        F.count_if(F.col("kept")).alias("feature_rows"),
    )
