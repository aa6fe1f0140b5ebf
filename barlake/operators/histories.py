"""Histories of quotes: longer bars, what each bar said when, where staged rows came from, and shares that move together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.cleaning import arrival_order
from barlake.operators.studies import adjusted_quotes
from barlake.schemas import KEY, PRICES, SERIES
from barlake.session import ship_package
from barlake.sources.store import PRICE_TYPE

#: Series in a block that is compared with another in one task.
BLOCK = 1_000


def period_bars(staged: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars of the split-adjusted quotes, with the return since the bar before.

    The quotes are shuffled once, by series.
    """
    day = F.to_date("quote_date")
    periods = [F.struct(F.lit(p).alias("period"), F.trunc(day, p).cast("date").alias("start")) for p in ("week", "month")]
    rows = adjusted_quotes(staged).select("*", F.inline(F.array(*periods)))
    bars = rows.groupBy(*SERIES, "period", "start").agg(
        F.min_by("open", "quote_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "quote_date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("days"),
    )
    before = F.lag("close").over(Window.partitionBy(*SERIES, "period").orderBy("start"))
    return bars.withColumn("bar_return", F.try_divide("close", before) - 1)


def bar_versions(valid: DataFrame) -> DataFrame:
    """What each bar said from when until when, from all valid reports of it whose time of ingestion is known.

    A report whose values differ from the one before starts a version; it
    ends where the next begins.
    """
    values = [*PRICES, "volume"]
    bar = Window.partitionBy("ticker", "quote_date")
    reports = valid.where(F.col("_arrival").isNotNull()).select("ticker", "quote_date", *values, arrival_order().alias("arrived"))
    in_order, said = bar.orderBy("arrived"), F.struct(*values)
    reports = reports.withColumn("differs", F.coalesce(said != F.lag(said).over(in_order), F.lit(True)).cast("long"))
    # Equal places in the order are copies of one record: they are counted row by row.
    reports = reports.withColumn("version", F.sum("differs").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    versions = reports.groupBy("ticker", "quote_date", "version").agg(
        *(F.first(v).alias(v) for v in values), F.min("arrived.a").alias("valid_from"), F.count(F.lit(1)).alias("reports")
    )
    until = F.lead("valid_from").over(bar.orderBy("version"))
    return versions.select("ticker", "quote_date", "version", *values, "valid_from", until.alias("valid_to"), "reports")


def staging_lineage(staged: DataFrame, valid: DataFrame) -> DataFrame:
    """Per staged row, the valid raw rows of its key, how many bear it out, and the first that does.

    Raw rows that say the same are counted together before they meet the
    staged rows, so a day exported many times is a few rows.
    """
    values = [*PRICES, "volume"]
    origin = F.struct(arrival_order().alias("o"), F.col("close").alias("raw_close"))
    said = F.struct(*(F.col(p).try_cast(PRICE_TYPE).alias(p) for p in PRICES), F.col("volume").cast("long").alias("volume"))
    raw = valid.select("ticker", F.col("quote_date").cast("timestamp_ntz").alias("quote_date"), "source", said.alias("said"), origin.alias("origin"))
    raw = raw.groupBy(*KEY, "said").agg(F.count(F.lit(1)).alias("n"), F.min("origin").alias("origin"))
    kept = F.struct(*(F.col(p).cast(PRICE_TYPE).alias(p) for p in PRICES), F.col("volume").cast("long").alias("volume"))
    rows = staged.select(*KEY, kept.alias("kept")).join(raw, KEY, "left")
    bears_out = F.col("said") == F.col("kept")
    found = rows.groupBy(*KEY).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("candidates"),
        F.coalesce(F.sum(F.when(bears_out, F.col("n"))), F.lit(0)).alias("supporting"),
        F.min(F.when(bears_out, F.col("origin"))).alias("support"),
        F.min("origin").alias("first"),
    )
    status = (
        F.when(F.col("candidates") == 0, "untraced")
        .when(F.col("supporting") == 0, "changed")
        .when(F.col("support.o") == F.col("first.o"), "first")
        .otherwise("later")
    )
    return found.select(
        *KEY, status.alias("status"), "candidates", "supporting",
        F.col("support.o.k").alias("origin_key"), F.col("support.o.p").alias("position"), F.col("first.raw_close").alias("raw_close"),
    )


def correlations(x: np.ndarray, on_x: np.ndarray, y: np.ndarray, on_y: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of each row of ``x`` with each of ``y`` over the days both have, and the number of these.

    Minus infinity for pairs without one: too few days, or equal returns on all of them.
    """
    days = on_x @ on_y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y = x @ on_y.T, on_x @ y.T
        square_x, square_y = (x * x) @ on_y.T, on_x @ (y * y).T
        spread_x, spread_y = square_x - sum_x**2 / days, square_y - sum_y**2 / days
        found = (x @ y.T - sum_x * sum_y / days) / np.sqrt(spread_x * spread_y)
    found[days < max(min_days, 2)] = -np.inf
    # Where sums leave little but rounding errors, the returns themselves decide.
    doubtful = (days >= max(min_days, 2)) & ~((spread_x > 1e-6 * square_x) & (spread_y > 1e-6 * square_y))
    for i, j in zip(*np.nonzero(doubtful)):
        both = (on_x[i] > 0) & (on_y[j] > 0)
        a, b = x[i, both], y[j, both]
        found[i, j] = -np.inf if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]
    return np.where(np.isfinite(found), np.round(found, 9), -np.inf), days


def ticker_peers(staged: DataFrame, k: int = 10, min_days: int = 60) -> DataFrame:
    """The ``k`` shares of the same source whose split-adjusted daily returns correlate most with each share's own.

    Only days on which both have a return count, ``min_days`` at least.
    Series are dealt into blocks; a task compares two blocks by matrix
    products and keeps the best of each series.
    """
    ship_package(staged.sparkSession)
    w = Window.partitionBy(*SERIES).orderBy("quote_date")
    rows = adjusted_quotes(staged).select(*SERIES, F.unix_date(F.to_date("quote_date")).alias("day"), (F.try_divide("close", F.lag("close").over(w)) - 1).alias("r"))
    # One row a series: as long as the calendar.
    series = rows.where("r IS NOT NULL").groupBy(*SERIES).agg(F.collect_list("day").alias("days"), F.collect_list("r").alias("returns"))
    blocks = -(-(staged.groupBy(*SERIES).agg(F.lit(1)).count() or 1) // BLOCK)
    own, other = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"), F.col("other")
    series = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    series = series.withColumns({"a": F.least("own", other), "b": F.greatest("own", other)}).drop("other")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("ticker")
        names, own = np.array(rows["ticker"].to_pylist(), object), rows["own"].to_numpy()
        lists = rows["days"].combine_chunks()
        which = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
        _, day = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        x, on = np.zeros((2, len(rows), day.max(initial=-1) + 1))
        x[which, day], on[which, day] = rows["returns"].combine_chunks().flatten().to_numpy(), 1
        a, b = rows["a"][0].as_py(), rows["b"][0].as_py()
        left, right = np.flatnonzero(own == a), np.flatnonzero(own == b)
        found, days = correlations(x[left], on[left], x[right], on[right], min_days)
        if a == b:
            np.fill_diagonal(found, -np.inf)
        out = []
        for mine, theirs, f, d in [(left, right, found, days)] + [(right, left, found.T, days.T)] * (a != b):
            # Columns are in order of the ticker, which decides among equals.
            best = np.argsort(-f, axis=1, kind="stable")[:, :k]
            i = np.repeat(np.arange(len(mine)), best.shape[1])
            j = best.ravel()
            i, j = i[f[i, j] > -np.inf], j[f[i, j] > -np.inf]
            out.append((names[mine[i]], names[theirs[j]], f[i, j], d[i, j].astype(np.int64)))
        ticker, peer, correlation, days = (np.concatenate(c) for c in zip(*out))
        return pa.table({
            "ticker": pa.array(ticker, pa.string()), "source": pa.array([rows["source"][0].as_py()] * len(ticker), pa.string()),
            "peer": pa.array(peer, pa.string()), "correlation": correlation, "days": days,
        })

    found = series.groupBy("source", "a", "b").applyInArrow(compare, "ticker string, source string, peer string, correlation double, days bigint")
    rank = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.desc("correlation"), "peer"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(*SERIES, "rank", "peer", "correlation", "days")
