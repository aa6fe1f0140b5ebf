"""Read queries and reports over staging, curated rows, scores and the raw zone.

Aggregates are single ``agg``/``groupBy`` calls (partial aggregation on the
map side).  Top-k reports use ``orderBy(...).limit(k)``, which Spark plans
as a per-partition top-k merged on k rows per partition; the rank column is
numbered over those k rows only.  Per-key top-k (recent history) filters a
``row_number`` by rank, which Spark runs as a group limit on both sides of
the shuffle.  Every sort ends in the full key, so ties are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.text import normalize_ticker_list
from barlake.schemas import FEATURES, KEY, SERIES


def _ranked(top: DataFrame, order, name: str = "rank", offset: int = 0, cast: str = "int") -> DataFrame:
    """Number the rows of an already limited result (at most k rows) in ``order``."""
    w = Window.orderBy(*order)
    return top.select((F.row_number().over(w) + F.lit(offset)).cast(cast).alias(name), "*")


def _check_limit(limit: int, high: int) -> None:
    if not isinstance(limit, int) or limit < 1 or limit > high:
        raise ValueError(f"limit must be between 1 and {high}, got {limit!r}")


# ---------------------------------------------------------------- staging


def staging_rows_by_source(staged: DataFrame) -> DataFrame:
    return staged.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))


def staging_profile(staged: DataFrame) -> DataFrame:
    return staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
        F.count_if(F.col("volume").isNull()).alias("null_volume"),
    )


def staging_read(staged: DataFrame, tickers=None) -> DataFrame:
    """The eight quote columns, optionally for a list of tickers (normalised)."""
    out = staged.select(*KEY, "open", "high", "low", "close", "volume")
    wanted = normalize_ticker_list(tickers)
    if wanted is not None:
        out = out.where(F.col("ticker").isin(*wanted)) if wanted else out.limit(0)
    return out


def staging_page(staged: DataFrame, ticker=None, source=None, limit: int = 50, offset: int = 0) -> DataFrame:
    """Staging rows newest first, then ticker and source; ``rn`` is the place in the full order."""
    _check_limit(limit, 1000)
    if not isinstance(offset, int) or offset < 0:
        raise ValueError(f"offset must be >= 0, got {offset!r}")
    if source is not None and source not in ("dataset", "api"):
        raise ValueError(f"source must be 'dataset' or 'api', got {source!r}")
    df = staged
    if ticker is not None:
        df = df.where(F.col("ticker") == F.lit(ticker.strip().upper()))
    if source is not None:
        df = df.where(F.col("source") == F.lit(source))
    order = [F.desc("quote_date"), F.asc("ticker"), F.asc("source")]
    page = df.orderBy(*order).offset(offset).limit(limit).select(
        "ticker",
        "quote_date",
        *[F.col(p).cast("double").alias(p) for p in ["open", "high", "low", "close"]],
        "volume",
        "source",
        "loaded_at",
    )
    return _ranked(page, order, name="rn", offset=offset, cast="long")


def late_arrivals(inserted: DataFrame, staged: DataFrame) -> DataFrame:
    """New rows dated before their series' latest staged row, with the rows they leave stale.

    New and staged rows of a series are ordered together; a running count of
    staged rows gives, for each new row, how many staged rows precede it.  No
    pair of rows is ever joined.
    """
    s = staged.select(*SERIES, "quote_date", F.lit(1).alias("_staged"))
    n = inserted.select(*SERIES, "quote_date", F.lit(0).alias("_staged"))
    w_all = Window.partitionBy(*SERIES)
    w_run = Window.partitionBy(*SERIES).orderBy("quote_date", F.desc("_staged")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    both = s.unionByName(n).select(
        "*",
        F.sum("_staged").over(w_all).alias("_total"),
        F.sum("_staged").over(w_run).alias("_before"),
        F.max(F.when(F.col("_staged") == 1, F.col("quote_date"))).over(w_all).alias("latest_staged"),
    )
    return both.where(
        (F.col("_staged") == 0) & (F.col("_total") > 0) & (F.col("quote_date") < F.col("latest_staged"))
    ).select(
        "ticker",
        "quote_date",
        "source",
        "latest_staged",
        (F.col("_total") - F.col("_before")).cast("long").alias("stale_rows"),
    )


# ---------------------------------------------------------------- curated


def curated_profile(features: DataFrame) -> DataFrame:
    """Documents, tickers, volatility and RSI summary, and the smallest-key witness."""
    witness = F.min(
        F.struct(
            F.col("ticker").alias("t"),
            F.col("quote_date").alias("d"),
            F.col("source").alias("s"),
            F.col("close").alias("c"),
            F.col("volatility_20").alias("v"),
            F.col("rsi_14").alias("r"),
        )
    )
    p = features.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("ticker").alias("tickers"),
        F.avg("volatility_20").alias("avg_volatility"),
        F.max("volatility_20").alias("max_volatility"),
        F.avg("rsi_14").alias("avg_rsi"),
        witness.alias("w"),
    )
    return p.select(
        "documents",
        "tickers",
        "avg_volatility",
        "max_volatility",
        "avg_rsi",
        F.col("w.t").alias("witness_ticker"),
        F.col("w.d").alias("witness_date"),
        F.col("w.c").alias("witness_close"),
        F.col("w.v").alias("witness_volatility"),
        F.col("w.r").alias("witness_rsi"),
    )


def approx_curated_profile(features: DataFrame) -> DataFrame:
    """Per source: exact documents, approximate tickers (about 1% error), approximate median volatility."""
    return features.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"),
        F.approx_count_distinct("ticker", 0.01).alias("tickers_approx"),
        F.percentile_approx("volatility_20", 0.5, 10_000).alias("median_volatility_approx"),
    )


def curated_read(features: DataFrame, tickers=None) -> DataFrame:
    """Key, close and the eight features, optionally for a list of tickers (exact match)."""
    out = features.select(*KEY, "close", *FEATURES)
    if tickers is not None:
        wanted = list(tickers)
        out = out.where(F.col("ticker").isin(*wanted)) if wanted else out.limit(0)
    return out


def latest_quote(features: DataFrame) -> DataFrame:
    """Per ticker, the row with the greatest (quote_date, source)."""
    best = features.groupBy("ticker").agg(
        F.max_by(
            F.struct("quote_date", "source", "open", "high", "low", "close", "volume"),
            F.struct("quote_date", "source"),
        ).alias("b")
    )
    return best.select("ticker", *[F.col(f"b.{c}").alias(c) for c in ["quote_date", "source", "open", "high", "low", "close", "volume"]])


def recent_history(rows: DataFrame, n: int = 20) -> DataFrame:
    """Per ticker, its ``n`` latest rows by (quote_date, source), listed oldest first."""
    w = Window.partitionBy("ticker").orderBy(F.desc("quote_date"), F.desc("source"))
    top = rows.select("ticker", "quote_date", "source", "close", "volume", F.row_number().over(w).alias("_r")).where(
        F.col("_r") <= n
    )
    hist = top.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("quote_date", "source", "close", "volume"))).alias("h")
    )
    return hist.select(
        "ticker",
        F.size("h").cast("int").alias("n"),
        F.col("h.quote_date").alias("dates"),
        F.col("h.close").alias("closes"),
        F.col("h.volume").alias("volumes"),
    )


def most_volatile_days(features: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc("volatility_20"), F.asc("ticker"), F.asc("quote_date"), F.asc("source")]
    top = features.orderBy(*order).limit(k).select(*KEY, "volatility_20", "rsi_14", "close")
    return _ranked(top, order)


# ---------------------------------------------------------------- scores


def scoring_summary(flags: DataFrame) -> DataFrame:
    return flags.agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
    ).select(
        "scored",
        "anomalies",
        F.coalesce(F.try_divide(F.col("anomalies").cast("double"), F.col("scored").cast("double")), F.lit(0.0)).alias(
            "anomaly_rate"
        ),
    )


def curated_stats(scored: DataFrame) -> DataFrame:
    """Documents, tickers, anomalies and anomalies over all documents (4 places, half to even).

    ``scored`` holds every document's ticker and ``is_anomaly``, null for those without a score.
    """
    s = scored.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_if(F.coalesce(F.col("is_anomaly"), F.lit(False))).alias("anomalies"),
    )
    return s.select(
        "documents",
        "tickers",
        "anomalies",
        F.coalesce(
            F.bround(F.try_divide(F.col("anomalies").cast("double"), F.col("documents").cast("double")), 4),
            F.lit(0.0),
        ).alias("anomaly_rate"),
    )


def top_anomalies(flags: DataFrame, features: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring flagged rows with their return and volume ratio.

    The two features come from ``flags`` when it carries them, else from
    ``features``, joined to the ``k`` chosen rows only.
    """
    order = [F.desc("score"), F.asc("ticker"), F.asc("quote_date"), F.asc("source")]
    carried = [c for c in ["daily_return", "volume_ratio"] if c in flags.columns]
    top = flags.where(F.col("is_anomaly")).orderBy(*order).limit(k).select(*KEY, "score", *carried)
    if len(carried) < 2:
        top = top.select(*KEY, "score").join(features.select(*KEY, "daily_return", "volume_ratio"), KEY, "left")
    return _ranked(top, order).select("rank", *KEY, "score", "daily_return", "volume_ratio")


def top_anomalous_tickers(flags: DataFrame, k: int = 10) -> DataFrame:
    counts = flags.where(F.col("is_anomaly")).groupBy("ticker").agg(F.count(F.lit(1)).alias("anomalies"))
    order = [F.desc("anomalies"), F.asc("ticker")]
    return _ranked(counts.orderBy(*order).limit(k), order).select("rank", "ticker", "anomalies")


def curated_page(scored: DataFrame, ticker=None, anomalies_only: bool = False, limit: int = 50) -> DataFrame:
    """Scored curated rows newest first, or flagged rows by score; ``rn`` 1-based."""
    _check_limit(limit, 500)
    df = scored
    if ticker is not None:
        df = df.where(F.col("ticker") == F.lit(ticker))
    if anomalies_only:
        df = df.where(F.col("is_anomaly"))
        order = [F.desc("score"), F.asc("ticker"), F.asc("quote_date"), F.asc("source")]
    else:
        order = [F.desc("quote_date"), F.asc("ticker"), F.asc("source")]
    page = df.orderBy(*order).limit(limit).select(*KEY, "close", "volume", "score", "is_anomaly")
    return _ranked(page, order, name="rn", cast="long")


# ---------------------------------------------------------------- raw zone


def raw_inventory(objects: DataFrame, prefix: str = "", limit: int = 50) -> DataFrame:
    """Objects under ``prefix`` (case-sensitive), in key order, at most ``limit`` (1..500)."""
    _check_limit(limit, 500)
    return (
        objects.where(F.startswith(F.col("key"), F.lit(prefix)))
        .orderBy("key")
        .limit(limit)
        .select("key", "size_bytes", "modified_at")
    )


def raw_stats(objects: DataFrame) -> DataFrame:
    """Objects and bytes per first path segment, plus a total row with a null segment."""
    seg = F.substring_index(F.col("key"), "/", 1)
    return (
        objects.select(seg.alias("segment"), "size_bytes")
        .rollup("segment")
        .agg(F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"))
    )


def raw_reconcile(landed_keys: DataFrame, objects: DataFrame, prefix: str = "source_dataset/") -> DataFrame:
    """Landed files against objects present under ``prefix``: counts and missing/extra keys."""
    landed = landed_keys.select(F.col("key")).where(F.startswith("key", F.lit(prefix))).distinct()
    present = objects.select("key").where(F.startswith("key", F.lit(prefix))).distinct()
    both = landed.withColumn("_l", F.lit(1)).join(present.withColumn("_p", F.lit(1)), "key", "full_outer")
    s = both.agg(
        F.count_if(F.col("_l").isNotNull()).alias("landed"),
        F.count_if(F.col("_p").isNotNull()).alias("present"),
        F.count_if(F.col("_l").isNotNull() & F.col("_p").isNull()).alias("missing"),
        F.count_if(F.col("_p").isNotNull() & F.col("_l").isNull()).alias("extra"),
    )
    return s.select(F.lit(prefix).alias("prefix"), "landed", "present", "missing", "extra", (F.col("missing") == 0).alias("ok"))
