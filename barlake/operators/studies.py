"""Studies of scores and series: market stress, what follows flagged days, model drift, splits, gaps.

All work per series or per day.  A series has one row a trading day and a
source one calendar, so windows over them stay small however many shares
there are.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators import indicators as I
from barlake.operators import model as M
from barlake.schemas import FEATURES, KEY, PRICES, SERIES

HORIZONS = 20
SPLITS = (2, 3, 4)


def market_stress_days(flags: DataFrame) -> DataFrame:
    """Per day and source: shares scored and flagged, how the market moved, and the rank by share flagged.

    ``flags`` has the key, score, is_anomaly and daily_return.
    """
    days = flags.groupBy("quote_date", "source").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if("is_anomaly").alias("anomalies"),
        F.avg("daily_return").alias("mean_return"),
        F.median("daily_return").alias("median_return"),
        F.count_if(F.col("daily_return") < 0).alias("falling"),
        F.min(F.struct((-F.col("score")).alias("s"), "ticker")).alias("top"),
    )
    share = F.col("anomalies") / F.col("scored")
    # One row a day and source: few enough to be numbered together.
    order = Window.orderBy(F.desc("anomaly_share"), F.desc("anomalies"), "quote_date", "source")
    return days.withColumn("anomaly_share", share).select(
        "quote_date", "source", "scored", "anomalies", "anomaly_share", "mean_return", "median_return", "falling",
        F.col("top.ticker").alias("top_ticker"),
        (-F.col("top.s")).alias("top_score"),
        F.row_number().over(order).cast("long").alias("stress_rank"),
    )


def anomaly_event_study(staged: DataFrame, model: M.Model) -> DataFrame:
    """Mean return 1 to 20 rows after flagged and after ordinary days, by the direction of the day."""
    w = Window.partitionBy(*SERIES).orderBy("quote_date")
    later = F.array(*(F.lead("close", h).over(w) for h in range(1, HORIZONS + 1)))
    rows = I.completeness(I.with_indicators(I.as_doubles(staged).withColumn("later", later))).where("kept")
    scored = M.score_with_model(M.model_features(rows, ["close", "daily_return", "later"]), model)
    r, flagged = F.col("daily_return"), F.col("score") > F.lit(model.threshold)
    events = scored.select(
        F.when(r > 0, "up").when(r < 0, "down").otherwise("flat").alias("direction"),
        flagged.alias("is_anomaly"), "close", F.posexplode("later").alias("h", "then"),
    )
    outcome = F.col("then") / F.col("close") - 1
    on, off = F.when(F.col("is_anomaly"), outcome), F.when(~F.col("is_anomaly"), outcome)
    return events.groupBy("direction", (F.col("h") + 1).cast("int").alias("horizon")).agg(
        F.count(on).alias("flagged"), F.avg(on).alias("flagged_return"),
        F.count(off).alias("ordinary"), F.avg(off).alias("ordinary_return"),
    )


def model_drift(features: DataFrame, models: list[M.Model]) -> DataFrame:
    """Per model version and month: scores, flags, and how far the flags agree with the version before.

    One pass over the features: a row is scored by all versions, each a few
    arithmetic projections.
    """
    models = sorted(models, key=lambda m: m.version)
    scored = M.model_features(features)
    for m in models:
        scored = M.score_with_model(scored, m, out=f"score_{m.version}")
    flag, verdicts = F.lit(None).cast("boolean"), []
    for m in models:
        before, flag = flag, F.col(f"score_{m.version}") > F.lit(m.threshold)
        verdicts.append(F.struct(
            F.lit(m.version).cast("long").alias("version"), F.col(f"score_{m.version}").alias("score"), flag.alias("now"), before.alias("before")
        ))
    month = F.trunc(F.to_date("quote_date"), "month").alias("month")
    rows = scored.select(month, F.inline(F.array(*verdicts)))
    now, before = F.col("now"), F.col("before")

    def count(which):
        # Null, not 0, where there is no version before.
        return F.sum(F.when(before.isNotNull(), which.cast("long")))

    return rows.groupBy("version", "month").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(now).alias("anomalies"),
        (F.count_if(now) / F.count(F.lit(1))).alias("anomaly_rate"),
        F.avg("score").alias("mean_score"),
        count(now & before).alias("both"),
        count(now & ~before).alias("gained"),
        count(~now & before).alias("lost"),
    )


def split_factors(staged: DataFrame) -> DataFrame:
    """Add ``factor``: the product of all share splits on later days of the series.

    A day is an n-for-1 split when n times its open is within 5% of the close before.
    """
    w = Window.partitionBy(*SERIES).orderBy("quote_date")
    before, n = F.lag("close").over(w), F.lit(1)
    for k in SPLITS:
        price = F.col("open") * F.lit(k)
        near = price.between(F.col("before") * F.lit(Decimal("0.95")), F.col("before") * F.lit(Decimal("1.05")))
        n = F.when((F.col("before") > 0) & near, F.lit(k)).otherwise(n)
    later = Window.partitionBy(*SERIES).orderBy(F.desc("quote_date")).rowsBetween(Window.unboundedPreceding, -1)
    marked = staged.withColumn("before", before).withColumn("split", n)
    return marked.withColumn("factor", F.coalesce(F.product("split").over(later), F.lit(1)).cast("long")).drop("before", "split")


def adjusted_quotes(staged: DataFrame) -> DataFrame:
    """Every staged row with prices divided by its split factor, and volume multiplied by it."""
    rows = I.as_doubles(split_factors(staged), "factor")
    return rows.select(*KEY, *[(F.col(p) / F.col("factor")).alias(p) for p in PRICES], (F.col("volume") * F.col("factor")).alias("volume"))


def split_adjusted(staged: DataFrame, model: M.Model, scored_at) -> DataFrame:
    """Feature rows of the split-adjusted series with their flags, beside the flags of the series as quoted."""
    raw = I.completeness(I.with_indicators(I.as_doubles(split_factors(staged), "factor")))
    quoted = F.struct("close", *FEATURES, F.col("kept").alias("complete")).alias("quoted")
    adjusted = raw.select(
        *KEY, "factor", *[(F.col(p) / F.col("factor")).alias(p) for p in PRICES], (F.col("volume") * F.col("factor")).alias("volume"), quoted
    )
    rows = I.completeness(I.with_indicators(adjusted)).where("kept")
    rows = M.score_in_place(rows, model, scored_at)
    out = [*KEY, "factor", "close", "volume", *FEATURES, "score", "is_anomaly"]
    rows = M.score_in_place(rows.select(F.struct(*out).alias("out"), "quoted.*"), model, scored_at, F.col("complete"))
    return rows.select("out.*", F.col("is_anomaly").alias("raw_is_anomaly"))


def hot_batch_skew(vectors: DataFrame, model: M.Model) -> DataFrame:
    """Pushed quotes scored as they are, and with RSI and volume ratio as the batch indicators define them.

    ``vectors`` holds pushed quotes with their history and model vector ``x``.
    """
    prices = F.concat("closes", F.array("close"))
    recent = F.slice(prices, -(I.RSI_WINDOW + 1), I.RSI_WINDOW + 1)
    steps = F.zip_with(F.slice(recent, 2, I.RSI_WINDOW), F.slice(recent, 1, I.RSI_WINDOW), lambda b, a: b - a)

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda s, v: s + v)

    rows = vectors.where(F.col("x").isNotNull()).select(
        "request_id", "position", "ticker", "quote_date", "x", "volume",
        total(F.transform(steps, lambda d: F.greatest(d, F.lit(0.0)))).alias("gain"),
        total(F.transform(steps, lambda d: F.greatest(-d, F.lit(0.0)))).alias("loss"),
        (total(F.transform(F.slice("volumes", -(I.VOLUME_WINDOW - 1), I.VOLUME_WINDOW - 1), lambda v: v.cast("double"))) + F.col("volume")).alias("volumes"),
    )
    rsi = F.when(F.col("loss") == 0, 100.0).otherwise(100.0 - 100.0 / (1.0 + F.try_divide("gain", "loss")))
    ratio = F.try_divide(F.col("volume").cast("double"), F.col("volumes") / I.VOLUME_WINDOW)
    rows = rows.withColumns({"batch_rsi": rsi, "batch_volume_ratio": ratio})
    x = F.col("x")
    as_batch = F.array(x[0], x[1], F.col("batch_rsi") / 100.0, F.col("batch_volume_ratio"), *(x[i] for i in range(4, 8)))
    scored = M.score_with_model(rows.withColumn("y", as_batch), model, out="hot_score")
    scored = M.score_with_model(scored, model, x="y", out="batch_score")
    hot, batch = (F.col(c) > F.lit(model.threshold) for c in ("hot_score", "batch_score"))
    return scored.select(
        "request_id", "position", "ticker", "quote_date",
        (x[2] * 100.0).alias("hot_rsi"), "batch_rsi", x[3].alias("hot_volume_ratio"), "batch_volume_ratio",
        "hot_score", "batch_score", hot.alias("hot_anomaly"), batch.alias("batch_anomaly"),
        F.coalesce(hot != batch, F.lit(False)).alias("flag_differs"),
    )


def trading_calendar(days: DataFrame) -> DataFrame:
    """Per source and date with any row: whether it is a trading day, and the trading days up to it (``upto``).

    A trading day has a row in at least half of the series that are active
    then.  ``days`` has one row per series and date.
    """
    spans = days.groupBy(*SERIES).agg(F.min("date").alias("first"), F.max("date").alias("last"))
    zero, one = F.lit(0), F.lit(1)
    events = (
        days.select("source", "date", one.alias("present"), zero.alias("starts"), zero.alias("ends"))
        .unionByName(spans.select("source", F.col("first").alias("date"), zero.alias("present"), one.alias("starts"), zero.alias("ends")))
        .unionByName(spans.select("source", F.col("last").alias("date"), zero.alias("present"), zero.alias("starts"), one.alias("ends")))
    )
    sums = events.groupBy("source", "date").agg(*(F.sum(c).alias(c) for c in ("present", "starts", "ends")))
    w = Window.partitionBy("source").orderBy("date")
    active = F.sum("starts").over(w) - F.sum("ends").over(w) + F.col("ends")
    marked = sums.select("source", "date", (2 * F.col("present") >= active).alias("trading"))
    return marked.withColumn("upto", F.count_if("trading").over(w))


def missing_ranges(staging: DataFrame) -> DataFrame:
    """Runs of trading days without a row, between the first and last date of each series.

    A series' rows are placed among the trading days of its source; where
    successive places leave days out, these are missing.  Rows on other dates
    count only where they are the first or last of the series.
    """
    days = staging.select(*SERIES, F.to_date("quote_date").alias("date")).distinct()
    calendar = trading_calendar(days)
    whole = Window.partitionBy(*SERIES)
    w = whole.orderBy("date")
    edges = F.col("trading") | (F.col("date") == F.col("first")) | (F.col("date") == F.col("last"))
    placed = days.join(calendar, ["source", "date"]).withColumns({"first": F.min("date").over(whole), "last": F.max("date").over(whole)}).where(edges)
    at = F.when(F.col("trading"), F.col("upto")).otherwise(F.col("upto") + 1)
    gaps = placed.select(*SERIES, (F.lag("upto").over(w) + 1).alias("a"), (at - 1).alias("b")).where("a <= b")
    dates = calendar.where("trading").select("source", "date", "upto")
    start = dates.select("source", F.col("upto").alias("a"), F.col("date").alias("first_missing"))
    end = dates.select("source", F.col("upto").alias("b"), F.col("date").alias("last_missing"))
    return gaps.join(start, ["source", "a"]).join(end, ["source", "b"]).select(
        *SERIES, "first_missing", "last_missing", (F.col("b") - F.col("a") + 1).cast("long").alias("days")
    )
