"""What flagged days are made of: their causes, the shocks they stem from, and how large a shock a model notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators import indicators as I
from barlake.operators import model as M
from barlake.schemas import FEATURES, KEY, SERIES

#: Rows after a shock for which it is still in some indicator.
MEMORY = 20
#: One-day price moves to test models with, in percent.
SHOCKS = (-50, -20, -10, -5, 0, 5, 10, 20, 50)


def anomaly_causes(features: DataFrame, model: M.Model) -> DataFrame:
    """Per flagged row, which model features make up its score, and what the model expected of the worst two.

    ``parts`` are the features' shares of the score, in the model's order.
    Equal shares rank in that order.  A score of 0 has no cause.
    """
    scored = M.score_with_model(M.model_features(features), model, detail="seen").where(F.col("score") > F.lit(model.threshold))
    squares = F.zip_with("seen.z", "seen.output", lambda z, o: (z - o) * (z - o))
    scored = scored.withColumn("squares", squares)
    total = F.nullif(F.aggregate("squares", F.lit(0.0), lambda s, v: s + v), F.lit(0.0))
    scored = scored.withColumn("total", total).withColumn("parts", F.when(F.col("total").isNotNull(), F.transform("squares", lambda v: v / F.col("total"))))
    ranked = F.array_sort(F.transform("parts", lambda v, i: F.struct((-v).alias("less"), i.alias("i"))))
    scored = scored.withColumn("first", ranked[0]).withColumn("second", ranked[1])

    def at_cause(values: Column) -> Column:
        return F.get(values, F.col("first.i"))

    names, scale, mean = (F.array(*map(F.lit, v)) for v in (model.features, model.scale, model.mean))
    return scored.select(
        *KEY,
        "score",
        at_cause(names).alias("cause"),
        (-F.col("first.less")).alias("share"),
        at_cause(F.col("x")).alias("actual"),
        (at_cause(F.col("seen.output")) * at_cause(scale) + at_cause(mean)).alias("expected"),
        F.get(names, F.col("second.i")).alias("second_cause"),
        (-F.col("second.less")).alias("second_share"),
        "parts",
    )


def anomaly_episodes(staged: DataFrame, model: M.Model) -> DataFrame:
    """Flagged days in episodes: a flagged row at most ``MEMORY`` rows after the one before belongs to the same.

    Rows are numbered over the whole series.  Everything is per series, so
    the quotes are shuffled once.
    """
    series = Window.partitionBy(*SERIES)
    by_date = series.orderBy("quote_date")
    rows = I.as_doubles(staged).withColumns({"k": F.row_number().over(by_date), "before": F.lag("close").over(by_date)})
    rows = I.completeness(I.with_indicators(rows)).where("kept")
    scored = M.score_with_model(M.model_features(rows, ["k", "before", "close", "daily_return"]), model)
    flagged = scored.where(F.col("score") > F.lit(model.threshold))
    by_k = series.orderBy("k")
    begins = F.coalesce(F.col("k") - F.lag("k").over(by_k) > MEMORY, F.lit(True))
    flagged = flagged.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(by_k))
    found = flagged.groupBy(*SERIES, "episode").agg(
        F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"),
        F.count(F.lit(1)).alias("flagged_days"),
        (F.max("k") - F.min("k") + 1).cast("long").alias("span"),
        F.max_by("quote_date", F.struct("score", -F.col("k"))).alias("peak_date"),
        F.max("score").alias("peak_score"),
        F.min_by("daily_return", "k").alias("first_return"),
        (F.try_divide(F.max_by("close", "k"), F.min_by("before", "k")) - 1).alias("total_return"),
    )
    return found.drop("episode")


def _shocked(staged: DataFrame) -> DataFrame:
    """Every feature row once per shock, with the features it would have had.

    Only the row's own close (and high or low) changes, so each window is
    split into the rows before, summed up once, and the row itself.
    """
    w = Window.partitionBy(*SERIES).orderBy("quote_date")

    def before(rows: int) -> Window:
        return w.rowsBetween(-(rows - 1), -1)

    steps = I.as_doubles(staged).withColumn("before", F.lag("close").over(w))
    steps = steps.withColumns({"step": F.col("close") - F.col("before"), "move": F.try_divide("close", "before") - 1})
    gain, loss = F.greatest("step", F.lit(0.0)), F.greatest(-F.col("step"), F.lit(0.0))
    # A missing step stays missing: ``greatest`` would skip it.
    gain, loss = (F.when(F.col("step").isNotNull(), c) for c in (gain, loss))
    n = I.VOLATILITY_WINDOW - 1
    sums = steps.withColumns({
        "short": F.sum("close").over(before(I.MA_SHORT)),
        "long": F.sum("close").over(before(I.MA_LONG)),
        "mean_move": F.avg("move").over(before(I.VOLATILITY_WINDOW)),
        "spread": F.var_pop("move").over(before(I.VOLATILITY_WINDOW)) * n,
        "gains": F.sum(gain).over(before(I.RSI_WINDOW)),
        "losses": F.sum(loss).over(before(I.RSI_WINDOW)),
    }).drop("step", "move")
    rows = I.completeness(I.with_indicators(sums)).where("kept")
    stored = F.struct(*FEATURES)
    rows = rows.select(*KEY, "open", "high", "low", "close", "before", "short", "long", "mean_move", "spread", "gains", "losses", stored.alias("stored"))
    rows = rows.select("*", F.explode(F.array(*map(F.lit, SHOCKS))).alias("shock_pct"))
    rows = rows.withColumn("close", F.col("close") * (1 + F.col("shock_pct") / 100))
    close, move = F.col("close"), F.col("close") / F.col("before") - 1
    step, off = close - F.col("before"), move - F.col("mean_move")
    gains, losses = F.col("gains") + F.greatest(step, F.lit(0.0)), F.col("losses") + F.greatest(-step, F.lit(0.0))
    changed = {
        "daily_return": move,
        "ma_5": (F.col("short") + close) / I.MA_SHORT,
        "ma_20": (F.col("long") + close) / I.MA_LONG,
        "volatility_20": F.sqrt((F.col("spread") + off * off * n / (n + 1)) / n),
        "rsi_14": F.when(losses == 0, 100.0).otherwise(100.0 - 100.0 / (1.0 + F.try_divide(gains, losses))),
        "hl_range": F.try_divide(F.greatest("high", "close") - F.least("low", "close"), close),
    }
    same = F.col("shock_pct") == 0
    features = [F.when(same | F.lit(f not in changed), F.col("stored")[f]).otherwise(changed.get(f, F.lit(None))).alias(f) for f in FEATURES]
    return rows.select(*KEY, "shock_pct", "close", *features)


def model_shock_test(staged: DataFrame, models: list[M.Model]) -> DataFrame:
    """Per model version and one-day price move: the share of feature rows that the model flags if they move so.

    Each row is tested on its own, the others as they are.
    """
    scored = M.model_features(_shocked(staged), ["shock_pct"])
    for m in models:
        scored = M.score_with_model(scored, m, out=f"score_{m.version}")
    per_shock = scored.groupBy("shock_pct").agg(
        F.count(F.lit(1)).alias("tested"),
        *(F.count_if(F.col(f"score_{m.version}") > F.lit(m.threshold)).alias(f"flagged_{m.version}") for m in models),
        *(F.avg(f"score_{m.version}").alias(f"mean_{m.version}") for m in models),
    )
    # Shocks without any row to test are listed too.
    shocks = staged.sparkSession.createDataFrame([(s,) for s in SHOCKS], "shock_pct int")
    results = [
        F.struct(
            F.lit(m.version).cast("long").alias("version"),
            F.coalesce(f"flagged_{m.version}", F.lit(0)).cast("long").alias("flagged"),
            F.col(f"mean_{m.version}").alias("mean_score"),
        )
        for m in models
    ]
    rows = shocks.join(F.broadcast(per_shock), "shock_pct", "left").select("shock_pct", F.coalesce("tested", F.lit(0)).alias("tested"), F.inline(F.array(*results)))
    return rows.select("version", "shock_pct", "tested", "flagged", F.try_divide("flagged", "tested").alias("detection_rate"), "mean_score")
