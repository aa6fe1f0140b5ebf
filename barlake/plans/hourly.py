"""Hourly loads of API envelopes, replayed in one pass.

A load stages the keys it is the first to bring and curates every row whose
indicators are then complete.  Which load that is follows from the rows
alone, so the loads need not be run one by one: a key belongs to the load of
its first arrival, and a row is curated in the first load, from its own on,
in which its last 21 rows give all indicators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators import cleaning as C
from barlake.operators import indicators as I
from barlake.operators import model as M
from barlake.schemas import ANOMALY, CURATED, FEATURES, KEY, PRICES, SERIES
from barlake.session import stored
from barlake.sources import envelopes as E
from barlake.sources import store as S

#: Rows that the indicators of a day depend on, the day included.
SPAN = I.VOLATILITY_WINDOW + 1
#: Places in the order of loads: rows staged before all of them, and records without a readable instant.
BEFORE, LAST = -(2**62), 2**62


def load_hour(load: Column) -> Column:
    return F.when(load < LAST, F.timestamp_seconds(load * 3600))


def completed_rows(rows: DataFrame) -> DataFrame:
    """Feature rows of all series with the load that completed them.

    ``rows`` has the key, prices and volume as doubles, and the ``load`` of
    each row.  Where no later load put a row among the last 20 before a day,
    the indicators over all rows are those of the day's own load.  The other
    days are worked out for each load that changed what lies before them, on
    a short series of their own.
    """
    w = Window.partitionBy(*SERIES).orderBy("quote_date")
    newest = F.max("load").over(w.rowsBetween(-(SPAN - 1), -1))
    marked = stored(I.completeness(I.with_indicators(rows.withColumn("late", F.coalesce(newest > F.col("load"), F.lit(False))))), "load-features")
    columns = [*KEY, *PRICES, "volume", *FEATURES, "load"]
    early = marked.where("kept AND NOT late").select(columns)

    late = marked.where("late").select(*KEY, "load")
    day = F.struct("quote_date", "load", *PRICES, "volume")
    series = marked.join(late.select(*SERIES).distinct(), SERIES, "left_semi").groupBy(*SERIES).agg(F.sort_array(F.collect_list(day)).alias("days"))
    late = late.join(series, SERIES).withColumn("days", F.expr("filter(days, d -> d.quote_date <= quote_date)"))
    late = late.withColumn("at", F.explode(F.expr("array_distinct(transform(filter(days, d -> d.load >= load), d -> d.load))")))
    late = late.withColumn("days", F.expr(f"slice(filter(days, d -> d.load <= at), -{SPAN}, {SPAN})"))
    # Each day and load is a series by itself, named in place of the source.
    name = F.concat_ws("|", "source", F.col("quote_date").cast("string"), "at")
    short = late.select("ticker", name.alias("name"), F.col("source").alias("feed"), F.col("quote_date").alias("day"), "at", F.explode("days").alias("d"))
    short = short.select("ticker", F.col("name").alias("source"), "feed", "day", "at", "d.*").drop("load")
    done = I.completeness(I.with_indicators(short)).where("kept AND quote_date = day").withColumn("source", F.col("feed"))
    first = done.groupBy(*KEY).agg(F.min_by(F.struct(*PRICES, "volume", *FEATURES, F.col("at").alias("load")), "at").alias("r"))
    return early.unionByName(first.select(*KEY, "r.*"))


def hourly_rows(api_payloads: DataFrame, staged_seed: DataFrame, root: str, run_at) -> tuple[DataFrame, DataFrame]:
    """Staging as it stands under ``root``, and the rows that the loads add to it, each with its ``load``."""
    cleaning = C.Cleaning(None, E.flatten_envelopes(api_payloads), parse_once=True)
    arrived = C.first_arrivals(cleaning.valid)
    staged = S.staging_table(staged_seed.sparkSession, staged_seed, root)
    hour = F.coalesce(F.floor(F.unix_seconds("arrival") / 3600), F.lit(LAST)).alias("load")
    loads = arrived.select(F.col("quote_date").cast("timestamp_ntz").alias("quote_date"), "ticker", "source", hour)
    return staged, stored(S.unseen(S.staging_rows(arrived, run_at), staged).join(loads, KEY), "hourly-staging")


def hourly_refresh(api_payloads: DataFrame, staged_seed: DataFrame, model: M.Model, root: str, run_at) -> DataFrame:
    """Stage and curate the envelopes load by load; the scored curated rows that each load added.

    Rows are appended under ``root``, curated ones with their anomaly block.
    Running again on the same ``root`` adds and returns nothing.
    """
    spark = staged_seed.sparkSession
    staged, new = hourly_rows(api_payloads, staged_seed, root, run_at)
    touched = new.select(*SERIES).distinct()
    rows = I.as_doubles(staged.join(touched, SERIES, "left_semi")).withColumn("load", F.lit(BEFORE))
    rows = rows.unionByName(I.as_doubles(new, "load"))
    done = completed_rows(rows).where(F.col("load") > BEFORE)
    known = S.read_or_empty(spark, f"{root.rstrip('/')}/curated", CURATED)
    scored = stored(M.score_in_place(S.unseen(done, known), model, run_at), "hourly-curated")

    block = F.when(F.col("score").isNotNull(), F.struct("score", "is_anomaly", "threshold", "scored_at").cast(ANOMALY))
    # Staging last: a run stopped in between finds its rows unstaged and goes on from there.
    S.append(S.curated_documents(scored, run_at, anomaly=block), f"{root.rstrip('/')}/curated", ["source"])
    S.append(new.drop("load"), f"{root.rstrip('/')}/staging", ["source"])
    return scored.select(*KEY, load_hour(F.col("load")).alias("load_hour"), "close", "volume", *FEATURES, "score", "is_anomaly", "threshold")
