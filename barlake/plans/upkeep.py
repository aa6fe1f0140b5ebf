"""Keeping stored features equal to a full rebuild, without rebuilding them.

A new quote changes the indicators of its own day and of up to 20 later rows
of its series.  :class:`FeatureStore` keeps the last 20 rows of every series
beside its feature rows: a load of new days reads these tails only.  Series
that get a late row are worked out again around it from staging.

:func:`repair_hourly` does the same for many loads in one pass: which rows a
load touches, and what they are worth after it, follows from the rows and the
load that brought each, so no load is run by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import indicators as I
from barlake.operators import model as M
from barlake.plans.hourly import BEFORE, SPAN, hourly_rows, load_hour
from barlake.schemas import ANOMALY, FEATURES, KEY, PRICES, SERIES
from barlake.session import stored
from barlake.sources import store as S

VALUES = [*PRICES, "volume", *FEATURES]


def touched_rows(rows: DataFrame) -> DataFrame:
    """For each load and each row that it touched, the row's indicators as they stood after that load.

    ``rows`` has the key, prices and volume as doubles, and the ``load`` that
    brought each row (``BEFORE`` for those that were there already).  A row is
    touched by a load that brought it or one of the 20 rows before it.  Adds
    ``kept``, which is false where an indicator is missing or infinite.

    Per series and load, one stretch of rows is looked at: from 20 rows before
    the first new one to 20 after the last.
    """
    day = F.struct("quote_date", *PRICES, "volume", "load")
    each = rows.groupBy(*SERIES).agg(F.sort_array(F.collect_list(day)).alias("days"))
    each = each.withColumn("at", F.explode(F.expr(f"array_distinct(transform(filter(days, d -> d.load > {BEFORE}), d -> d.load))")))
    each = each.withColumn("days", F.expr("filter(days, d -> d.load <= at)")).withColumn("loads", F.expr("transform(days, d -> d.load)"))
    first = F.greatest(F.array_position("loads", F.col("at")) - (SPAN - 1), F.lit(1))
    last = F.size("loads") - F.array_position(F.reverse("loads"), F.col("at")) + SPAN
    each = each.withColumn("days", F.slice("days", first.cast("int"), (last - first + 1).cast("int")))
    # Each stretch is a series by itself, named in place of the source.
    stretch = each.select("ticker", F.concat_ws("|", "source", "at").alias("name"), F.col("source").alias("feed"), "at", F.explode("days").alias("d"))
    stretch = stretch.select("ticker", F.col("name").alias("source"), "feed", "at", "d.*")
    recent = Window.partitionBy(*SERIES).orderBy("quote_date").rowsBetween(-(SPAN - 1), 0)
    stretch = stretch.withColumn("touched", F.max(F.col("load") == F.col("at")).over(recent))
    found = I.completeness(I.with_indicators(stretch)).where("touched").withColumn("source", F.col("feed"))
    return found.select(*KEY, *VALUES, F.col("at").alias("load"), "kept")


def repair_hourly(api_payloads: DataFrame, staged_seed: DataFrame, model: M.Model, root: str, run_at) -> DataFrame:
    """Stage the envelopes load by load and revise every feature row that a load made stale.

    Returns one row per load and changed row: 'added', 'revised' or
    'removed', with the features and score after the load and the score
    before.  Staging is appended under ``root``; the curated table after the
    last load, anomaly blocks included, is a new snapshot there.  Running
    again on the same ``root`` changes nothing.
    """
    staged, new = hourly_rows(api_payloads, staged_seed, root, run_at)
    touched = new.select(*SERIES).distinct()
    rows = I.as_doubles(staged.join(touched, SERIES, "left_semi")).withColumn("load", F.lit(BEFORE))
    known = I.completeness(I.with_indicators(rows)).where("kept").select(*KEY, *VALUES, "load", "kept")
    states = known.unionByName(touched_rows(rows.unionByName(I.as_doubles(new, "load"))))
    # Rows without all indicators have no score.
    states = stored(M.score_in_place(states, model, run_at, F.col("kept")), "feature-states")

    one = Window.partitionBy(*KEY).orderBy("load")
    had = F.coalesce(F.lag("kept").over(one), F.lit(False))
    change = F.when(F.col("kept") & had, "revised").when(F.col("kept"), "added").when(had, "removed")
    changes = states.withColumns({"change": change, "old_score": F.lag("score").over(one)})
    changes = changes.where((F.col("load") > BEFORE) & F.col("change").isNotNull())
    result = changes.select(
        *KEY, load_hour(F.col("load")).alias("load_hour"), "change", *[F.when(F.col("kept"), F.col(f)).alias(f) for f in FEATURES], "score", "is_anomaly", "old_score"
    )
    result = stored(result, "feature-changes")

    last = states.groupBy(*KEY).agg(F.max_by(F.struct("*"), "load").alias("r")).select("r.*").where("kept").drop("load", "kept")
    others = M.score_in_place(I.technical_features(staged.join(touched, SERIES, "left_anti")), model, run_at)
    block = F.when(F.col("score").isNotNull(), F.struct("score", "is_anomaly", "threshold", "scored_at").cast(ANOMALY))
    S.write_snapshot(S.curated_documents(others.unionByName(last), run_at, anomaly=block), root, "curated_repaired")
    S.append(new.drop("load"), f"{root.rstrip('/')}/staging", ["source"])
    return result


class FeatureStore:
    """Feature rows under ``root``, with the last rows of every series to go on from."""

    ROW = T.StructType(
        [T.StructField("ticker", T.StringType()), T.StructField("quote_date", T.TimestampNTZType()), T.StructField("source", T.StringType())]
        + [T.StructField(c, T.LongType() if c == "volume" else T.DoubleType()) for c in VALUES]
        + [T.StructField("kept", T.BooleanType()), T.StructField("load", T.StringType())]
    )
    #: Finished loads in order; what others left is passed over.
    DONE = "number bigint, load string, tails string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _done(self) -> DataFrame:
        return S.read_or_empty(self.spark, f"{self.root}/loads_done", self.DONE)

    def _rows(self, name: str) -> DataFrame:
        return S.read_or_empty(self.spark, f"{self.root}/{name}", self.ROW).join(F.broadcast(self._done().select("load", "number")), "load")

    def features(self) -> DataFrame:
        """All feature rows as they stand: the last revision of a row in place of the first."""
        revised = self._rows("revised").groupBy(*KEY).agg(F.max_by(F.struct(*VALUES, "kept"), "number").alias("r")).select(*KEY, "r.*")
        first = S.unseen(self._rows("features").select(*KEY, *VALUES), revised)
        return first.unionByName(revised.where("kept").drop("kept"))

    def _keep(self, new: DataFrame, revised: DataFrame | None, tails: DataFrame) -> DataFrame:
        """Store one load, its mark last; returns the rows it changed."""
        load = F.lit(uuid.uuid4().hex).alias("load")
        S.append(new.where("kept").select(*KEY, *VALUES, "kept", load), f"{self.root}/features")
        if revised is not None:
            S.append(revised.select(*KEY, *VALUES, "kept", load), f"{self.root}/revised")
        path = S.write_snapshot(tails, self.root, "tails")
        number = self._done().agg(F.coalesce(F.max("number") + 1, F.lit(0)).alias("number"))
        S.append(number.select("number", load, F.lit(path).alias("tails")).coalesce(1), f"{self.root}/loads_done")
        written = [S.read_or_empty(self.spark, f"{self.root}/{name}", self.ROW).where(F.col("load") == load) for name in ("features", "revised")]
        return written[0].unionByName(written[1]).drop("load")

    @staticmethod
    def _tails(rows: DataFrame) -> DataFrame:
        """The last 20 rows of each series."""
        newest = Window.partitionBy(*SERIES).orderBy(F.desc("quote_date"))
        return rows.withColumn("place", F.row_number().over(newest)).where(F.col("place") < SPAN).select(*KEY, *PRICES, "volume")

    def build(self, staged: DataFrame) -> DataFrame:
        """Start the store with all feature rows of ``staged``."""
        rows = I.as_doubles(staged)
        return self._keep(I.completeness(I.with_indicators(rows)), None, self._tails(rows))

    def extend(self, new: DataFrame, staging: DataFrame) -> DataFrame:
        """Take in newly staged rows; returns every feature row that is new or revised (``kept`` false: removed).

        ``staging`` is the whole staging table without ``new``.  It is read
        only if some row of ``new`` is older than the last of its series, and
        then only for these series.
        """
        last = self._done().orderBy(F.desc("number")).first()
        tails = self.spark.read.parquet(last["tails"])
        new = stored(I.as_doubles(new), "new-rows")
        ends = tails.groupBy(*SERIES).agg(F.max("quote_date").alias("end"))
        late = new.join(ends, SERIES).where(F.col("quote_date") <= F.col("end")).select(*SERIES).distinct()
        late = stored(late, "late-series")
        known = tails.join(new.select(*SERIES).distinct(), SERIES, "left_semi").withColumn("fresh", F.lit(False))
        rows = known.unionByName(new.withColumn("fresh", F.lit(True)))
        revised = None
        if not late.isEmpty():
            around = I.as_doubles(staging.join(late, SERIES, "left_semi")).withColumn("load", F.lit(BEFORE))
            around = around.unionByName(new.join(late, SERIES, "left_semi").withColumn("load", F.lit(0).cast("long")))
            revised = touched_rows(around)
            rows = rows.join(late, SERIES, "left_anti")
        found = I.completeness(I.with_indicators(rows)).where("fresh")
        return self._keep(found, revised, self._tails(tails.unionByName(new)))
