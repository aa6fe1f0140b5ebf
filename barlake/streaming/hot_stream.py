"""Serving pushed quote batches as a Structured Streaming query.

Posts arrive as a file stream.  Each post is judged from its own row; the
quotes of accepted posts go to keyed state that holds the 20 latest points of
their ticker, filled from the curated table before the first post.  A quote
gets its model vector there, joins the history by its endpoint's rule, and is
scored.  So no micro-batch reads curated rows or earlier results, however long
the stream has run.

``foreachBatch`` then stores what a micro-batch decided: rejected posts with
their reason, the archive of each accepted batch under its request id, the
scored documents, and a summary of each batch.  The mark that it is finished is
written last.  A micro-batch repeated after a stop writes everything anew, and
readers pass over what the stopped attempt left; one that was finished writes
nothing.

The 'ingest' table is the last logged document per (ticker, quote_date).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from barlake.operators import hot as H
from barlake.operators import model as M
from barlake.plans import hot_ingest as P
from barlake.session import cut_lineage, ship_package
from barlake.sources.store import read_if_any, read_or_empty

LOG_COLUMNS = [*P.DOC_COLUMNS, "request_id", "position", "origin"]
_TYPES = {
    "ticker": T.StringType(), "quote_date": T.TimestampNTZType(), "source": T.StringType(), "volume": T.LongType(), "is_anomaly": T.BooleanType(),
    "request_id": T.LongType(), "position": T.IntegerType(), "origin": T.StringType(),
}
DOCUMENT = T.StructType([T.StructField(c, _TYPES.get(c, T.DoubleType())) for c in LOG_COLUMNS])
SUMMARY = "request_id bigint, received int, processed int, skipped int, anomalies int"
REJECTED = "request_id bigint, accepted boolean, reason string, quotes int, bad_position int"

STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Posts read by one micro-batch, at most (one file at least); it bounds the quotes of a ticker that a task sorts.
BATCH_BYTES = 512 << 20


class TickerReplay(StatefulProcessor):
    """Gives each quote of a ticker its model vector, from the 20 latest points kept as state.

    A micro-batch's quotes of the ticker are taken in order of request and position.
    """

    STATE = "days array<bigint>, sources array<string>, closes array<double>, volumes array<bigint>"

    def __init__(self, rule: str):
        self.rule = rule

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("points", self.STATE)

    def _save(self, points: dict) -> None:
        H.TickerHistory.trim(points)
        keys = sorted(points)
        # Days as microseconds, as the state has no zone.
        self.state.update((
            [int(day.value // 1000) for day, _ in keys],
            [source for _, source in keys],
            [float(points[k][0]) for k in keys],
            [int(points[k][1]) for k in keys],
        ))

    def _points(self) -> dict:
        if not self.state.exists():
            return {}
        days, sources, closes, volumes = self.state.get()
        return {(pd.Timestamp(d, unit="us").as_unit("ns"), s): (c, v) for d, s, c, v in zip(days, sources, closes, volumes)}

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        rows = zip(initialState["quote_date"], initialState["source"], initialState["close"], initialState["volume"])
        self._save(self._points() | {(pd.Timestamp(day).as_unit("ns"), source): (c, v) for day, source, c, v in rows})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        history = H.TickerHistory(self.rule, self._points())
        quotes = pd.concat(list(rows)).sort_values(["request_id", "position"])
        columns = [f for f in H.REPLAY_OUT.fieldNames() if f != "x"]
        done = []
        for rid, position, endpoint, ticker, day, *values in quotes[columns].itertuples(index=False, name=None):
            day = pd.Timestamp(day).as_unit("ns")
            x = history.vector(rid, endpoint, day, *values)
            if x is not None:
                done.append((rid, position, endpoint, ticker, day, *values, x))
        history.settle()
        self._save(history.points)
        if done:
            yield pd.DataFrame(done, columns=H.REPLAY_OUT.fieldNames())


class HotStream:
    """One stream of pushed posts and the tables it keeps under ``root``, its checkpoint included."""

    def __init__(self, spark: SparkSession, curated: DataFrame, model: M.Model, root: str):
        self.spark = spark
        self.curated = curated
        self.model = model
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/ingest_log"
        self.done_path = f"{self.root}/micro_batches_done"
        self.rejected_path = f"{self.root}/posts_rejected"
        self.summary_path = f"{self.root}/batch_summary"

    def _finished(self, path: str, schema: str | T.StructType) -> DataFrame:
        """The rows at ``path`` without what micro-batches wrote that were stopped before their end."""
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        rows = read_or_empty(self.spark, path, T.StructType([*schema.fields, T.StructField("attempt", T.StringType())]))
        return rows.join(read_or_empty(self.spark, self.done_path, "attempt string"), "attempt", "left_semi").drop("attempt")

    def rejected(self) -> DataFrame:
        """Verdicts on the rejected posts."""
        return self._finished(self.rejected_path, REJECTED)

    def summary(self) -> DataFrame:
        """Per accepted batch: received, processed, skipped and anomalies."""
        return self._finished(self.summary_path, SUMMARY)

    def log(self) -> DataFrame:
        """Every scored document, in the order of no particular key."""
        return self._finished(self.log_path, DOCUMENT)

    def ingest_table(self) -> DataFrame:
        """The 'ingest' rows: the last logged document per (ticker, quote_date)."""
        w = Window.partitionBy("ticker", "quote_date").orderBy(F.desc("request_id"), F.desc("position"))
        return (
            self.log().withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*P.DOC_COLUMNS, "request_id")
        )

    def decisions(self, posts: DataFrame) -> DataFrame:
        """What a stream of posts leads to: a row per judged post (``post``) and per scored quote (``document``)."""
        judged = H.judge_posts(posts)
        vectors = H.judged_quotes(judged).groupBy("ticker").transformWithStateInPandas(
            TickerReplay("endpoint"), H.REPLAY_OUT, "append", "none", initialState=H.latest_points(self.curated).groupBy("ticker")
        )
        documents = P.score_quotes(vectors, self.model).select(F.struct(*[F.col(c).cast(DOCUMENT[c].dataType) for c in LOG_COLUMNS]).cast(DOCUMENT).alias("document"))
        seen = judged.select(F.struct(*H.VERDICT, "texts").alias("post"))
        return seen.unionByName(documents, allowMissingColumns=True)

    def store(self, decisions: DataFrame, epoch_id: int) -> None:
        """Write what one micro-batch decided."""
        done = f"{self.done_path}/epoch={epoch_id}"
        if read_if_any(self.spark, done, "attempt string") is not None:
            return
        # Computed once: each table below takes its part.
        decisions = cut_lineage(decisions)
        attempt = F.lit(uuid.uuid4().hex).alias("attempt")
        judged = decisions.where("post IS NOT NULL").select("post.*")
        documents = decisions.where("document IS NOT NULL").select("document.*")
        judged.where(~F.col("accepted")).select(*H.VERDICT, attempt).write.mode("append").parquet(self.rejected_path)
        P.write_archives(judged, self.root)
        documents.select("*", attempt).write.mode("append").parquet(self.log_path)
        H.batch_summary(judged, documents).select("*", attempt).write.mode("append").parquet(self.summary_path)
        self.spark.range(1).select(attempt).coalesce(1).write.parquet(done)

    def run(self, source_glob: str, schema, max_files_per_trigger: int | None = None):
        """Serve every post that has arrived, then stop; a later run goes on from there."""
        ship_package(self.spark)
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        before = self.spark.conf.get(STORE_PROVIDER)
        self.spark.conf.set(STORE_PROVIDER, ROCKS_DB)
        try:
            query = (
                self.decisions(reader.parquet(source_glob))
                .writeStream.foreachBatch(self.store)
                .option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(availableNow=True)
                .start()
            )
        finally:
            self.spark.conf.set(STORE_PROVIDER, before)
        query.awaitTermination()
        return query
