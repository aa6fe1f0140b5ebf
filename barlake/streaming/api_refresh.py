"""Incremental refresh from API envelopes as a Structured Streaming query.

Envelopes are read as a file stream with no watermark (late payloads are
accepted).  Each micro-batch, in ``foreachBatch``:

1. flattens and cleans its records (earliest arrival wins within the batch);
2. appends staging rows for keys not yet staged (an anti join against the
   staging seed plus everything appended so far), stamped with the batch time
   and the number of the micro-batch;
3. recomputes indicators only for the series it touched, over the staging
   rows present then, and appends curated documents for its inserted keys;
4. scores those new documents with the current model and appends the flags.

Every write is an anti join on the key, so a micro-batch replayed after a
failure inserts nothing twice; the checkpoint records which files were read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import cleaning as C
from barlake.operators import indicators as I
from barlake.operators import model as M
from barlake.schemas import ANOMALY, CURATED, KEY, SERIES, STAGING
from barlake.session import cut_lineage
from barlake.sources import envelopes as E
from barlake.sources import store as S

PAYLOADS = "object_key string, body string"


class ApiRefresh:
    """State and paths of one refresh stream rooted at ``root``."""

    def __init__(self, spark: SparkSession, staged_seed: DataFrame, model: M.Model, root: str):
        self.spark = spark
        self.seed = staged_seed
        self.model = model
        self.root = root.rstrip("/")
        self.staging_path = f"{self.root}/staging"
        self.curated_path = f"{self.root}/curated"
        self.flags_path = f"{self.root}/anomaly_flags"

    def staging(self) -> DataFrame:
        return S.staging_table(self.spark, self.seed, self.root)

    def curated(self) -> DataFrame:
        return S.read_or_empty(self.spark, self.curated_path, CURATED)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        loaded_at = dt.datetime.now(dt.timezone.utc)
        clean = C.Cleaning(None, E.flatten_envelopes(batch.select("object_key", "body"))).clean
        rows = cut_lineage(S.staging_rows(clean, loaded_at))
        S.append(cut_lineage(S.unseen(rows, self.staging()).withColumn("epoch", F.lit(epoch_id).cast("long"))), self.staging_path, ["source"])
        # A micro-batch that was stopped half-way finds its rows staged: what was staged in its name goes on, and nothing else.
        inserted = cut_lineage(self.inserted_rows(epoch_id))
        if inserted.isEmpty():
            return
        touched = inserted.select(*SERIES).distinct()
        series = self.staging().join(touched, SERIES, "left_semi")
        features = I.technical_features(series).join(inserted.select(*KEY), KEY, "left_semi")
        docs = cut_lineage(S.curated_documents(features, loaded_at))
        S.append(cut_lineage(S.unseen(docs, self.curated())), self.curated_path, ["source"])
        scored = M.score_with_model(M.model_features(S.flatten_documents(docs)), self.model)
        flags = M.flag(scored.select(*KEY, "score"), self.model, loaded_at)
        flags = flags.select(*KEY, F.struct("score", "is_anomaly", "threshold", "scored_at").cast(ANOMALY).alias("anomaly"))
        known = S.read_or_empty(self.spark, self.flags_path, flags.schema)
        S.append(cut_lineage(S.unseen(flags, known)), self.flags_path)

    def run(self, source_glob: str, checkpoint: str, max_files_per_trigger: int | None = None):
        """Process every available payload file, then stop (``availableNow``)."""
        reader = self.spark.readStream.schema(PAYLOADS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(source_glob)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query

    def inserted_rows(self, epoch_id: int | None = None) -> DataFrame:
        """Every staging row the stream inserted so far, or in one micro-batch."""
        rows = S.read_or_empty(self.spark, self.staging_path, T.StructType([*STAGING.fields, T.StructField("epoch", T.LongType())]))
        return (rows if epoch_id is None else rows.where(F.col("epoch") == epoch_id)).select(*STAGING.fieldNames())
