"""Session helpers: reliable checkpoint storage and run-time defaults."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder used to cut lineage.

    The cluster names it in ``spark.checkpoint.dir``.  When the session has
    none, a ``_checkpoints`` folder under the SQL warehouse (itself shared
    storage on a cluster) is used and registered with the SparkContext.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for tables a job writes for itself."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in reliable storage so later actions reuse it.

    Used where one result feeds several actions or a driver-side loop, so a
    lost executor recomputes from the checkpoint, not the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return it read back.

    For intermediates that several later steps read with different columns:
    each reads only what it needs, and none computes ``df`` again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """``df`` with its columns worked out: what follows uses their values and never repeats the expressions behind them.

    A one-element generator, which Spark moves no filter or expression through.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


HUGE_METHOD = "spark.sql.codegen.hugeMethodLimit"
#: Bytes of a generated method that the JVM still compiles; it interprets longer ones, many times slower.
COMPILED_BYTES = 8000


def compile_all(spark: SparkSession) -> None:
    """Have Spark generate only code that the JVM compiles, unless the session has a limit other than the default.

    Parsing, indicators and scores are long expressions.  Fused into one
    method each they pass the JVM's limit; beyond this setting, Spark
    generates them in short methods instead.
    """
    if spark.conf.get(HUGE_METHOD) == "65535":
        spark.conf.set(HUGE_METHOD, str(COMPILED_BYTES))


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows that a Python worker gets at once: it and the executor hold several copies of them.
WORKER_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand long texts to Python workers in batches of a few MB, unless the session has a limit other than the default.

    Workers and executors keep much of the memory that their largest batch
    took, also through later steps that need it for themselves.
    """
    if spark.conf.get(BATCH_BYTES) == f"{64 << 20}b":
        spark.conf.set(BATCH_BYTES, str(WORKER_BYTES))


DEFAULT_RUN_TIME = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def run_time(value: dt.datetime | None) -> dt.datetime:
    """The audit time stamped on rows a run writes; fixed when not given."""
    if value is None:
        return DEFAULT_RUN_TIME
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application, and bound the batches they get.

    Grouped pandas functions are pickled by reference, so workers must
    import the package; it is zipped on the driver and distributed with
    ``addPyFile``, as for any Python dependency of a Spark job.
    """
    bound_batches(spark)
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="barlake-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(path)
    _SHIPPED.add(app)
