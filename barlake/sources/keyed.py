"""Stored tables whose files are dealt by key, so that looking keys up in them moves no stored row.

A join with a plain Parquet folder shuffles the whole folder, however few rows
come in.  Here the files are bucketed by the key columns: only the incoming
rows are shuffled, to where their keys lie.  The folder stays readable as plain
Parquet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Buckets of a table.  It is fixed once a table has files; choose it so that a bucket fits in a task.
BUCKETS = 32


class KeyedTable:
    """The bucketed table at ``path``; every session that names it with the same layout sees the same rows."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str], buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self.name = "keyed_" + hashlib.sha256(self.path.encode()).hexdigest()[:24]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        place = self.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS LOCATION '{place}'"
        )

    def read(self) -> DataFrame:
        """All rows, with others' appends."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add rows: one file per bucket that gets any."""
        rows.select(*self.schema.fieldNames()).repartition(self.buckets, *self.key).write.insertInto(self.name)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """``rows`` whose key is not stored yet."""
        return rows.join(self.read().select(*self.key), self.key, "left_anti")
