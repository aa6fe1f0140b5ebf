"""Preparation of a training corpus in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``: the documents that the
stage before has kept, and the folder of landed tables.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import decontamination, linededup, mixing, quality, simhash
from barlake.llm.queries import SIMHASH_RADIUS, SIMHASH_SHINGLE, table
from barlake.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rows, score = quality.classify_quality(docs, table(spark, sf_dir, "labels"))
    return rows.where(F.col(score) >= 0.5).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier, and documents of which nothing is left."""
    rows, names = linededup.dedup_lines(docs)
    rows = rows.where((F.col(names["n_removed"]) == 0) | (F.col("text") != ""))
    return rows.withColumn("n_chars", F.when(F.col(names["n_removed"]) > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, SIMHASH_SHINGLE, SIMHASH_RADIUS)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark passages."""
    return decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut the sources to their target weights: a row for each time a document is taken."""
    # Documents taken in part are shorter than they were.
    return mixing.mixture(docs).withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.coalesce(F.length("text").cast("long"), "n_chars")))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", remove_benchmark_documents),
    ("mixture", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
