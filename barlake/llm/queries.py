"""Queries over a folder of landed tables, each applying one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (
    decontamination,
    language,
    language_model,
    linededup,
    mixing,
    negatives,
    neighbours,
    quality,
    rendering,
    repeats,
    resampling,
    simhash,
    toxicity,
)

#: Words in a shingle and largest number of differing bits for linked fingerprints.
SIMHASH_SHINGLE, SIMHASH_RADIUS = 3, 3


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and component of every document; linked documents share a component."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    rows, names = simhash.near_duplicates(docs, SIMHASH_SHINGLE, SIMHASH_RADIUS)
    return rows.select(
        "doc_id",
        F.lpad(F.lower(F.hex(names["fingerprint"])), 16, "0").alias("fingerprint"),
        F.col(names["component"]).alias("component_id"),
    )


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that is a twentieth of its words or more."""
    docs, benchmark = table(spark, base, "documents").select("doc_id", "text"), table(spark, base, "benchmark")
    rows, found = decontamination.find_contamination(docs, benchmark, window=13)
    items = F.col(found)["items"]
    return rows.select(
        "doc_id",
        F.col(found)["n_words"].alias("n_words"),
        F.col(found)["n_hit"].alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(found, one_in=20).alias("contaminated"),
    )


def repeated_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier, with counts of its lines."""
    rows, names = linededup.dedup_lines(table(spark, base, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "text", F.col(names["n_lines"]).alias("n_lines"), F.col(names["n_removed"]).alias("n_removed"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, sources weighted 5, 2, 1."""
    docs = table(spark, base, "documents").select("doc_id", "source", "text")
    rows, names = mixing.mix_sources(docs, weights=(5, 2, 1), total=1.5, repeat=2)
    return rows.select("doc_id", "source", *(F.col(names[n]).alias(n) for n in ("size", "source_size", "target", "taken")))


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for the rows of one fold, dealt by a checksum of the key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a third of the rows is held out of the training."""
    docs, held_out = table(spark, base, "documents").select("doc_id", "text"), F.coalesce(in_fold("doc_id", 3, 1), F.lit(False))
    rows, score = quality.classify_quality(docs, table(spark, base, "labels"), training=~held_out)
    return rows.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the rows is held out of the counts."""
    docs, held_out = table(spark, base, "documents").select("doc_id", "text"), F.coalesce(in_fold("doc_id", 7, 2), F.lit(False))
    rows, names = language_model.score_texts(docs, training=~held_out, keep=["doc_id"])
    return rows.select("doc_id", held_out.alias("held_out"), *(F.col(c).alias(n) for n, c in names.items()))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = table(spark, base, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def toxicity_grades(spark: SparkSession, base: str) -> DataFrame:
    """Expected severity of every document from 0 to 3, its chance of being toxic at all, and the verdict."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    rows, found = toxicity.grade_toxicity(docs, table(spark, base, "labels"))
    rows = rows.select("doc_id", F.col(found)["severity"].alias("severity"), F.col(found)["toxic"].alias("probability"))
    return rows.withColumn("toxic", (F.col("probability") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Visible text of every page."""
    return rendering.extract_text(table(spark, base, "pages")).select("page_id", "url", "text")


def repeated_string_removal(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    rows, found = repeats.remove_repeats(table(spark, base, "documents").select("doc_id", "text"), length=200)
    cut = F.col(found)
    return rows.select(
        "doc_id",
        cut["n_bytes"].alias("n_bytes"),
        cut["n_removed"].alias("n_removed"),
        F.size(cut["spans"]).cast("long").alias("n_spans"),
        F.sha2(cut["kept"], 256).alias("kept_sha256"),
    )


def benchmark_like_sample(spark: SparkSession, base: str) -> DataFrame:
    """Importance of every document for the benchmark's distribution, and the place of those drawn: a quarter of the longer ones."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    rows, names = resampling.resample(docs, table(spark, base, "benchmark"), percent=25, least_words=20)
    rows, rank = resampling.draw_order(rows, names)
    return rows.select("doc_id", *(F.col(names[n]).alias(n) for n in ("n_features", "weight", "score")), F.col(rank).alias("rank"))


def hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Ten hard negatives for each of five positives of every hundredth embedding; every seventh label is moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, base, "embeddings").withColumn("label", moved)
    return negatives.mine_negatives(vectors, F.col("vec_id") % 100 == 0, positives=5, negatives=10, window=(30, 90))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document as its text shows it; a quarter of the rows is held out of the training."""
    docs, held_out = table(spark, base, "documents").select("doc_id", "text", "lang"), F.coalesce(in_fold("doc_id", 4, 2), F.lit(False))
    rows, found = language.identify_language(docs, training=~held_out)
    of = F.col(found)
    return rows.select(
        "doc_id",
        held_out.alias("held_out"),
        F.coalesce(of["language"], F.lit("und")).alias("lang_pred"),
        of["score"].alias("score"),
        of["accepted"].alias("accepted"),
    )
