"""Extra columns may have any name, those that operators use inside included."""

import pytest
from pyspark.sql import functions as F

from barlake.llm import decontamination, language, language_model, linededup, mixing, quality, repeats, resampling, simhash, toxicity

NAMES = [
    "head", "print", "label", "component", "key", "grade", "toxic", "words", "gone", "mark_bits", "mark_bitmap", "hash", "begin", "lines",
    "_prefix", "late", "rare", "row", "n", "bucket", "score", "drawn", "language", "place", "identified", "features", "good", "known", "plan", "items", "fall",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"word{i % 7} and more words of text\nsecond line {i % 3}\nthird line {i % 3} here", "en" if i % 2 else "de", "s") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.withColumns({n: F.lit("extra") for n in NAMES}).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(40)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(
    "apply",
    [
        lambda d, _: simhash.near_duplicates(d)[0],
        lambda d, labels: toxicity.grade_toxicity(d, labels)[0],
        lambda d, _: linededup.dedup_lines(d)[0],
        lambda d, _: mixing.mix_sources(d)[0],
        lambda d, labels: quality.classify_quality(d, labels)[0],
        lambda d, _: language.identify_language(d)[0],
        lambda d, _: language_model.score_texts(d)[0],
        lambda d, _: repeats.remove_repeats(d, length=30)[0],
        lambda d, _: decontamination.find_contamination(d, d.select(F.col("doc_id").alias("item_id"), "text"), window=5)[0],
        lambda d, _: resampling.score_documents(d, d)[0],
    ],
    ids=["near_duplicates", "toxicity", "lines", "mixing", "quality", "language", "language_model", "repeats", "decontamination", "resampling"],
)
def test_extra_columns_stay_as_they_are(docs, labels, apply):
    rows = apply(docs, labels)
    assert len({c.lower() for c in rows.columns}) == len(rows.columns)
    assert {tuple(r) for r in rows.select("doc_id", *NAMES).collect()} == {(i, *["extra"] * len(NAMES)) for i in range(40)}


def test_resampling_takes_keys_of_any_name(docs):
    renamed = docs.withColumnRenamed("score", "s").withColumn("score", F.col("doc_id"))
    rows, names = resampling.resample(renamed, docs, key="score", least_words=1)
    rows, rank = resampling.draw_order(rows, names, key="score")
    assert rows.where(F.col(rank).isNotNull()).count() == 10
