"""Importance resampling: draw the documents that look most like a target text collection.

Words and runs of words are hashed into buckets.  A bucket's gain is the log
of how much more frequent it is in the target than in the documents; gains lie
in one array, and a document's weight is the mean gain of its features.  Adding
Gumbel noise to the weights and taking the highest scores draws without
replacement, with chances in proportion to the exponential of the weights.

The cutoff is found without sorting the scores: a quantile sketch encloses it
in a bracket, exact counts on both sides confirm the bracket or widen it, and
only the rows inside are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.bytetext import WORD_BYTES, slices
from barlake.llm.storage import free_name, stored
from barlake.operators.ranking import global_rank
from barlake.session import ship_package

#: Size of the quantile sketch; its rank error is about 2.3 / SKETCH.
SKETCH = 4096

#: Letters A-Z as a-z, digits and non-ASCII bytes as they are, everything else as a space.
_WORDS_ONLY = bytes((b + 32 if 65 <= b <= 90 else b) if WORD_BYTES[b] else 32 for b in range(256))


def text_buckets(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words (joined by one space)."""
    words = text.translate(_WORDS_ONLY).split()
    sums = runs = list(map(crc32, words))
    for k in range(1, longest):
        # A checksum goes on from where it stopped, so each longer run costs two short steps.
        runs = list(map(crc32, words[k:], map(crc32, repeat(b" "), runs)))
        sums = sums + runs
    return len(words), np.array(sums, np.int64) % buckets


def _documents(texts: pa.Array) -> Iterator[bytes]:
    for _, data, offsets in slices(texts):
        data = data.tobytes()
        yield from (data[a:b] for a, b in zip(offsets, offsets[1:]))


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 2, buckets: int = 10_000) -> np.ndarray:
    """Features of all texts per bucket.  Each task sends one row per bucket, so only sums are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for document in _documents(batch.column(0)):
                total += np.bincount(text_buckets(document, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    ship_package(docs.sparkSession)
    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in counted.collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies in the target and the source, rounded down."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weight_column(text: Column | str, gains: np.ndarray, longest: int = 2) -> Column:
    """``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down; 0 without features) of a text column."""

    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for i, document in enumerate(_documents(texts)):
            n, found = text_buckets(document, longest, len(gains))
            rows[i] = n, len(found), int(gains[found].sum()) // max(len(found), 1)
        return pa.StructArray.from_arrays([pa.array(rows[:, k].copy()) for k in range(3)], ["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, "struct<n_words:bigint,n_features:bigint,weight:bigint>")(text)


def noise(key: Column | str, seed: int = 7) -> Column:
    """Gumbel noise in thousandths, fixed by the key and ``seed``."""
    key = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(float(2**32)))))


def find_cut(rows: DataFrame, score: str, key: str, wanted: int, total: int) -> tuple[int, object] | None:
    """Score and key of the last of the ``wanted`` highest rows, equal scores in order of key; None for no rows.

    ``rows`` (``total`` of them, no nulls) are read once for the sketch and
    once per bracket tried.
    """
    if wanted <= 0:
        return None
    if wanted >= total:
        last = rows.orderBy(F.asc(score), F.desc(key)).first()
        return last[score], last[key]
    sketch = rows.agg(F.kll_sketch_agg_bigint(score, F.lit(SKETCH)).alias("s"))
    place, margin = 1 - wanted / total, 4 / SKETCH
    while True:
        ends = [F.lit(min(max(place + d, 0.0), 1.0)) for d in (-margin, margin)]
        low, high = sketch.select(*(F.kll_sketch_get_quantile_bigint("s", e) for e in ends)).first()
        above, inside = rows.agg(F.count_if(F.col(score) > high), F.count_if(F.col(score).between(low, high))).first()
        if above < wanted <= above + inside:
            break
        margin *= 4
    bracket = rows.where(F.col(score).between(low, high)).select((-F.col(score)).alias("fall"), F.col(key).alias("key"))
    last = global_rank(bracket, ["fall", "key"], "place").where(F.col("place") == wanted - above).first()
    return -last["fall"], last["key"]


def score_documents(
    docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", longest: int = 2, buckets: int = 10_000, seed: int = 7
) -> tuple[DataFrame, str]:
    """Add a struct of ``n_words``, ``n_features``, ``weight`` and ``score``; returns the rows and the column's name.

    Both tables keep their texts in ``text``.  Null and empty texts have no
    features and weight 0.  A null key has no noise and so a null score.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    name = free_name(docs, "importance")
    found = docs.withColumn(name, weight_column(F.col(text).cast("string"), gains, longest))
    return found.withColumn(name, F.col(name).withField("score", F.col(name)["weight"] + noise(key, seed))), name


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, text: str = "text", key: str = "doc_id", **options
) -> tuple[DataFrame, dict[str, str]]:
    """Draw ``percent`` of the documents of ``least_words`` words or more, by importance for ``target``.

    Returns one row per document with its key, ``n_features``, ``weight``,
    ``score`` and ``drawn``, and the names of these columns; join it to the
    texts, or keep it as the record of the draw.  The number drawn is rounded
    down.  Equal scores are drawn in order of key; rows that repeat a key and
    its score are drawn together.  Rows with a null key are never drawn.
    """
    scored, found = score_documents(docs, target, text, key, **options)
    names = {n: free_name(docs.select(key), n) for n in ("n_features", "weight", "score", "drawn")}
    able = free_name(docs.select(key), "long_enough")
    of = F.col(found)
    rows = scored.select(key, *(of[n].alias(names[n]) for n in ("n_features", "weight", "score")), (of["n_words"] >= least_words).alias(able))
    rows = stored(rows, "importance")
    score = names["score"]
    chosen = rows.where(F.col(able) & F.col(score).isNotNull())
    total = chosen.count()
    cut = find_cut(chosen.select(score, key), score, key, total * percent // 100, total)
    drawn = F.lit(False)
    if cut is not None:
        drawn = F.col(able) & ((F.col(score) > cut[0]) | ((F.col(score) == cut[0]) & (F.col(key) <= F.lit(cut[1]))))
    return rows.withColumn(names["drawn"], F.coalesce(drawn, F.lit(False))).drop(able), names


def draw_order(rows: DataFrame, names: dict[str, str], key: str = "doc_id") -> tuple[DataFrame, str]:
    """Add the place of each drawn row, the highest score first; null for the others."""
    rank, fall = free_name(rows, "rank"), free_name(rows, "fall")
    drawn = rows.where(names["drawn"]).withColumn(fall, -F.col(names["score"]))
    drawn = global_rank(drawn, [fall, key, names["n_features"]], rank).drop(fall)
    return drawn.unionByName(rows.where(~F.col(names["drawn"])).withColumn(rank, F.lit(None).cast("long"))), rank
