"""Quality classifier learnt from trusted good texts and unlabelled ones.

Positive-unlabelled learning: the risk of a classifier over good and bad
texts is written with the means over known good texts and over all texts,
weighted by the share of good texts (the class prior), so no bad example is
needed.  The part that stands for bad texts is kept from going below zero,
which would be overfitting.

With a squared loss on a linear score, that risk depends on the data only
through the first and second moments of the features.  They are summed over
all training rows in one distributed pass, and the exact minimum follows from
a small linear system on the driver, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.bytetext import NOT_SPACE, mix, slices, word_hashes, words
from barlake.llm.storage import free_name
from barlake.session import ship_package

#: Characters that count on their own; others are lower-case or non-ASCII, upper-case, digits and the rest.
MARKS = b" \n.,-'\"|!$%&#*/:;?()<>=_@"
_KINDS = len(MARKS) + 4
_KIND = np.array([
    0 if b >= 128 or chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 + MARKS.find(b) if b in MARKS else _KINDS - 1
    for b in range(256)
])
#: Distances at which a word is compared with an earlier one.
LAGS = (1, 2, 3, 5)
#: Kinds of a word's last byte that count: upper case, digits and the marks . , | ! $ %
ENDS = (1, 2, *(3 + MARKS.index(c) for c in b".,|!$%"))
#: Bytes of text looked at together: every byte takes some tens of bytes of memory.
SLICE = 1 << 18
FEATURES = 1 + _KINDS + len(LAGS) + 5 + len(ENDS) + 1 + 4


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Features of each text's form: its characters, word lengths, word ends and repetition; a one comes first."""
    n, length = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    kind = _KIND[data]
    kinds = np.bincount(np.repeat(np.arange(n) * _KINDS, np.diff(offsets)) + kind, minlength=n * _KINDS).reshape(n, _KINDS)
    start, end, first = words(data, offsets, NOT_SPACE)
    hashes, doc, count = word_hashes(data, start, end), np.repeat(np.arange(n), np.diff(first)), np.maximum(np.diff(first), 1)

    def share(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(doc[chosen], minlength=n) / count

    def again(lag: int) -> np.ndarray:
        return np.flatnonzero((hashes[lag:] == hashes[:-lag]) & (doc[lag:] == doc[:-lag]))

    size, tail = end - start, kind[end - 1]
    distinct = share(np.unique(mix(hashes ^ mix(doc.astype(np.uint64))), return_index=True)[1])
    rates = [share(again(k)) for k in LAGS] + [share(tail == k) for k in ENDS] + [share(kind[start] == 1)]
    return np.column_stack([
        np.ones(n),
        np.log1p(1000 * kinds / length[:, None]),
        *(np.log1p(100 * r) for r in rates),
        np.bincount(doc, weights=np.minimum(size, 40), minlength=n) / count,
        *(share(chosen) for chosen in (size == 1, size <= 3, size >= 12, size >= 20)),
        distinct,
        np.log1p(count),
        np.log1p(count) ** 2 / 10,
        distinct * np.log1p(count),
    ])


def features_column(text: Column | str) -> Column:
    """The features of a text column as an array of floats."""

    def compute(texts: pa.Array) -> pa.Array:
        found = [text_features(data, offsets) for _, data, offsets in slices(texts, SLICE)]
        flat = np.concatenate([np.zeros((0, FEATURES)), *found]).astype(np.float32)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, FEATURES, dtype=np.int32)), pa.array(flat.ravel()))

    return F.arrow_udf(compute, "array<float>")(text)


def feature_moments(rows: DataFrame) -> dict[bool, tuple[float, np.ndarray]]:
    """Count and summed outer products of ``features``, over ``good`` rows (True) and over all (False).

    Tasks send one matrix each, summed before and after the shuffle, so only
    one reaches the driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, FEATURES, FEATURES))
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, FEATURES).astype(float)
            total[0] += x.T @ x
            x = x[batch.column("good").to_numpy(zero_copy_only=False).astype(bool)]
            total[1] += x.T @ x
        yield pa.RecordBatch.from_arrays(
            [pa.array([False] * FEATURES + [True] * FEATURES), pa.array([*range(FEATURES)] * 2, pa.int32()), pa.array(list(total.reshape(-1, FEATURES)))],
            ["good", "i", "v"],
        )

    parts = rows.select("features", "good").mapInArrow(sums, "good boolean, i int, v array<double>")
    summed = parts.groupBy("good", "i").agg(F.array(*(F.sum(F.col("v")[k]) for k in range(FEATURES))).alias("v"))
    out = {g: np.zeros((FEATURES, FEATURES)) for g in (False, True)}
    for r in summed.collect():
        out[r["good"]][r["i"]] = r["v"]
    return {g: (m[0, 0], m) for g, m in out.items()}


def fit_weights(moments: dict[bool, tuple[float, np.ndarray]], prior: float, ridge: float = 0.03) -> np.ndarray:
    """Weights of the linear score with the least non-negative risk; zeros if there is nothing to learn from.

    With the squared loss, the risk is ``prior * good(+1) + max(0, all(-1) -
    prior * good(-1))``.  A maximum of 0 and ``x`` is the largest ``m * x``
    for ``m`` from 0 to 1: for each ``m`` the weights solve a linear system,
    and the right ``m`` is 1, or where the second part is just zero.
    """
    (n_all, every), (n_good, good) = moments[False], moments[True]
    if not n_all or not n_good:
        return np.zeros(FEATURES)
    mean = every[0] / n_all
    spread = np.sqrt(np.maximum(np.diag(every) / n_all - mean**2, 0)) + 1e-2
    scale = np.diag(1 / spread)
    scale[:, 0] = -mean / spread
    scale[0] = np.eye(FEATURES)[0]
    s_all, s_good = scale @ (every / n_all) @ scale.T, scale @ (good / n_good) @ scale.T
    m_all, m_good = s_all[0], s_good[0]

    def solve(m: float) -> np.ndarray:
        system = prior * s_good + m * (s_all - prior * s_good) + ridge * np.eye(FEATURES)
        return np.linalg.solve(system, prior * m_good + m * (prior * m_good - m_all))

    def bad_risk(w: np.ndarray) -> float:
        return (1 + 2 * w @ m_all + w @ s_all @ w) - prior * (1 + 2 * w @ m_good + w @ s_good @ w)

    low, high = 0.0, 1.0
    if bad_risk(solve(high)) < 0:
        for _ in range(40):
            middle = (low + high) / 2
            low, high = (middle, high) if bad_risk(solve(middle)) > 0 else (low, middle)
    return scale.T @ solve(high)


def score_column(text: Column | str, weights: np.ndarray) -> Column:
    """Quality from 0 to 1 of a text column, 0.5 where the score changes sign."""

    def score(texts: pa.Array) -> pa.Array:
        found = [text_features(data, offsets) @ weights for _, data, offsets in slices(texts, SLICE)]
        return pa.array(1 / (1 + np.exp(-4 * np.concatenate([np.zeros(0), *found]))), pa.float64())

    return F.arrow_udf(score, "double")(text)


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", prior: float | None = None) -> np.ndarray:
    """Learn weights from ``docs``, of which those labelled 1 are the trusted good ones.

    ``labels`` (``key``, ``label``) may cover any part of them; a key whose
    labels disagree counts as not good.  Without a ``prior``, the share of
    good texts is estimated from the labelled documents.  All rows are used,
    repeated ones as often as they occur; null texts count as empty.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.min(label).alias("known"))
    if prior is None:
        n, ones = known.join(docs.select(F.col(key).alias("key")), "key").agg(F.count("*"), F.sum(F.expr("bigint(known = 1)"))).first()
        prior = ones / n if n else 0.5
    rows = docs.select(F.col(key).alias("key"), features_column(text).alias("features")).join(known, "key", "left")
    return fit_weights(feature_moments(rows.withColumn("good", F.coalesce(F.expr("known = 1"), F.lit(False)))), prior)


def classify_quality(
    docs: DataFrame, labels: DataFrame, training: Column | None = None, text: str = "text", key: str = "doc_id", label: str = "quality"
) -> tuple[DataFrame, str]:
    """Add a quality score from 0 to 1 to every row; returns the rows and the column's name.

    Learns from the rows where ``training`` holds (all if not given).  Scores
    depend on the text only; null and empty texts get the score of an empty
    text.  Without anything to learn from, every score is 0.5.
    """
    name = free_name(docs, "quality_score")
    weights = fit_quality(docs if training is None else docs.where(training), labels, text, key, label)
    return docs.withColumn(name, score_column(text, weights)), name
