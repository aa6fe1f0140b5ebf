"""Toxicity severity by cumulative-link ordinal regression on the words of a text.

One weight per word is shared by all grades: a text's grade exceeds ``k`` with
probability ``sigmoid(sum of weights - threshold k)``, the thresholds rising
with ``k``.  The expected severity is the sum of these probabilities.  An L1
penalty leaves few words with a weight, so long harmless texts do not add up
noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.bytetext import WORD_BYTES, slices, word_hashes, words
from barlake.llm.storage import free_name
from barlake.session import ship_package

#: Labelled documents to learn from, at most, and documents that must share a word for it to count.
SAMPLE, LEAST_DOCUMENTS = 20_000, 4


@dataclass
class SeverityModel:
    """Sorted word hashes with their weights, and the rising thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word hashes, with the number of the text; A-Z as a-z, without punctuation."""
    start, end, first = words(data, offsets, WORD_BYTES)
    hashes, doc = word_hashes(data, start, end), np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], doc[new]


def fit_ordinal(columns: np.ndarray, rows: np.ndarray, grades: np.ndarray, width: int, penalty: float = 7e-3, rounds: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model; entry ``i`` says that text ``rows[i]`` has word ``columns[i]``.

    The weight of the L1 penalty is ``penalty / sqrt(texts)``, as chance
    differences between words shrink with the number of texts.
    """
    n, top = len(grades), int(grades.max())
    penalty /= np.sqrt(n)
    share = np.array([(grades > k).mean() for k in range(top)])
    params = np.zeros(width + top)
    edges = np.log((1 - share) / share)
    params[width] = edges[0]
    params[width + 1 :] = np.log(np.maximum(np.diff(edges), 1e-3))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        gaps = np.exp(params[width + 1 :])
        limits = np.concatenate([[-np.inf], params[width] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(rows, weights=params[columns], minlength=n)
        with np.errstate(over="ignore"):
            upper, lower = (1 / (1 + np.exp(score - limits[grades + k])) for k in (1, 0))
        chance = np.maximum(upper - lower, 1e-12)
        slope = (1 - upper - lower) / n
        at_limit = np.bincount(grades + 1, -upper * (1 - upper) / chance / n, top + 2) + np.bincount(grades, lower * (1 - lower) / chance / n, top + 2)
        later = np.cumsum(at_limit[1:-1][::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, weights=slope[rows], minlength=width), later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        rate = 0.05 / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        params -= rate * mean / (1 - 0.9**step)
        params[:width] = np.sign(params[:width]) * np.maximum(np.abs(params[:width]) - rate[:width] * penalty, 0)
    return params[:width], params[width] + np.concatenate([[0], np.cumsum(np.exp(params[width + 1 :]))])


def telling_grades(columns: np.ndarray, rows: np.ndarray, toxic: np.ndarray, width: int) -> np.ndarray:
    """Grades for texts known only as toxic or not: 0, or 1 to 3 by the number of telling words in a toxic text.

    A word is telling when it is 20 times as frequent among toxic texts.
    """
    bad = np.bincount(columns, weights=toxic[rows], minlength=width)
    other = np.bincount(columns, minlength=width) - bad
    telling = bad / max(toxic.sum(), 1) > 20 * (other + 0.5) / max((~toxic).sum(), 1)
    found = np.bincount(rows, weights=telling[columns], minlength=len(toxic))
    return np.where(toxic, 1 + (found > 2) + (found > 4), 0)


def fit_severity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id", grades: bool = False) -> SeverityModel | None:
    """Learn from at most ``SAMPLE`` labelled documents; None if they do not have two grades.

    ``label`` holds grades from 0 when ``grades`` is set, else 0 or 1, from
    which grades are made by ``telling_grades``.  Of several labels of one
    document the highest counts.
    """
    ship_package(docs.sparkSession)

    def compute(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, data, offsets in slices(texts):
            found, doc = distinct_words(data, offsets)
            out[0].append(found)
            out[1].append(out[1][-1][-1] + np.searchsorted(doc, np.arange(1, len(offsets))))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(out[1]).astype(np.int32)), pa.array(np.concatenate(out[0]).view(np.int64)))

    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(label).alias("grade"))
    known = F.broadcast(known.orderBy(F.xxhash64("key"), "key").limit(SAMPLE))
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(known, "key").orderBy(F.xxhash64("key"), F.xxhash64("text")).limit(SAMPLE)
    sample = sample.select("grade", F.arrow_udf(compute, "array<bigint>")("text").alias("words")).toArrow().combine_chunks()
    given = sample["grade"].to_numpy().astype(int)
    if len(np.unique(given)) < 2:
        return None
    lists = sample["words"].combine_chunks()
    rows = np.repeat(np.arange(len(given)), lists.value_lengths().to_numpy())
    vocabulary, columns, count = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True, return_counts=True)
    common = count >= LEAST_DOCUMENTS
    rows, columns = rows[common[columns]], (np.cumsum(common) - 1)[columns[common[columns]]]
    vocabulary = vocabulary[common]
    if not grades:
        given = telling_grades(columns, rows, given > 0, len(vocabulary))
    given = np.unique(given, return_inverse=True)[1]
    weights, thresholds = fit_ordinal(columns, rows, given, len(vocabulary))
    return SeverityModel(vocabulary[weights != 0], weights[weights != 0], thresholds)


def severity_column(text: Column | str, model: SeverityModel | None) -> Column:
    """``severity`` (expected grade) and ``toxic`` (chance of any grade above 0) of a text column."""

    def compute(texts: pa.Array) -> pa.Array:
        out = [np.zeros((0, 2))]
        for _, data, offsets in slices(texts):
            n = len(offsets) - 1
            if model is None:
                out.append(np.zeros((n, 2)))
                continue
            found, doc = distinct_words(data, offsets)
            at = np.minimum(np.searchsorted(model.words, found), max(len(model.words) - 1, 0))
            hit = model.words[at] == found if len(model.words) else np.zeros(len(found), bool)
            score = np.bincount(doc[hit], weights=model.weights[at[hit]], minlength=n)
            above = 1 / (1 + np.exp(model.thresholds[None, :] - score[:, None]))
            out.append(np.column_stack([above.sum(1), above[:, 0]]))
        both = np.concatenate(out)
        return pa.StructArray.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["severity", "toxic"])

    return F.arrow_udf(compute, "struct<severity:double,toxic:double>")(text)


def grade_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id", grades: bool = False) -> tuple[DataFrame, str]:
    """Add a struct of ``severity`` and ``toxic`` to every row; returns the rows and the column's name.

    Scores depend on the whole text only.  Null and empty texts have no words
    and get the least severity the thresholds allow; without labels of two
    grades everything is 0.
    """
    name = free_name(docs, "toxicity")
    return docs.withColumn(name, severity_column(text, fit_severity(docs, labels, label, text, key, grades))), name
