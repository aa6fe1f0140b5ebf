"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut into two halves, each quantised with its own centroids; a
pair of centroids is a cell.  A query visits cells in falling order of the
summed products of its halves with the centroids, found with a heap, until
they hold a given share of all vectors, and scores the vectors in them
exactly.  Tasks work on blocks of cells: one matrix product for all queries
that visit a block.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.storage import stored
from barlake.session import ship_package

#: Vectors on which the centroids are fitted, at most.
SAMPLE = 20_000
#: Vectors and queries of one cell that a task holds at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 4_000, 2_000


def fit_centroids(half: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids of half vectors; fewer if there are fewer distinct ones."""
    distinct = np.unique(half, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:count]].astype(float)
    for _ in range(rounds):
        near = nearest(half, centres)
        for k in np.unique(near):
            centres[k] = half[near == k].mean(0)
    return centres


def nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(half @ centres.T - (centres**2).sum(1) / 2, axis=1)


def visit_order(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells in falling order of ``left[i] + right[j]`` until ``wanted`` vectors are in them.

    The heap holds at most one open cell per row of the two sorted lists.
    """
    rows, columns = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap, cells, held = [(-left[rows[0]] - right[columns[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i] * len(right) + columns[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        if j + 1 < len(columns):
            heapq.heappush(heap, (-left[rows[i]] - right[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (-left[rows[i + 1]] - right[columns[0]], i + 1, 0))
    return cells


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    if not len(vectors):
        return np.empty((0, 0))
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _top_of_block(k: int):
    """Score all queries against the vectors of one block; returns each query's ``k`` best ids in it."""

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(queries) and len(vectors):
            q, m, ids = _matrix(queries["v"]), _matrix(vectors["v"]), queries["id"].to_numpy()
            copies = vectors["ids"].combine_chunks()
            members, ends = copies.flatten().to_numpy(), np.cumsum([0, *copies.value_lengths().to_pylist()])
            for at in range(0, len(q), 256):
                products = q[at : at + 256] @ m.T
                # Copies of a vector are one entry; one more than k, as a query may find itself.
                least = np.partition(products, -min(k + 1, len(m)), axis=1)[:, [-min(k + 1, len(m))]]
                i, j = np.nonzero(products >= least - 1e-9 * (1 + np.abs(least)))
                scores = (q[at + i] * m[j]).sum(1)
                count = np.diff(ends)[j]
                member = np.repeat(ends[j] - np.cumsum(count) + count, count) + np.arange(count.sum())
                i, scores = np.repeat(i, count), np.repeat(scores, count)
                other = members[member] != ids[at + i]
                found.append((ids[at + i][other], members[member][other], scores[other]))
        query, vector, score = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((vector, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < k]
        return pa.table({"query_id": query[order], "vec_id": vector[order], "score": score[order]})

    return search


def usable(vector: str) -> Column:
    """False for vectors that are null or zero, or hold null or non-finite components."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, centroids: int = 8, share: float = 0.7, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, except the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, equal
    scores in order of id.  ``share`` of all distinct vectors is scored per
    query, at least 50 for each of the ``k``: clustered vectors need little of
    it, evenly spread ones most.  All
    vectors are indexed; the centroids are fitted on at most ``SAMPLE``.

    All vectors must have one length.  Unusable vectors (see ``usable``) and
    null ids take no part, as vector or query.  Copies of a vector share one
    entry with their smallest ids, so any number of them is searched exactly.
    Repeated rows count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def clean(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(key).isNotNull() & usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))

    first = F.dense_rank().over(Window.partitionBy("v").orderBy("id"))
    entries = clean(vectors).withColumn("n", first).where(F.col("n") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    entries = stored(entries, "vectors")
    sample = _matrix(entries.orderBy(F.xxhash64("v")).limit(SAMPLE).select("v").toArrow()["v"])
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    middle = sample.shape[1] // 2
    books = fit_centroids(sample[:, :middle], centroids), fit_centroids(sample[:, middle:], centroids)

    def cell(v: pa.Array) -> pa.Array:
        x = _matrix(v)
        return pa.array(nearest(x[:, :middle], books[0]) * len(books[1]) + nearest(x[:, middle:], books[1]), pa.int32())

    entries = stored(entries.withColumn("cell", F.arrow_udf(cell, "int")("v")), "cells")
    sizes = np.zeros(len(books[0]) * len(books[1]))
    for r in entries.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]

    def visits(v: pa.Array) -> pa.Array:
        x = _matrix(v)
        left, right = x[:, :middle] @ books[0].T, x[:, middle:] @ books[1].T
        return pa.array([visit_order(a, b, sizes, max(share * sizes.sum(), 50 * k)) for a, b in zip(left, right)], pa.list_(pa.int32()))

    asked = clean(queries).dropDuplicates(["id"])
    asked = stored(asked.select("id", "v", F.explode(F.arrow_udf(visits, "array<int>")("v")).alias("cell")), "visits")
    # One row per cell, of which there are centroids x centroids at most.
    cells = entries.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("parts"))
    cells = cells.join(asked.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("groups")), "cell")
    cells = F.broadcast(stored(cells, "cell-blocks"))

    def dealt(number: str) -> Column:
        return F.pmod(F.xxhash64("id" if number == "groups" else "v"), F.col(number)).cast("int")

    def every(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    left = asked.join(cells, "cell").withColumns({"q": dealt("groups"), "p": every("parts")}).select("cell", "p", "q", "id", "v")
    right = entries.join(cells, "cell").withColumns({"p": dealt("parts"), "q": every("groups")}).select("cell", "p", "q", "ids", "v")
    block = ["cell", "p", "q"]
    found = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInArrow(_top_of_block(k), "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
