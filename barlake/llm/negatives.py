"""Hard negatives for contrastive training: vectors of other labels that lie close behind a positive.

For each anchor the nearest rows of its own label are its positives, and a
positive's negatives are the best rows of other labels whose score lies in a
window below the positive's.  The windows of one anchor overlap.  Their upper
limits cut the scores into slots that do not, so each row falls in one slot,
and every task keeps only the best rows of each slot.  A window begins at its
own slot and runs down through the next ones: its answer is the head of their
merged rows, as far as its lower limit.

Anchors meet all rows in blocks: one matrix product a block, with exact
integer results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.storage import stored
from barlake.session import ship_package

#: Rows and anchors in a block, at most on average, and products that are looked at together.
BLOCK_ROWS, BLOCK_ANCHORS, PRODUCTS = 100_000, 50_000, 1 << 20
LEAST = np.iinfo(np.int64).min


def whole_vector(vector: Column | str, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down to integers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def complete(vector: Column | str) -> Column:
    """False for vectors that are null or empty, or hold null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & (F.size(vector) > 0), F.lit(False))


def _matrix(table: pa.Table) -> np.ndarray:
    return table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _products(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Exact inner products of some anchors at a time with some rows at a time, and which they are."""
    left, right = _matrix(anchors), _matrix(rows)
    # Doubles are exact below 2^53 and much faster than integers.
    exact = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1] < 2**53
    kind, width = np.float64 if exact else np.int64, min(len(right), 8192)
    left, height = left.astype(kind), PRODUCTS // width
    for j in range(0, len(right), width):
        part = right[j : j + width].astype(kind).T
        for i in range(0, len(left), height):
            yield slice(i, i + height), slice(j, j + width), (left[i : i + height] @ part).astype(np.int64)


def _first(rows: np.ndarray, k: int) -> np.ndarray:
    """Of rows (anchor, slot, score, id), the ``k`` with the highest scores in each slot of each anchor; ties by id."""
    rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
    start = np.flatnonzero(new)
    return rows[np.arange(len(rows)) - np.repeat(start, np.diff(np.append(start, len(rows)))) < k]


def _search(k: int, pick: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Keep the first ``k`` rows of every slot among those that ``pick`` finds in a block's products."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        kept, fresh = np.zeros((0, 4), np.int64), []
        if len(anchors) and len(rows):
            left, right = ({c: t[c].to_numpy() for c in ("id", "label")} for t in (anchors, rows))
            limits = np.stack(anchors["limits"].to_numpy()) if "limits" in anchors.column_names else None
            for some, part, scores in _products(anchors, rows):
                a, b, slot = pick(scores, {c: x[some] for c, x in left.items()}, {c: x[part] for c, x in right.items()}, None if limits is None else limits[some])
                fresh.append(np.column_stack([left["id"][some][a], slot, scores[a, b], right["id"][part][b]]))
                if sum(map(len, fresh)) > PRODUCTS:
                    kept, fresh = _first(np.concatenate([kept, *fresh]), k), []
            kept = _first(np.concatenate([kept, *fresh]), k)
        return pa.table({n: kept[:, c] for c, n in enumerate(("anchor_id", "slot", "score", "id"))})

    return search


def _nearest(k: int) -> Callable:
    """Pick what may be among the ``k`` nearest other rows."""

    def pick(scores: np.ndarray, anchors: dict, rows: dict, limits: None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        other = anchors["id"][:, None] != rows["id"]
        least = np.partition(np.where(other, scores, LEAST), -min(k, scores.shape[1]), axis=1)[:, -min(k, scores.shape[1])]
        a, b = np.nonzero(other & (scores >= least[:, None]))
        return a, b, np.zeros(len(a), np.int64)

    return pick


def _in_windows(scores: np.ndarray, anchors: dict, rows: dict, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pick the rows of other labels between the lowest limit (the last) and the highest (the first), with their slots."""
    a, b = np.nonzero((scores <= limits[:, :1]) & (scores >= limits[:, -1:]))
    right = (anchors["label"][a] != rows["label"][b]) & (anchors["id"][a] != rows["id"][b])
    a, b = a[right], b[right]
    return a, b, (scores[a, b][:, None] <= limits[a, :-1]).sum(1)


def _meet(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], by: list[str], search: Callable) -> DataFrame:
    """Let all anchors meet all rows (with equal ``by``) in blocks; every block returns what ``search`` keeps."""
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    groups, parts = math.ceil(sizes[0] / BLOCK_ANCHORS), max(math.ceil(sizes[1] / BLOCK_ROWS), tasks)

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # New names for the columns: cogroup drops those of one side that are also the other's.
    left = anchors.select(*(F.col(c).alias(c) for c in anchors.columns)).withColumn("group", dealt(groups)).withColumn("part", every(parts))
    right = rows.withColumn("part", dealt(parts)).withColumn("group", every(groups))
    block = [*by, "part", "group"]
    return left.groupBy(*block).cogroup(right.groupBy(*block)).applyInArrow(search, "anchor_id long, slot long, score long, id long")


def mine_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """The first ``negatives`` rows of other labels in the window of each positive of each anchor.

    ``anchors`` says which rows are anchors.  A score is the inner product of
    two vectors whose components are multiplied by ``scale`` and rounded down.
    An anchor's positives are the ``positives`` other rows of its label with
    the highest scores; a positive's window holds the scores from
    ``window[0]`` to ``window[1]`` percent of its own, so one with a negative
    score has none.  Equal scores are ordered by key.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Keys and labels are integers,
    each key belongs to one row, and all vectors have one length.  Rows with a
    null key or label, or an incomplete vector (see ``complete``), take no
    part.  Scores must fit in 64 bits.
    """
    ship_package(vectors.sparkSession)
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & complete(vector)
    rows = vectors.where(usable).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole_vector(vector, scale).alias("v"), F.coalesce(anchors, F.lit(False)).alias("anchor")
    )
    rows = stored(rows, "whole-vectors")
    asked, sizes = rows.where("anchor").drop("anchor"), rows.agg(F.count_if("anchor"), F.count("*")).first()
    rows = rows.drop("anchor")
    if not sizes[0]:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    fall = [F.desc("score"), F.asc("id")]
    near = _meet(asked, rows, sizes, ["label"], _search(positives, _nearest(positives)))
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*fall))).where(F.col("place") <= positives)
    # Integer limits: a score s is in the window of p when low * p <= 100 * s <= high * p.
    exact = F.col("score").cast("decimal(20,0)")
    near = near.where("score >= 0").withColumns({"high": F.floor(exact * window[1] / 100).cast("long"), "low": F.ceil(exact * window[0] / 100).cast("long")})
    found = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("high", "low", "score", "id")), asc=False).alias("windows"))
    found = stored(found, "positives")

    highs = F.transform("windows", lambda w: w["high"])
    padded = F.concat(highs, F.array_repeat(F.lit(int(LEAST)), F.lit(positives) - F.size("windows")), F.array(F.array_min(F.transform("windows", lambda w: w["low"]))))
    asked = asked.join(found.select(F.col("anchor_id").alias("id"), padded.alias("limits")), "id")
    best = _meet(asked, rows, sizes, [], _search(negatives, _in_windows)).repartition("anchor_id")
    best = best.withColumn("place", F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(*fall))).where(F.col("place") <= negatives)
    merged = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("fall"), "id"))).alias("merged"))
    each = merged.join(found, "anchor_id").select("anchor_id", "merged", F.explode("windows").alias("w"))
    inside = F.filter("merged", lambda r: (-r["fall"]).between(F.col("w")["low"], F.col("w")["high"]))
    each = each.select("anchor_id", "w", F.posexplode(F.slice(inside, 1, negatives)).alias("place", "r"))
    return each.select(
        "anchor_id",
        F.col("w")["id"].alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("r")["id"].alias("negative_id"),
        F.col("w")["score"].alias("positive_score"),
        (-F.col("r")["fall"]).alias("negative_score"),
    )
