"""The anomaly threshold after every load, without reading earlier errors again.

Each load leaves a sketch of its reconstruction errors: a summary of bounded
size from which quantiles can be estimated, and which merges with those of
other loads.  Merged sketches give the threshold after any load.  Where it must
be exact, they tell between which errors it lies; one pass counts the errors
outside, and only those inside are looked at further.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators import quantiles as Q
from barlake.sources import store as S

#: Size of a sketch; estimated ranks are off by about 2.3 / SKETCH of all errors.
SKETCH = 4096
LAYOUT = "load timestamp, errors bigint, sketch binary"


def keep_sketches(scored: DataFrame, root: str, load: str = "load") -> DataFrame:
    """Append a sketch of ``score`` for each load in ``scored``; all sketches kept under ``root``."""
    path = f"{root.rstrip('/')}/error_sketches"
    each = scored.where(F.col("score").isNotNull()).groupBy(F.col(load).cast("timestamp").alias("load"))
    S.append(each.agg(F.count(F.lit(1)).alias("errors"), F.kll_sketch_agg_double("score", F.lit(SKETCH)).alias("sketch")), path)
    return S.read_or_empty(scored.sparkSession, path, LAYOUT)


def running_thresholds(sketches: DataFrame, contamination: float = 0.01) -> DataFrame:
    """Per load, in order: its errors, all errors so far, and the estimated threshold over them.

    Errors without a load count as there from the start.
    """
    # One row a load: few enough to be merged in one place.
    so_far = Window.orderBy(F.asc_nulls_first("load")).rowsBetween(Window.unboundedPreceding, 0)
    loads = sketches.groupBy("load").agg(F.sum("errors").alias("errors"), F.kll_merge_agg_double("sketch").alias("sketch"))
    merged = loads.select("load", "errors", F.sum("errors").over(so_far).alias("all_errors"), F.kll_merge_agg_double("sketch").over(so_far).alias("merged"))
    return merged.select("load", "errors", "all_errors", F.kll_sketch_get_quantile_double("merged", F.lit(1.0 - contamination)).alias("threshold"))


def exact_threshold(sketches: DataFrame, errors: DataFrame, contamination: float = 0.01) -> float | None:
    """The interpolated (1 - contamination) quantile of ``score`` in ``errors``, which the sketches summarise; None without errors."""
    merged = sketches.agg(F.sum("errors").alias("n"), F.kll_merge_agg_double("sketch").alias("s"))
    n = merged.first()["n"] or 0
    if not n:
        return None
    h, margin = (1.0 - contamination) * (n - 1), 4 / SKETCH
    ranks = math.floor(h), math.ceil(h)
    while True:
        ends = [min(max(r / n + d, 0.0), 1.0) for r, d in zip(ranks, (-margin, margin))]
        low, high = merged.select(*(F.kll_sketch_get_quantile_double("s", F.lit(e)) for e in ends)).first()
        below, reached = errors.agg(F.count_if(F.col("score") < low), F.count_if(F.col("score") <= high)).first()
        if below <= ranks[0] and ranks[1] < reached:
            break
        margin *= 4
    inside = errors.where(F.col("score").between(low, high))
    found = Q.order_statistics(inside, "score", [r - below for r in ranks], reached - below)
    a, b = (found[r - below] for r in ranks)
    return a + (h - ranks[0]) * (b - a)
