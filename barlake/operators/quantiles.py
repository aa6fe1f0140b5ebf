"""Exact and approximate order statistics without gathering a column in one place.

``percentile`` keeps every value of a group in one aggregation buffer, which
does not hold for billions of scores.  :func:`order_statistics` instead
encloses each wanted rank between estimates from ``percentile_approx`` (a
merged summary of bounded size), counts exactly what lies below them, and
repeats inside the enclosed band until an estimate is the value itself.  A
pass is two aggregates without a shuffle of rows; only estimates and counts
reach the driver, however often a value repeats.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accuracy of each pass: rank error at most 1 / ACCURACY of the band.
ACCURACY = 10_000


def order_statistics(values: DataFrame, column: str, ranks: list[int], n: int | None = None) -> dict[int, float]:
    """Values at the given 0-based ranks of ``column`` sorted ascending.

    Nulls are ignored; ``n`` is the number of other values, counted if not
    given.  Ranks outside ``[0, n)`` raise ``ValueError``.  The caller should
    pass a persisted or cheap input: each pass re-reads it.
    """
    v = F.col(column).cast("double")
    wanted = sorted(set(int(r) for r in ranks))
    if n is None:
        n = values.where(v.isNotNull()).count()
    if wanted and not 0 <= wanted[0] <= wanted[-1] < n:
        raise ValueError(f"ranks {wanted} are out of range (n = {n})")
    found: dict[int, float] = {}
    # Per rank: exclusive bounds of its band, and the values up to either end.
    bands = {r: (None, None, 0, n) for r in wanted}
    while bands:
        estimates = []
        for r, (low, high, below, upto) in bands.items():
            inside = v.isNotNull()
            if low is not None:
                inside = inside & (v > F.lit(low))
            if high is not None:
                inside = inside & (v < F.lit(high))
            place = (r - below + 0.5) / (upto - below)
            around = [min(max(place + d / ACCURACY, 0.0), 1.0) for d in (-3, 0, 3)]
            estimates.append(F.percentile_approx(F.when(inside, v), F.array(*map(F.lit, around)), ACCURACY))
        pivots = [sorted(set(p)) for p in values.agg(*[e.alias(f"p{i}") for i, e in enumerate(estimates)]).first()]
        distinct = sorted({p for ps in pivots for p in ps})
        counts = values.agg(
            *[F.count_if(v < F.lit(p)).alias(f"less{i}") for i, p in enumerate(distinct)],
            *[F.count_if(v <= F.lit(p)).alias(f"upto{i}") for i, p in enumerate(distinct)],
        ).first()
        ends = dict(zip(distinct, zip(counts[: len(distinct)], counts[len(distinct) :])))
        for (r, (low, high, below, upto)), ps in zip(list(bands.items()), pivots):
            for p in ps:
                less, reached = ends[p]
                if less <= r < reached:
                    found[r] = p
                    del bands[r]
                    break
                if r < less:
                    high, upto = p, less
                    break
                low, below = p, reached
            if r in bands:
                bands[r] = (low, high, below, upto)
    return found


def interpolated_quantile(values: DataFrame, column: str, q: float, n: int | None = None) -> float | None:
    """The linearly interpolated ``q`` quantile of ``column`` (NumPy's default).

    With the values sorted as e_0..e_(n-1) and h = q (n - 1), the result is
    e_floor(h) + (h - floor(h)) (e_ceil(h) - e_floor(h)).  None when empty.
    """
    if n is None:
        n = values.where(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    h = q * (n - 1)
    f, c = math.floor(h), math.ceil(h)
    stats = order_statistics(values, column, [f, c], n)
    a, b = stats[f], stats[c]
    return a + (h - f) * (b - a)
