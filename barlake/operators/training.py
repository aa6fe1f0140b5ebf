"""Training the autoencoder across the cluster.

The training sample is drawn by a seeded hash of the key.  The network is
8-6-3-6-8 (ReLU hidden layers, linear output), fitted to reproduce its
standardised input with squared loss and an L2 penalty.  Spark ML has no
multilayer regressor, so training is federated averaging: in each round every
shard runs mini-batch Adam over its own rows for a few passes, and the results
are averaged weighted by row count (McMahan et al., 2017; Kingma and Ba, 2015).  All passes
run in one barrier stage, whose tasks keep their rows and hand each other the
155 weights, their moments and a few counts.  Early stopping watches the mean
reconstruction error of a 10% holdout chosen by key hash.
"""

from __future__ import annotations

import base64
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators import quantiles as Q
from barlake.operators.ranking import global_rank
from barlake.schemas import KEY, LAYERS
from barlake.session import ship_package

LEARNING_RATE = 1e-3
L2 = 1e-4
BATCH = 200
MAX_PASSES = 60
TOLERANCE = 1e-4
PATIENCE = 10
# Tasks of a barrier stage take about a second to hand each other their weights, far longer than a pass.
PASSES_PER_ROUND = 10
HOLDOUT_FRACTION = 0.1
ROWS_PER_SHARD = 20_000
BETA1, BETA2, EPS = 0.9, 0.999, 1e-8

_SHAPES = [(LAYERS[i], LAYERS[i + 1]) for i in range(len(LAYERS) - 1)]


# ---------------------------------------------------------------- sample


def sample_hash(seed: int):
    """Lower-case hex MD5 of 'seed|ticker|yyyy-MM-dd HH:mm:ss|source'."""
    return F.md5(
        F.concat_ws(
            "|",
            F.lit(str(int(seed))),
            F.col("ticker"),
            F.date_format("quote_date", "yyyy-MM-dd HH:mm:ss"),
            F.col("source"),
        )
    )


def _hash_prefix(h):
    """The first 52 bits of a hex hash as a long: exact as a double, ordered like the hash."""
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("long")


def _hashed_keys(curated: DataFrame, seed: int) -> DataFrame:
    return curated.select(*KEY, sample_hash(seed).alias("_h")).withColumn("_p", _hash_prefix(F.col("_h"))).persist()


def training_sample(curated: DataFrame, sample_size: int = 100_000, seed: int = 42) -> DataFrame:
    """The first ``min(sample_size, rows)`` curated rows by hash, with their 1-based rank.

    The cut-off is found as an order statistic of a 52-bit prefix of the
    hash, so only rows at or below it are ever ranked; no task sorts the
    whole table.
    """
    if sample_size < 1:
        raise ValueError("sample_size must be positive")
    hashed = _hashed_keys(curated, seed)
    n = hashed.count()
    candidates = hashed
    if n > sample_size:
        cut = Q.order_statistics(hashed, "_p", [sample_size - 1])[sample_size - 1]
        candidates = hashed.where(F.col("_p") <= F.lit(int(cut)))
    ranked = global_rank(candidates.select(*KEY, "_h"), ["_h", *KEY])
    return ranked.where(F.col("rank") <= sample_size).select(*KEY, "rank")


def sampled_rows(curated: DataFrame, sample_size: int = 100_000, seed: int = 42) -> tuple[DataFrame, int]:
    """The curated rows of :func:`training_sample`, with the sample size.

    Every row whose hash prefix lies below the cut-off is in the sample, so
    the rows are taken by a filter on the hash, not by joining the whole
    table with the sampled keys.  Only keys whose prefix equals the cut-off
    need ranking; different keys rarely share a 52-bit prefix, so the filter
    names them.  Copies of a sampled key all come along, as with a join on
    the key.
    """
    if sample_size < 1:
        raise ValueError("sample_size must be positive")
    hashed = _hashed_keys(curated, seed)
    n = hashed.count()
    if n <= sample_size:
        hashed.unpersist()
        return curated, n
    cut = int(Q.order_statistics(hashed, "_p", [sample_size - 1])[sample_size - 1])
    below = hashed.where(F.col("_p") < F.lit(cut)).count()
    ties = hashed.where(F.col("_p") == F.lit(cut)).groupBy("_h", *KEY).count().orderBy("_h", *KEY).collect()
    types = {f.name: f.dataType for f in curated.schema.fields}
    chosen = []
    for tie in ties:
        if below >= sample_size:
            break
        chosen.append(F.struct(*[F.lit(tie[k]).cast(types[k]).alias(k) for k in KEY]))
        below += tie["count"]
    prefix = _hash_prefix(sample_hash(seed))
    rows = curated.where((prefix < F.lit(cut)) | ((prefix == F.lit(cut)) & F.struct(*[F.col(k) for k in KEY]).isin(chosen)))
    hashed.unpersist()
    return rows, sample_size


# ---------------------------------------------------------------- network maths


def unflatten(theta: np.ndarray):
    ws, bs, i = [], [], 0
    for n_in, n_out in _SHAPES:
        ws.append(theta[i : i + n_in * n_out].reshape(n_in, n_out))
        i += n_in * n_out
        bs.append(theta[i : i + n_out])
        i += n_out
    return ws, bs


def flatten(ws, bs) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in zip(ws, bs)])


def n_params() -> int:
    return sum(a * b + b for a, b in _SHAPES)


def glorot_init(seed: int) -> np.ndarray:
    """Glorot-uniform weights, bound sqrt(6 / (fan_in + fan_out)), for weights and biases."""
    rng = np.random.default_rng(seed)
    ws, bs = [], []
    for n_in, n_out in _SHAPES:
        bound = math.sqrt(6.0 / (n_in + n_out))
        ws.append(rng.uniform(-bound, bound, (n_in, n_out)))
        bs.append(rng.uniform(-bound, bound, n_out))
    return flatten(ws, bs)


def forward(theta: np.ndarray, z: np.ndarray):
    ws, bs = unflatten(theta)
    acts = [z]
    a = z
    for layer, (w, b) in enumerate(zip(ws, bs)):
        a = a @ w + b
        if layer < len(ws) - 1:
            a = np.maximum(a, 0.0)
        acts.append(a)
    return acts


def scores(theta: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Mean squared reconstruction error of each row."""
    out = forward(theta, z)[-1]
    return ((z - out) ** 2).mean(axis=1)


def gradient(theta: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Gradient of 0.5 * sum((out - z)^2) / n + 0.5 * L2 * |W|^2 / n over a batch."""
    ws, _ = unflatten(theta)
    acts = forward(theta, z)
    n = z.shape[0]
    delta = acts[-1] - z
    gws, gbs = [None] * len(ws), [None] * len(ws)
    for layer in range(len(ws) - 1, -1, -1):
        gws[layer] = (acts[layer].T @ delta + L2 * ws[layer]) / n
        gbs[layer] = delta.mean(axis=0)
        if layer > 0:
            delta = (delta @ ws[layer].T) * (acts[layer] > 0)
    return flatten(gws, gbs)


def adam_pass(theta, m, v, t, z, rng):
    """One pass of mini-batch Adam over ``z``; returns theta, m, v, t."""
    order = rng.permutation(z.shape[0])
    for start in range(0, z.shape[0], BATCH):
        batch = z[order[start : start + BATCH]]
        g = gradient(theta, batch)
        t += 1
        m = BETA1 * m + (1 - BETA1) * g
        v = BETA2 * v + (1 - BETA2) * g * g
        lr_t = LEARNING_RATE * math.sqrt(1 - BETA2**t) / (1 - BETA1**t)
        theta = theta - lr_t * m / (np.sqrt(v) + EPS)
    return theta, m, v, t


# ---------------------------------------------------------------- training in one barrier stage


@dataclass
class Round:
    """What one shard brings to a round: counts and errors, then the weights and Adam moments it ended with."""

    shard: int
    rows: int
    steps: int
    hold_rows: int
    hold_error: float
    train_error: float
    values: np.ndarray

    def pack(self) -> str:
        head = [self.shard, self.rows, self.steps, self.hold_rows, self.hold_error, self.train_error]
        return base64.b64encode(np.concatenate([head, self.values.ravel()]).tobytes()).decode()

    @classmethod
    def unpack(cls, text: str) -> Round:
        x = np.frombuffer(base64.b64decode(text))
        return cls(*(int(v) for v in x[:4]), *(float(v) for v in x[4:6]), x[6:].reshape(3, -1))


def _shard_round(shard: int, hold: np.ndarray, fit: np.ndarray, state: np.ndarray, t: int, passes: int, rng) -> Round:
    """Score a shard's holdout with the incoming weights, then train from them for some passes."""
    theta, m, v = state
    hold_error, train_error = (float(scores(theta, z).sum()) if len(z) else 0.0 for z in (hold, fit))
    end = t
    for _ in range(passes if len(fit) else 0):
        theta, m, v, end = adam_pass(theta, m, v, end, fit, rng)
    return Round(shard, len(fit), end - t, len(hold), hold_error, train_error, np.stack([theta, m, v]))


def _holdout_error(rounds: list[Round]) -> float:
    """Mean holdout score of the incoming weights; the training rows' when there is no holdout."""
    n = sum(r.hold_rows for r in rounds)
    if n:
        return sum(r.hold_error for r in rounds) / n
    return sum(r.train_error for r in rounds) / sum(r.rows for r in rounds)


def fit_together(shards: dict[int, tuple[np.ndarray, np.ndarray]], exchange, seed: int, max_passes: int) -> Fit | None:
    """Train on this task's ``shards`` (holdout and training rows), in step with all other tasks.

    ``exchange`` hands the other tasks a text and returns those of all.  Every
    task averages all shards in the same order, so all hold the same weights
    and stop at the same pass, however the shards are dealt to tasks.  None
    when no task has a row to train on.
    """
    state = np.stack([glorot_init(seed), np.zeros(n_params()), np.zeros(n_params())])
    best, best_theta, stale, done, t = math.inf, state[0], 0, 0, 0
    while True:
        passes = min(PASSES_PER_ROUND, max_passes - done) if stale <= PATIENCE else 0
        own = [_shard_round(k, hold, fit, state, t, passes, np.random.default_rng([seed, done, k])) for k, (hold, fit) in shards.items()]
        texts = exchange(" ".join(r.pack() for r in own))
        rounds = sorted((Round.unpack(x) for text in texts for x in text.split()), key=lambda r: r.shard)
        weight = np.array([r.rows for r in rounds], dtype=float)
        if not weight.sum():
            return None
        if done:
            error = _holdout_error(rounds)
            stale = 0 if error < best - TOLERANCE else stale + PASSES_PER_ROUND
            if error < best:
                best, best_theta = error, state[0]
        if not passes or stale > PATIENCE:
            return Fit(best_theta, done, best)
        done, weight = done + passes, weight / weight.sum()
        state = sum(w * r.values for w, r in zip(weight, rounds))
        t += round(sum(w * r.steps for w, r in zip(weight, rounds)))


def _barrier_task(seed: int, max_passes: int):
    """``mapInPandas`` body of the training stage; the first task returns the fit."""

    def run(batches):
        pdf = pd.concat([pd.DataFrame({"shard": [], "hold": [], "order": [], "z": []}), *batches])
        shards = {}
        for shard, part in pdf.sort_values("order").groupby("shard"):
            z, hold = np.stack(part["z"].to_numpy()), part["hold"].to_numpy().astype(bool)
            shards[int(shard)] = z[hold], z[~hold]
        context = BarrierTaskContext.get()
        fit = fit_together(shards, context.allGather, seed, max_passes)
        if fit is not None and context.partitionId() == 0:
            yield pd.DataFrame({"theta": [fit.theta.tolist()], "epochs_run": [fit.epochs_run], "holdout_error": [fit.holdout_error]})

    return run


@dataclass
class Fit:
    theta: np.ndarray
    epochs_run: int
    holdout_error: float

    def weights(self) -> list:
        ws, _ = unflatten(self.theta)
        return [w.tolist() for w in ws]

    def biases(self) -> list:
        _, bs = unflatten(self.theta)
        return [b.tolist() for b in bs]


def standardized(vectors: DataFrame, mean: list[float], scale: list[float]) -> DataFrame:
    """Add ``z``, the standardised vector (x - mean) / scale."""
    return vectors.withColumn(
        "z", F.array(*[(F.col("x")[i] - F.lit(mean[i])) / F.lit(scale[i]) for i in range(8)])
    )


def train(
    vectors: DataFrame,
    mean: list[float],
    scale: list[float],
    seed: int = 42,
    max_passes: int = MAX_PASSES,
    rows_per_shard: int = ROWS_PER_SHARD,
    rows: int | None = None,
) -> Fit:
    """Fit the autoencoder to standardised ``vectors`` (key and ``x``) across shards, in one job.

    All passes run in one barrier stage: its tasks hold their rows and
    exchange weights after every few passes.  The stage needs a free core per task;
    there are never more tasks than cores, and the weights do not depend on
    their number.  ``rows`` is the number of vectors, counted if not given.
    Early stopping keeps the best holdout weights; passes without improvement
    by more than the tolerance count toward the patience.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    seed = int(seed)
    shards = max(1, round((1 - HOLDOUT_FRACTION) * (vectors.count() if rows is None else rows) / rows_per_shard))
    tasks = min(shards, spark.sparkContext.defaultParallelism)
    order = F.xxhash64(F.lit(seed + 1), *KEY)
    data = standardized(vectors, mean, scale).select(
        F.pmod(order, F.lit(shards)).cast("int").alias("shard"),
        (F.pmod(F.xxhash64(F.lit(seed), *KEY), F.lit(1000)) < int(HOLDOUT_FRACTION * 1000)).alias("hold"),
        order.alias("order"),
        "z",
    )
    fitted = data.repartition(tasks, "shard").mapInPandas(
        _barrier_task(seed, max_passes), "theta array<double>, epochs_run int, holdout_error double", barrier=True
    ).collect()
    if not fitted:
        raise ValueError("no rows to train on")
    return Fit(np.array(fitted[0]["theta"]), fitted[0]["epochs_run"], fitted[0]["holdout_error"])
