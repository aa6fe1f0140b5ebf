"""The anomaly model: feature vectors, standardisation, reconstruction scores.

A model version is one row of the model table: feature order, per-feature
mean and scale, the weights and biases of an 8-6-3-6-8 autoencoder and the
anomaly threshold.  It has a fixed, small size (155 parameters), so it is
read to the driver once and compiled into the plan as literals: scoring is a
chain of arithmetic projections inside whole-stage code generation, with no
Python worker and no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.schemas import KEY, LAYERS, MODEL_FEATURES


@dataclass(frozen=True)
class Model:
    """One model version, as read from the model table."""

    version: int
    features: list
    mean: list
    scale: list
    weights: list  # weights[l][i][j]: input i of layer l to output j
    biases: list  # biases[l][j]
    threshold: float
    contamination: float
    trained_at: object
    training_size: int

    def validate(self) -> "Model":
        if list(self.features) != MODEL_FEATURES:
            raise ValueError(f"model {self.version}: unexpected feature order {self.features}")
        if len(self.mean) != 8 or len(self.scale) != 8:
            raise ValueError(f"model {self.version}: scaler must have 8 values")
        if len(self.weights) != len(LAYERS) - 1 or len(self.biases) != len(LAYERS) - 1:
            raise ValueError(f"model {self.version}: expected {len(LAYERS) - 1} layers")
        for layer, (w, b) in enumerate(zip(self.weights, self.biases)):
            n_in, n_out = LAYERS[layer], LAYERS[layer + 1]
            if len(w) != n_in or any(len(row) != n_out for row in w) or len(b) != n_out:
                raise ValueError(f"model {self.version}: layer {layer} is not {n_in}x{n_out}")
        return self

    @staticmethod
    def from_row(row) -> "Model":
        d = row.asDict(recursive=True)
        return Model(
            version=int(d["version"]),
            features=list(d["features"]),
            mean=[float(x) for x in d["mean"]],
            scale=[float(x) for x in d["scale"]],
            weights=[[[float(x) for x in r] for r in w] for w in d["weights"]],
            biases=[[float(x) for x in b] for b in d["biases"]],
            threshold=float(d["threshold"]),
            contamination=float(d["contamination"]),
            trained_at=d["trained_at"],
            training_size=int(d["training_size"]),
        ).validate()


def select_model(models: DataFrame, version: int | None = None) -> Model:
    """The requested version, or the current one: latest ``trained_at``, then highest version.

    A missing model is an error, never an empty result.
    """
    if version is not None:
        rows = models.where(F.col("version") == F.lit(version)).limit(1).collect()
    else:
        rows = models.orderBy(F.desc("trained_at"), F.desc("version")).limit(1).collect()
    if not rows:
        raise LookupError("no anomaly model" + (f" with version {version}" if version is not None else ""))
    return Model.from_row(rows[0])


def has_vector() -> Column:
    """Whether a feature row has a model vector: both averages are non-zero."""
    return (F.col("ma_5") != 0) & (F.col("ma_20") != 0)


def model_vector(df: DataFrame) -> Column:
    """The scale-free eight-value vector, in the model's feature order."""
    ma20 = F.col("ma_20")
    return F.array(
        F.col("daily_return"),
        F.col("volatility_20"),
        F.col("rsi_14") / F.lit(100.0),
        F.col("volume_ratio"),
        F.col("hl_range"),
        F.col("gap"),
        F.col("ma_5") / ma20,
        F.col("close") / ma20,
    )


def model_features(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Key and vector ``x`` for every feature row whose two averages are non-zero."""
    keep = keep or []
    return features.where(has_vector()).select(
        *KEY, *[c for c in keep if c not in KEY], model_vector(features).alias("x")
    )


def fit_scaler(vectors: DataFrame, x: str = "x") -> DataFrame:
    """Per position: mean and population standard deviation (1.0 when it is 0)."""
    aggs = []
    for p in range(8):
        v = F.col(x)[p]
        aggs += [F.avg(v).alias(f"m{p}"), F.stddev_pop(v).alias(f"s{p}")]
    stats = vectors.agg(*aggs)
    rows = [
        F.struct(
            F.lit(p + 1).alias("position"),
            F.lit(MODEL_FEATURES[p]).alias("feature"),
            F.col(f"m{p}").alias("mean"),
            F.when(F.col(f"s{p}") == 0, F.lit(1.0)).otherwise(F.col(f"s{p}")).alias("scale"),
        )
        for p in range(8)
    ]
    return stats.select(F.inline(F.array(*rows)))


def scaler_values(scaler: DataFrame) -> tuple[list[float], list[float]]:
    """Mean and scale lists from a fitted scaler (eight rows)."""
    rows = sorted(scaler.collect(), key=lambda r: r["position"])
    return [float(r["mean"]) for r in rows], [float(r["scale"]) for r in rows]


def _dense(inputs: list[Column], w: list[list[float]], b: list[float], relu: bool) -> list[Column]:
    outs = []
    for j in range(len(b)):
        acc = None
        for i, a in enumerate(inputs):
            term = a * F.lit(w[i][j])
            acc = term if acc is None else acc + term
        acc = acc + F.lit(b[j])
        outs.append(F.greatest(acc, F.lit(0.0)) if relu else acc)
    return outs


def with_score(
    vectors: DataFrame,
    mean: list[float],
    scale: list[float],
    weights: list,
    biases: list,
    x: str = "x",
    out: str = "score",
    detail: str | None = None,
) -> DataFrame:
    """Add the reconstruction score of vector column ``x``.

    ``detail`` names a column for what the score compares: the standardised
    vector ``z`` and the network's ``output``.

    z = (x - mean) / scale; each hidden layer is max(0, a W + b), the output
    layer linear; the score is the mean of (z - output)^2 over the eight
    positions.  Each layer is its own projection over the previous layer's
    columns, and the result leaves through a one-element generator, so a
    filter on the score is evaluated above it rather than being rewritten
    into one expression that repeats every layer inside the next.
    """
    base = vectors.columns
    zcols = [f"_z{i}" for i in range(8)]
    df = vectors.select(
        "*", *[((F.col(x)[i] - F.lit(mean[i])) / F.lit(scale[i])).alias(zcols[i]) for i in range(8)]
    )
    prev = zcols
    n_layers = len(weights)
    for layer in range(n_layers):
        names = [f"_a{layer + 1}_{j}" for j in range(len(biases[layer]))]
        outs = _dense([F.col(c) for c in prev], weights[layer], biases[layer], relu=layer < n_layers - 1)
        df = df.select(*base, *zcols, *[o.alias(n) for o, n in zip(outs, names)])
        prev = names
    err = None
    for i in range(8):
        d = F.col(zcols[i]) - F.col(prev[i])
        sq = d * d
        err = sq if err is None else err + sq
    compared = [F.struct(F.array(*zcols).alias("z"), F.array(*prev).alias("output")).alias(detail)] if detail else []
    scored = df.select(*base, (err / F.lit(8.0)).alias(out), *compared)
    return scored.select(F.inline(F.array(F.struct(*scored.columns))))


def score_with_model(vectors: DataFrame, model: Model, x: str = "x", out: str = "score", detail: str | None = None) -> DataFrame:
    return with_score(vectors, model.mean, model.scale, model.weights, model.biases, x=x, out=out, detail=detail)


def flag(scored: DataFrame, model: Model, scored_at) -> DataFrame:
    """Add threshold, is_anomaly (strictly above the threshold) and scored_at."""
    return scored.select(
        "*",
        F.lit(model.threshold).alias("threshold"),
        (F.col("score") > F.lit(model.threshold)).alias("is_anomaly"),
        F.lit(scored_at).cast("timestamp").alias("scored_at"),
    )


def score_in_place(features: DataFrame, model: Model, scored_at, selected: Column | None = None) -> DataFrame:
    """Add score, is_anomaly, threshold and scored_at to every row of ``features``.

    A row is scored when ``selected`` holds and both averages are non-zero;
    the four columns are null on other rows.  The rows are neither filtered
    nor joined back, so tables keep their partitioning and no shuffle is
    needed to put scores beside the rows they came from.
    """
    valid = has_vector() if selected is None else selected & has_vector()
    x = F.when(valid, model_vector(features))
    scored = score_with_model(features.withColumn("_x", x), model, x="_x")
    on = F.col("score").isNotNull()
    return scored.select(
        *features.columns,
        "score",
        F.when(on, F.col("score") > F.lit(model.threshold)).alias("is_anomaly"),
        F.when(on, F.lit(model.threshold)).alias("threshold"),
        F.when(on, F.lit(scored_at).cast("timestamp")).alias("scored_at"),
    )


def anomaly_struct() -> Column:
    return F.struct(
        F.col("score").alias("score"),
        F.col("is_anomaly").alias("is_anomaly"),
        F.col("threshold").alias("threshold"),
        F.col("scored_at").alias("scored_at"),
    )
