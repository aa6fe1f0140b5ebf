"""Model jobs: fit a new version, save and reload it, retrain and rescore."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators import model as M
from barlake.operators import quantiles as Q
from barlake.operators import training as TR
from barlake.plans.hot_ingest import serve
from barlake.plans.lake import apply_anomaly_model
from barlake.schemas import KEY, MODEL, MODEL_FEATURES
from barlake.session import stored
from barlake.sources import store as S


@dataclass
class FitResult:
    model_row: DataFrame  # the saved version, read back
    error_profile: DataFrame
    sample: DataFrame  # the sampled curated rows
    fit: TR.Fit
    curated: DataFrame | None = None  # the documents rescored with it


def model_row(spark, model: M.Model) -> DataFrame:
    """A model as a one-row DataFrame in the model table's schema."""
    return spark.createDataFrame(
        [
            (
                model.version,
                list(model.features),
                list(model.mean),
                list(model.scale),
                model.weights,
                model.biases,
                float(model.threshold),
                float(model.contamination),
                model.trained_at,
                int(model.training_size),
            )
        ],
        MODEL,
    )


def error_profile(errors: DataFrame, threshold: float) -> DataFrame:
    """Rows, mean, interpolated median, maximum and count strictly above ``threshold``."""
    n = errors.count()
    median = Q.interpolated_quantile(errors, "score", 0.5, n) if n else None
    return errors.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_error"),
        F.lit(median).cast("double").alias("median_error"),
        F.max("score").alias("max_error"),
        F.count_if(F.col("score") > F.lit(threshold)).alias("above_threshold"),
    )


def fit_anomaly_model(
    curated: DataFrame,
    models: DataFrame,
    root: str,
    trained_at,
    sample_size: int = 100_000,
    contamination: float = 0.01,
    seed: int = 42,
) -> FitResult:
    """Sample, fit the scaler and network, set the threshold, save a new version."""
    if not 0.0 < contamination < 1.0:
        raise ValueError("contamination must lie in (0, 1)")
    spark = curated.sparkSession
    sample, rows = TR.sampled_rows(curated, sample_size, seed)
    vectors = stored(M.model_features(sample), "training-vectors")
    mean, scale = M.scaler_values(M.fit_scaler(vectors))
    fit = TR.train(vectors, mean, scale, seed, rows=rows)
    weights, biases = fit.weights(), fit.biases()
    errors = stored(M.with_score(vectors, mean, scale, weights, biases).select("score"), "errors")
    fitted = errors.count()
    threshold = Q.interpolated_quantile(errors, "score", 1.0 - contamination, fitted)
    last = S.known_models(models, root).agg(F.max("version")).first()[0]
    version = int(last or 0) + 1
    model = M.Model(
        version=version,
        features=list(MODEL_FEATURES),
        mean=mean,
        scale=scale,
        weights=weights,
        biases=biases,
        threshold=float(threshold),
        contamination=float(contamination),
        trained_at=trained_at,
        training_size=fitted,
    ).validate()
    S.save_model(model_row(spark, model), root)
    saved = S.load_models(spark, root).where(F.col("version") == version)
    return FitResult(saved, error_profile(errors, threshold), sample, fit)


def save_and_reload(models: DataFrame, root: str, version: int | None = None) -> DataFrame:
    """Save the chosen version as a versioned unit under ``root`` and read it back."""
    chosen = M.select_model(models, version)
    row = models.where(F.col("version") == chosen.version).select(*MODEL.fieldNames())
    S.save_model(row, root)
    return S.load_models(models.sparkSession, root).where(F.col("version") == chosen.version)


def retrain_and_rescore(curated: DataFrame, models: DataFrame, root: str, run_at, **fit_args) -> tuple[DataFrame, FitResult]:
    """Fit a new version, then score every curated row with it.

    Stores under ``root`` the curated documents with their new anomaly block,
    the error profile of the fit and the scoring summary, each as a new snapshot.
    """
    result = fit_anomaly_model(curated, models, root, run_at, **fit_args)
    model = M.Model.from_row(result.model_row.first())
    scoring = apply_anomaly_model(S.curated_documents(curated, run_at), model, run_at, root)
    S.write_snapshot(result.error_profile, root, "error_profile")
    S.write_snapshot(scoring.reports["summary"], root, "scoring_summary")
    result.curated = scoring.reports["patched"]
    flags = scoring.output.select(*KEY, "score", "is_anomaly", "threshold", F.lit(model.version).cast("long").alias("version"))
    return flags, result


def retrain_and_serve(curated: DataFrame, models: DataFrame, posts: DataFrame, root: str, run_at, **fit_args) -> DataFrame:
    """Roll out a new version: fit, rescore curated, ingest ``posts``; the curated table as stored afterwards.

    Each run keeps its archives, rejects and 'ingest' rows in a folder named
    by the version.  Rows without a model vector have null scores and version.
    """
    flags, result = retrain_and_rescore(curated, models, root, run_at, **fit_args)
    model = M.Model.from_row(result.model_row.first())
    scores = ["score", "is_anomaly", "threshold"]
    pushed = serve(posts, curated, model, "snapshot", f"{root.rstrip('/')}/serving/version={model.version}").upserts
    rows = S.with_flat_columns(result.curated).select("*", "anomaly.*").select(*KEY, "close", "volume", *scores)
    rows = S.unseen(rows, pushed).unionByName(pushed.select(*rows.columns))
    rows = rows.withColumn("version", F.when(F.col("score").isNotNull(), F.lit(model.version).cast("long")))
    path = S.write_snapshot(rows, root, "curated_served")
    return curated.sparkSession.read.schema(rows.schema).parquet(path)
