"""Named queries over a lake folder: each takes ``(spark, base, **parameters)``.

``base`` is a folder holding the landed tables as Parquet (``csv_quotes``,
``api_payloads``, ``hot_posts``, ``staged_quotes``, ``model_versions``,
``raw_objects``).  Every query returns a DataFrame whose work grows with
those tables.  Jobs that write (staging loads, curated inserts, model
saves) write under a fresh folder of the session's checkpoint storage unless
a ``root`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import anomalies as A
from barlake.operators import cleaning as C
from barlake.operators import histories as HI
from barlake.operators import hot as H
from barlake.operators import indicators as I
from barlake.operators import model as M
from barlake.operators import quantiles as Q
from barlake.operators import reports as R
from barlake.operators import studies as ST
from barlake.functions.text import normalize_ticker_list
from barlake.schemas import CURATED, KEY
from barlake.operators import training as TR
from barlake.plans import hot_ingest as hot_plan
from barlake.plans import hourly as hourly_plan
from barlake.plans import lake as lake_plan
from barlake.plans import models as model_plan
from barlake.plans import restatement as restatement_plan
from barlake.plans import thresholds as threshold_plan
from barlake.plans import upkeep as upkeep_plan
from barlake.session import run_time, scratch_path, stored
from barlake.sources import envelopes as E
from barlake.sources import store as S
from barlake.sources import tables as T
from barlake.sources.pages import PagedStaging
from barlake.streaming.api_refresh import ApiRefresh
from barlake.streaming.hot_stream import HotStream

# ---------------------------------------------------------------- inputs


def _cleaning(spark: SparkSession, base: str, sources: str = "both") -> C.Cleaning:
    chosen = C.select_sources(sources)
    csv = T.csv_quotes(spark, base) if "dataset" in chosen else None
    api = E.flatten_envelopes(T.api_payloads(spark, base)) if "api" in chosen else None
    return C.Cleaning(csv, api)


def _curated(spark: SparkSession, base: str) -> DataFrame:
    """Curated rows: the feature rows of the staging table."""
    return I.technical_features(T.staged_quotes(spark, base))


def _scored(spark: SparkSession, base: str, version=None, tickers=None, keep=None) -> tuple[DataFrame, M.Model]:
    """Reconstruction scores of curated rows (optionally some tickers) under a model.

    ``keep`` names curated columns carried beside the score.
    """
    model = M.select_model(T.model_versions(spark, base), version)
    curated = _curated(spark, base)
    wanted = normalize_ticker_list(tickers)
    if wanted is not None:
        curated = curated.where(F.col("ticker").isin(*wanted)) if wanted else curated.limit(0)
    vectors = M.model_features(curated, keep)
    return M.score_with_model(vectors, model), model


def _flags(spark, base, version=None, tickers=None, scored_at=None, keep=None):
    scored, model = _scored(spark, base, version, tickers, keep)
    return M.flag(scored.select(*KEY, *(keep or []), "score"), model, run_time(scored_at)), model


# ---------------------------------------------------------------- cleaning


def conform_schema(spark: SparkSession, base: str) -> DataFrame:
    """CSV rows and API records under the seven target names, values as text."""
    return C.conformed_view(_cleaning(spark, base).conformed)


def drop_incomplete(spark: SparkSession, base: str) -> DataFrame:
    return C.stage_columns(_cleaning(spark, base).labelled, "missing")


def coerce_types(spark: SparkSession, base: str) -> DataFrame:
    return C.stage_columns(_cleaning(spark, base).labelled, "typing")


def filter_positive_prices(spark: SparkSession, base: str) -> DataFrame:
    return C.stage_columns(_cleaning(spark, base).labelled, "price")


def filter_ohlc_consistent(spark: SparkSession, base: str) -> DataFrame:
    return C.stage_columns(_cleaning(spark, base).labelled, "ohlc")


def dedup_quotes(spark: SparkSession, base: str) -> DataFrame:
    return _cleaning(spark, base).clean.select(
        "origin_key", "position", "ticker", "quote_date", "open", "high", "low", "close", "volume", "source"
    )


def _audited(spark: SparkSession, base: str, root: str) -> C.Cleaning:
    """Both feeds cleaned, with the funnel and every rejected row kept under ``root``."""
    cleaning = C.Cleaning(T.csv_quotes(spark, base), E.flatten_envelopes(T.api_payloads(spark, base)), parse_once=True)
    lake_plan.keep_reports({"funnel": cleaning.funnel()}, root, ["funnel"])
    S.append(cleaning.quarantine(), f"{root.rstrip('/')}/quarantine", ["source", "rule"])
    return cleaning


def clean_quotes(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Typed, deduplicated quotes; the funnel and the rejected rows are kept under ``root``."""
    return _audited(spark, base, root or scratch_path(spark, "cleaning")).clean


def union_sources(spark: SparkSession, base: str, sources: str = "both") -> DataFrame:
    """Each chosen feed cleaned on its own, then concatenated."""
    parts = [_cleaning(spark, base, s).clean for s in C.select_sources(sources)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_funnel(spark: SparkSession, base: str) -> DataFrame:
    return _cleaning(spark, base).funnel()


def normalize_tickers(spark: SparkSession, base: str) -> DataFrame:
    return C.normalized_names(T.csv_quotes(spark, base))


def rejected_rows_quarantine(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every rejected raw row with the first rule it failed, as kept under ``root`` beside staging."""
    root = root or scratch_path(spark, "cleaning")
    layout = _audited(spark, base, root).quarantine().schema
    return spark.read.schema(layout).parquet(f"{root.rstrip('/')}/quarantine").select(*layout.fieldNames())


def staging_quarantine_profile(spark: SparkSession, base: str, profiled_at=None, root=None) -> DataFrame:
    """Every distinct text at fault among the rejected rows, counted, and kept under ``root`` for later loads."""
    cleaning = C.Cleaning(T.csv_quotes(spark, base), E.flatten_envelopes(T.api_payloads(spark, base)), parse_once=True)
    profile = cleaning.fault_profile().select(
        "source", "rule", "field", "text", "rows", "rule_rows", F.lit(run_time(profiled_at)).cast("timestamp").alias("profiled_at")
    )
    path = S.write_snapshot(profile, root or scratch_path(spark, "quarantine"), "quarantine_profile")
    return spark.read.schema(profile.schema).parquet(path)


def csv_file_audit(spark: SparkSession, base: str) -> DataFrame:
    c = _cleaning(spark, base, "dataset")
    per = c.per_origin().where(F.col("source") == "dataset")
    return per.select(
        F.col("origin_key").alias("file_key"), "rows", "kept", "missing", "typing", "price", "ohlc", "duplicate"
    )


def api_payload_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per API object: parse status, records held, records kept, and an identical earlier body."""
    payloads = T.api_payloads(spark, base)
    parsed = E.parsed_payloads(payloads).select(
        "object_key",
        "status",
        F.when(F.col("status") == "invalid_json", F.lit(0))
        .otherwise(F.coalesce(F.size("env.records"), F.lit(0)))
        .cast("long")
        .alias("records"),
        F.sha2("body", 256).alias("_h"),
        F.length("body").alias("_n"),
    )
    c = _cleaning(spark, base, "api")
    kept = c.clean.groupBy(F.col("origin_key").alias("object_key")).agg(F.count(F.lit(1)).alias("kept"))
    first = parsed.groupBy("_h", "_n").agg(F.min("object_key").alias("_k1"))
    second = (
        parsed.join(first, ["_h", "_n"])
        .where(F.col("object_key") != F.col("_k1"))
        .groupBy("_h", "_n")
        .agg(F.min("object_key").alias("_k2"))
    )
    same = first.join(second, ["_h", "_n"], "left")
    return (
        parsed.join(same, ["_h", "_n"], "left")
        .join(kept, "object_key", "left")
        .select(
            "object_key",
            "status",
            "records",
            F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
            F.when(F.col("object_key") == F.col("_k1"), F.col("_k2")).otherwise(F.col("_k1")).alias("same_body_as"),
        )
    )


def conflicting_raw_bars(spark: SparkSession, base: str) -> DataFrame:
    return _cleaning(spark, base).conflicts()


def scan_api_envelopes(spark: SparkSession, base: str) -> DataFrame:
    return E.flatten_envelopes(T.api_payloads(spark, base))


# ---------------------------------------------------------------- indicators


def _indicator(name):
    def query(spark: SparkSession, base: str) -> DataFrame:
        return I.indicator(T.staged_quotes(spark, base), name)

    query.__name__ = name
    query.__doc__ = f"The {name} indicator for every staged row."
    return query


daily_return = _indicator("daily_return")
ma_5 = _indicator("ma_5")
ma_20 = _indicator("ma_20")
volatility_20 = _indicator("volatility_20")
rsi_14 = _indicator("rsi_14")
volume_ratio = _indicator("volume_ratio")
hl_range = _indicator("hl_range")
gap = _indicator("gap")


def technical_features(spark: SparkSession, base: str) -> DataFrame:
    return _curated(spark, base)


def filter_complete_features(spark: SparkSession, base: str) -> DataFrame:
    return I.feature_marks(T.staged_quotes(spark, base))


def feature_funnel(spark: SparkSession, base: str) -> DataFrame:
    return I.feature_funnel(T.staged_quotes(spark, base))


def most_volatile_days(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return R.most_volatile_days(_curated(spark, base), k)


# ---------------------------------------------------------------- staging and curated reads


def staging_rows_by_source(spark: SparkSession, base: str) -> DataFrame:
    return R.staging_rows_by_source(T.staged_quotes(spark, base))


def staging_profile(spark: SparkSession, base: str) -> DataFrame:
    return R.staging_profile(T.staged_quotes(spark, base))


def staging_read(spark: SparkSession, base: str, tickers=None) -> DataFrame:
    return R.staging_read(T.staged_quotes(spark, base), tickers)


def staging_page(spark, base, ticker=None, source=None, limit: int = 50, offset: int = 0) -> DataFrame:
    return R.staging_page(T.staged_quotes(spark, base), ticker, source, limit, offset)


def staging_first_days(spark, base, limit: int = 50, root=None) -> DataFrame:
    """The last page of staging, which holds its oldest rows, read from a copy laid out for paging."""
    pages = PagedStaging(spark, root or scratch_path(spark, "staging-pages")).build(T.staged_quotes(spark, base))
    return pages.page(limit=limit, offset=max(pages.count() - limit, 0))


def curated_documents(spark: SparkSession, base: str, computed_at=None) -> DataFrame:
    return S.curated_documents(_curated(spark, base), run_time(computed_at))


def curated_profile(spark: SparkSession, base: str) -> DataFrame:
    return R.curated_profile(_curated(spark, base))


def approx_curated_profile(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_curated_profile(_curated(spark, base))


def latest_quote(spark: SparkSession, base: str) -> DataFrame:
    return R.latest_quote(_curated(spark, base))


def recent_history(spark: SparkSession, base: str) -> DataFrame:
    return R.recent_history(_curated(spark, base))


# ---------------------------------------------------------------- model and scores


def model_features(spark: SparkSession, base: str) -> DataFrame:
    return M.model_features(_curated(spark, base))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    return M.fit_scaler(M.model_features(_curated(spark, base)))


def reconstruction_score(spark: SparkSession, base: str, version=None) -> DataFrame:
    scored, _ = _scored(spark, base, version)
    return scored.select(*KEY, "score")


def flag_anomalies(spark, base, version=None, tickers=None, scored_at=None) -> DataFrame:
    flags, _ = _flags(spark, base, version, tickers, scored_at)
    return flags.select(*KEY, "score", "is_anomaly", "threshold", "scored_at")


def anomaly_threshold(spark: SparkSession, base: str, contamination: float = 0.01, version=None) -> DataFrame:
    """The (1 - contamination) quantile of all reconstruction errors, interpolated."""
    if not 0.0 < contamination < 1.0:
        raise ValueError("contamination must lie in (0, 1)")
    scored, _ = _scored(spark, base, version)
    errors = S_cached(scored.select("score"))
    n = errors.count()
    threshold = Q.interpolated_quantile(errors, "score", 1.0 - contamination, n)
    return errors.agg(
        F.count(F.lit(1)).alias("n"),
        F.lit(float(contamination)).alias("contamination"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.count_if(F.col("score") > F.lit(threshold)).alias("above"),
    )


def approx_anomaly_threshold(spark, base, contamination: float = 0.01, version=None) -> DataFrame:
    """One-pass estimate of the threshold quantile (rank error under 0.0001 n)."""
    scored, _ = _scored(spark, base, version)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.lit(float(contamination)).alias("contamination"),
        F.percentile_approx("score", 1.0 - contamination, 10_000).alias("threshold"),
    )


def error_profile(spark: SparkSession, base: str, version=None) -> DataFrame:
    scored, model = _scored(spark, base, version)
    errors = S_cached(scored.select("score"))
    n = errors.count()
    median = Q.interpolated_quantile(errors, "score", 0.5, n)
    return errors.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_error"),
        F.lit(median).cast("double").alias("median_error"),
        F.max("score").alias("max_error"),
        F.count_if(F.col("score") > F.lit(model.threshold)).alias("above_threshold"),
    )


def scoring_summary(spark, base, version=None, tickers=None, scored_at=None) -> DataFrame:
    flags, _ = _flags(spark, base, version, tickers, scored_at)
    return R.scoring_summary(flags)


def top_anomalies(spark: SparkSession, base: str, k: int = 10, version=None) -> DataFrame:
    flags, _ = _flags(spark, base, version, keep=["daily_return", "volume_ratio"])
    return R.top_anomalies(flags, k=k)


def top_anomalous_tickers(spark: SparkSession, base: str, k: int = 10, version=None) -> DataFrame:
    flags, _ = _flags(spark, base, version)
    return R.top_anomalous_tickers(flags, k)


def curated_stats(spark: SparkSession, base: str, tickers_scored=None) -> DataFrame:
    model = M.select_model(T.model_versions(spark, base))
    return R.curated_stats(M.score_in_place(_curated(spark, base), model, None, lake_plan.selected_tickers(tickers_scored)))


def curated_page(spark, base, ticker=None, anomalies_only: bool = False, limit: int = 50) -> DataFrame:
    rows, _ = _flags(spark, base, tickers=None if ticker is None else [ticker], keep=["close", "volume"])
    return R.curated_page(rows, ticker, anomalies_only, limit)


def curated_set_anomaly(spark, base, tickers=None, scored_at=None, root=None) -> DataFrame:
    """Curated documents with the anomaly block of the scored ones replaced, as stored under ``root``."""
    docs = S.curated_documents(_curated(spark, base), run_time(None))
    model, root = M.select_model(T.model_versions(spark, base)), root or scratch_path(spark, "scoring")
    return lake_plan.apply_anomaly_model(docs, model, run_time(scored_at), root, tickers).reports["patched"].select(*KEY, "anomaly")


def market_stress_days(spark: SparkSession, base: str) -> DataFrame:
    """How many shares were flagged on each trading day, and how the market moved."""
    flags, _ = _flags(spark, base, keep=["daily_return"])
    return ST.market_stress_days(flags)


def anomaly_event_study(spark: SparkSession, base: str) -> DataFrame:
    """Mean returns over the next 1 to 20 trading days after flagged and after ordinary days."""
    return ST.anomaly_event_study(T.staged_quotes(spark, base), M.select_model(T.model_versions(spark, base)))


def model_drift(spark: SparkSession, base: str) -> DataFrame:
    """Scores and flags of every saved model version by month, compared with the version before."""
    return ST.model_drift(_curated(spark, base), [M.Model.from_row(r) for r in T.model_versions(spark, base).collect()])


def split_adjusted_refresh(spark: SparkSession, base: str, scored_at=None) -> DataFrame:
    """Features and flags of the price history adjusted for share splits."""
    model = M.select_model(T.model_versions(spark, base))
    return ST.split_adjusted(T.staged_quotes(spark, base), model, run_time(scored_at))


def anomaly_causes(spark: SparkSession, base: str) -> DataFrame:
    """Which indicators make up the score of each flagged day, and what the model expected."""
    return A.anomaly_causes(_curated(spark, base), M.select_model(T.model_versions(spark, base)))


def anomaly_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Flagged days grouped by the shock they stem from."""
    return A.anomaly_episodes(T.staged_quotes(spark, base), M.select_model(T.model_versions(spark, base)))


def model_shock_test(spark: SparkSession, base: str) -> DataFrame:
    """How often each saved model would flag a one-day price move, by its size."""
    models = [M.Model.from_row(r) for r in T.model_versions(spark, base).collect()]
    return A.model_shock_test(T.staged_quotes(spark, base), models)


def period_bars(spark: SparkSession, base: str) -> DataFrame:
    """Weekly and monthly bars on split-adjusted prices."""
    return HI.period_bars(T.staged_quotes(spark, base))


def ticker_peers(spark: SparkSession, base: str, k: int = 10, min_days: int = 60) -> DataFrame:
    """The shares whose daily returns move most closely with each share's own."""
    return HI.ticker_peers(T.staged_quotes(spark, base), k, min_days)


def api_bar_history(spark: SparkSession, base: str) -> DataFrame:
    """What the API said about each bar, from when until when."""
    return HI.bar_versions(_cleaning(spark, base, "api").valid)


def staging_lineage(spark: SparkSession, base: str) -> DataFrame:
    """The raw row that each staged quote came from, and quotes that no raw row bears out."""
    return HI.staging_lineage(T.staged_quotes(spark, base), _cleaning(spark, base).valid)


def S_cached(df: DataFrame) -> DataFrame:
    """Persist an intermediate that several passes read (recomputed on executor loss)."""
    return df.persist()


# ---------------------------------------------------------------- hot path


def hot_validate(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The verdict on every post; rejected posts are set aside under ``root`` with their reason and body."""
    posts = T.hot_posts(spark, base)
    verdicts = stored(H.validate_posts(posts), "verdicts")
    rejected = verdicts.where(~F.col("accepted")).join(posts.select("request_id", "received_at", "endpoint", "body"), "request_id")
    rejected.write.parquet(f"{(root or scratch_path(spark, 'hot-validate')).rstrip('/')}/posts_rejected")
    return verdicts


def hot_upsert(spark: SparkSession, base: str) -> DataFrame:
    return H.upsert_winners(H.accepted_quotes(T.hot_posts(spark, base)))


def hot_history_join(spark: SparkSession, base: str) -> DataFrame:
    quotes = H.accepted_quotes(T.hot_posts(spark, base)).select("request_id", "position", "ticker")
    return H.history_join(quotes, _curated(spark, base)).select(
        "request_id", "position", "ticker", "n", "dates", "closes", "volumes"
    )


def _hot_vectors(spark: SparkSession, base: str) -> DataFrame:
    quotes = H.accepted_quotes(T.hot_posts(spark, base))
    return H.with_hot_vector(H.history_join(quotes, _curated(spark, base)))


def hot_features(spark: SparkSession, base: str) -> DataFrame:
    return _hot_vectors(spark, base).select("request_id", "position", "ticker", "quote_date", "x")


def hot_batch_skew(spark: SparkSession, base: str) -> DataFrame:
    """Pushed quotes whose flag depends on how RSI and volume ratio are computed."""
    return ST.hot_batch_skew(_hot_vectors(spark, base), M.select_model(T.model_versions(spark, base)))


def hot_documents(spark: SparkSession, base: str, version=None) -> DataFrame:
    model = M.select_model(T.model_versions(spark, base), version)
    vec = _hot_vectors(spark, base).where(F.col("x").isNotNull())
    scored = M.score_with_model(vec, model).withColumn("threshold", F.lit(model.threshold))
    return H.hot_documents(scored)


def _hot_run(spark: SparkSession, base: str, rule: str, root: str | None):
    model = M.select_model(T.model_versions(spark, base))
    return hot_plan.serve(T.hot_posts(spark, base), _curated(spark, base), model, rule, root or scratch_path(spark, "hot-ingest"))


def hot_ingest_fast(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every post as one snapshot batch, in request order; the 'ingest' rows after all posts."""
    return _hot_run(spark, base, "snapshot", root).upserts


def hot_ingest_sequential(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every post quote by quote, in request order; the 'ingest' rows after all posts."""
    return _hot_run(spark, base, "sequential", root).upserts


def hot_summary(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return _hot_run(spark, base, "snapshot", root).summary


def hot_archive(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Archive accepted batches under ``root`` and read the archives back."""
    root = root or scratch_path(spark, "hot-archive")
    path = hot_plan.write_archives(H.judge_posts(T.hot_posts(spark, base)), root)
    return hot_plan.read_archives(spark, path)


# ---------------------------------------------------------------- lake jobs


def _load(spark, base, root, sources="both", loaded_at=None):
    return lake_plan.load_raw_to_staging(
        T.csv_quotes(spark, base), T.api_payloads(spark, base), T.staged_quotes(spark, base), root, run_time(loaded_at), sources
    )


def load_raw_to_staging(spark, base, sources: str = "both", loaded_at=None, root=None) -> DataFrame:
    """Clean both feeds and append unseen keys to staging; the inserted rows."""
    return _load(spark, base, root or scratch_path(spark, "staging-load"), sources, loaded_at).output


def staging_insert_new(spark, base, root=None) -> DataFrame:
    """Per source: clean candidates, inserted and already staged; inserts appended."""
    root = root or scratch_path(spark, "staging-insert")
    clean = stored(_cleaning(spark, base).clean, "clean-quotes")
    inserted = lake_plan.insert_unseen(clean, T.staged_quotes(spark, base), root, run_time(None))
    return lake_plan.insert_counts(clean, inserted, "already_present")


def late_arrivals(spark, base) -> DataFrame:
    """Newly loaded rows dated before rows already staged in their series."""
    load = lake_plan.load_raw_to_staging(
        T.csv_quotes(spark, base), T.api_payloads(spark, base), T.staged_quotes(spark, base), None, run_time(None), write=False
    )
    return R.late_arrivals(load.output, T.staged_quotes(spark, base))


def backfill_plan(spark, base) -> DataFrame:
    """Date ranges missing from each series after a load, to be fetched again."""
    staged = T.staged_quotes(spark, base)
    load = lake_plan.load_raw_to_staging(T.csv_quotes(spark, base), T.api_payloads(spark, base), staged, None, run_time(None), write=False)
    return ST.missing_ranges(staged.select(*KEY).unionByName(load.output.select(*KEY)))


def staging_to_curated(spark, base, computed_at=None, root=None) -> DataFrame:
    """Curated documents added for keys not yet curated (all, on an empty curated table)."""
    root = root or scratch_path(spark, "curated-load")
    return lake_plan.staging_to_curated(T.staged_quotes(spark, base), None, root, run_time(computed_at)).output


def curated_insert_new(spark, base, root=None) -> DataFrame:
    """Per source: candidate documents after a staging load, inserted and duplicates."""
    root = root or scratch_path(spark, "curated-insert")
    staged = T.staged_quotes(spark, base)
    _load(spark, base, root)
    existing = S.curated_documents(_curated(spark, base), run_time(None))
    existing = stored(existing.unionByName(S.read_or_empty(spark, f"{root.rstrip('/')}/curated", CURATED)), "curated-before")
    candidates = I.technical_features(S.staging_table(spark, staged, root))
    added = lake_plan.staging_to_curated(S.staging_table(spark, staged, root), existing, root, run_time(None))
    return lake_plan.insert_counts(candidates, added.output, "duplicates")


def curated_read(spark, base, tickers=None, root=None) -> DataFrame:
    """Curated documents stored, read back as key, close and the eight features."""
    root = root or scratch_path(spark, "curated-read")
    lake_plan.staging_to_curated(T.staged_quotes(spark, base), None, root, run_time(None))
    docs = S.read_or_empty(spark, f"{root}/curated", CURATED)
    return R.curated_read(S.flatten_documents(docs), tickers)


def apply_anomaly_model(spark, base, tickers=None, scored_at=None, root=None) -> DataFrame:
    """Score the curated documents with the newest model, those saved under ``root`` included."""
    root = root or scratch_path(spark, "scoring")
    model = S.current_model(T.model_versions(spark, base), root)
    docs = S.curated_documents(_curated(spark, base), run_time(None))
    return lake_plan.apply_anomaly_model(docs, model, run_time(scored_at), root, tickers).output


def _refresh(spark, base, root, run_at):
    model = S.current_model(T.model_versions(spark, base), root)
    staged = T.staged_quotes(spark, base)
    run = lake_plan.lake_batch_refresh(T.csv_quotes(spark, base), T.api_payloads(spark, base), staged, model, root, run_time(run_at))
    return run, staged, model


def lake_batch_refresh(spark, base, run_at=None, root=None) -> DataFrame:
    """Clean, stage, curate and score everything that is new; every curated row with its score."""
    return _refresh(spark, base, root or scratch_path(spark, "lake-refresh"), run_at)[0].output


def lake_refresh_report(spark, base, run_at=None, root=None) -> DataFrame:
    """A full refresh in numbers, per source; the report is stored with the others of the run."""
    root = root or scratch_path(spark, "lake-report")
    run, staged, _ = _refresh(spark, base, root, run_at)
    report = lake_plan.refresh_report(run, S.staging_table(spark, staged, root))
    return lake_plan.keep_reports({"refresh": report}, root, ["refresh"])["refresh"]


def lake_restatement(spark, base, run_at=None, root=None) -> DataFrame:
    """A full refresh, then final API bars in place of interim ones and curated rebuilt from them."""
    root = root or scratch_path(spark, "lake-restatement")
    run, staged, model = _refresh(spark, base, root, run_at)
    return restatement_plan.restate(run, staged, model, root, run_time(run_at))


def hourly_api_refresh(spark, base, run_at=None, root=None) -> DataFrame:
    """The API envelopes as the hourly loads they came from; the scored curated rows each load added."""
    root = root or scratch_path(spark, "hourly-refresh")
    model = S.current_model(T.model_versions(spark, base), root)
    return hourly_plan.hourly_refresh(T.api_payloads(spark, base), T.staged_quotes(spark, base), model, root, run_time(run_at))


def threshold_history(spark, base, contamination: float = 0.01, run_at=None, root=None) -> DataFrame:
    """The anomaly threshold after every hourly load, estimated from the loads' sketches, and exactly after the last."""
    root = root or scratch_path(spark, "thresholds")
    before = _scored(spark, base)[0].select(F.lit(None).cast("timestamp").alias("load"), "score")
    added = hourly_api_refresh(spark, base, run_at, root).select(F.col("load_hour").alias("load"), "score")
    errors = stored(before.unionByName(added).where(F.col("score").isNotNull()), "load-errors")
    sketches = threshold_plan.keep_sketches(errors, root)
    exact = threshold_plan.exact_threshold(sketches, errors, contamination)
    rows = stored(threshold_plan.running_thresholds(sketches, contamination), "running-thresholds")
    last = F.col("all_errors") == rows.agg(F.max("all_errors")).first()[0]
    return rows.withColumn("exact_threshold", F.when(last, F.lit(exact).cast("double")))


def feature_repair(spark, base, run_at=None, root=None) -> DataFrame:
    """The API envelopes as hourly loads; every feature row that a load added, revised or removed."""
    root = root or scratch_path(spark, "feature-repair")
    model = S.current_model(T.model_versions(spark, base), root)
    return upkeep_plan.repair_hourly(T.api_payloads(spark, base), T.staged_quotes(spark, base), model, root, run_time(run_at))


def feature_upkeep(spark, base, root=None) -> DataFrame:
    """Features of staging kept up to date through a load of both feeds; the rows that the load changed."""
    root = root or scratch_path(spark, "feature-upkeep")
    staged, features = T.staged_quotes(spark, base), upkeep_plan.FeatureStore(spark, f"{root}/features")
    features.build(staged)
    return features.extend(_load(spark, base, root).output, staged)


# ---------------------------------------------------------------- model jobs


def training_sample(spark, base, sample_size: int = 100_000, seed: int = 42) -> DataFrame:
    return TR.training_sample(_curated(spark, base), sample_size, seed)


def train_autoencoder(spark, base, sample_size: int = 100_000, seed: int = 42) -> DataFrame:
    """Fit the network on the standardised training sample; weights, passes and holdout error."""
    curated = _curated(spark, base)
    sample, rows = TR.sampled_rows(curated, sample_size, seed)
    vectors = stored(M.model_features(sample), "training-vectors")
    mean, scale = M.scaler_values(M.fit_scaler(vectors))
    fit = TR.train(vectors, mean, scale, seed, rows=rows)
    out = vectors.limit(1).select(
        F.lit(fit.weights()).cast("array<array<array<double>>>").alias("weights"),
        F.lit(fit.biases()).cast("array<array<double>>").alias("biases"),
        F.lit(fit.epochs_run).cast("int").alias("epochs_run"),
        F.lit(fit.holdout_error).cast("double").alias("holdout_error"),
    )
    return out


def fit_anomaly_model(spark, base, sample_size=100_000, contamination=0.01, seed=42, trained_at=None, root=None) -> DataFrame:
    root = root or scratch_path(spark, "model-fit")
    result = model_plan.fit_anomaly_model(
        _curated(spark, base), T.model_versions(spark, base), root, run_time(trained_at), sample_size, contamination, seed
    )
    return result.model_row


def retrain_and_rescore(spark, base, sample_size=100_000, contamination=0.01, seed=42, run_at=None, root=None) -> DataFrame:
    root = root or scratch_path(spark, "model-retrain")
    out, _ = model_plan.retrain_and_rescore(
        _curated(spark, base), T.model_versions(spark, base), root, run_time(run_at),
        sample_size=sample_size, contamination=contamination, seed=seed,
    )
    return out


def retrain_and_serve(spark, base, sample_size=100_000, contamination=0.01, seed=42, run_at=None, root=None) -> DataFrame:
    """Train a version, rescore curated with it, then ingest the pushed quotes with it; curated afterwards."""
    root = root or scratch_path(spark, "model-rollout")
    return model_plan.retrain_and_serve(
        _curated(spark, base), T.model_versions(spark, base), T.hot_posts(spark, base), root, run_time(run_at),
        sample_size=sample_size, contamination=contamination, seed=seed,
    )


def model_save_load(spark, base, version=None, root=None) -> DataFrame:
    root = root or scratch_path(spark, "model-store")
    return model_plan.save_and_reload(T.model_versions(spark, base), root, version)


# ---------------------------------------------------------------- streams


def api_refresh_stream(spark, base, root=None, max_files_per_trigger=None) -> DataFrame:
    """Stream the API envelopes into staging and curated; the staging rows inserted."""
    root = root or scratch_path(spark, "api-stream")
    model = M.select_model(T.model_versions(spark, base))
    job = ApiRefresh(spark, T.staged_quotes(spark, base), model, root)
    job.run(f"{base.rstrip('/')}/api_payloads*.parquet", f"{root}/_checkpoint", max_files_per_trigger)
    return job.inserted_rows()


def hot_ingest_stream(spark, base, root=None, max_files_per_trigger=None) -> DataFrame:
    """Stream pushed posts through the hot path; the 'ingest' rows after all posts."""
    root = root or scratch_path(spark, "hot-stream")
    model = M.select_model(T.model_versions(spark, base))
    posts = T.read_table(spark, base, "hot_posts")
    job = HotStream(spark, _curated(spark, base), model, root)
    job.run(f"{base.rstrip('/')}/hot_posts*.parquet", posts.schema, max_files_per_trigger)
    return job.ingest_table()


# ---------------------------------------------------------------- raw zone


def raw_inventory(spark, base, prefix: str = "", limit: int = 50) -> DataFrame:
    return R.raw_inventory(T.raw_objects(spark, base), prefix, limit)


def raw_stats(spark, base) -> DataFrame:
    return R.raw_stats(T.raw_objects(spark, base))


def raw_reconcile(spark, base, prefix: str = "source_dataset/") -> DataFrame:
    landed = T.csv_quotes(spark, base).select(F.col("file_key").alias("key"))
    return R.raw_reconcile(landed, T.raw_objects(spark, base), prefix)


def write_api_envelopes(spark, base, tickers=None, ingested_at=None, root=None) -> DataFrame:
    """Clean API quotes wrapped into new envelopes, written, read back and flattened."""
    root = root or scratch_path(spark, "envelopes")
    records = E.records_layout(_cleaning(spark, base, "api").clean)
    names = tickers or []
    folder = E.write_envelopes(records, root, list(names), run_time(ingested_at))
    if folder is None:
        return spark.createDataFrame([], "Name string, date string, open double, high double, low double, close double, volume bigint, ingested_at string, record_count bigint")
    return E.read_written_envelopes(spark, folder)


__all__ = [n for n in dir() if not n.startswith("_")]
