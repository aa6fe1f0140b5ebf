"""Batch jobs of the lake: raw to staging, staging to curated, scoring, full refresh.

Each job takes input DataFrames plus a writable ``root`` folder and returns
a result object holding its main output and its reports.  Staging is the
seed table plus everything appended under ``<root>/staging``, so running a
job again against the same root inserts nothing: every insert is an anti
join on the key against what is already stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.operators import cleaning as C
from barlake.operators import indicators as I
from barlake.operators import model as M
from barlake.operators import reports as R
from barlake.functions.text import normalize_ticker_list
from barlake.schemas import ANOMALY, CURATED, FEATURES, KEY, SERIES, STAGING
from barlake.session import cut_lineage, stored
from barlake.sources import envelopes as E
from barlake.sources import store as S
from barlake.sources.keyed import KeyedTable


@dataclass
class JobResult:
    output: DataFrame
    reports: dict = field(default_factory=dict)
    paths: dict = field(default_factory=dict)


def keep_reports(reports: dict, root: str, names: list[str]) -> dict:
    """Store the named reports under ``<root>/reports``, a new snapshot each; all reports, the stored ones read back."""
    kept = dict(reports)
    for name in names:
        path = S.write_snapshot(reports[name], f"{root.rstrip('/')}/reports", name)
        kept[name] = reports[name].sparkSession.read.schema(reports[name].schema).parquet(path)
    return kept


def _feeds(csv_rows, api_payloads, sources: str):
    chosen = C.select_sources(sources)
    csv = csv_rows if "dataset" in chosen else None
    api = E.flatten_envelopes(api_payloads) if "api" in chosen and api_payloads is not None else None
    return csv, api


def load_raw_to_staging(
    csv_rows: DataFrame | None,
    api_payloads: DataFrame | None,
    staged_seed: DataFrame,
    root: str,
    loaded_at,
    sources: str = "both",
    write: bool = True,
) -> JobResult:
    """Clean both feeds, quarantine rejects, append unseen keys to staging.

    Output: the inserted staging rows.  Reports, stored beside the data: the
    cleaning funnel, rows by source and the staging profile after the load.
    """
    spark = staged_seed.sparkSession
    csv, api = _feeds(csv_rows, api_payloads, sources)
    cleaning = C.Cleaning(csv, api, parse_once=write)
    existing = S.staging_table(spark, staged_seed, root)
    # Fixed before the append: a plan that reads staging would then find every key present.
    inserted = cut_lineage(S.unseen(S.staging_rows(cleaning.clean, loaded_at), existing))
    paths = {}
    if write:
        paths["staging"] = f"{root.rstrip('/')}/staging"
        paths["quarantine"] = f"{root.rstrip('/')}/quarantine"
        S.append(inserted, paths["staging"], ["source"])
        S.append(cleaning.quarantine(), paths["quarantine"], ["source", "rule"])
    after = existing.unionByName(inserted) if not write else S.staging_table(spark, staged_seed, root)
    reports = {
        "funnel": cleaning.funnel(),
        "rows_by_source": R.staging_rows_by_source(after),
        "profile": R.staging_profile(after),
        "cleaning": cleaning,
    }
    if write:
        reports = keep_reports(reports, root, ["funnel", "rows_by_source", "profile"])
    return JobResult(inserted.select(*STAGING.fieldNames()), reports, paths)


def insert_unseen(clean: DataFrame, staged_seed: DataFrame, root: str, loaded_at) -> DataFrame:
    """Append the clean quotes whose key is not staged yet; returns them.

    Staged rows lie in tables bucketed by key: ``staging`` under ``root``, and
    a copy of the rows staged before, made by the first load.  Only the
    incoming rows are shuffled.  ``root`` is to hold this job's tables alone,
    as other loads lay their staging out by source.
    """
    spark = staged_seed.sparkSession
    earlier, staging = (KeyedTable(spark, f"{root.rstrip('/')}/{name}", STAGING, KEY) for name in ("staged_before", "staging"))
    if earlier.read().isEmpty():
        earlier.append(staged_seed)
    inserted = stored(staging.unseen(earlier.unseen(S.staging_rows(clean, loaded_at))), "inserted")
    staging.append(inserted)
    return inserted


def insert_counts(candidates: DataFrame, inserted: DataFrame, rest: str) -> DataFrame:
    """Per source: candidates, those just inserted, and the others under the name ``rest``."""
    marked = candidates.select(*KEY).join(inserted.select(*KEY).withColumn("_new", F.lit(True)), KEY, "left")
    return marked.groupBy("source").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("_new").isNotNull()).alias("inserted"),
        F.count_if(F.col("_new").isNull()).alias(rest),
    )


def staging_to_curated(staged: DataFrame, existing: DataFrame | None, root: str | None, computed_at) -> JobResult:
    """Indicators from staging; curated documents appended for keys not yet curated.

    Output: the added documents.  Reports: feature funnel and curated profile.
    """
    spark = staged.sparkSession
    docs = S.curated_documents(I.technical_features(staged), computed_at)
    known = existing if existing is not None else S.read_or_empty(spark, f"{root.rstrip('/')}/curated" if root else None, CURATED)
    added = cut_lineage(S.unseen(docs, known))
    paths = {}
    if root:
        paths["curated"] = f"{root.rstrip('/')}/curated"
        S.append(added, paths["curated"], ["source"])
    after = known.unionByName(added)
    reports = {"feature_funnel": I.feature_funnel(staged), "curated_profile": R.curated_profile(S.flatten_documents(after))}
    return JobResult(added, keep_reports(reports, root, list(reports)) if root else reports, paths)


def selected_tickers(tickers) -> Column | None:
    """Whether a row's ticker is among those asked for; None when all are."""
    wanted = normalize_ticker_list(tickers)
    if wanted is None:
        return None
    return F.col("ticker").isin(*wanted) if wanted else F.lit(False)


def score_documents(features: DataFrame, model: M.Model, scored_at, tickers=None) -> DataFrame:
    """Flags (key, score, is_anomaly, threshold, scored_at) for feature rows of chosen tickers."""
    scored = M.score_in_place(features, model, scored_at, selected_tickers(tickers))
    return scored.where(F.col("score").isNotNull()).select(*KEY, "score", "is_anomaly", "threshold", "scored_at")


def apply_anomaly_model(docs: DataFrame, model: M.Model, scored_at, root: str | None, tickers=None) -> JobResult:
    """Score curated documents, write their anomaly block, and report.

    Documents of other tickers, and those without a model vector, keep
    their block.  Scores are computed beside each document, so patching
    needs no join.  The patched table is written as a new snapshot folder,
    never over the table being read.
    """
    selected = selected_tickers(tickers)
    scored = M.score_in_place(S.with_flat_columns(docs), model, scored_at, selected)
    block = F.struct("score", "is_anomaly", "threshold", "scored_at").cast(ANOMALY)
    patched = scored.select(
        *[c for c in CURATED.fieldNames() if c != "anomaly"],
        F.when(F.col("score").isNotNull(), block).otherwise(F.col("anomaly")).alias("anomaly"),
    )
    paths = {}
    if root:
        paths["curated_snapshot"] = S.write_snapshot(patched, root, "curated_scored")
        patched = docs.sparkSession.read.schema(CURATED).parquet(paths["curated_snapshot"])
    flat = S.with_flat_columns(patched).where(M.has_vector() if selected is None else M.has_vector() & selected)
    flags = flat.select(*KEY, "anomaly.*", "daily_return", "volume_ratio")
    reports = {
        "summary": R.scoring_summary(flags),
        "top_anomalies": R.top_anomalies(flags, k=10),
        "top_tickers": R.top_anomalous_tickers(flags, 10),
    }
    if root:
        reports = keep_reports(reports, root, list(reports))
    return JobResult(flags.select(*KEY, "score", "is_anomaly", "threshold", "scored_at"), {**reports, "patched": patched}, paths)


REFRESH_COLUMNS = [*KEY, "close", "volume", *FEATURES, "score", "is_anomaly", "threshold"]


def lake_batch_refresh(
    csv_rows: DataFrame,
    api_payloads: DataFrame,
    staged_seed: DataFrame,
    model: M.Model,
    root: str,
    run_at,
) -> JobResult:
    """Raw feeds to scored curated rows with an existing model, replayable.

    Staging gains the unseen keys; curated starts as the feature rows of the
    staging seed and gains the feature rows of new keys (existing rows keep
    their features, so a late row never revises them); every curated row is
    then scored.
    """
    spark = staged_seed.sparkSession
    load = load_raw_to_staging(csv_rows, api_payloads, staged_seed, root, run_at, "both")
    staging_after = S.staging_table(spark, staged_seed, root)
    curated_path = f"{root.rstrip('/')}/curated"
    seed_docs = stored(S.curated_documents(I.technical_features(staged_seed), run_at), "seed-documents")
    before = seed_docs.unionByName(S.unseen(S.read_or_empty(spark, curated_path, CURATED), seed_docs))
    # Only series that have gained rows since the seed can have new documents.
    touched = S.staging_table(spark, None, root).select(*SERIES).distinct()
    features = I.technical_features(staging_after.join(touched, SERIES, "left_semi"))
    new_docs = cut_lineage(S.unseen(S.curated_documents(features, run_at), before))
    S.append(new_docs, curated_path, ["source"])
    docs = seed_docs.unionByName(S.unseen(S.read_or_empty(spark, curated_path, CURATED), seed_docs))
    scoring = apply_anomaly_model(docs, model, run_at, root)
    out = S.with_flat_columns(scoring.reports["patched"]).select("*", "anomaly.*").select(*REFRESH_COLUMNS)
    reports = {**load.reports, **scoring.reports, "inserted": load.output, "added": new_docs}
    return JobResult(out, reports, {**load.paths, **scoring.paths, "curated": curated_path})


def refresh_report(refresh: JobResult, staging_after: DataFrame) -> DataFrame:
    """Per source: what a refresh read, rejected, staged, curated, scored and flagged."""
    n, funnel = F.count(F.lit(1)), refresh.reports["funnel"]
    steps = ["raw_rows", *[f"after_{rule}" for rule in C.RULES]]
    read = funnel.select("source", "raw_rows", *[(F.col(a) - F.col(b)).alias(r) for a, b, r in zip(steps, steps[1:], C.RULES)])
    staged = I.feature_marks(staging_after).groupBy("source").agg(
        n.alias("staged_rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"),
        F.count_if(F.col("reason") == "warm_up").alias("warm_up"),
        F.count_if(F.col("reason") == "infinite").alias("infinite"),
    )
    curated = refresh.output.groupBy("source").agg(
        n.alias("curated_rows"), F.count("score").alias("scored"), F.count_if("is_anomaly").alias("anomalies")
    )
    out = read.join(staged, "source", "full")
    for part in (
        refresh.reports["inserted"].groupBy("source").agg(n.alias("staged_new")),
        refresh.reports["added"].groupBy("source").agg(n.alias("curated_new")),
        curated,
    ):
        out = out.join(part, "source", "left")
    columns = [
        "raw_rows", *C.RULES, "staged_new", "staged_rows", "tickers", "first_date", "last_date",
        "warm_up", "infinite", "curated_new", "curated_rows", "scored", "anomalies",
    ]
    out = out.select("source", *[c if c.endswith("_date") else F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns])
    return out.withColumn("anomaly_rate", F.when(F.col("scored") > 0, F.col("anomalies") / F.col("scored")).otherwise(0.0))
