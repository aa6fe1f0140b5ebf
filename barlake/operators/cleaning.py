"""Cleaning raw quotes: five rules in a fixed order, with every rejection charged.

Rules, applied in this order, each row charged to the first it fails:

1. ``missing``   any of the seven required values is missing;
2. ``typing``    the date, a price or the volume does not parse, or the
                 normalised ticker is empty or longer than ten characters;
3. ``price``     a price is not above zero (volume is not checked);
4. ``ohlc``      high below low, open or close, or low above open or close;
5. ``duplicate`` an earlier arriving valid row has the same
                 (ticker, quote_date, source).

Rules 1-4 are row-local projections.  Rule 5 is a grouped ``min`` over the
arrival order, so copies of a hot key are combined map-side before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from barlake.functions.text import (
    MAX_TICKER_LENGTH,
    finite,
    is_missing_text,
    normalize_ticker,
    number_value,
    parse_quote_date,
    strip_ws,
    truncate_to_long,
)
from barlake.schemas import PRICES, QUOTE_FIELDS, RAW_FIELDS
from barlake.session import cut_lineage, settled, stored

RULES = ["missing", "typing", "price", "ohlc", "duplicate"]
SOURCES = ["dataset", "api"]

_TEXT = [f"{c}_text" for c in QUOTE_FIELDS]
_CONFORMED_COLS = ["origin_key", "position", *QUOTE_FIELDS, "source"]


def _require(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required field(s): {', '.join(missing)}")


def conform_csv(csv_rows: DataFrame) -> DataFrame:
    """CSV data lines under target names, tagged ``dataset``; values stay text."""
    _require(csv_rows, RAW_FIELDS, "CSV rows")
    return csv_rows.select(
        F.col("file_key").alias("origin_key"),
        F.col("line_no").cast("long").alias("position"),
        F.col("Name").alias("ticker"),
        F.col("date").alias("quote_date"),
        *[F.col(c) for c in ["open", "high", "low", "close", "volume"]],
        F.lit("dataset").alias("source"),
        F.lit(None).cast("timestamp").alias("_arrival"),
    )


def conform_api(records: DataFrame) -> DataFrame:
    """Flattened API records under target names, tagged ``api``; values stay text.

    ``_arrival`` is the envelope's ingestion instant, the first part of the
    API arrival order.
    """
    _require(records, RAW_FIELDS, "API records")
    return records.select(
        F.col("object_key").alias("origin_key"),
        F.col("position").cast("long").alias("position"),
        F.col("Name").alias("ticker"),
        F.col("date").alias("quote_date"),
        *[F.col(c) for c in ["open", "high", "low", "close", "volume"]],
        F.lit("api").alias("source"),
        F.col("ingested_at").try_cast("timestamp").alias("_arrival"),
    )


def conformed(csv_rows: DataFrame | None, api_records: DataFrame | None) -> DataFrame:
    """Both feeds conformed and concatenated (either may be ``None``)."""
    parts = []
    if csv_rows is not None:
        parts.append(conform_csv(csv_rows))
    if api_records is not None:
        parts.append(conform_api(api_records))
    if not parts:
        raise ValueError("no source to clean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(c: str):
    col = F.col(c)
    csv_missing = is_missing_text(col)
    api_missing = col.isNull() | (col == "NaN")
    return F.when(F.col("source") == "dataset", csv_missing).otherwise(api_missing)


def label_rows(conf: DataFrame) -> DataFrame:
    """Add typed columns and ``rule``, the first of rules 1-4 a row fails.

    Keeps the original texts as ``<field>_text``.  ``rule`` is null for rows
    that pass rules 1-4 (candidates for deduplication).
    """
    texts = [F.col(c).alias(f"{c}_text") for c in QUOTE_FIELDS]
    base = conf.select("origin_key", "position", "source", "_arrival", *texts)
    missing = F.lit(False)
    for c in QUOTE_FIELDS:
        missing = missing | _missing(f"{c}_text")
    # Texts are parsed once, before their values are looked at several times.
    parsed = settled(
        base.select(
            "*",
            F.upper(strip_ws(F.col("ticker_text"))).alias("ticker"),
            parse_quote_date(F.col("quote_date_text")).alias("quote_date"),
            *[number_value(F.col(f"{n}_text")).alias(n) for n in [*PRICES, "volume"]],
            missing.alias("_missing"),
        )
    )
    typed = parsed.withColumns(
        {
            "ticker": F.when(F.length("ticker") > 0, F.col("ticker")),
            **{p: finite(F.col(p)) for p in PRICES},
            "volume": truncate_to_long(finite(F.col("volume"))),
        }
    )
    typing_fail = (
        F.col("ticker").isNull()
        | (F.length("ticker") > MAX_TICKER_LENGTH)
        | F.col("quote_date").isNull()
        | F.col("open").isNull()
        | F.col("high").isNull()
        | F.col("low").isNull()
        | F.col("close").isNull()
        | F.col("volume").isNull()
    )
    price_fail = F.least(*[F.col(p) for p in PRICES]) <= 0
    h, lo, o, c = F.col("high"), F.col("low"), F.col("open"), F.col("close")
    ohlc_ok = (h >= lo) & (h >= o) & (h >= c) & (lo <= o) & (lo <= c)
    rule = (
        F.when(F.col("_missing"), F.lit("missing"))
        .when(typing_fail, F.lit("typing"))
        .when(price_fail, F.lit("price"))
        .when(~ohlc_ok, F.lit("ohlc"))
    )
    labelled = typed.withColumn("rule", rule).drop("_missing")
    # Filters on ``rule`` stay above this instead of being rewritten into the
    # scan as the whole parsing expression, which would parse every value twice.
    return settled(labelled)


def valid_rows(labelled: DataFrame) -> DataFrame:
    """Rows that pass rules 1-4, typed (the deduplication candidates)."""
    return labelled.where(F.col("rule").isNull())


# Arrival order: ingestion instant (API only; unknown instants last), then the
# object key or file key in code-point order, then the record position or line.
_FAR_FUTURE = "9999-12-31 23:59:59"


def arrival_order():
    return F.struct(
        F.coalesce(F.col("_arrival"), F.lit(_FAR_FUTURE).cast("timestamp")).alias("a"),
        F.col("origin_key").alias("k"),
        F.col("position").alias("p"),
    )


def first_arrivals(valid: DataFrame) -> DataFrame:
    """The earliest arriving valid row per (source, ticker, quote_date).

    ``arrival`` is its envelope's ingestion instant, null where there is none.
    A grouped ``min`` of (arrival order, values): partial aggregation
    collapses repeated days map-side, so a hot key never reaches one task
    whole.
    """
    payload = F.struct(
        arrival_order().alias("o"),
        *[F.col(c) for c in ["open", "high", "low", "close", "volume"]],
    )
    w = valid.groupBy("source", "ticker", "quote_date").agg(F.min(payload).alias("w"))
    return w.select(
        "ticker",
        "quote_date",
        "source",
        F.col("w.open").alias("open"),
        F.col("w.high").alias("high"),
        F.col("w.low").alias("low"),
        F.col("w.close").alias("close"),
        F.col("w.volume").alias("volume"),
        F.col("w.o.k").alias("origin_key"),
        F.col("w.o.p").alias("position"),
        F.nullif(F.col("w.o.a"), F.lit(_FAR_FUTURE).cast("timestamp")).alias("arrival"),
    )


def _left_after() -> dict[str, Column]:
    """Which labelled rows are left at each stage before deduplication."""
    r = F.col("rule")
    return {
        "raw_rows": F.lit(True),
        "after_missing": r.isNull() | (r != "missing"),
        "after_typing": r.isNull() | ~r.isin("missing", "typing"),
        "after_price": r.isNull() | (r == "ohlc"),
        "after_ohlc": r.isNull(),
    }


CLEAN_COLUMNS = [
    "ticker",
    "quote_date",
    "source",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "origin_key",
    "position",
]


class Cleaning:
    """The cleaning of one or both feeds, with its audit views.

    ``labelled`` holds every conformed row with typed values and its first
    failed rule among rules 1-4; ``clean`` the surviving quotes.  The audit
    views (funnel, quarantine, per-file counts) derive from these two plans,
    so no rule is evaluated twice in different ways.  With ``parse_once``
    the labelled and the clean rows are stored first: jobs that take several
    views then parse the raw feeds a single time, and the funnel is what was
    counted while these rows were written.
    """

    def __init__(self, csv_rows: DataFrame | None, api_records: DataFrame | None, parse_once: bool = False):
        self.conformed = conformed(csv_rows, api_records)
        self._seen: dict[str, int] | None = {} if parse_once else None
        self.labelled = self._kept(label_rows(self.conformed), "labelled-rows", _left_after())
        self.valid = valid_rows(self.labelled)

    def _kept(self, rows: DataFrame, name: str, counts: dict[str, Column]) -> DataFrame:
        """``rows``, stored and counted per source in one go where the feeds are to be parsed once."""
        if self._seen is None:
            return rows
        seen = Observation(name)
        each = [F.count_if((F.col("source") == s) & c).alias(f"{s}.{n}") for s in SOURCES for n, c in counts.items()]
        rows = stored(rows.observe(seen, *each), name)
        self._seen |= seen.get
        return rows

    @cached_property
    def clean(self) -> DataFrame:
        return self._kept(first_arrivals(self.valid).select(*CLEAN_COLUMNS), "clean-rows", {"after_duplicate": F.lit(True)})

    def funnel(self) -> DataFrame:
        """Per source: raw rows and rows left after each rule.

        One pass: rows are counted per (source, ticker, quote_date) with
        partial aggregation, then rolled up per source.  Deduplication keeps
        exactly one row per key that has a valid row, so the rows left after
        it are the keys with a valid count above zero; the raw feeds are
        parsed once, not again for the clean table.  Counts taken while the
        rows were stored need no pass at all.
        """
        stages = list(_left_after())
        if self._seen is not None:
            spark, names = self.clean.sparkSession, [*stages, "after_duplicate"]
            rows = [(s, *[self._seen[f"{s}.{n}"] for n in names]) for s in SOURCES]
            return spark.createDataFrame([r for r in rows if r[1]], "source string, " + ", ".join(f"{n} bigint" for n in names))
        per_key = self.labelled.groupBy("source", "ticker", "quote_date").agg(*[F.count_if(c).alias(n) for n, c in _left_after().items()])
        return per_key.groupBy("source").agg(
            *[F.sum(c).cast("long").alias(c) for c in stages],
            F.count_if(F.col("after_ohlc") > 0).cast("long").alias("after_duplicate"),
        )

    def duplicates(self) -> DataFrame:
        """Valid rows that lost deduplication, one row per rejected raw row.

        A raw line (source, origin_key, position) that won keeps one copy;
        its exact repeats are duplicates.  Lines that lost are duplicates in
        every copy.  The copies of a line are numbered where the join has
        brought them, so the rows and their texts are shuffled once.
        """
        line = ["source", "origin_key", "position"]
        winners = self.clean.select(*line).distinct().withColumn("_won", F.lit(True))
        texts = [f"{c}_text" for c in QUOTE_FIELDS]
        copy = F.row_number().over(Window.partitionBy(*line).orderBy("position"))
        marked = self.valid.select(*line, *texts).join(winners, line, "left").withColumn("_copy", copy)
        losers = marked.where(F.col("_won").isNull() | (F.col("_copy") > 1))
        return losers.select(*line, *texts, F.lit("duplicate").alias("rule"))

    def quarantine(self) -> DataFrame:
        """Every rejected raw row with the first rule it failed and its original texts."""
        early = self.labelled.where(F.col("rule").isNotNull())
        cols = [
            "source",
            "origin_key",
            "position",
            "rule",
            *[F.col(f"{c}_text").alias(c) for c in QUOTE_FIELDS],
        ]
        return early.select(*cols).unionByName(self.duplicates().select(*cols))

    def fault_profile(self) -> DataFrame:
        """Per source and rule: every distinct text at fault in a field, its rows, and all rows of the rule.

        At fault are the missing cells, those that do not parse, prices not
        above zero, a high below or a low above another price, and the key of
        a duplicate.  A null cell has a null text.
        """
        h, lo, o, c = F.col("high"), F.col("low"), F.col("open"), F.col("close")
        wrong = {f: {"missing": _missing(f"{f}_text"), "typing": F.col(f).isNull()} for f in QUOTE_FIELDS}
        wrong["ticker"]["typing"] = F.col("ticker").isNull() | (F.length("ticker") > MAX_TICKER_LENGTH)
        for p in PRICES:
            wrong[p]["price"] = F.col(p) <= 0
        wrong["high"]["ohlc"] = (h < lo) | (h < o) | (h < c)
        wrong["low"]["ohlc"] = (lo > o) | (lo > c)

        def cells(faults: dict) -> Column:
            # The cell without a field stands for the row itself.
            row = F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("text"))
            found = [F.when(at, F.struct(F.lit(f).alias("field"), F.col(f"{f}_text").alias("text"))) for f, at in faults.items()]
            return F.explode(F.array_compact(F.array(row, *found))).alias("cell")

        early = self.labelled.where(F.col("rule").isNotNull())
        at_fault = {f: F.coalesce(F.element_at(F.create_map(*[x for r, c in by.items() for x in (F.lit(r), c)]), F.col("rule")), F.lit(False)) for f, by in wrong.items()}
        key = {"ticker": F.lit(True), "quote_date": F.lit(True)}
        rows = early.select("source", "rule", cells(at_fault)).unionByName(self.duplicates().select("source", "rule", cells(key)))
        counts = cut_lineage(rows.groupBy("source", "rule", "cell.field", "cell.text").agg(F.count(F.lit(1)).alias("rows")))
        whole = counts.where(F.col("field").isNull()).select("source", "rule", F.col("rows").alias("rule_rows"))
        return counts.where(F.col("field").isNotNull()).join(F.broadcast(whole), ["source", "rule"])

    def per_origin(self) -> DataFrame:
        """Per origin (file or object): rows read, kept, and lost to each rule.

        Duplicates are the valid rows of the origin minus those it keeps, so
        no row-level join is needed.
        """
        r = F.col("rule")
        counts = self.labelled.groupBy("source", "origin_key").agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(r == rule).alias(rule) for rule in RULES[:4]],
            F.count_if(r.isNull()).alias("_valid"),
        )
        kept = self.clean.groupBy("source", "origin_key").agg(F.count(F.lit(1)).alias("kept"))
        return counts.join(kept, ["source", "origin_key"], "left").select(
            "source",
            "origin_key",
            "rows",
            F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
            *RULES[:4],
            (F.col("_valid") - F.coalesce("kept", F.lit(0))).cast("long").alias("duplicate"),
        )

    def conflicts(self) -> DataFrame:
        """Keys whose valid raw versions disagree, with the spread of their closes."""
        versions = self.valid.groupBy("ticker", "quote_date", "source").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("open", "high", "low", "close", "volume")).alias("versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        kept = self.clean.select("ticker", "quote_date", "source", F.col("close").alias("kept_close"))
        return (
            versions.where(F.col("versions") > 1)
            .join(kept, ["ticker", "quote_date", "source"], "inner")
            .select("ticker", "quote_date", "source", "rows", "versions", "min_close", "max_close", "kept_close")
        )


def stage_columns(labelled: DataFrame, rule: str) -> DataFrame:
    """The rows still present after ``rule`` among rules 1-4, in conformed typing.

    After ``missing`` the values are still text; after later rules, typed.
    """
    r = F.col("rule")
    order = RULES[:4]
    failed_by_now = order[: order.index(rule) + 1]
    kept = labelled.where(r.isNull() | ~r.isin(*failed_by_now))
    if rule == "missing":
        return kept.select(
            "origin_key",
            "position",
            *[F.col(f"{c}_text").alias(c) for c in QUOTE_FIELDS],
            "source",
        )
    return kept.select("origin_key", "position", *QUOTE_FIELDS, "source")


def select_sources(sources: str) -> list[str]:
    """Map the ``sources`` argument ('dataset', 'api' or 'both') to feed names."""
    if sources == "both":
        return list(SOURCES)
    if sources in SOURCES:
        return [sources]
    raise ValueError(f"unknown sources value {sources!r}; expected 'dataset', 'api' or 'both'")


def conformed_view(conf: DataFrame) -> DataFrame:
    """The conformed rows with the public column set."""
    return conf.select(*_CONFORMED_COLS)


def normalized_names(csv_rows: DataFrame) -> DataFrame:
    """Every distinct raw symbol spelling with its normalised ticker and row count."""
    return (
        csv_rows.where(F.col("Name").isNotNull())
        .groupBy(F.col("Name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_name", normalize_ticker(F.col("raw_name")).alias("ticker"), "rows")
    )
