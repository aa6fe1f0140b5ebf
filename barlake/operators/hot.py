"""Pushed quote batches: validation, history, features, documents and upserts.

A post carries ``{"data": {"quotes": [...]}}``.  A batch is accepted only
when every quote is valid.  Each accepted quote is featurised from its
ticker's 20 latest curated points (any source, any date), scored with the
current model and upserted under (ticker, quote_date, 'ingest').

Two ingest rules exist:

* **snapshot** (``/ingest_fast``): every quote of a batch sees the history
  as it stood before the batch;
* **sequential** (``/ingest``): each accepted quote enters the history of
  the next quotes of its ticker, within the batch too.

Across batches both are ordered by ``request_id``.  The ordered replay is one
``mapInPandas`` pass over partitions hashed on the ticker and sorted, which
keeps at most 20 points of the current ticker and 20 of the current request.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators.reports import recent_history
from barlake.schemas import KEY
from barlake.session import settled

HISTORY = 20
RSI_WINDOW = 14
MAX_TICKER_LENGTH = 10

_POST = T.StructType(
    [
        T.StructField("data", T.StructType([T.StructField("quotes", T.ArrayType(T.StringType()))])),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?"
_DATE_TEXT = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{_TIME})?$"
_LONG_LIMIT = 9.223372036854775808e18


def _vtype(q: Column, field: str) -> Column:
    """The JSON type of a field of variant ``q`` ('STRING', 'BIGINT', ...), null when absent."""
    return F.schema_of_variant(F.try_variant_get(q, f"$.{field}", "variant"))


def _is_number(type_name: Column) -> Column:
    return type_name.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")


def quote_checks(q: Column) -> tuple[Column, dict[str, Column]]:
    """Validity of one quote (a variant) and its typed values."""
    t_ticker = _vtype(q, "ticker")
    t_date = _vtype(q, "date")
    ticker = F.try_variant_get(q, "$.ticker", "string")
    date = F.try_variant_get(q, "$.date", "string")
    prices = {p: F.try_variant_get(q, f"$.{p}", "double") for p in ["open", "high", "low", "close"]}
    vol = F.try_variant_get(q, "$.volume", "double")
    # Doubles show fractions of any length, decimals keep whole numbers above 2^53 as they are.
    whole = F.try_variant_get(q, "$.volume", "decimal(38,9)")
    ok = (
        F.startswith(F.schema_of_variant(q), F.lit("OBJECT"))
        & (t_ticker == "STRING")
        & F.length(ticker).between(1, MAX_TICKER_LENGTH)
        & (t_date == "STRING")
        & date.rlike(_DATE_TEXT)
        & F.try_to_date(F.substring(date, 1, 10), "yyyy-MM-dd").isNotNull()
        & (vol >= 0)
        & (vol < F.lit(_LONG_LIMIT))
        & (vol == F.floor(vol))
        & whole.try_cast("long").isNotNull()
        & _is_number(_vtype(q, "volume"))
    )
    for p, v in prices.items():
        ok = ok & _is_number(_vtype(q, p)) & (v > 0) & ~F.isnan(v)
    values = {
        "ticker": ticker,
        "quote_date": F.try_to_date(F.substring(date, 1, 10), "yyyy-MM-dd").cast("timestamp_ntz"),
        **prices,
        "volume": whole.try_cast("long"),
    }
    return F.coalesce(ok, F.lit(False)), values


VERDICT = ["request_id", "accepted", "reason", "quotes", "bad_position"]


def judge_posts(posts: DataFrame) -> DataFrame:
    """One row per post: its verdict, and its quotes as received (``texts``) and as typed values (``checked``).

    ``reason`` is the first that holds: 'invalid_json', 'no_quotes' (no data
    object holding a quotes array), 'empty_batch', 'invalid_quote'.  A post is
    judged from its own row alone, in batches and streams alike.
    """

    def check(text: Column) -> Column:
        return F.struct(F.try_parse_json(text).alias("q"))

    def typed(c: Column) -> Column:
        valid, values = quote_checks(c["q"])
        return F.struct(valid.alias("valid"), *[v.alias(n) for n, v in values.items()])

    parsed = posts.select(
        "request_id",
        "endpoint",
        F.try_parse_json("body").isNull().alias("bad_json"),
        F.from_json("body", _POST, {"columnNameOfCorruptRecord": "_corrupt_record"})["data"]["quotes"].alias("texts"),
    )
    checked = parsed.withColumn("parsed", F.transform("texts", check)).withColumn("checked", F.transform("parsed", typed))
    size, bad = F.size("texts"), F.array_position(F.transform("checked", lambda c: c["valid"]), F.lit(False))
    reason = (
        F.when(F.col("bad_json"), F.lit("invalid_json"))
        .when(F.col("texts").isNull(), F.lit("no_quotes"))
        .when(size == 0, F.lit("empty_batch"))
        .when(bad > 0, F.lit("invalid_quote"))
    )
    return settled(checked.select("request_id", "endpoint", "bad_json", "texts", "checked", reason.alias("reason"))).select(
        "request_id",
        "endpoint",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        F.when(~F.col("bad_json") & F.col("texts").isNotNull(), size).cast("int").alias("quotes"),
        F.when(F.col("reason") == "invalid_quote", bad - 1).cast("int").alias("bad_position"),
        "texts",
        "checked",
    )


def validate_posts(posts: DataFrame) -> DataFrame:
    """The verdict on every post: accepted, reason, quote count and the first bad position."""
    return judge_posts(posts).select(*VERDICT)


def judged_quotes(judged: DataFrame) -> DataFrame:
    """Every quote of every accepted post of :func:`judge_posts`: request_id, position, endpoint and typed values."""
    return judged.where("accepted").select("request_id", "endpoint", F.posexplode("checked").alias("position", "q")).select(
        "request_id", "position", "endpoint", *[F.col("q")[c].alias(c) for c in ["ticker", "quote_date", "open", "high", "low", "close", "volume"]]
    )


def accepted_quotes(posts: DataFrame) -> DataFrame:
    """Every quote of every accepted batch: request_id, position, endpoint and typed values."""
    return judged_quotes(judge_posts(posts))


def quotes_archive(judged: DataFrame) -> DataFrame:
    """The archive document of each accepted batch: ``{"quotes": Q}`` with Q as received.

    Q is rebuilt from the JSON text of each quote, so every quote is kept,
    including those later skipped for short history.
    """
    body = F.concat(F.lit('{"quotes": ['), F.array_join("texts", ", "), F.lit("]}"))
    return judged.where("accepted").select("request_id", "quotes", body.alias("body"))


def upsert_winners(quotes: DataFrame) -> DataFrame:
    """The last quote per (ticker, quote_date, 'ingest') in (request_id, position) order."""
    last = quotes.groupBy("ticker", "quote_date").agg(
        F.max_by(
            F.struct("request_id", "position", "open", "high", "low", "close", "volume"),
            F.struct("request_id", "position"),
        ).alias("w")
    )
    return last.select(
        "ticker",
        "quote_date",
        F.lit("ingest").alias("source"),
        *[F.col(f"w.{c}").alias(c) for c in ["open", "high", "low", "close", "volume", "request_id", "position"]],
    )


# ---------------------------------------------------------------- history and features


def history_join(quotes: DataFrame, curated: DataFrame) -> DataFrame:
    """Attach each quote's ticker history: the 20 latest curated rows, oldest first."""
    hist = recent_history(curated, HISTORY)
    j = quotes.join(hist.withColumnRenamed("n", "_hn"), "ticker", "left")
    empty_d = F.array().cast(T.ArrayType(T.TimestampNTZType()))
    return j.select(
        *quotes.columns,
        F.coalesce("_hn", F.lit(0)).cast("int").alias("n"),
        F.coalesce("dates", empty_d).alias("dates"),
        F.coalesce("closes", F.array().cast(T.ArrayType(T.DoubleType()))).alias("closes"),
        F.coalesce("volumes", F.array().cast(T.ArrayType(T.LongType()))).alias("volumes"),
    )


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def with_hot_vector(joined: DataFrame) -> DataFrame:
    """Add ``x``, the eight-value model vector of each quote from its 20-point history, or null.

    Returns use the 21 closes (history then the quote), RSI averages the
    last 14 percentage returns and the volume ratio divides by the mean of
    the 20 previous volumes (0.0 when that mean is not positive).

    Every return and their mean are worked out once a quote, before they are
    used for each of the 20 deviations.
    """
    columns = [F.col(c) for c in joined.columns]
    closes, o, h, lo, c, v = (F.col(n) for n in ["closes", "open", "high", "low", "close", "volume"])
    usable = (F.size(closes) == HISTORY) & F.forall(closes, lambda p: p > 0)
    with_closes = settled(joined.select(*columns, F.when(usable, F.concat(closes, F.array(c))).alias("_s")))
    s, r, mean_r = F.col("_s"), F.col("_r"), F.col("_mean_r")
    returns = F.zip_with(F.slice(s, 2, HISTORY), F.slice(s, 1, HISTORY), lambda now, before: now / before - 1)
    rows = settled(with_closes.withColumn("_r", returns))
    rows = settled(rows.withColumn("_mean_r", _sum(r) / HISTORY))
    last = F.slice(r, HISTORY - RSI_WINDOW + 1, RSI_WINDOW)
    rows = settled(
        rows.select(
            *columns,
            "_s",
            F.sqrt(_sum(F.transform(r, lambda x: (x - mean_r) * (x - mean_r))) / (HISTORY - 1)).alias("_std_r"),
            (_sum(F.filter(last, lambda x: x > 0)) / RSI_WINDOW).alias("_gain"),
            (_sum(F.transform(F.filter(last, lambda x: x < 0), lambda x: -x)) / RSI_WINDOW).alias("_loss"),
            (_sum(F.transform("volumes", lambda x: x.cast("double"))) / HISTORY).alias("_mean_v"),
            (_sum(F.slice(s, 2, HISTORY)) / HISTORY).alias("_ma20"),
            (_sum(F.slice(s, HISTORY - 3, 5)) / 5).alias("_ma5"),
        )
    )
    gain, loss, mean_v, ma20 = (F.col(n) for n in ["_gain", "_loss", "_mean_v", "_ma20"])
    rsi = F.when(loss == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
    vr = F.when(mean_v <= 0, F.lit(0.0)).otherwise(v.cast("double") / mean_v)
    c20 = F.element_at(s, HISTORY)
    x = F.array(c / c20 - 1, F.col("_std_r"), rsi / 100.0, vr, (h - lo) / c, o / c20 - 1, F.col("_ma5") / ma20, c / ma20)
    return settled(rows.select(*columns, F.when(s.isNotNull(), x).alias("x")))


def hot_documents(scored: DataFrame) -> DataFrame:
    """Curated rows of scored quotes: features recovered from the vector, source 'ingest'."""
    x = F.col("x")
    ma20 = F.col("close") / x[7]
    return scored.select(
        "request_id",
        "position",
        "ticker",
        "quote_date",
        F.lit("ingest").alias("source"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        x[0].alias("daily_return"),
        (x[6] * ma20).alias("ma_5"),
        ma20.alias("ma_20"),
        x[1].alias("volatility_20"),
        (x[2] * 100.0).alias("rsi_14"),
        x[3].alias("volume_ratio"),
        x[4].alias("hl_range"),
        x[5].alias("gap"),
        F.regexp_replace("endpoint", "^/", "").alias("origin"),
        "score",
        (F.col("score") > F.col("threshold")).alias("is_anomaly"),
        "threshold",
    )


def batch_summary(judged: DataFrame, processed: DataFrame) -> DataFrame:
    """Per accepted batch: received, processed, skipped and anomalies."""
    done = processed.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("processed"), F.count_if(F.col("is_anomaly")).alias("anomalies")
    )
    j = judged.where("accepted").select("request_id", F.col("quotes").alias("received")).join(done, "request_id", "left")
    return j.select(
        "request_id",
        F.col("received").cast("int").alias("received"),
        F.coalesce("processed", F.lit(0)).cast("int").alias("processed"),
        (F.col("received") - F.coalesce("processed", F.lit(0))).cast("int").alias("skipped"),
        F.coalesce("anomalies", F.lit(0)).cast("int").alias("anomalies"),
    )


# ---------------------------------------------------------------- ordered replay


def _np_vector(closes, volumes, o, h, lo, c, v):
    """NumPy twin of :func:`with_hot_vector` for the ordered replay (one quote)."""
    if len(closes) < HISTORY or min(closes) <= 0:
        return None
    s = np.append(np.asarray(closes, dtype=float), c)
    r = s[1:] / s[:-1] - 1.0
    mean_r = r.sum() / HISTORY
    std_r = float(np.sqrt(((r - mean_r) ** 2).sum() / (HISTORY - 1)))
    last = r[-RSI_WINDOW:]
    gain = last[last > 0].sum() / RSI_WINDOW
    loss = (-last[last < 0]).sum() / RSI_WINDOW
    rsi = 100.0 if loss == 0 else 100.0 - 100.0 / (1.0 + gain / loss)
    mean_v = float(np.asarray(volumes, dtype=float).sum()) / HISTORY
    vr = 0.0 if mean_v <= 0 else v / mean_v
    c20 = closes[-1]
    ma20 = s[1:].sum() / HISTORY
    ma5 = s[-5:].sum() / 5
    return [c / c20 - 1, std_r, rsi / 100.0, vr, (h - lo) / c, o / c20 - 1, ma5 / ma20, c / ma20]


_REPLAY_FIELDS = [
    T.StructField("request_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("quote_date", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close"]],
    T.StructField("volume", T.LongType()),
]
REPLAY_OUT = T.StructType([*_REPLAY_FIELDS, T.StructField("x", T.ArrayType(T.DoubleType()))])


class TickerHistory:
    """The 20 latest points of one ticker, which its quotes enter in order of request."""

    def __init__(self, rule: str, points: dict | None = None):
        self.rule, self.points = rule, points or {}
        self.request, self.pending = None, {}

    @staticmethod
    def trim(points: dict) -> None:
        """Keep only the latest keys; older ones can never re-enter the history."""
        for key in sorted(points)[:-HISTORY]:
            del points[key]

    def settle(self) -> None:
        """Let the quotes that waited for the end of their request enter the history."""
        self.points.update(self.pending)
        self.trim(self.points)
        self.pending = {}

    def vector(self, request, endpoint, day, o, h, lo, c, v) -> list[float] | None:
        """The model vector of the next quote, which then joins the history by its rule; None without one."""
        if request != self.request:
            self.settle()
            self.request = request
        history = [self.points[key] for key in sorted(self.points)]
        x = _np_vector([p[0] for p in history], [p[1] for p in history], o, h, lo, c, v)
        if x is not None:
            seen_at_once = self.rule == "sequential" or (self.rule == "endpoint" and endpoint == "/ingest")
            changed = self.points if seen_at_once else self.pending
            changed[day, "ingest"] = (c, v)
            self.trim(changed)
        return x


def _replay_partitions(rule: str):
    """``mapInPandas`` body: replay the tickers of a partition sorted by ticker and request.

    History points of a ticker (rows with a source) come before its quotes.
    Between rows, and so between Arrow batches, only the history of the
    current ticker is kept.
    """

    def run(batches):
        ticker, history = None, TickerHistory(rule)
        for pdf in batches:
            done = []
            columns = [pdf[f.name].tolist() for f in _REPLAY_FIELDS]
            for source, (rid, position, endpoint, name, day, o, h, lo, c, v) in zip(pdf["source"], zip(*columns)):
                if name != ticker:
                    ticker, history = name, TickerHistory(rule)
                if source is not None:
                    history.points[day, source] = (c, v)
                    continue
                x = history.vector(rid, endpoint, day, o, h, lo, c, v)
                if x is not None:
                    done.append((rid, position, endpoint, name, day, o, h, lo, c, v, x))
            if done:
                yield pd.DataFrame(done, columns=REPLAY_OUT.fieldNames())

    return run


def latest_points(curated: DataFrame) -> DataFrame:
    """The 20 latest curated points of every ticker, in the layout of the replay."""
    w = Window.partitionBy("ticker").orderBy(F.desc("quote_date"), F.desc("source"))
    top = curated.select("ticker", "quote_date", "source", "close", "volume", F.row_number().over(w).alias("_r")).where(
        F.col("_r") <= HISTORY
    )
    return top.select(
        "source",
        # Not null: pandas would turn a column of ids with gaps into floats.
        F.lit(-1).cast("long").alias("request_id"),
        F.lit(-1).alias("position"),
        F.lit(None).cast("string").alias("endpoint"),
        "ticker",
        "quote_date",
        *[F.lit(None).cast("double").alias(c) for c in ["open", "high", "low"]],
        F.col("close").cast("double").alias("close"),
        F.col("volume").cast("long").alias("volume"),
    )


def replay(quotes: DataFrame, curated: DataFrame, rule: str) -> DataFrame:
    """Quotes that have a model vector ``x`` after an ordered replay against ``curated``.

    ``rule`` is 'snapshot', 'sequential' or 'endpoint' (each post by its own
    endpoint's rule).  One pass over partitions hashed on the ticker; a
    ticker's quotes depend on each other, so one task streams them in order.
    """
    pushed = quotes.select(
        F.lit(None).cast("string").alias("source"), *[F.col(f.name).cast(f.dataType) for f in _REPLAY_FIELDS]
    )
    ordered = (
        pushed.unionByName(latest_points(curated))
        .repartition("ticker")
        .sortWithinPartitions("ticker", F.col("source").isNull(), "request_id", "position")
    )
    return ordered.mapInPandas(_replay_partitions(rule), REPLAY_OUT)


def quote_key() -> list[str]:
    return list(KEY)
