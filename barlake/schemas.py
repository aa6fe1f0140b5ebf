"""Schemas, key columns and fixed names shared by the whole lake."""

from pyspark.sql import types as T

# A quote is identified by its ticker, its trading day and the feed it came from.
KEY = ["ticker", "quote_date", "source"]
# A time series is one ticker in one feed; windows never cross feeds.
SERIES = ["ticker", "source"]

# The seven fields every raw feed must provide, under their raw names.
RAW_FIELDS = ["date", "open", "high", "low", "close", "volume", "Name"]
# The same fields after renaming (conformed names).
QUOTE_FIELDS = ["ticker", "quote_date", "open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]

# The eight technical indicators of a curated row, in document order.
FEATURES = [
    "daily_return",
    "ma_5",
    "ma_20",
    "volatility_20",
    "rsi_14",
    "volume_ratio",
    "hl_range",
    "gap",
]

# The model's input vector, in the order stored with every model version.
MODEL_FEATURES = [
    "daily_return",
    "volatility_20",
    "rsi_norm",
    "volume_ratio",
    "hl_range",
    "gap",
    "ma_ratio",
    "price_to_ma20",
]

# Layer widths of the autoencoder: 8 inputs, hidden 6-3-6, 8 outputs.
LAYERS = [8, 6, 3, 6, 8]

CSV_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])

CONFORMED = T.StructType(
    [
        T.StructField("origin_key", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("quote_date", T.StringType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# Record fields of an API envelope, read as text so cleaning sees every value.
API_RECORD_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])

API_ENVELOPE = T.StructType(
    [
        T.StructField("ingested_at", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField(
            "params",
            T.StructType(
                [
                    T.StructField("tickers", T.ArrayType(T.StringType())),
                    T.StructField("period", T.StringType()),
                    T.StructField("interval", T.StringType()),
                ]
            ),
        ),
        T.StructField("record_count", T.LongType()),
        T.StructField("records", T.ArrayType(API_RECORD_TEXT)),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

STAGING = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("quote_date", T.TimestampNTZType()),
        T.StructField("open", T.DecimalType(14, 4)),
        T.StructField("high", T.DecimalType(14, 4)),
        T.StructField("low", T.DecimalType(14, 4)),
        T.StructField("close", T.DecimalType(14, 4)),
        T.StructField("volume", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

OHLCV = T.StructType(
    [
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
FEATURE_STRUCT = T.StructType([T.StructField(f, T.DoubleType()) for f in FEATURES])
METADATA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("computed_at", T.TimestampType()),
    ]
)
ANOMALY = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)
CURATED = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("quote_date", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("ohlcv", OHLCV),
        T.StructField("features", FEATURE_STRUCT),
        T.StructField("metadata", METADATA),
        T.StructField("anomaly", ANOMALY),
    ]
)

MODEL = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("scale", T.ArrayType(T.DoubleType())),
        T.StructField("weights", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        T.StructField("biases", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("contamination", T.DoubleType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("training_size", T.LongType()),
    ]
)

HOT_QUOTE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
