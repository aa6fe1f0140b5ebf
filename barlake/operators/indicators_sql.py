"""Reference SQL (DuckDB dialect) for the indicator queries, over the staging table.

Used by the tests as an independent statement of what each query returns.
"""

# Every staged row with its eight indicators (nulls where a frame is not full).
INDICATORS_CTE = """
WITH s AS (
  SELECT ticker, quote_date, source,
         CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
         CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, volume,
         LAG(CAST(close AS DOUBLE)) OVER (PARTITION BY ticker, source ORDER BY quote_date) AS prev_close
  FROM staged_quotes
), r AS (
  SELECT *,
         CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS daily_return,
         close - prev_close AS delta,
         CASE WHEN close - prev_close IS NOT NULL THEN GREATEST(close - prev_close, 0) END AS gain,
         CASE WHEN close - prev_close IS NOT NULL THEN GREATEST(prev_close - close, 0) END AS loss
  FROM s
), ind AS (
  SELECT ticker, quote_date, source, open, high, low, close, volume, daily_return,
    CASE WHEN COUNT(close) OVER w5 = 5 THEN AVG(close) OVER w5 END AS ma_5,
    CASE WHEN COUNT(close) OVER w20 = 20 THEN AVG(close) OVER w20 END AS ma_20,
    CASE WHEN COUNT(daily_return) OVER w20 = 20 THEN STDDEV_SAMP(daily_return) OVER w20 END AS volatility_20,
    CASE WHEN COUNT(delta) OVER w14 = 14 THEN
      CASE WHEN AVG(loss) OVER w14 = 0 THEN 100.0
           ELSE 100 - 100 / (1 + (AVG(gain) OVER w14) / (AVG(loss) OVER w14)) END
    END AS rsi_14,
    CASE WHEN COUNT(volume) OVER w20 = 20 AND AVG(CAST(volume AS DOUBLE)) OVER w20 <> 0
         THEN CAST(volume AS DOUBLE) / AVG(CAST(volume AS DOUBLE)) OVER w20 END AS volume_ratio,
    CASE WHEN close <> 0 THEN (high - low) / close END AS hl_range,
    CASE WHEN prev_close <> 0 THEN (open - prev_close) / prev_close END AS gap
  FROM r
  WINDOW w5 AS (PARTITION BY ticker, source ORDER BY quote_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY ticker, source ORDER BY quote_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY ticker, source ORDER BY quote_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), marked AS (
  SELECT *,
    CASE WHEN daily_return IS NULL OR ma_5 IS NULL OR ma_20 IS NULL OR volatility_20 IS NULL
              OR rsi_14 IS NULL OR volume_ratio IS NULL OR hl_range IS NULL OR gap IS NULL
              OR isnan(daily_return) OR isnan(ma_5) OR isnan(ma_20) OR isnan(volatility_20)
              OR isnan(rsi_14) OR isnan(volume_ratio) OR isnan(hl_range) OR isnan(gap) THEN 'warm_up'
         WHEN NOT (isfinite(daily_return) AND isfinite(ma_5) AND isfinite(ma_20) AND isfinite(volatility_20)
                   AND isfinite(rsi_14) AND isfinite(volume_ratio) AND isfinite(hl_range) AND isfinite(gap)) THEN 'infinite'
    END AS reason
  FROM ind
), tf AS (
  SELECT ticker, quote_date, source, open, high, low, close, volume, daily_return, ma_5, ma_20,
         volatility_20, rsi_14, volume_ratio, hl_range, gap
  FROM marked WHERE reason IS NULL
)
"""

INDICATOR_NAMES = ["daily_return", "ma_5", "ma_20", "volatility_20", "rsi_14", "volume_ratio", "hl_range", "gap"]

# One indicator for every staged row.
INDICATOR_SQL = {
    name: INDICATORS_CTE + f"SELECT ticker, quote_date, source, {name} FROM ind" for name in INDICATOR_NAMES
}

# Feature rows: staged rows whose eight indicators all exist and are finite.
TECHNICAL_FEATURES_SQL = INDICATORS_CTE + "SELECT * FROM tf"

# Each staged row marked kept, warm-up or infinite.
FEATURE_MARKS_SQL = INDICATORS_CTE + "SELECT ticker, quote_date, source, reason IS NULL AS kept, reason FROM marked"

# What feature building keeps.
FEATURE_FUNNEL_SQL = INDICATORS_CTE + """
SELECT COUNT(DISTINCT ticker) AS tickers, COUNT(*) AS input_rows,
       COUNT(*) FILTER (WHERE reason IS DISTINCT FROM 'warm_up') AS full_history,
       COUNT(*) FILTER (WHERE reason = 'warm_up') AS warm_up,
       COUNT(*) FILTER (WHERE reason IS NULL) AS feature_rows
FROM marked
"""

# The ten most volatile feature rows.
MOST_VOLATILE_DAYS_SQL = INDICATORS_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY volatility_20 DESC, ticker, quote_date, source) AS INTEGER) AS rank,
       ticker, quote_date, source, volatility_20, rsi_14, close
FROM tf ORDER BY volatility_20 DESC, ticker, quote_date, source LIMIT 10
"""

# Curated profile with its smallest-key witness.
CURATED_PROFILE_SQL = INDICATORS_CTE + """
SELECT (SELECT COUNT(*) FROM tf) AS documents, (SELECT COUNT(DISTINCT ticker) FROM tf) AS tickers,
       (SELECT AVG(volatility_20) FROM tf) AS avg_volatility, (SELECT MAX(volatility_20) FROM tf) AS max_volatility,
       (SELECT AVG(rsi_14) FROM tf) AS avg_rsi,
       w.ticker AS witness_ticker, w.quote_date AS witness_date, w.close AS witness_close,
       w.volatility_20 AS witness_volatility, w.rsi_14 AS witness_rsi
FROM (SELECT * FROM tf ORDER BY ticker, quote_date, source LIMIT 1) w
"""

# Latest feature row per ticker by (quote_date, source).
LATEST_QUOTE_SQL = INDICATORS_CTE + """
SELECT ticker, quote_date, source, open, high, low, close, volume FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY quote_date DESC, source DESC) AS rn FROM tf
) WHERE rn = 1
"""

# The 20 latest feature rows per ticker, oldest first.
RECENT_HISTORY_SQL = INDICATORS_CTE + """
SELECT ticker, CAST(COUNT(*) AS INTEGER) AS n,
       LIST(quote_date ORDER BY quote_date, source) AS dates,
       LIST(close ORDER BY quote_date, source) AS closes,
       LIST(volume ORDER BY quote_date, source) AS volumes
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY quote_date DESC, source DESC) AS rn FROM tf)
WHERE rn <= 20 GROUP BY ticker
"""

# Model vectors of feature rows with non-zero averages.
MODEL_FEATURES_SQL = INDICATORS_CTE + """
SELECT ticker, quote_date, source,
       [daily_return, volatility_20, rsi_14 / 100, volume_ratio, hl_range, gap, ma_5 / ma_20, close / ma_20] AS x
FROM tf WHERE ma_5 <> 0 AND ma_20 <> 0
"""
