"""Reference SQL (DuckDB dialect) for scaling, scoring and score reports.

The current model is the latest ``trained_at`` (ties: highest version); its
weights are read from the model table, so the SQL holds no model values.
"""

from barlake.operators.indicators_sql import INDICATORS_CTE

# Model vectors, the current model, and every vector's reconstruction score.
SCORES_CTE = INDICATORS_CTE + """
, v AS (
  SELECT ticker, quote_date, source, close, volume, daily_return, volume_ratio,
         [daily_return, volatility_20, rsi_14 / 100, volume_ratio, hl_range, gap, ma_5 / ma_20, close / ma_20] AS x
  FROM tf WHERE ma_5 <> 0 AND ma_20 <> 0
), m AS (
  SELECT * FROM model_versions ORDER BY trained_at DESC, version DESC LIMIT 1
), z AS (
  SELECT v.*, m.weights AS w, m.biases AS b, m.threshold AS threshold,
         list_transform(range(1, 9), lambda i: (v.x[i] - m.mean[i]) / m.scale[i]) AS z0
  FROM v CROSS JOIN m
), a1 AS (
  SELECT *, list_transform(range(1, 7), lambda j:
      GREATEST(list_sum(list_transform(range(1, 9), lambda i: z0[i] * w[1][i][j])) + b[1][j], 0)) AS h1
  FROM z
), a2 AS (
  SELECT *, list_transform(range(1, 4), lambda j:
      GREATEST(list_sum(list_transform(range(1, 7), lambda i: h1[i] * w[2][i][j])) + b[2][j], 0)) AS h2
  FROM a1
), a3 AS (
  SELECT *, list_transform(range(1, 7), lambda j:
      GREATEST(list_sum(list_transform(range(1, 4), lambda i: h2[i] * w[3][i][j])) + b[3][j], 0)) AS h3
  FROM a2
), a4 AS (
  SELECT *, list_transform(range(1, 9), lambda j:
      list_sum(list_transform(range(1, 7), lambda i: h3[i] * w[4][i][j])) + b[4][j]) AS out
  FROM a3
), scores AS (
  SELECT ticker, quote_date, source, close, volume, daily_return, volume_ratio, threshold,
         list_sum(list_transform(range(1, 9), lambda i: (z0[i] - out[i]) * (z0[i] - out[i]))) / 8 AS score
  FROM a4
)
"""

# Per-feature mean and population standard deviation of all model vectors.
STANDARDIZE_FEATURES_SQL = INDICATORS_CTE + """
, v AS (
  SELECT [daily_return, volatility_20, rsi_14 / 100, volume_ratio, hl_range, gap, ma_5 / ma_20, close / ma_20] AS x
  FROM tf WHERE ma_5 <> 0 AND ma_20 <> 0
), p AS (
  SELECT * FROM (VALUES (1, 'daily_return'), (2, 'volatility_20'), (3, 'rsi_norm'), (4, 'volume_ratio'),
                        (5, 'hl_range'), (6, 'gap'), (7, 'ma_ratio'), (8, 'price_to_ma20')) t(position, feature)
)
SELECT CAST(p.position AS INTEGER) AS position, p.feature, AVG(v.x[p.position]) AS mean,
       CASE WHEN STDDEV_POP(v.x[p.position]) = 0 THEN 1.0 ELSE STDDEV_POP(v.x[p.position]) END AS scale
FROM v CROSS JOIN p GROUP BY p.position, p.feature
"""

# Reconstruction score of every model vector under the current model.
RECONSTRUCTION_SCORE_SQL = SCORES_CTE + "SELECT ticker, quote_date, source, score FROM scores"

# Scores flagged strictly above the threshold, stamped with the default run time.
FLAG_ANOMALIES_SQL = SCORES_CTE + """
SELECT ticker, quote_date, source, score, score > threshold AS is_anomaly, threshold,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS scored_at
FROM scores
"""

# Rows scored, anomalies and their share of scored rows.
SCORING_SUMMARY_SQL = SCORES_CTE + """
SELECT COUNT(*) AS scored, COUNT(*) FILTER (WHERE score > threshold) AS anomalies,
       COALESCE(CAST(COUNT(*) FILTER (WHERE score > threshold) AS DOUBLE) / NULLIF(COUNT(*), 0), 0.0) AS anomaly_rate
FROM scores
"""

# The 0.99 quantile of all scores and how many lie strictly above it.
ANOMALY_THRESHOLD_SQL = SCORES_CTE + """
, t AS (SELECT quantile_cont(score, 0.99) AS threshold, COUNT(*) AS n FROM scores)
SELECT t.n, 0.01 AS contamination, t.threshold, (SELECT COUNT(*) FROM scores WHERE score > t.threshold) AS above
FROM t
"""

# Mean, median, maximum of scores and the count above the model's threshold.
ERROR_PROFILE_SQL = SCORES_CTE + """
SELECT COUNT(*) AS rows, AVG(score) AS mean_error, quantile_cont(score, 0.5) AS median_error,
       MAX(score) AS max_error, COUNT(*) FILTER (WHERE score > threshold) AS above_threshold
FROM scores
"""

# The ten highest-scoring flagged days.
TOP_ANOMALIES_SQL = SCORES_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY score DESC, ticker, quote_date, source) AS INTEGER) AS rank,
       ticker, quote_date, source, score, daily_return, volume_ratio
FROM scores WHERE score > threshold
ORDER BY score DESC, ticker, quote_date, source LIMIT 10
"""

# The ten tickers with the most flagged days.
TOP_ANOMALOUS_TICKERS_SQL = SCORES_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, ticker) AS INTEGER) AS rank, ticker, COUNT(*) AS anomalies
FROM scores WHERE score > threshold GROUP BY ticker
ORDER BY anomalies DESC, ticker LIMIT 10
"""

# Documents, tickers, anomalies and anomalies over all documents (half to even).
CURATED_STATS_SQL = SCORES_CTE + """
, d AS (
  SELECT tf.ticker, s.score > s.threshold AS flagged
  FROM tf LEFT JOIN scores s USING (ticker, quote_date, source)
)
SELECT COUNT(*) AS documents, COUNT(DISTINCT ticker) AS tickers,
       COUNT(*) FILTER (WHERE flagged) AS anomalies,
       COALESCE(round_even(CAST(COUNT(*) FILTER (WHERE flagged) AS DOUBLE) / NULLIF(COUNT(*), 0), 4), 0.0) AS anomaly_rate
FROM d
"""

# The 100,000 feature rows with the smallest seeded MD5 of their key (seed 42), ranked.
TRAINING_SAMPLE_SQL = INDICATORS_CTE + """
SELECT ticker, quote_date, source, rank FROM (
  SELECT ticker, quote_date, source,
         ROW_NUMBER() OVER (ORDER BY md5('42|' || ticker || '|' || strftime(quote_date, '%Y-%m-%d %H:%M:%S') || '|' || source),
                                     ticker, quote_date, source) AS rank
  FROM tf
) WHERE rank <= 100000
"""
