"""Reference SQL (DuckDB dialect) for staging and raw-zone reports."""

# Staging rows per source.
STAGING_ROWS_BY_SOURCE_SQL = "SELECT source, COUNT(*) AS rows FROM staged_quotes GROUP BY source"

# Profile of the staging table.
STAGING_PROFILE_SQL = """
SELECT COUNT(*) AS rows, COUNT(DISTINCT ticker) AS tickers, MIN(quote_date) AS first_date,
       MAX(quote_date) AS last_date, COUNT(*) FILTER (WHERE close IS NULL) AS null_close,
       COUNT(*) FILTER (WHERE volume IS NULL) AS null_volume
FROM staged_quotes
"""

# All staging rows, eight quote columns.
STAGING_READ_SQL = "SELECT ticker, quote_date, source, open, high, low, close, volume FROM staged_quotes"

# First page of staging, newest first.
STAGING_PAGE_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY quote_date DESC, ticker, source) AS rn, ticker, quote_date,
       CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
       CAST(close AS DOUBLE) AS close, volume, source, loaded_at
FROM staged_quotes ORDER BY quote_date DESC, ticker, source LIMIT 50
"""

# The first 50 raw objects in key order.
RAW_INVENTORY_SQL = "SELECT key, size_bytes, modified_at FROM raw_objects ORDER BY key LIMIT 50"

# Objects and bytes per first path segment, plus the total.
RAW_STATS_SQL = """
SELECT split_part(key, '/', 1) AS segment, COUNT(*) AS objects, SUM(size_bytes) AS bytes
FROM raw_objects GROUP BY ROLLUP (split_part(key, '/', 1))
"""

# Landed CSV files against objects present under source_dataset/.
RAW_RECONCILE_SQL = """
WITH l AS (SELECT DISTINCT file_key AS key FROM csv_quotes WHERE starts_with(file_key, 'source_dataset/')),
     p AS (SELECT DISTINCT key FROM raw_objects WHERE starts_with(key, 'source_dataset/'))
SELECT 'source_dataset/' AS prefix, (SELECT COUNT(*) FROM l) AS landed, (SELECT COUNT(*) FROM p) AS present,
       (SELECT COUNT(*) FROM l WHERE key NOT IN (SELECT key FROM p)) AS missing,
       (SELECT COUNT(*) FROM p WHERE key NOT IN (SELECT key FROM l)) AS extra,
       (SELECT COUNT(*) FROM l WHERE key NOT IN (SELECT key FROM p)) = 0 AS ok
"""

# Every raw symbol spelling with its normalised ticker (white space of str.strip removed).
NORMALIZE_TICKERS_SQL = """
SELECT Name AS raw_name,
       NULLIF(upper(trim(Name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
                       || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
                       || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200)
                       || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '') AS ticker,
       COUNT(*) AS rows
FROM csv_quotes WHERE Name IS NOT NULL GROUP BY Name
"""
