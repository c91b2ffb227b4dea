"""DuckDB reference queries for the data-quality reports."""

from ledgerpanel.queries.common_sql import (
    CODE_LIST,
    QUARTER_END,
    SERIES_POINTS_CTES,
    STORED_PANEL_CTE,
)

RAW_CODE_AUDIT = f"""
WITH classified AS (
    SELECT code, CASE
        WHEN value IS NULL OR isnan(value) THEN 'missing'
        WHEN trunc(value) = 99999 THEN 'marker'
        WHEN value < -pow(2, 63) OR value >= pow(2, 63) THEN 'invalid'
        WHEN code = 'date' AND trunc(value) NOT BETWEEN 10000000 AND 99999999 THEN 'invalid'
        WHEN code = 'date' AND try_strptime(trunc(value)::BIGINT::VARCHAR, '%Y%m%d') IS NULL THEN 'invalid'
        WHEN value <> trunc(value) THEN 'truncated'
        ELSE 'clean'
    END AS class
    FROM (SELECT {CODE_LIST} FROM raw_filings) UNPIVOT INCLUDE NULLS (value FOR code IN ({CODE_LIST}))
)
SELECT code, count(*) FILTER (class = 'missing') AS n_missing, count(*) FILTER (class = 'marker') AS n_marker,
       count(*) FILTER (class = 'invalid') AS n_invalid, count(*) FILTER (class = 'truncated') AS n_truncated,
       count(*) FILTER (class = 'clean') AS n_clean
FROM unnest(string_split('{CODE_LIST}', ', ')) AS codes(code) LEFT JOIN classified USING (code) GROUP BY code
"""

DUPLICATE_FILINGS = f"""WITH {STORED_PANEL_CTE}
SELECT rssdid, date, count(*) AS n_rows, count(DISTINCT (bhcid, assets, equity, cash)) AS n_versions,
       count(DISTINCT bhcid) AS n_parents
FROM panel WHERE rssdid IS NOT NULL AND date IS NOT NULL GROUP BY rssdid, date HAVING count(*) > 1
"""

PANEL_COVERAGE = f"""WITH {STORED_PANEL_CTE}
SELECT date, count(*) AS n_rows, count(DISTINCT rssdid) AS n_banks, count(DISTINCT nullif(bhcid, '0')) AS n_holdings,
       count(*) - count(rssdid) AS missing_rssdid, count(*) - count(bhcid) AS missing_bhcid,
       count(*) - count(assets) AS missing_assets, count(*) - count(equity) AS missing_equity,
       count(*) - count(cash) AS missing_cash
FROM panel GROUP BY date
"""

VALIDATE_SERIES = f"""WITH {SERIES_POINTS_CTES},
totals AS (
    SELECT dataset, count(*) AS n_rows, count(*) FILTER (unique_id IS NULL OR ds IS NULL) AS n_null_key
    FROM measure_series GROUP BY dataset
),
by_series AS (
    SELECT dataset, unique_id, count(*) AS n, count(DISTINCT ds) AS n_days, count(DISTINCT y) AS n_values,
           count(*) FILTER (ds <> {QUARTER_END}) AS n_off,
           max(quarter) - min(quarter) + 1 - count(DISTINCT quarter) AS n_gaps
    FROM usable GROUP BY ALL
)
SELECT dataset, n_rows, n_null_key, (n_rows - n_null_key - coalesce(sum(n), 0))::BIGINT AS n_bad_y,
       count(unique_id) AS n_series, coalesce(sum(n - n_days), 0)::BIGINT AS n_repeated,
       coalesce(sum(n_off), 0)::BIGINT AS n_off_quarter, count(*) FILTER (n > 1 AND n_values = 1) AS n_constant,
       count(*) FILTER (n_gaps > 0) AS n_with_gaps
FROM totals LEFT JOIN by_series USING (dataset) GROUP BY dataset, n_rows, n_null_key
"""
