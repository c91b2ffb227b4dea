"""DuckDB SQL equivalents of the system-wide queries that have exact, deterministic results."""

from ledgerpanel.queries.common_sql import (
    QUARTER_END,
    VALID_LEVERAGE,
    VALID_LIQUIDITY,
    WITH_PANEL,
)

SYSTEM_RATIOS = f"""
WITH sums AS (
    SELECT date AS ds, grouping(chartertype) = 1 AS is_total, chartertype, count(*) AS n_rows,
           coalesce(sum(assets) FILTER (isfinite(assets)), 0) AS assets,
           coalesce(sum(equity) FILTER (isfinite(equity)), 0) AS equity,
           coalesce(sum(cash) FILTER (isfinite(cash)), 0) AS cash
    FROM bank_panel WHERE date IS NOT NULL GROUP BY GROUPING SETS ((date, chartertype), (date))
)
SELECT *, CASE WHEN {VALID_LEVERAGE} THEN assets / equity END AS leverage,
       CASE WHEN {VALID_LIQUIDITY} THEN cash / assets END AS liquidity
FROM sums
"""

BANK_ENTRY_EXIT = f"""
WITH lives AS (
    SELECT list(DISTINCT year(date) * 4 + quarter(date) - 1) AS filed,
           list_min(filed) AS opened, list_max(filed) AS closed
    FROM bank_panel WHERE rssdid IS NOT NULL AND date IS NOT NULL GROUP BY rssdid
),
calendar AS (SELECT unnest(generate_series(min(opened), max(closed))) AS quarter FROM lives)
SELECT {QUARTER_END} AS quarter_end, count(*) FILTER (list_contains(filed, quarter)) AS n_filing,
       count(*) FILTER (opened = quarter) AS n_first, count(*) FILTER (closed = quarter) AS n_last,
       count(*) FILTER (NOT list_contains(filed, quarter)) AS n_skipping
FROM calendar LEFT JOIN lives ON quarter BETWEEN opened AND closed GROUP BY quarter
"""

WINSORIZED_LEVERAGE = f"""{WITH_PANEL}
SELECT *, least(greatest(y, quantile_cont(y, 0.01) OVER same_date), quantile_cont(y, 0.99) OVER same_date) AS y_clipped
FROM bank_leverage WINDOW same_date AS (PARTITION BY ds)
"""
