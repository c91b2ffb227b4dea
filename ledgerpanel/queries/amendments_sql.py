"""DuckDB reference queries for the amendment jobs. Each fully recomputes what the Spark job updates incrementally."""

from ledgerpanel.queries.common_sql import VALID_LEVERAGE, WITH_MERGED_PANEL, WITH_PANEL

UPSERT_AMENDMENTS = f"{WITH_MERGED_PANEL} SELECT * FROM panel"

REFRESH_RATIO_DATASETS = f"{WITH_MERGED_PANEL} SELECT * FROM ratio_datasets"

REFRESH_COHORT_LEVERAGE = f"""
SELECT later.*, earlier.y AS old_y
FROM ({WITH_MERGED_PANEL} SELECT * FROM cohort_datasets) AS later
LEFT JOIN ({WITH_PANEL} SELECT * FROM cohort_datasets) AS earlier USING (unique_id, ds)
"""

COHORT_REASSIGNMENTS = f"""
SELECT scheme, rssdid, earlier.quartile AS old_quartile, later.quartile AS new_quartile,
       earlier.initial_assets AS old_initial_assets, later.initial_assets AS new_initial_assets
FROM ({WITH_PANEL} SELECT * FROM memberships) AS earlier
FULL JOIN ({WITH_MERGED_PANEL} SELECT * FROM memberships) AS later USING (scheme, rssdid)
WHERE earlier.quartile IS DISTINCT FROM later.quartile
"""

HOLDING_LEVERAGE_REVISIONS = f"""
SELECT unique_id, ds,
       CASE WHEN earlier.y IS NULL THEN 'added' WHEN later.y IS NULL THEN 'removed' ELSE 'changed' END AS revision,
       earlier.y AS old_y, later.y AS new_y
FROM ({WITH_PANEL} SELECT * FROM holding_leverage) AS earlier
FULL JOIN ({WITH_MERGED_PANEL} SELECT * FROM holding_leverage) AS later USING (unique_id, ds)
WHERE coalesce(abs(later.y - earlier.y) > 1e-9 * earlier.y, true)
"""

POINT_IN_TIME_LEVERAGE = f"""
WITH known AS (
    SELECT * FROM (SELECT *, unnest([90, 180, 365]) AS lag_days FROM filing_amendments)
    WHERE rssdid IS NOT NULL AND received_at::DATE - date <= lag_days
    QUALIFY row_number() OVER (PARTITION BY lag_days, rssdid, date ORDER BY received_at DESC, amendment_id DESC) = 1
),
as_known AS (
    SELECT lag_days, date, assets, equity
    FROM (SELECT *, unnest([90, 180, 365]) AS lag_days FROM bank_panel) ANTI JOIN known USING (lag_days, rssdid, date)
    WHERE rssdid IS NOT NULL AND date IS NOT NULL
    UNION ALL
    SELECT lag_days, date, assets, equity FROM known WHERE NOT withdrawn
)
SELECT date AS ds, lag_days, count(*) AS n_rows, sum(assets / equity * assets) / sum(assets) AS y
FROM as_known WHERE {VALID_LEVERAGE} GROUP BY ALL
"""
