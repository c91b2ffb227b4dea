"""DuckDB SQL for the size cohorts and related analyses."""

from ledgerpanel.queries.common_sql import DERIVED_CTES, EW_NAMES, WITH_PANEL

EW_COHORTS = f"{WITH_PANEL} SELECT rssdid, first_date, initial_assets, size_rank, ew_quartile AS quartile FROM banks"

VW_COHORTS = f"{WITH_PANEL} SELECT rssdid, initial_assets, cum_assets, cum_share, vw_quartile AS quartile FROM banks"

COHORT_BANK_COUNTS = f"""{WITH_PANEL}
SELECT scheme, quartile, count(rssdid) AS n_banks,
       min(initial_assets) AS min_initial_assets, max(initial_assets) AS max_initial_assets
FROM memberships FULL JOIN (SELECT 'ew' AS scheme, unnest({EW_NAMES}) AS quartile) USING (scheme, quartile)
GROUP BY ALL
"""

ATTACH_COHORTS = f"""{WITH_PANEL}
SELECT rssdid, date, assets, leverage, ew_quartile, vw_quartile FROM observations JOIN banks USING (rssdid)
"""

EW_COHORT_LEVERAGE = f"{WITH_PANEL} SELECT unique_id, ds, y FROM cohort_datasets WHERE dataset = 'ew_cohort_leverage'"

VW_COHORT_LEVERAGE = f"{WITH_PANEL} SELECT unique_id, ds, y FROM cohort_datasets WHERE dataset = 'vw_cohort_leverage'"

BUILD_COHORT_DATASETS = f"{WITH_PANEL} SELECT * FROM cohort_datasets"

COHORT_LIQUIDITY = f"""{WITH_PANEL}
SELECT quartile AS unique_id, ds, count(*) AS n_rows, if(scheme = 'ew', avg(y), sum(cash) / sum(assets)) AS y
FROM all_liquidity JOIN memberships ON rssdid = all_liquidity.unique_id
WHERE dataset = 'bank_liquidity' AND NOT is_constant AND isfinite(assets)
GROUP BY scheme, quartile, ds
"""

HOLDING_COHORT_LEVERAGE = f"""
WITH companies AS ({WITH_PANEL} SELECT * FROM holdings)
SELECT * FROM (
    WITH panel AS (SELECT bhcid AS rssdid, bhcid, date, assets, equity, cash FROM companies), {DERIVED_CTES}
    SELECT unique_id, ds, y FROM cohort_datasets
)
"""

COHORT_ASSET_SHARES = f"""{WITH_PANEL}
SELECT unique_id, ds, n_banks, assets, assets / (SELECT sum(o.assets) FROM observations o WHERE o.date = ds) AS share
FROM cohort_cells
"""

COHORT_MIGRATION = f"""{WITH_PANEL},
last_filings AS (
    SELECT rssdid, assets FROM observations
    QUALIFY row_number() OVER (PARTITION BY rssdid ORDER BY date DESC NULLS LAST, assets) = 1
),
moves AS (
    SELECT ew_number AS initial_quartile,
           [k FOR k IN [1, 2, 3, 4] IF final_rank <= 1 + k * (n_ranked - 1) / 4][1] AS final_quartile, rssdid
    FROM banks
    JOIN (SELECT rssdid, row_number() OVER (ORDER BY assets, rssdid) AS final_rank FROM last_filings) USING (rssdid)
),
grid AS (SELECT *, unnest([1, 2, 3, 4]) AS final_quartile FROM unnest([1, 2, 3, 4]) AS q(initial_quartile))
SELECT initial_quartile, final_quartile, count(rssdid) AS n_banks,
       count(rssdid) / nullif(sum(count(rssdid)) OVER (PARTITION BY initial_quartile), 0) AS share
FROM grid LEFT JOIN moves USING (initial_quartile, final_quartile)
GROUP BY initial_quartile, final_quartile
"""

REBALANCED_DECILE_LEVERAGE = f"""{WITH_PANEL},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY assets, rssdid, equity) AS place,
           count(*) OVER (PARTITION BY date) AS n
    FROM observations WHERE date IS NOT NULL
)
SELECT date AS ds, [k FOR k IN range(1, 11) IF 10 * (place - 1) <= k * (n - 1)][1]::INTEGER AS decile,
       count(*) AS n_rows, avg(leverage) AS mean_leverage, sum(leverage * assets) / sum(assets) AS weighted_leverage
FROM placed GROUP BY ALL
"""
