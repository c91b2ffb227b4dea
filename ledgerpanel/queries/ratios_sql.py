"""DuckDB SQL for the ratio datasets."""

from ledgerpanel.queries.common_sql import (
    LEVERAGE_GUARD,
    LIQUIDITY_GUARD,
    VALID_LEVERAGE,
    WITH_PANEL,
)

BANK_LEVERAGE = f"{WITH_PANEL} SELECT * FROM bank_leverage"

HOLDING_LEVERAGE = f"{WITH_PANEL} SELECT * FROM holding_leverage"

BANK_LIQUIDITY = f"{WITH_PANEL} SELECT unique_id, ds, y FROM ratio_datasets WHERE dataset = 'bank_liquidity'"

HOLDING_LIQUIDITY = f"{WITH_PANEL} SELECT unique_id, ds, y FROM ratio_datasets WHERE dataset = 'holding_liquidity'"

BUILD_RATIO_DATASETS = f"{WITH_PANEL} SELECT * FROM ratio_datasets"

CONSTANT_SERIES = f"""{WITH_PANEL}
SELECT dataset, unique_id, count(*) AS n_rows, any_value(y) AS y FROM all_liquidity WHERE is_constant GROUP BY ALL
"""

CLEANING_FUNNEL = f"""{WITH_PANEL},
levels AS (SELECT unnest(['bank', 'holding']) AS level),
balances AS (
    SELECT 'bank' AS source, assets, equity, cash FROM panel
    UNION ALL SELECT 'holding', assets, equity, cash FROM parent_sums
),
names AS (SELECT level, level || unnest(['_leverage', '_liquidity']) AS name FROM levels)
SELECT name AS dataset, 'input' AS stage, (SELECT count(*) FROM balances WHERE source = level) AS n FROM names
UNION ALL
SELECT name, 'guarded', (
    SELECT count(*) FROM balances
    WHERE source = level AND if(name LIKE '%leverage', {LEVERAGE_GUARD}, {LIQUIDITY_GUARD})
) FROM names
UNION ALL
SELECT name, 'final', (SELECT count(*) FROM ratio_datasets WHERE dataset = name) FROM names
UNION ALL
SELECT name, 'cleaned', (SELECT count(*) FROM all_liquidity WHERE dataset = name)
FROM names WHERE name LIKE '%liquidity'
UNION ALL
SELECT name, 'constant_series',
       (SELECT count(DISTINCT unique_id) FROM all_liquidity WHERE dataset = name AND is_constant)
FROM names WHERE name LIKE '%liquidity'
UNION ALL
SELECT 'cohorts', 'observations', count(*) FROM panel WHERE {VALID_LEVERAGE}
UNION ALL
SELECT 'cohorts', 'banks', count(*) FROM first_filings
"""
