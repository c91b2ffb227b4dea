"""Common table expressions (CTEs) shared by the DuckDB queries.

``DERIVED_CTES`` defines every dataset from a relation named ``panel``; the other fragments supply that relation. The
SQL is deliberately naive, using global windows and built-in quantiles, to stay independent of the Spark implementation.
"""

from ledgerpanel.schemas import CODE_COLUMNS

CODE_LIST = ", ".join(CODE_COLUMNS)
MEASURES_NAN_TO_NULL = "nullif(assets, 'NaN') AS assets, nullif(equity, 'NaN') AS equity, nullif(cash, 'NaN') AS cash"

LEVERAGE_GUARD = (
    "equity > 1e-10 AND assets > 0 AND NOT isnan(equity) AND NOT isnan(assets)"
)
LIQUIDITY_GUARD = (
    "assets > 1e-10 AND cash >= 0 AND NOT isnan(assets) AND NOT isnan(cash)"
)
VALID_LEVERAGE = f"{LEVERAGE_GUARD} AND isfinite(assets / equity)"
VALID_LIQUIDITY = f"{LIQUIDITY_GUARD} AND isfinite(cash / assets)"

EW_NAMES = "['Q1_small_ew', 'Q2_ew', 'Q3_ew', 'Q4_large_ew']"
VW_NAMES = "['Q1_small_vw', 'Q2_vw', 'Q3_vw', 'Q4_large_vw']"
CHART_LABELS = "['Q1 (Smallest Banks)', 'Q2', 'Q3', 'Q4 (Largest Banks)']"

STORED_PANEL_CTE = (
    f"panel AS (SELECT rssdid, bhcid, date, {MEASURES_NAN_TO_NULL} FROM bank_panel)"
)

LATEST_AMENDMENTS_CTE = f"""
winners AS (
    SELECT rssdid, date, amendment_id, withdrawn, bhcid, {MEASURES_NAN_TO_NULL},
           count(DISTINCT amendment_id) OVER (PARTITION BY rssdid, date) AS n_amendments
    FROM filing_amendments
    WHERE rssdid IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rssdid, date ORDER BY received_at DESC, amendment_id DESC) = 1
)"""

MERGED_PANEL_CTES = f"""{LATEST_AMENDMENTS_CTE},
panel AS (
    SELECT rssdid, bhcid, date, {MEASURES_NAN_TO_NULL}, NULL::BIGINT AS amendment_id
    FROM bank_panel ANTI JOIN winners USING (rssdid, date)
    UNION ALL
    SELECT rssdid, bhcid, date, assets, equity, cash, amendment_id FROM winners WHERE NOT withdrawn
)"""

_CODES_FIT_BIGINT = " AND ".join(
    f"coalesce(isnan({code}) OR ({code} >= -pow(2, 63) AND {code} < pow(2, 63)), true)"
    for code in CODE_COLUMNS
)
_CODES_AS_STRINGS = ", ".join(
    f"nullif(try_cast(trunc({code}) AS BIGINT), 99999)::VARCHAR AS {code}"
    for code in CODE_COLUMNS
)
NORMALISED_PANEL_CTES = f"""
digits AS (
    SELECT {_CODES_AS_STRINGS}, {MEASURES_NAN_TO_NULL}, nullif(deposits, 'NaN') AS deposits, nullif(loans, 'NaN') AS loans, name
    FROM (SELECT * FROM raw_filings WHERE {_CODES_FIT_BIGINT})
),
panel AS (
    SELECT * REPLACE (try_strptime(date, '%Y%m%d')::DATE AS date)
    FROM digits
    WHERE date IS NULL OR (regexp_full_match(date, '[0-9]{{8}}') AND try_strptime(date, '%Y%m%d') IS NOT NULL)
)"""

DERIVED_CTES = f"""
parent_sums AS (
    SELECT bhcid, date, coalesce(sum(assets), 0) AS assets, coalesce(sum(equity), 0) AS equity,
           coalesce(sum(cash), 0) AS cash, count(*) AS n_rows, count(DISTINCT rssdid) AS n_banks
    FROM panel WHERE bhcid IS NOT NULL AND date IS NOT NULL GROUP BY bhcid, date
),
holdings AS (SELECT * FROM parent_sums WHERE bhcid <> '0'),
observations AS (SELECT *, assets / equity AS leverage FROM panel WHERE rssdid IS NOT NULL AND {VALID_LEVERAGE}),
bank_leverage AS (SELECT rssdid AS unique_id, date AS ds, leverage AS y FROM observations WHERE date IS NOT NULL),
holding_leverage AS (SELECT bhcid AS unique_id, date AS ds, assets / equity AS y FROM holdings WHERE {VALID_LEVERAGE}),
all_liquidity AS (
    SELECT *, count(*) OVER series > 1 AND count(DISTINCT y) OVER series = 1 AS is_constant
    FROM (
        SELECT 'bank_liquidity' AS dataset, rssdid AS unique_id, date AS ds, cash / assets AS y, cash, assets
        FROM panel WHERE rssdid IS NOT NULL AND date IS NOT NULL AND {VALID_LIQUIDITY}
        UNION ALL
        SELECT 'holding_liquidity', bhcid, date, cash / assets, cash, assets FROM holdings WHERE {VALID_LIQUIDITY}
    )
    WINDOW series AS (PARTITION BY dataset, unique_id)
),
ratio_datasets AS (
    SELECT dataset, unique_id, ds, y FROM all_liquidity WHERE NOT is_constant
    UNION ALL SELECT 'bank_leverage', * FROM bank_leverage
    UNION ALL SELECT 'holding_leverage', * FROM holding_leverage
),
first_filings AS (
    SELECT rssdid, date AS first_date, assets AS initial_assets FROM observations
    QUALIFY row_number() OVER (PARTITION BY rssdid ORDER BY date NULLS LAST, assets) = 1
),
ranked AS (
    SELECT *, row_number() OVER by_size AS size_rank, count(*) OVER () AS n_ranked,
           sum(initial_assets) OVER by_size AS cum_assets,
           sum(initial_assets) OVER by_size / sum(initial_assets) OVER () AS cum_share
    FROM first_filings WINDOW by_size AS (ORDER BY initial_assets, rssdid)
),
banks AS (
    SELECT *, [k FOR k IN [1, 2, 3, 4] IF size_rank <= 1 + k * (n_ranked - 1) / 4][1] AS ew_number,
           [k FOR k IN [1, 2, 3, 4] IF cum_share <= k / 4 OR k = 4][1] AS vw_number,
           {EW_NAMES}[ew_number] AS ew_quartile, {VW_NAMES}[vw_number] AS vw_quartile
    FROM ranked
),
memberships AS (
    SELECT 'ew' AS scheme, rssdid, ew_quartile AS quartile, initial_assets FROM banks
    UNION ALL SELECT 'vw', rssdid, vw_quartile, initial_assets FROM banks
),
cohort_cells AS (
    SELECT scheme, quartile AS unique_id, date AS ds, count(*) AS n_rows, count(DISTINCT rssdid) AS n_banks,
           sum(assets) AS assets, avg(leverage) AS plain, sum(leverage * assets) / sum(assets) AS weighted
    FROM observations JOIN memberships USING (rssdid) WHERE date IS NOT NULL GROUP BY scheme, quartile, date
),
cohort_datasets AS (
    SELECT 'ew_cohort_leverage' AS dataset, unique_id, ds, plain AS y
    FROM (SELECT DISTINCT ds, unnest({EW_NAMES}) AS unique_id FROM cohort_cells)
    LEFT JOIN cohort_cells USING (unique_id, ds)
    UNION ALL
    SELECT 'vw_cohort_leverage', unique_id, ds, weighted FROM cohort_cells WHERE scheme = 'vw'
)"""

WITH_PANEL = f"WITH {STORED_PANEL_CTE}, {DERIVED_CTES}"
WITH_MERGED_PANEL = f"WITH {MERGED_PANEL_CTES}, {DERIVED_CTES}"
WITH_NORMALISED_PANEL = f"WITH {NORMALISED_PANEL_CTES}, {DERIVED_CTES}"

QUARTER_END = "last_day(make_date(quarter // 4, quarter % 4 * 3 + 3, 1))"

SERIES_POINTS_CTES = """
usable AS (
    SELECT *, year(ds) * 4 + quarter(ds) - 1 AS quarter
    FROM measure_series WHERE unique_id IS NOT NULL AND ds IS NOT NULL AND isfinite(y)
),
points AS (SELECT dataset, unique_id, quarter, max(y) AS y FROM usable GROUP BY ALL)"""
