"""DuckDB SQL equivalents of the individual pipeline steps."""

from ledgerpanel.queries.cohorts_sql import COHORT_BANK_COUNTS, EW_COHORT_LEVERAGE
from ledgerpanel.queries.common_sql import (
    CHART_LABELS,
    LEVERAGE_GUARD,
    LIQUIDITY_GUARD,
    WITH_PANEL,
)
from ledgerpanel.queries.ratios_sql import BANK_LIQUIDITY
from ledgerpanel.queries.reports_sql import BIN_COUNTS_CTES, CROSS_SECTION_BAND
from ledgerpanel.schemas import CODE_COLUMNS

_CODE_COLUMNS_EXPR = f"COLUMNS({list(CODE_COLUMNS)})"

# Reading and writing

SCAN_PANEL = "SELECT * FROM bank_panel"
SCAN_SERIES = "SELECT * FROM measure_series"
WRITE_PANEL = SCAN_PANEL
WRITE_SERIES = f"""{WITH_PANEL}
SELECT rssdid AS unique_id, date AS ds, assets AS y FROM panel WHERE rssdid IS NOT NULL AND date IS NOT NULL
"""

# Normalising codes

FILL_MISSING = (
    f"SELECT coalesce(nullif({_CODE_COLUMNS_EXPR}, 'NaN'), 99999) FROM raw_filings"
)
CODE_TO_INT = f"SELECT try_cast(trunc({_CODE_COLUMNS_EXPR}) AS BIGINT) FROM raw_filings"
CODE_TO_STRING = f"SELECT COLUMNS(*)::VARCHAR FROM ({CODE_TO_INT})"
SENTINEL_TO_NULL = f"SELECT nullif(COLUMNS(*), '99999') FROM ({CODE_TO_STRING})"
PARSE_DATE = f"""
SELECT digits, CASE WHEN regexp_full_match(digits, '[0-9]{{8}}') THEN try_strptime(digits, '%Y%m%d')::DATE END AS date
FROM (SELECT date AS digits FROM ({SENTINEL_TO_NULL}))
"""

# Cleaning ratios

PROJECT = "SELECT rssdid, bhcid, date, assets, equity, cash FROM bank_panel"
VALID_LEVERAGE_ROWS = f"{WITH_PANEL} SELECT * FROM panel WHERE {LEVERAGE_GUARD}"
VALID_LIQUIDITY_ROWS = f"{WITH_PANEL} SELECT * FROM panel WHERE {LIQUIDITY_GUARD}"
RATIO = """
SELECT rssdid, date, nullif(assets / nullif(equity, 0), 'NaN') AS leverage,
       nullif(cash / nullif(assets, 0), 'NaN') AS liquidity
FROM bank_panel
"""
DROP_MISSING = f"SELECT * FROM (SELECT rssdid, date, leverage FROM ({RATIO})) WHERE COLUMNS(*) IS NOT NULL"
DROP_INFINITE = f"SELECT * FROM ({DROP_MISSING}) WHERE NOT isinf(leverage)"
SUM_TO_PARENT = (
    f"{WITH_PANEL} SELECT bhcid, date, assets, equity, cash FROM parent_sums"
)
DROP_PLACEHOLDER_ID = (
    f"{WITH_PANEL} SELECT bhcid, date, assets, equity, cash FROM holdings"
)
TO_SERIES = WRITE_SERIES
DROP_CONSTANT_SERIES = BANK_LIQUIDITY
SORT_ROWS = """
SELECT rssdid, date, row_number() OVER (ORDER BY rssdid NULLS LAST, date NULLS LAST) AS rank FROM bank_panel
"""

# Assigning cohorts

FIRST_OBSERVATION = f"{WITH_PANEL} SELECT * FROM first_filings"
GRAND_TOTAL = f"{WITH_PANEL} SELECT coalesce(sum(initial_assets), 0) AS initial_assets FROM first_filings"
ORDINAL_RANK = f"{WITH_PANEL} SELECT rssdid, initial_assets, size_rank AS rank, n_ranked FROM banks"
QUANTILE_BUCKET = (
    f"{WITH_PANEL} SELECT rssdid, size_rank AS rank, ew_number AS bucket FROM banks"
)
RUNNING_SUM = f"{WITH_PANEL} SELECT rssdid, initial_assets, cum_assets AS running_total FROM banks"
CUMULATIVE_SHARE = f"{WITH_PANEL} SELECT rssdid, cum_share AS running_share FROM banks"
THRESHOLD_BUCKET = f"{WITH_PANEL} SELECT rssdid, cum_share AS running_share, vw_number AS bucket FROM banks"
VALUE_COUNTS = (
    f"SELECT quartile, n_banks AS count FROM ({COHORT_BANK_COUNTS}) WHERE scheme = 'ew'"
)
DISTINCT_VALUES = f"{WITH_PANEL} SELECT DISTINCT vw_quartile AS quartile FROM banks"
ATTACH_COHORT = f"""{WITH_PANEL}
SELECT rssdid, date, assets, leverage, ew_quartile AS quartile FROM observations JOIN banks USING (rssdid)
WHERE date IS NOT NULL
"""
GROUPED_MEAN = f"SELECT date, quartile, avg(leverage) AS leverage FROM ({ATTACH_COHORT}) GROUP BY ALL"
COMPLETE_GRID = f"SELECT ds AS date, unique_id AS quartile, y AS leverage FROM ({EW_COHORT_LEVERAGE})"
WEIGHTED_MEAN = f"""
SELECT date, quartile, weighted_avg(leverage, assets) AS leverage FROM ({ATTACH_COHORT}) GROUP BY date, quartile
"""
MAP_LABELS = f"{WITH_PANEL} SELECT rssdid, ew_quartile AS quartile, {CHART_LABELS}[ew_number] AS label FROM banks"
LABEL_POSITION = f"{WITH_PANEL} SELECT rssdid, ew_quartile AS quartile, ew_number::BIGINT - 1 AS sort_order FROM banks"
SORT_BY_LABEL_ORDER = f"""
SELECT *, quartile[2]::BIGINT - 1 AS sort_order, row_number() OVER (ORDER BY quartile, date) AS rank
FROM ({GROUPED_MEAN})
"""

# Summarising bank leverage

HEAD = f"{WITH_PANEL} SELECT * FROM bank_leverage ORDER BY unique_id, ds, y LIMIT 5"
ROW_COUNT = f"{WITH_PANEL} SELECT count(*) AS n_rows, 3 AS n_columns FROM bank_leverage"
DISTINCT_COUNT = (
    f"{WITH_PANEL} SELECT count(DISTINCT unique_id) AS n_series FROM bank_leverage"
)
DATE_RANGE = (
    f"{WITH_PANEL} SELECT min(ds) AS first_ds, max(ds) AS last_ds FROM bank_leverage"
)
_SUMMARY_STATS_EXPRS = """count(*) AS n_rows, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min,
quantile_cont(y, 0.25) AS q25, median(y) AS median, quantile_cont(y, 0.75) AS q75, max(y) AS max"""
DESCRIBE = f"{WITH_PANEL} SELECT {_SUMMARY_STATS_EXPRS} FROM bank_leverage"
DESCRIBE_BY_YEAR = f"{WITH_PANEL} SELECT year(ds)::INTEGER AS year, {_SUMMARY_STATS_EXPRS} FROM bank_leverage GROUP BY ALL"
CROSS_SECTION = f"SELECT ds, median, mean, std, count FROM ({CROSS_SECTION_BAND}) WHERE dataset = 'bank_leverage'"
DISPERSION_BAND = f"SELECT ds, band_low, median, band_high FROM ({CROSS_SECTION_BAND}) WHERE dataset = 'bank_leverage'"
CLIP_UPPER = f"{WITH_PANEL} SELECT unique_id, ds, least(y, 50) AS y FROM bank_leverage"
HISTOGRAM = f"""
WITH capped AS (SELECT 0 AS dataset, y FROM ({CLIP_UPPER}) UNION ALL SELECT 0, NULL), {BIN_COUNTS_CTES}
SELECT * EXCLUDE (dataset) FROM bin_counts
"""
HISTOGRAM_BY_YEAR = f"""
WITH capped AS (SELECT year(ds)::INTEGER AS dataset, y FROM ({CLIP_UPPER})), {BIN_COUNTS_CTES}
SELECT * RENAME (dataset AS year) FROM bin_counts
"""
