"""DuckDB SQL for the reports on the published datasets."""

from ledgerpanel.queries.common_sql import CHART_LABELS, WITH_PANEL

DATASET_PREVIEW = f"""{WITH_PANEL}
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY unique_id, ds, y) AS row_no, unique_id, ds, y,
       count(*) OVER (PARTITION BY dataset) AS n_rows
FROM ratio_datasets QUALIFY row_no <= 5
"""

SERIES_PROFILE = f"""{WITH_PANEL}
SELECT dataset, count(DISTINCT unique_id) AS n_series, count(y) AS n_rows, min(ds) AS first_ds, max(ds) AS last_ds,
       avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min, quantile_cont(y, 0.25) AS q25, median(y) AS median,
       quantile_cont(y, 0.75) AS q75, max(y) AS max
FROM unnest(['bank_leverage', 'bank_liquidity']) AS names(dataset) LEFT JOIN ratio_datasets USING (dataset)
GROUP BY dataset
"""

CROSS_SECTION_BAND = f"""{WITH_PANEL}
SELECT dataset, ds, median(y) AS median, avg(y) AS mean, stddev_samp(y) AS std, count(*) AS count,
       median(y) - stddev_samp(y) AS band_low, median(y) + stddev_samp(y) AS band_high
FROM ratio_datasets WHERE dataset LIKE 'bank%' GROUP BY dataset, ds
"""

# Computes a histogram per dataset. Expects an input relation named ``capped``.
BIN_COUNTS_CTES = """
spans AS (
    SELECT dataset, coalesce(min(y) - if(min(y) = max(y), 0.5, 0), 0) AS lo,
           coalesce(max(y) + if(min(y) = max(y), 0.5, 0), 1) AS hi
    FROM capped GROUP BY dataset
),
bins AS (
    SELECT dataset, bin, lo + bin * ((hi - lo) / 100) AS bin_low,
           if(bin = 99, hi, lo + (bin + 1) * ((hi - lo) / 100)) AS bin_high
    FROM (SELECT *, unnest(range(100)) AS bin FROM spans)
),
bin_counts AS (
    SELECT bins.*, count(y) AS count
    FROM bins LEFT JOIN capped ON capped.dataset = bins.dataset AND y >= bin_low AND (y < bin_high OR bin = 99)
    GROUP BY ALL
)"""

RATIO_DISTRIBUTIONS = f"""{WITH_PANEL},
capped AS (
    SELECT dataset, if(dataset LIKE '%leverage' AND y > 50, 50, y) AS y
    FROM unnest(['bank_leverage', 'holding_leverage', 'bank_liquidity', 'holding_liquidity']) AS names(dataset)
    LEFT JOIN ratio_datasets USING (dataset)
), {BIN_COUNTS_CTES}
SELECT * FROM bin_counts
"""

COHORT_CHART_TABLES = f"""{WITH_PANEL}
SELECT dataset[:2] AS chart, unique_id, ds, y, {CHART_LABELS}[unique_id[2]::BIGINT] AS label,
       unique_id[2]::BIGINT - 1 AS sort_order, row_number() OVER (PARTITION BY dataset ORDER BY unique_id, ds) AS row_no
FROM cohort_datasets
"""

EW_CHART_TABLE = (
    f"SELECT * EXCLUDE (chart) FROM ({COHORT_CHART_TABLES}) WHERE chart = 'ew'"
)

VW_CHART_TABLE = (
    f"SELECT * EXCLUDE (chart) FROM ({COHORT_CHART_TABLES}) WHERE chart = 'vw'"
)
