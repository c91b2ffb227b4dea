"""DuckDB SQL for the long-format time series jobs."""

from ledgerpanel.queries.common_sql import QUARTER_END, SERIES_POINTS_CTES

_LAGGED_CTE = """
lagged AS (
    SELECT p.*, q.y AS quarter_ago, a.y AS year_ago
    FROM points AS p
    LEFT JOIN points AS q ON (q.dataset, q.unique_id, q.quarter) = (p.dataset, p.unique_id, p.quarter - 1)
    LEFT JOIN points AS a ON (a.dataset, a.unique_id, a.quarter) = (p.dataset, p.unique_id, p.quarter - 4)
)"""

PUBLISH_SERIES = f"""WITH {SERIES_POINTS_CTES},
kept AS (SELECT dataset, unique_id FROM usable GROUP BY ALL HAVING count(*) = 1 OR count(DISTINCT y) > 1)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY unique_id, ds, y) AS row_no, unique_id, ds, y
FROM usable JOIN kept USING (dataset, unique_id)
"""

SERIES_OUTLIERS = f"""WITH {SERIES_POINTS_CTES},
levels AS (SELECT dataset, unique_id, median(y) AS median, mad(y) AS mad FROM usable GROUP BY ALL HAVING count(*) >= 8)
SELECT dataset, unique_id, ds, y, median, mad, 0.6745 * (y - median) / mad AS score
FROM usable JOIN levels USING (dataset, unique_id) WHERE mad > 0 AND abs(score) > 3.5
"""

REGULAR_QUARTERLY_SERIES = f"""WITH {SERIES_POINTS_CTES},
grid AS (
    SELECT dataset, unique_id, unnest(generate_series(min(quarter), max(quarter))) AS quarter
    FROM points GROUP BY dataset, unique_id
),
known AS (SELECT * RENAME (quarter AS known_in) FROM points)
SELECT grid.dataset, grid.unique_id, {QUARTER_END} AS ds, y, (quarter - known_in)::INTEGER AS quarters_stale
FROM grid ASOF JOIN known ON known.dataset = grid.dataset AND known.unique_id = grid.unique_id AND quarter >= known_in
"""

SERIES_ROLLING_STATISTICS = f"""WITH {SERIES_POINTS_CTES}, {_LAGGED_CTE}
SELECT dataset, unique_id, {QUARTER_END} AS ds, y, y - quarter_ago AS change_quarter, y - year_ago AS change_year,
       count(*) OVER past_year AS n_year, avg(y) OVER past_year AS mean_year, stddev_samp(y) OVER past_year AS std_year
FROM lagged WINDOW past_year AS (PARTITION BY dataset, unique_id ORDER BY quarter RANGE 3 PRECEDING)
"""

NAIVE_FORECAST_MASE = f"""WITH {SERIES_POINTS_CTES}, {_LAGGED_CTE},
split AS (SELECT *, quarter > max(quarter) OVER (PARTITION BY dataset, unique_id) - 4 AS is_test FROM lagged),
trained AS (
    SELECT dataset, unique_id, count(*) AS n_train, arg_max(y, quarter) AS forecast, avg(abs(y - year_ago)) AS scale
    FROM split WHERE NOT is_test GROUP BY ALL
)
SELECT dataset, unique_id, n_train, count(*) AS n_test, forecast, avg(abs(y - forecast)) AS mae, scale,
       mae / nullif(scale, 0) AS mase
FROM trained JOIN split USING (dataset, unique_id) WHERE is_test GROUP BY dataset, unique_id, n_train, forecast, scale
"""

SERIES_AUTOREGRESSION = f"""WITH {SERIES_POINTS_CTES}, {_LAGGED_CTE},
fits AS (
    SELECT dataset, unique_id, count(quarter_ago) AS n_pairs, regr_intercept(y, quarter_ago) AS intercept,
           regr_slope(y, quarter_ago) AS slope, max(lagged.quarter) + 1 AS quarter, arg_max(y, lagged.quarter) AS latest
    FROM lagged GROUP BY dataset, unique_id HAVING n_pairs >= 8 AND count(DISTINCT quarter_ago) > 1
)
SELECT dataset, unique_id, n_pairs, intercept, slope, {QUARTER_END} AS forecast_ds,
       intercept + slope * latest AS forecast
FROM fits
"""

SERIES_EXPONENTIAL_SMOOTHING = f"""WITH RECURSIVE {SERIES_POINTS_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, unique_id ORDER BY quarter) AS step,
           count(*) OVER (PARTITION BY dataset, unique_id) AS n_points
    FROM points QUALIFY n_points >= 8
),
smoothed(dataset, unique_id, n_points, alpha, step, level, sse) AS (
    SELECT dataset, unique_id, n_points, unnest(range(1, 11)) / 10, step, y, 0::DOUBLE FROM numbered WHERE step = 1
    UNION ALL
    SELECT p.dataset, p.unique_id, p.n_points, alpha, p.step,
           level + alpha * (y - level), sse + (y - level) * (y - level)
    FROM smoothed AS s JOIN numbered AS p ON p.dataset = s.dataset AND p.unique_id = s.unique_id AND p.step = s.step + 1
),
best AS (
    SELECT * FROM smoothed WHERE step = n_points
    QUALIFY sse <= min(sse) OVER (PARTITION BY dataset, unique_id) * (1 + 1e-9)
)
SELECT dataset, unique_id, n_points, alpha, sse / (n_points - 1) AS mse, level AS forecast
FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY dataset, unique_id)
"""
