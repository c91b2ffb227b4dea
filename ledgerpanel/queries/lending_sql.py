"""DuckDB SQL for the lending jobs."""

from ledgerpanel.queries.common_sql import WITH_PANEL

CAPITAL_STRESS_TEST = """
WITH stressed AS (
    SELECT date AS ds, loss_pct, nullif(bhcid, '0') AS company, equity - loans * loss_pct / 100 AS equity_left,
           (assets - loans * loss_pct / 100) / 50 - equity_left AS gap
    FROM (SELECT *, unnest([0, 2, 5, 10]) AS loss_pct FROM bank_panel)
    WHERE rssdid IS NOT NULL AND date IS NOT NULL AND isfinite(assets) AND isfinite(equity) AND isfinite(loans)
      AND assets > 0 AND loans BETWEEN 0 AND assets
),
pooled AS (
    SELECT *, if(company IS NULL, gap, sum(gap) OVER (PARTITION BY ds, loss_pct, company)) AS net_gap FROM stressed
)
SELECT ds, loss_pct, count(*) AS n_rows, count(*) FILTER (gap > 1e-6) AS n_short,
       count(*) FILTER (equity_left <= 1e-6) AS n_insolvent, sum(if(gap > 1e-6, gap, 0)) AS shortfall,
       sum(if(net_gap > 1e-6, gap, 0)) AS pooled_shortfall
FROM pooled GROUP BY ds, loss_pct
"""

DEPOSIT_LENDING_REGRESSION = f"""{WITH_PANEL},
points AS (
    SELECT rssdid, year(date) * 4 + quarter(date) AS period, max(deposits) AS deposits, max(loans) AS loans
    FROM bank_panel
    WHERE date IS NOT NULL AND isfinite(deposits) AND isfinite(loans) AND deposits > 0 AND loans > 0 GROUP BY ALL
),
growth AS (
    SELECT now.rssdid, now.period, ln(now.deposits / before.deposits) AS x, ln(now.loans / before.loans) AS y
    FROM points AS now JOIN points AS before ON now.rssdid = before.rssdid AND now.period = before.period + 1
),
centred AS (
    SELECT ew_quartile AS quartile, rssdid, x - avg(x) OVER peers AS x, y - avg(y) OVER peers AS y
    FROM growth JOIN banks USING (rssdid) WINDOW peers AS (PARTITION BY ew_quartile, period)
),
fits AS (
    SELECT quartile, count(*) AS n_obs, sum(x * x) AS spread, if(spread < 1e-12, NULL, sum(x * y) / spread) AS slope
    FROM centred GROUP BY quartile
),
scores AS (
    SELECT fits.*, rssdid, sum(x * (y - slope * x)) AS score FROM centred JOIN fits USING (quartile) GROUP BY ALL
)
SELECT quartile, n_obs, count(*) AS n_banks, slope, sqrt(sum(score * score)) / spread AS std_error
FROM scores GROUP BY quartile, n_obs, slope, spread
"""
