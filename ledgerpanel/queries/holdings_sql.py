"""DuckDB SQL for the holding company and ownership jobs."""

from ledgerpanel.queries.common_sql import (
    QUARTER_END,
    VALID_LEVERAGE,
    VALID_LIQUIDITY,
    WITH_PANEL,
)

_SIZE_RANK_CTE = """
sized AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY assets DESC, bhcid)::INTEGER AS size_rank,
           assets / sum(assets) OVER (PARTITION BY date) AS share
    FROM holdings WHERE isfinite(assets) AND assets > 0
)"""

_PARENTS_CTE = """
parents AS (
    SELECT rssdid, date, min(bhcid) AS bhcid FROM bank_panel
    WHERE rssdid IS NOT NULL AND date IS NOT NULL AND bhcid IS NOT NULL GROUP BY rssdid, date
)"""

HOLDING_TOTALS = f"{WITH_PANEL} SELECT * FROM parent_sums"

HOLDING_CONCENTRATION = f"""{WITH_PANEL}, {_SIZE_RANK_CTE}
SELECT date AS ds, count(*) AS n_holdings, sum(assets) AS total_assets, sum(share * share) AS hhi,
       sum(share) FILTER (size_rank <= 10) AS top10_share
FROM sized GROUP BY date
"""

LARGEST_HOLDINGS = f"""{WITH_PANEL}, {_SIZE_RANK_CTE}
SELECT date AS ds, size_rank, bhcid, assets, CASE WHEN {VALID_LEVERAGE} THEN assets / equity END AS leverage,
       CASE WHEN {VALID_LIQUIDITY} THEN cash / assets END AS liquidity
FROM sized WHERE size_rank <= 10
"""

BANK_VERSUS_PARENT = f"""{WITH_PANEL}
SELECT rssdid, bhcid, date, leverage, parent.assets / parent.equity AS parent_leverage,
       bank.assets / parent.assets AS asset_share
FROM observations AS bank LEFT JOIN (SELECT * FROM holdings WHERE {VALID_LEVERAGE}) AS parent USING (bhcid, date)
WHERE date IS NOT NULL AND bhcid <> '0'
"""

OWNERSHIP_SPELLS = f"""WITH {_PARENTS_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY rssdid ORDER BY date)
              - row_number() OVER (PARTITION BY rssdid, bhcid ORDER BY date) AS island
    FROM parents
)
SELECT rssdid, row_number() OVER (PARTITION BY rssdid ORDER BY min(date)) AS spell_no, bhcid,
       min(date) AS first_date, max(date) AS last_date, count(*) AS n_dates
FROM islands GROUP BY rssdid, bhcid, island
"""

OWNERSHIP_FAMILIES = """
WITH RECURSIVE
links AS (SELECT DISTINCT rssdid, nullif(bhcid, '0') AS bhcid FROM bank_panel WHERE rssdid IS NOT NULL),
neighbours AS (SELECT DISTINCT a.bhcid, b.bhcid AS other FROM links AS a JOIN links AS b USING (rssdid)),
reached(bhcid, bank) AS (
    SELECT bhcid, min(rssdid) FROM links WHERE bhcid IS NOT NULL GROUP BY bhcid
    UNION
    SELECT other, bank FROM reached JOIN neighbours USING (bhcid)
),
placed AS (
    SELECT rssdid, bhcid, coalesce(min(smallest) OVER (PARTITION BY rssdid), rssdid) AS family_id
    FROM links LEFT JOIN (SELECT bhcid, min(bank) AS smallest FROM reached GROUP BY bhcid) USING (bhcid)
)
SELECT DISTINCT rssdid, family_id, count(DISTINCT rssdid) OVER kin AS n_banks,
       count(DISTINCT bhcid) OVER kin AS n_holdings
FROM placed WINDOW kin AS (PARTITION BY family_id)
"""

HOLDING_SUCCESSORS = f"""WITH RECURSIVE {_PARENTS_CTE},
moves AS (
    SELECT *, lead(bhcid) OVER (PARTITION BY rssdid ORDER BY date) AS next_parent,
           max(date) OVER (PARTITION BY bhcid) AS last_date
    FROM parents
),
elected AS (
    SELECT bhcid, next_parent AS successor FROM moves WHERE date = last_date AND next_parent <> '0'
    GROUP BY bhcid, next_parent QUALIFY row_number() OVER (PARTITION BY bhcid ORDER BY count(*) DESC, next_parent) = 1
),
companies AS (
    SELECT DISTINCT bhcid, last_date, successor FROM moves LEFT JOIN elected USING (bhcid) WHERE bhcid <> '0'
),
walk(bhcid, reached, hops) AS (
    SELECT bhcid, bhcid, 0::BIGINT FROM companies
    UNION ALL
    SELECT walk.bhcid, successor, hops + 1
    FROM walk JOIN companies ON companies.bhcid = reached WHERE successor IS NOT NULL
)
SELECT bhcid, last_date, successor, arg_max(reached, hops) AS final_bhcid, max(hops) AS hops
FROM companies JOIN walk USING (bhcid) GROUP BY ALL
"""

HOLDING_GROWTH_SOURCES = f"""
WITH filings AS (
    SELECT rssdid, year(date) * 4 + quarter(date) - 1 AS quarter, bhcid, assets FROM bank_panel
    WHERE rssdid IS NOT NULL AND date IS NOT NULL AND isfinite(assets) AND assets > 1e-10
    QUALIFY row_number() OVER (
        PARTITION BY rssdid, year(date), quarter(date) ORDER BY date DESC, assets DESC, bhcid NULLS LAST
    ) = 1
),
moves AS (
    SELECT quarter, now.bhcid AS owner, now.assets AS new, before.bhcid AS former_owner, before.assets AS old,
           unnest(list_distinct([now.bhcid, before.bhcid])) AS company
    FROM filings AS now FULL JOIN (SELECT * REPLACE (quarter + 1 AS quarter) FROM filings) AS before
    USING (rssdid, quarter)
),
sides AS (
    SELECT *, owner IS NOT DISTINCT FROM company AS holds, former_owner IS NOT DISTINCT FROM company AS held FROM moves
    WHERE company <> '0' AND quarter <= (SELECT max(quarter) FROM filings)
)
SELECT company AS bhcid, {QUARTER_END} AS ds, sum(if(held, old, 0)) AS previous_assets,
       sum(if(holds AND held, new - old, 0)) AS organic, sum(if(NOT held AND old IS NOT NULL, new, 0)) AS acquired,
       sum(if(old IS NULL, new, 0)) AS entered, sum(if(NOT holds AND new IS NOT NULL, old, 0)) AS sold,
       sum(if(new IS NULL, old, 0)) AS exited, sum(if(holds, new, 0)) AS assets
FROM sides GROUP BY company, quarter
"""
