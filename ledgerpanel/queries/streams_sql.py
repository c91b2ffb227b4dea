"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from ledgerpanel.queries.common_sql import (
    VALID_LEVERAGE,
    LATEST_AMENDMENTS_CTE,
    WITH_NORMALISED_PANEL,
    WITH_PANEL,
)
from ledgerpanel.queries.ratios_sql import BANK_LIQUIDITY

STREAM_BANK_LEVERAGE = f"{WITH_NORMALISED_PANEL} SELECT * FROM bank_leverage"

STREAM_HOLDING_LEVERAGE = f"""{WITH_PANEL}
SELECT bhcid AS unique_id, date AS ds, n_rows, assets / equity AS y FROM holdings WHERE {VALID_LEVERAGE}
"""

STREAM_BANK_LIQUIDITY = BANK_LIQUIDITY

STREAM_COHORT_LEVERAGE = f"""{WITH_PANEL}
SELECT unique_id, ds, n_rows, if(scheme = 'ew', plain, weighted) AS y FROM cohort_cells
"""

STREAM_LATEST_AMENDMENTS = f"WITH {LATEST_AMENDMENTS_CTE} SELECT * FROM winners"
