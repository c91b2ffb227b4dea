"""DuckDB SQL for filing normalisation. SQL cannot read archives, so the archive jobs use round-trip tests instead."""

from ledgerpanel.queries.common_sql import NORMALISED_PANEL_CTES

NORMALIZE_FILINGS = f"WITH {NORMALISED_PANEL_CTES} SELECT * FROM panel"
