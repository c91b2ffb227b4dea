"""Parse identifiers and dates encoded as floating-point numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import as_column, nan_to_null

# The sentinel for missing codes, and the report date format.
MISSING_MARKER = 99999
DATE_FORMAT = "yyyyMMdd"

_INT64_LIMIT = 2.0**63


def fill_missing(code: Column | str, marker: int = MISSING_MARKER) -> Column:
    """Replace null and NaN with ``marker``, for consumers that do not support nullable integers."""
    return F.coalesce(nan_to_null(code), F.lit(marker))


def is_int64(min_value: Column, max_value: Column | None = None) -> Column:
    """Check whether a value or range fits in a signed 64-bit integer. False for NaN and infinite values."""
    return (min_value >= -_INT64_LIMIT) & (
        (min_value if max_value is None else max_value) < _INT64_LIMIT
    )


def code_to_int(code: Column | str) -> Column:
    """Truncate toward zero. Return null if the code is missing or does not fit in a signed 64-bit integer."""
    code = as_column(code)
    return F.when(is_int64(code), code.cast("long"))


def sentinel_to_null(code: Column | str, marker: int | str = MISSING_MARKER) -> Column:
    """Replace codes equal to ``marker`` with null. Codes that only contain it as a substring are unchanged."""
    return F.nullif(as_column(code), F.lit(marker))


def code_to_string(code: Column | str, marker: int | None = MISSING_MARKER) -> Column:
    """Format the truncated code as an unpadded string. The sentinel becomes null unless ``marker`` is ``None``."""
    int_code = code_to_int(code)
    return (int_code if marker is None else sentinel_to_null(int_code, marker)).cast(
        "string"
    )


def parse_date(
    digits: Column | str, date_format: str = DATE_FORMAT, strict: bool = False
) -> Column:
    """Parse a fixed-width date string. Invalid dates become null, or raise an error if ``strict`` is set."""
    digits = as_column(digits)
    parsed_date = F.when(
        F.length(digits) == len(date_format), F.try_to_date(digits, date_format)
    )
    if not strict:
        return parsed_date
    parse_error = F.raise_error(F.concat(F.lit(f"not a {date_format} date: "), digits))
    return F.when(digits.isNotNull(), F.coalesce(parsed_date, parse_error))
