"""Encode calendar quarters as consecutive integers, so gaps and lags can be computed by subtraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import as_column

QUARTERS_PER_YEAR = 4


def first_quarter_of(year: int) -> int:
    return year * QUARTERS_PER_YEAR


def quarter_index(date: Column | str) -> Column:
    """Return the number of quarters since the start of year 0."""
    return F.year(date) * QUARTERS_PER_YEAR + F.quarter(date) - 1


def quarter_end(index: Column | str) -> Column:
    """Return the last day of the quarter with the given index."""
    index = as_column(index)
    year = F.floor(index / QUARTERS_PER_YEAR).cast("int")
    return F.last_day(
        F.make_date(year, F.pmod(index, F.lit(QUARTERS_PER_YEAR)) * 3 + 3, F.lit(1))
    )
