"""Exact descriptive statistics for long-format series, optionally across several datasets at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.operators.joins import complete_grid
from ledgerpanel.operators.quantiles import quantiles_and_moments

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def date_range(date: str = "ds") -> list[Column]:
    """Return aggregate expressions for the earliest and latest dates."""
    return [F.min(date).alias(f"first_{date}"), F.max(date).alias(f"last_{date}")]


def describe(
    df: DataFrame, value: str, by: Sequence[str] = (), ranges_of: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of non-missing values, by group or overall.

    Each column in ``ranges_of`` adds its min and max over the same rows, as ``first_<column>`` and ``last_<column>``.
    """
    range_cols = [
        f"{prefix}_{column}" for column in ranges_of for prefix in ("first", "last")
    ]
    stats = quantiles_and_moments(df, value, by, QUARTILES, ranges_of)
    return stats.select(
        *by, "n_rows", *range_cols, "mean", "std", "min", *QUARTILES, "max"
    )


def cross_section(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact median, mean, standard deviation and count of ``y`` per group and date."""
    by_date = quantiles_and_moments(series, "y", [*by, "ds"], {"median": 0.5})
    return by_date.select(
        *by, "ds", "median", "mean", "std", F.col("n_rows").alias("count")
    )


def with_dispersion_band(
    stats: DataFrame, centre: str = "median", spread: str = "std"
) -> DataFrame:
    """Add ``band_low`` and ``band_high`` as ``centre`` minus and plus ``spread``."""
    centre_col = F.col(centre)
    spread_col = F.col(spread)
    return stats.withColumns(
        {"band_low": centre_col - spread_col, "band_high": centre_col + spread_col}
    )


def value_counts(
    df: DataFrame, column: str, levels: Sequence | None = None
) -> DataFrame:
    """Count rows per non-null value. If ``levels`` is given, return exactly those values, with zero for absent ones."""
    counts = (
        df.where(F.isnotnull(column) if levels is None else F.col(column).isin(*levels))
        .groupBy(column)
        .count()
    )
    return (
        counts
        if levels is None
        else complete_grid(counts, [], column, levels).fillna({"count": 0})
    )
