"""Arithmetic on measures in which null and NaN both mean "not reported".

Spark orders NaN above every number and propagates it through sums, so the built-in operators would give wrong results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None))


def is_missing(value: Column | str) -> Column:
    return F.isnull(value) | F.isnan(value)


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. False for NaN and infinite values; null for null input."""
    return F.abs(value) < math.inf


def clip(
    value: Column | str,
    lower: Column | float = -math.inf,
    upper: Column | float = math.inf,
) -> Column:
    """Clamp values to the given bounds, preserving null and NaN."""
    value = as_column(value)
    return (
        F.when(F.isnan(value), value)
        .when(value < lower, lower)
        .when(value > upper, upper)
        .otherwise(value)
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-missing values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(nan_to_null(value)), F.lit(0.0))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Compute a group's weighted mean over rows where both the value and the weight are non-null."""
    product = as_column(value) * as_column(weight)
    return F.try_divide(
        F.sum(product), F.sum(F.when(product.isNotNull(), as_column(weight)))
    )


def is_constant(value: Column | str) -> Column:
    """Check whether a group has at least two values and all are equal.

    Unlike a zero-variance check, this is exact regardless of evaluation order.
    """
    return (F.count(value) > 1) & (F.min(value) == F.max(value))


def sample_std(value: Column | str) -> Column:
    """Compute a group's sample standard deviation (n - 1): exactly 0 if constant, and null for a single value."""
    return F.when(is_constant(value), 0.0).otherwise(F.stddev_samp(value))
