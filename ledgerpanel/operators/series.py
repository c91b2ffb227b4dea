"""Transformations from panel rows to clean long-format series of ``(unique_id, ds, y)``."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from ledgerpanel.functions.numbers import (
    is_finite,
    nan_to_null,
    is_constant,
    sum_or_zero,
)
from ledgerpanel.functions.quarters import QUARTERS_PER_YEAR, quarter_index
from ledgerpanel.functions.ratios import Ratio
from ledgerpanel.operators.joins import join_lookup, union_with_label


@dataclass(frozen=True)
class StackedDatasets:
    """The unioned ``rows`` of several datasets, identified by a ``dataset`` column.

    ``extents`` holds each dataset's ``n_series``, ``n_rows`` and value range (``low`` and ``high``). The producer can
    often supply these statistics without another pass over the data.
    """

    names: list[str]
    rows: DataFrame
    extents: DataFrame

    @staticmethod
    def of(datasets: Mapping[str, DataFrame] | StackedDatasets) -> StackedDatasets:
        if isinstance(datasets, StackedDatasets):
            return datasets
        rows = union_with_label(datasets)
        aggregates = F.count_distinct("unique_id"), F.count("y"), F.min("y"), F.max("y")
        extents = rows.where(is_finite("y")).groupBy("dataset").agg(*aggregates)
        return StackedDatasets(
            list(datasets),
            rows,
            extents.toDF("dataset", "n_series", "n_rows", "low", "high"),
        )

    def __add__(self, other: StackedDatasets) -> StackedDatasets:
        rows = self.rows.unionByName(other.rows)
        extents = self.extents.unionByName(other.extents)
        return StackedDatasets(self.names + other.names, rows, extents)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: nan_to_null(name) for name in float_cols})


def cast_numeric_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double, skipping any that are not numeric."""
    numeric = [
        field
        for field in df.schema
        if field.name in columns and isinstance(field.dataType, NumericType)
    ]
    casts = {
        field.name: F.col(field.name).cast("double")
        for field in numeric
        if field.dataType != DoubleType()
    }
    return df.withColumns(casts) if casts else df


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key. Unlike ``dropna``, these filters are pushed down to the Parquet scan."""
    for key in keys:
        df = df.where(F.isnotnull(key))
    return df


def drop_infinite(df: DataFrame, value: str) -> DataFrame:
    """Drop rows whose value is infinite. Missing values are kept."""
    return df.where(~F.abs(value).eqNullSafe(math.inf))


def with_valid_ratio(df: DataFrame, ratio: Ratio) -> DataFrame:
    """Filter to rows where the ratio is defined and finite, and add it as the column ``ratio.name``."""
    return df.where(ratio.is_valid).withColumn(ratio.name, ratio.quotient)


def sum_by_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per key. Missing values are skipped per measure, so the row still counts toward the others."""
    return (
        drop_null_keys(df, keys)
        .groupBy(*keys)
        .agg(*[sum_or_zero(name).alias(name) for name in measures])
    )


def to_series(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Select and rename columns to the long-format schema, dropping rows with a null key or date."""
    return (
        drop_null_keys(df, [key, date])
        .select(key, date, value)
        .toDF("unique_id", "ds", "y")
    )


def filter_usable_observations(series: DataFrame) -> DataFrame:
    """Keep rows with a non-null ID, a non-null date and a finite value."""
    return drop_null_keys(series, ["unique_id", "ds"]).where(is_finite("y"))


def constant_series(
    series: DataFrame, keys: Sequence[str] = ("unique_id",)
) -> DataFrame:
    """Return the keys, ``n_rows`` and value of each constant series with at least two rows."""
    summary = series.groupBy(*keys).agg(
        F.count("y").alias("n_rows"),
        F.min("y").alias("y"),
        is_constant("y").alias("_constant"),
    )
    return summary.where("_constant").drop("_constant")


def drop_constant_series(
    series: DataFrame, keys: Sequence[str] = ("unique_id",)
) -> DataFrame:
    """Drop constant series, whose scaled forecast errors would divide by zero. Single-row series are kept."""
    constant_keys = constant_series(series, keys).select(*keys)
    return join_lookup(series, constant_keys, keys, "left_anti").select(*series.columns)


def quarterly_points(
    series: DataFrame, keys: Sequence[str], by_year: bool = False
) -> DataFrame:
    """Aggregate to one row per series and calendar ``quarter`` index, keeping the maximum valid ``y``.

    This limits each series to four rows per year regardless of input size, which keeps per-series windows bounded.
    To shuffle fewer rows, ``by_year`` returns one row per ``year``, with ``y`` as a four-quarter array (null for gaps).
    """
    valid = filter_usable_observations(series)
    if not by_year:
        return valid.groupBy(*keys, quarter_index("ds").alias("quarter")).agg(
            F.max("y").alias("y")
        )
    with_periods = valid.select(
        *keys, F.year("ds").alias("year"), F.quarter("ds").alias("season"), "y"
    )
    quarterly_maxima = [
        F.max(F.when(F.col("season") == index + 1, F.col("y")))
        for index in range(QUARTERS_PER_YEAR)
    ]
    return with_periods.groupBy(*keys, "year").agg(
        F.array(*quarterly_maxima).alias("y")
    )
