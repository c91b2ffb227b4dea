"""Sorting, ranking and running sums for tables or groups too large for one task.

A window would send each group to a single task. Instead, rows are sorted into evenly sized range partitions (slices)
and materialized. A row's rank is then its position within its slice plus the row count of all preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import is_finite
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.settings import GROUP_ROWS
from ledgerpanel.workspace import materialize, stage

_DECIMAL_DIGITS = 38
_WHOLE_UNITS = f"decimal({_DECIMAL_DIGITS},0)"


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort in ascending order with nulls last.

    Ties are broken by input partition ID, so that even a large number of duplicate rows is spread across
    several tasks.
    """
    sort_keys = [F.asc_nulls_last(name) for name in order_by]
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*sort_keys, "_origin")
        .drop("_origin")
    )


def ordinal_rank(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``rank``, a 1-based row number over the whole table, and ``n_ranked``, the total row count."""
    sliced = stage(_slice(df, order_by))
    return sliced.withColumns(_rank_columns(_summarise_slices(sliced))).drop(
        "_slice", "_place"
    )


def running_sum(df: DataFrame, value: str, order_by: Sequence[str]) -> DataFrame:
    """Add the :func:`ordinal_rank` columns plus ``running_total`` (inclusive), ``grand_total`` and ``running_share``.

    Each value is split into fixed-point units and a remainder. The unit is a power of ten about 35 orders of magnitude
    below the total. Units sum exactly, so a share at a threshold does not depend on slice boundaries. Only much smaller
    values have remainders, which are summed as doubles so those values still appear in their own running totals.
    """
    sliced = materialize(
        _slice(df, order_by),
        as_table=True,
        largest=F.max(F.when(is_finite(value), F.abs(value))),
    )
    total_digits = math.ceil(
        math.log10(sliced.metrics["largest"] or 1) + math.log10(sliced.n_rows or 1)
    )
    scale = _DECIMAL_DIGITS - 2 - total_digits

    def from_units(units: Column) -> Column:
        return _shift_decimal_point(units, -scale).cast("double")

    amount = F.zeroifnull(F.col(value).cast("double"))
    scaled = sliced.rows.withColumn(
        "_units",
        F.zeroifnull(_shift_decimal_point(amount, scale).try_cast(_WHOLE_UNITS)),
    )
    rows = scaled.withColumn("_rest", amount - from_units(F.col("_units")))
    slices = _summarise_slices(
        rows, F.sum("_units").alias("units"), F.sum("_rest").alias("rest")
    )
    *unit_offsets, total_units = accumulate(
        (int(row.units) for row in slices), initial=0
    )
    *remainder_offsets, total_remainder = accumulate(
        (row.rest for row in slices), initial=0.0
    )

    window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    units = _lookup_by_slice(slices, unit_offsets, _WHOLE_UNITS) + F.sum("_units").over(
        window
    )
    remainder = _lookup_by_slice(slices, remainder_offsets, "double") + F.sum(
        "_rest"
    ).over(window)
    grand_total = float(f"{total_units}E{-scale}") + total_remainder
    totals = {
        "running_total": from_units(units) + remainder,
        "grand_total": F.lit(grand_total),
    }
    return (
        rows.withColumns(_rank_columns(slices) | totals)
        .withColumn("running_share", F.try_divide("running_total", "grand_total"))
        .drop("_slice", "_place", "_units", "_rest")
    )


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add ``rank``, a 1-based row number within each ``by`` group, for groups of any size.

    Pass ``max_group_size`` if the largest group's row count is known. If it fits in one task, a plain window is used.
    """
    if max_group_size is not None and max_group_size <= GROUP_ROWS.of(df.sparkSession):
        window = Window.partitionBy(*by).orderBy(
            *[F.asc_nulls_last(name) for name in order_by]
        )
        return df.withColumn("rank", F.row_number().over(window).cast("long"))

    # A segment is one group's rows within one slice. Wrapping the group key in a struct makes the join null-safe.
    sliced = stage(_slice(df, [*by, *order_by])).withColumn("_group", F.struct(*by))
    segment_keys = ["_group", "_slice"]
    segments = sliced.groupBy(*segment_keys).agg(
        F.count("*").alias("rows"), F.min("_place").alias("start")
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum("rows").over(preceding_window)) - F.col("start") + 1
    joined = join_lookup(
        sliced, segments.select(*segment_keys, offset.alias("_shift")), segment_keys
    )
    return joined.select(*df.columns, (F.col("_place") + F.col("_shift")).alias("rank"))


def _slice(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort and add slice IDs and positions. Boundaries are sampled, so materialize the result before reusing it."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return sort_rows(df, order_by).withColumns(position_cols)


def _summarise_slices(sliced: DataFrame, *aggregates: Column) -> list[Row]:
    """One row per slice, in order. There are at most ``spark.sql.shuffle.partitions`` of them."""
    by_slice = sliced.groupBy(F.col("_slice").alias("slice"))
    summary = by_slice.agg(
        F.count("*").alias("rows"), F.min("_place").alias("start"), *aggregates
    )
    return sorted(summary.collect(), key=lambda row: row.slice)


def _rank_columns(slices: list[Row]) -> dict[str, Column]:
    *preceding_counts, count = accumulate((row.rows for row in slices), initial=0)
    offsets = [
        n_preceding - row.start + 1
        for row, n_preceding in zip(slices, preceding_counts)
    ]
    return {
        "rank": F.col("_place") + _lookup_by_slice(slices, offsets, "long"),
        "n_ranked": F.lit(count).cast("long"),
    }


def _lookup_by_slice(slices: list[Row], values: Sequence, data_type: str) -> Column:
    """Look up one constant per slice. The constants are encoded in a single literal regardless of the slice count."""
    by_slice = {row.slice: value for row, value in zip(slices, values)}
    encoded = ",".join(
        str(by_slice.get(slice_id, 0))
        for slice_id in range(max(by_slice, default=0) + 1)
    )
    return F.get(
        F.split(F.lit(encoded), ",").cast(f"array<{data_type}>"), F.col("_slice")
    )


def _shift_decimal_point(number: Column, places: int) -> Column:
    """Return ``number * 10**places`` as a string. Adjusting the exponent avoids rounding and overflow."""
    parts = F.split(number.cast("string"), "E")
    return F.concat_ws(
        "E", parts[0], F.zeroifnull(F.get(parts, 1).cast("int")) + places
    )
