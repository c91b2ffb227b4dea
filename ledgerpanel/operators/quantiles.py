"""Exact quantiles and quantile buckets, computed without loading a whole group into one task.

Spark's exact ``percentile`` keeps all of a group's values in one buffer. Here, a first pass builds a per-group
histogram of narrow logarithmic cells (bins), which determines each cell's rank range. Only the few cells that contain a
target rank are then sorted, so most rows are never shuffled.

The input is read more than once and must be deterministic. Stage floating-point sums first.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerpanel.functions.buckets import rank_bucket
from ledgerpanel.functions.numbers import is_missing
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.operators.ranking import rank_within
from ledgerpanel.settings import GROUP_ROWS
from ledgerpanel.workspace import materialize

# A cell spans a factor of exp(1/64), about 1.6%. The natural logarithm of any double lies within +-745,
# so a group has fewer than 200,000 cells regardless of its values.
_CELLS_PER_LOG_UNIT = 64
_LOG_RANGE = 746


def exact_quantiles(
    df: DataFrame, value: str, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with a quantile column per named probability. An empty ``by`` uses the whole table.

    Quantile p is interpolated linearly at position ``1 + p * (n - 1)`` of the group's n sorted values. Missing values
    and rows with a null group key are excluded.
    """
    binned = _with_cell(df, value, by)
    return _interpolate(binned, value, by, probabilities, _count_cells(binned, by), {})


def quantiles_and_moments(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    ranges_of: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`exact_quantiles` plus ``n_rows``, ``mean``, ``std``, ``min`` and ``max`` in the same two passes.

    Each column in ``ranges_of`` adds its min and max as ``first_<column>`` and ``last_<column>``. Moments are computed
    per cell and then pooled. ``std`` uses the divisor n - 1; it is exactly 0 for constant values and null for one row.
    """
    min_max_aggs = {"min": (F.min, value), "max": (F.max, value)}
    for column in ranges_of:
        min_max_aggs |= {
            f"first_{column}": (F.min, column),
            f"last_{column}": (F.max, column),
        }
    binned = _with_cell(df, value, by)
    cell_aggs = [
        agg_fn(column).alias(f"_{name}")
        for name, (agg_fn, column) in min_max_aggs.items()
    ]
    cells = _count_cells(
        binned,
        by,
        F.avg(value).alias("_mean"),
        F.var_pop(value).alias("_variance"),
        *cell_aggs,
    )

    window = Window.partitionBy(*by)
    n_rows = F.col("_group_rows")
    weight = F.col("_cell_rows")
    pooled = {
        name: agg_fn(f"_{name}").over(window)
        for name, (agg_fn, _) in min_max_aggs.items()
    }
    cells = cells.withColumns(
        pooled | {"mean": F.sum(weight * F.col("_mean")).over(window) / n_rows}
    )
    sum_squares = F.sum(
        weight * (F.col("_variance") + (F.col("_mean") - F.col("mean")) ** 2)
    ).over(window)
    std = F.sqrt(
        F.try_divide(
            F.when(F.col("min") == F.col("max"), 0.0).otherwise(sum_squares), n_rows - 1
        )
    )
    group_stats = {"n_rows": n_rows, "std": std} | {
        name: F.col(name) for name in ("mean", *min_max_aggs)
    }
    return _interpolate(binned, value, by, probabilities, cells, group_stats).fillna(
        {"n_rows": 0}
    )


def quantile_buckets(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str], buckets: int
) -> DataFrame:
    """Add ``bucket``, splitting each sorted group into roughly equal-sized buckets with :func:`rank_bucket`.

    The first ``order_by`` column must be numeric; the rest are tiebreakers. Rows missing that value or a group key are
    excluded. Only cells that span a bucket boundary are ranked row by row.
    """
    binned = _with_cell(df, order_by[0], by)
    first_bucket = rank_bucket(F.col("_below") + 1, "_group_rows", buckets)
    last_bucket = rank_bucket(
        F.col("_below") + F.col("_cell_rows"), "_group_rows", buckets
    )
    spans_boundary = F.col("bucket").isNull()
    cells = materialize(
        _count_cells(binned, by).withColumn(
            "bucket", F.when(first_bucket == last_bucket, first_bucket)
        ),
        largest=F.max(F.when(spans_boundary, F.col("_cell_rows"))),
    )

    joined = join_lookup(binned, cells, [*by, "_cell"], counts="_cell_rows")
    ranked = rank_within(
        joined.where(spans_boundary),
        [*by, "_cell"],
        order_by,
        cells.metrics["largest"] or 0,
    )
    resolved = ranked.withColumn(
        "bucket", rank_bucket(F.col("_below") + F.col("rank"), "_group_rows", buckets)
    )
    columns = [*df.columns, "bucket"]
    return (
        joined.where(~spans_boundary)
        .select(*columns)
        .unionByName(resolved.select(*columns))
    )


def with_median_and_mad(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add each group's ``n_rows``, exact ``median`` and median absolute deviation (``mad``).

    Optimized for many small groups, which share one shuffle. Groups too large for a task use :func:`exact_quantiles`.
    """
    df = df.dropna(subset=[*by, value])
    window = Window.partitionBy(*by)
    abs_deviation = F.abs(F.col(value) - F.col("median"))

    def with_window_stats(rows: DataFrame) -> DataFrame:
        with_stats = rows.withColumns(
            {
                "n_rows": F.count("*").over(window),
                "median": F.median(value).over(window),
            }
        )
        return with_stats.withColumn("mad", F.median(abs_deviation).over(window))

    def with_median(rows: DataFrame, expr: Column, name: str) -> DataFrame:
        return join_lookup(
            rows,
            exact_quantiles(rows.withColumn("_of", expr), "_of", by, {name: 0.5}),
            by,
        )

    group_sizes = df.groupBy(*by).agg(F.count("*").alias("n_rows"))
    hot_keys = materialize(
        group_sizes.where(F.col("n_rows") > GROUP_ROWS.of(df.sparkSession))
    )
    if hot_keys.n_rows == 0:
        return with_window_stats(df)
    small_groups = with_window_stats(
        join_lookup(df, hot_keys, by, "left_anti", counts="n_rows")
    )
    large_groups = with_median(
        join_lookup(df, hot_keys, by, counts="n_rows"), F.col(value), "median"
    )
    return small_groups.unionByName(with_median(large_groups, abs_deviation, "mad"))


def _interpolate(
    binned: DataFrame,
    value: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    cells: DataFrame,
    group_stats: Mapping[str, Column],
) -> DataFrame:
    """Interpolate quantiles, sorting only cells with a target rank. ``group_stats`` adds columns constant per group."""
    positions = {
        name: (F.col("_group_rows") - 1) * p for name, p in probabilities.items()
    }
    rank_bounds = {
        name: (F.floor(position) + 1, F.ceil(position) + 1)
        for name, position in positions.items()
    }
    first_rank = F.col("_below") + 1
    last_rank = F.col("_below") + F.col("_cell_rows")
    overlaps = [
        (lower <= last_rank) & (upper >= first_rank)
        for lower, upper in rank_bounds.values()
    ]
    is_target = reduce(operator.or_, overlaps)
    cell_size = F.col("_cell_rows")
    # Include oversized cells in the lookup so that the join can detect and salt hot keys.
    lookup_cells = cells.withColumns(group_stats).where(
        is_target | (cell_size > GROUP_ROWS.of(binned.sparkSession))
    )
    lookup = materialize(lookup_cells, largest=F.max(F.when(is_target, cell_size)))

    cell_keys = [*by, "_cell"]
    offsets = lookup.select(*cell_keys, "_cell_rows", "_below", "_group_rows")
    candidates = join_lookup(
        binned.select(*cell_keys, value), offsets, cell_keys, counts="_cell_rows"
    ).where(is_target)
    ranked = rank_within(candidates, cell_keys, [value], lookup.metrics["largest"] or 0)
    rank = F.col("_below") + F.col("rank")

    def interpolate(name: str) -> Column:
        lower, upper = (
            F.max(F.when(rank == bound, F.col(value))) for bound in rank_bounds[name]
        )
        fraction = F.max(positions[name] - F.floor(positions[name]))
        return (
            F.when(lower == upper, lower)
            .otherwise(lower + fraction * (upper - lower))
            .alias(name)
        )

    if group_stats:
        ranked = ranked.unionByName(
            lookup.rows.select(*by, *group_stats), allowMissingColumns=True
        )
    return ranked.groupBy(*by).agg(
        *map(interpolate, probabilities),
        *[F.max(name).alias(name) for name in group_stats],
    )


def _with_cell(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Drop rows missing the value or a key, and add ``_cell``, a histogram bin ID non-decreasing in the value."""
    magnitude = F.rint((F.log(F.abs(value)) + _LOG_RANGE) * _CELLS_PER_LOG_UNIT)
    is_valid = reduce(operator.and_, map(F.isnotnull, by), ~is_missing(value))
    return df.where(is_valid).withColumn(
        "_cell", F.coalesce(F.signum(value) * magnitude, F.lit(0.0))
    )


def _count_cells(
    binned: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count the rows in each cell, in its preceding cells and in its group, and compute any extra cell aggregates."""
    window = Window.partitionBy(*by).orderBy("_cell")
    preceding_rows = F.sum("_cell_rows").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_rows = F.sum("_cell_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cell_counts = binned.groupBy(*by, "_cell").agg(
        F.count("*").alias("_cell_rows"), *aggregates
    )
    return cell_counts.withColumns(
        {"_below": F.zeroifnull(preceding_rows), "_group_rows": group_rows}
    )
