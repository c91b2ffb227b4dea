"""Equal-width histograms whose counts agree exactly with the reported bin edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import is_finite
from ledgerpanel.operators.joins import complete_grid, join_lookup
from ledgerpanel.operators.series import drop_null_keys
from ledgerpanel.workspace import materialize

_BIN_RANGE_COLUMNS = ("_low", "_width")


def histogram(
    df: DataFrame,
    value: str,
    by: str | None = None,
    bins: int = 100,
    groups: Sequence[str] | None = None,
    group_stats: DataFrame | None = None,
) -> DataFrame:
    """Count finite values into ``bins`` bins from min to max, per ``by`` group or overall, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. The range is the value plus or minus 0.5
    for constant input, and 0 to 1 for empty input. If ``groups`` is given, exactly those are reported. Pass each
    group's precomputed ``n_rows``, ``low`` and ``high`` as ``group_stats`` to skip one of the two passes.
    """
    keys = [by] if by else []
    values = (
        drop_null_keys(df, keys)
        .where(is_finite(value))
        .select(*keys, F.col(value).alias("_value"))
    )
    if group_stats is None:
        group_stats = values.groupBy(*keys).agg(
            F.count("*").alias("n_rows"),
            F.min("_value").alias("low"),
            F.max("_value").alias("high"),
        )
    if groups is not None:
        group_stats = complete_grid(group_stats, [], by, groups)
    low = F.coalesce("low", F.lit(0.0))
    high = F.coalesce("high", F.lit(1.0))
    margin = F.when(low == high, 0.5).otherwise(0.0)
    ranges = group_stats.select(
        *keys, "n_rows", (low - margin).alias("_low"), (high + margin).alias("_high")
    )
    ranges = ranges.withColumn("_width", (F.col("_high") - F.col("_low")) / bins)
    ranges = materialize(ranges, **{name: F.max(name) for name in _BIN_RANGE_COLUMNS})

    if by:
        values = join_lookup(values, ranges, keys, counts="n_rows")
    else:
        values = values.withColumns(
            {name: F.lit(ranges.metrics[name]) for name in _BIN_RANGE_COLUMNS}
        )
    counts = _with_bin(values, bins).groupBy(*keys, "bin").count()
    grid = ranges.rows.withColumn(
        "bin", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bins - 1)))
    )
    next_bin = F.col("bin") + 1
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        _bin_edge(F.col("bin")).alias("bin_low"),
        F.when(next_bin == bins, F.col("_high"))
        .otherwise(_bin_edge(next_bin))
        .alias("bin_high"),
        F.zeroifnull("count").alias("count"),
    )


def _bin_edge(bin_index: Column) -> Column:
    return F.col("_low") + bin_index * F.col("_width")


def _with_bin(df: DataFrame, bins: int) -> DataFrame:
    """Add ``bin`` by binary search for the last edge at or below each value.

    Dividing by the bin width can misplace values on an edge because of floating-point rounding.
    """
    df = df.withColumn("bin", F.lit(0).cast("long"))
    for bit in reversed(range((bins - 1).bit_length())):
        candidate_bin = F.col("bin") + (1 << bit)
        can_advance = (candidate_bin < bins) & (
            _bin_edge(candidate_bin) <= F.col("_value")
        )
        df = df.withColumn(
            "bin", F.when(can_advance, candidate_bin).otherwise(F.col("bin"))
        )
    return df
