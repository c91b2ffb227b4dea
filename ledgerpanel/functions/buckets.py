"""Column expressions that map a rank, share or value to a 1-based bucket number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import as_column


def rank_bucket(rank: Column | str, count: Column | str, n_buckets: int) -> Column:
    """Return the first bucket k with ``rank <= 1 + k * (count - 1) / n_buckets``, using exact integer arithmetic.

    The edges are interpolated quantiles of the ranks, so six rows split 2, 1, 1, 2 where ``ntile`` gives 2, 2, 1, 1.
    """
    rank_range = F.greatest(as_column(count).cast("long") - 1, F.lit(1))
    bucket = F.call_function(
        "div",
        (as_column(rank).cast("long") - 1) * n_buckets + rank_range - 1,
        rank_range,
    )
    return F.greatest(bucket, F.lit(1)).cast("int")


def threshold_bucket(value: Column | str, thresholds: Sequence[float]) -> Column:
    """Assign the value to one of ``len(thresholds) + 1`` buckets, using thresholds as inclusive upper bounds."""
    value = as_column(value)
    return sum(((value > threshold).cast("int") for threshold in thresholds), F.lit(1))


def even_cuts(n_buckets: int) -> list[float]:
    """Return the interior edges that split [0, 1] into equal-width buckets."""
    return [k / n_buckets for k in range(1, n_buckets)]
