"""Fixed cohorts by size: each entity is assigned once, based on its size when first observed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.buckets import even_cuts, rank_bucket, threshold_bucket
from ledgerpanel.functions.labels import bucket_label
from ledgerpanel.operators.ranking import ordinal_rank, running_sum
from ledgerpanel.workspace import stage

_NULL_DATE_SORT_KEY = 2**31 - 1


def earliest(value: str, date: str) -> Column:
    """Aggregate to the value on the earliest date. Null dates sort last, and ties resolve to the smallest value."""
    return _first_by(F.unix_date(date), value)


def latest(value: str, date: str) -> Column:
    """Aggregate to the value on the latest date. Null dates sort last, and ties resolve to the smallest value."""
    return _first_by(-F.unix_date(date), value)


def first_observation(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Return the date and value of the earliest row for each non-null key."""
    return (
        df.where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.min(date).alias(date), earliest(value, date).alias(value))
    )


def equal_count_label(labels: Sequence[str]) -> Column:
    """Map ``rank`` to a cohort label so that cohorts have roughly equal entity counts."""
    return bucket_label(rank_bucket("rank", "n_ranked", len(labels)), labels)


def equal_share_label(labels: Sequence[str]) -> Column:
    """Map ``running_share`` to a cohort label so that cohorts have roughly equal total size.

    The running share includes the current entity and boundary values go to the lower cohort, so one dominant entity
    can leave cohorts empty.
    """
    return bucket_label(
        threshold_bucket("running_share", even_cuts(len(labels))), labels
    )


def equal_count_cohorts(
    sizes: DataFrame, key: str, size: str, labels: Sequence[str]
) -> DataFrame:
    """Rank entities by size, then key, and add ``cohort`` so that cohorts have roughly equal entity counts."""
    return ordinal_rank(sizes, [size, key]).withColumn(
        "cohort", equal_count_label(labels)
    )


def equal_share_cohorts(
    sizes: DataFrame, key: str, size: str, labels: Sequence[str]
) -> DataFrame:
    """Compute a running sum in ascending size order and add ``cohort`` so that cohorts have roughly equal totals."""
    return running_sum(sizes, size, [size, key]).withColumn(
        "cohort", equal_share_label(labels)
    )


def approx_count_cohorts(
    sizes: DataFrame, size: str, labels: Sequence[str], rank_error: float = 5e-4
) -> DataFrame:
    """Add ``cohort`` and its ``upper_cut`` from approximate quantiles, without sorting. Equal sizes share a cohort."""
    sizes = stage(sizes)
    cuts = sizes.approxQuantile(size, even_cuts(len(labels)), rank_error)
    bucket = threshold_bucket(size, cuts)
    upper_cut = F.try_element_at(F.lit(cuts).cast("array<double>"), bucket)
    return sizes.withColumns(
        {"cohort": bucket_label(bucket, labels), "upper_cut": upper_cut}
    )


def _first_by(sort_key: Column, value: str) -> Column:
    """Like ``min_by``, but sort null keys last instead of skipping them, and break ties deterministically."""
    return F.min(F.struct(F.coalesce(sort_key, F.lit(_NULL_DATE_SORT_KEY)), value))[
        value
    ]
