"""Join and union helpers shared across jobs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.settings import GROUP_ROWS, get_broadcast_limit, get_shuffle_partitions
from ledgerpanel.workspace import MaterializedFrame, materialize

# Expected number of sampled rows for a key at the group size limit. Sets the sample fraction for hot key detection.
_SAMPLES_AT_SKEW_LIMIT = 100
# Keys outside the top 1,000 each account for under 0.1% of the rows, so they are not salted.
_MAX_SALTED_KEYS = 1_000
_SALT = "_salt"


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counts: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with unique keys, using an inner, left, semi or anti join.

    The lookup is materialized first to measure its size. If it fits the broadcast limit, it is broadcast and ``df`` is
    not shuffled. Otherwise, this falls back to :func:`salted_join`.
    """
    limit = get_broadcast_limit(df.sparkSession)
    if isinstance(lookup, DataFrame):
        lookup = materialize(lookup)
    elif lookup.is_filtered and lookup.n_bytes > limit > 0:
        # The size of a filtered lookup is only an upper bound. Measuring it is cheaper than shuffling the large side.
        lookup = materialize(lookup.rows)
    if lookup.n_bytes <= limit:
        return df.join(F.broadcast(lookup.rows), list(keys), how)
    return salted_join(df, lookup.rows, keys, how, counts=counts)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counts: str | None = None,
) -> DataFrame:
    """Sort-merge join ``df`` to a materialized lookup of any size, salting hot keys to spread them across tasks.

    Detecting hot keys takes an extra pass over ``df``, unless ``counts`` names a lookup column with each key's row
    count. In that case, the lookup must contain every potentially hot key.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = (
        lookup.select(key_hash, counts)
        if counts
        else _estimate_key_counts(df, key_hash)
    )
    hot_hashes, n_salts = _find_hot_keys(key_counts.toDF("hash", "n_rows"))
    if not hot_hashes:
        return df.join(lookup.hint("merge"), list(keys), how)

    # Salt by input partition ID, which spreads out duplicate rows and is stable across task retries.
    is_hot = key_hash.isin(hot_hashes)
    salted = df.withColumn(
        _SALT, F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    )
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    replicated = lookup.withColumn(_SALT, all_salts)
    return salted.join(replicated.hint("merge"), [*keys, _SALT], how).drop(_SALT)


def _estimate_key_counts(df: DataFrame, key_hash: Column) -> DataFrame:
    """Estimate the row count per key from a sample. Sampling affects only partitioning, not the join result."""
    fraction = min(1.0, _SAMPLES_AT_SKEW_LIMIT / GROUP_ROWS.of(df.sparkSession))
    sampled_hashes = df.select(key_hash.alias("hash")).sample(fraction, seed=0)
    return sampled_hashes.groupBy("hash").agg(F.count("*") / fraction)


def _find_hot_keys(key_counts: DataFrame) -> tuple[list[int], int]:
    """Return the hashes of keys with too many rows for one task, and the number of salts for the hottest key."""
    limit = GROUP_ROWS.of(key_counts.sparkSession)
    hot_keys = (
        key_counts.where(F.col("n_rows") > limit)
        .orderBy(F.desc("n_rows"))
        .take(_MAX_SALTED_KEYS)
    )
    n_tasks = math.ceil(hot_keys[0].n_rows / limit) if hot_keys else 1
    return [key.hash for key in hot_keys], min(
        n_tasks, get_shuffle_partitions(key_counts.sparkSession)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "dataset"
) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def complete_grid(
    df: DataFrame, by: Sequence[str], axis: str, levels: Column | Sequence
) -> DataFrame:
    """Return one row per ``by`` group and level of ``axis``, with nulls for combinations missing from ``df``.

    ``df`` must be aggregated to at most one row per group and level, so group size is bounded by the number of
    levels. ``levels`` is a list of levels, or an array expression that may aggregate over the group.
    """
    value_cols = [name for name in df.columns if name != axis and name not in by]
    levels = levels if isinstance(levels, Column) else F.lit(list(levels))
    groups = df.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct(axis, F.struct(*value_cols)))).alias(
            "_cells"
        ),
        levels.alias("_levels"),
    )
    return (
        groups.select(*by, "_cells", F.explode("_levels").alias(axis))
        .withColumn("_cell", F.try_element_at("_cells", F.col(axis)))
        .select(*by, axis, "_cell.*")
    )
