"""A Bloom filter stored as a fixed-size table, used to exclude most non-matching rows from a join's shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sized for a few million keys. More keys raise the false positive rate but never cause false negatives.
DEFAULT_CELLS = 1 << 19


def split_by_membership(
    df: DataFrame, members: DataFrame, key: str, n_cells: int = DEFAULT_CELLS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key``, a 64-bit hash, may be in ``members`` and rows whose key definitely is not.

    Each key sets four bits in one of ``n_cells`` 64-bit words. Only those words are broadcast, regardless of the size
    of ``members``.
    """
    cell = F.pmod(F.shiftright(key, 24), n_cells).alias("_cell")
    bit_positions = [
        F.shiftright(key, shift).bitwiseAND(63).cast("int") for shift in range(0, 24, 6)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)

    bloom_filter = members.groupBy(cell).agg(F.bit_or(key_mask).alias("_set_bits"))
    probed = df.select("*", cell).join(F.broadcast(bloom_filter), "_cell", "left")
    may_match = key_mask.bitwiseAND(F.col("_set_bits")) == key_mask
    return probed.where(may_match).select(df.columns), probed.where(
        ~may_match.eqNullSafe(True)
    ).select(df.columns)
