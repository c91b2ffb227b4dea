"""Balance shards by byte size without splitting groups, using the Karmarkar-Karp largest differencing method.

Groups are hash-partitioned into chunks of bounded size, and each chunk is balanced independently. Heavy groups, which
are too large to balance within a chunk, are assigned first by the same algorithm. Each chunk is then initialised with
a proportional share of the heavy groups' shard loads, so that the combined result is balanced.
"""

from __future__ import annotations

import heapq
import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.blocks import map_groups
from ledgerpanel.llm.corpus import whole_text
from ledgerpanel.llm.ragged import run_offsets
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.operators.ranking import rank_within, sort_rows
from ledgerpanel.workspace import MaterializedFrame, materialize, stage

# Bytes added to each row's text size to account for the id.
ROW_OVERHEAD = 8
# A group is heavy if it is larger than a chunk's average bytes per shard divided by this value.
_LIGHT_GROUPS_PER_SHARD = 4


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    chunk_groups: int = 4096,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Returns ``doc_id``, ``size`` (bytes of text plus ``ROW_OVERHEAD``), ``text_crc32``, ``shard`` and ``slot``. Rows
    with the same ``group`` key (the text by default) share a shard and get adjacent slots, ordered by id with nulls
    last. Null texts and group keys are treated as empty strings. Duplicate rows each get a slot. Size ties are broken
    by group digest, so the result does not depend on partitioning. With fewer groups than shards, some shards stay
    empty. Other columns are ignored unless ``group`` uses them, and empty input returns an empty result.
    """
    checksum = F.crc32(whole_text().cast("binary")).alias("text_crc32")
    rows = stage(
        docs.select(F.col("doc_id").cast("long"), _row_size(), checksum, _digest(group))
    )
    assignments = _with_shards(rows, n_shards, chunk_groups)
    ranked = rank_within(stage(assignments), ["shard"], ["digest", "doc_id"])
    return ranked.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - 1).alias("slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    group: Column | None = None,
    chunk_groups: int = 4096,
) -> None:
    """Write ``doc_id`` and ``text`` as Parquet to the new directory ``path``, partitioned by shard, in slot order."""
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", _row_size(), _digest(group)
    )
    sorted_rows = sort_rows(
        _with_shards(rows, n_shards, chunk_groups), ["shard", "digest", "doc_id"]
    )
    sorted_rows.select("doc_id", "text", "shard").write.partitionBy("shard").parquet(
        path
    )


def largest_differencing(sizes: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return the shard index of each item, given the existing shard ``loads``.

    Each item starts as its own partial partition, and ``loads`` forms one more. The two partial partitions with the
    largest spread are merged, pairing the largest subset of one with the smallest of the other, until one remains.
    """
    n_items, n_shards = len(sizes), len(loads)
    shards_by_load = np.argsort(-loads, kind="stable")
    # One row of descending subset sums per partial partition: items first, then the loads, then the merges.
    sums = np.zeros((2 * n_items + 1, n_shards))
    sums[:n_items, 0], sums[n_items] = sizes, loads[shards_by_load]
    spread_heap = [
        (float(row[-1] - row[0]), i) for i, row in enumerate(sums[: n_items + 1])
    ]
    heapq.heapify(spread_heap)

    merges = []
    for merged in range(n_items + 1, len(sums)):
        (_, first), (_, second) = heapq.heappop(spread_heap), heapq.heappop(spread_heap)
        combined = sums[first] + sums[second, ::-1]
        order = np.argsort(-combined, kind="stable")
        sums[merged] = combined[order]
        merges.append((merged, first, second, order))
        heapq.heappush(spread_heap, (float(sums[merged, -1] - sums[merged, 0]), merged))

    # Backtrack through the merges to map each subset to its final subset. The loads row determines the shard indices.
    subset_ids = np.tile(np.arange(n_shards), (len(sums), 1))
    for merged, first, second, order in reversed(merges):
        subset_ids[first, order] = subset_ids[second, n_shards - 1 - order] = (
            subset_ids[merged]
        )
    return shards_by_load[np.argsort(subset_ids[n_items])][subset_ids[:n_items, 0]]


def _row_size() -> Column:
    return (F.octet_length(whole_text()).cast("long") + ROW_OVERHEAD).alias("size")


def _digest(group: Column | None) -> Column:
    key = whole_text() if group is None else F.coalesce(group.cast("string"), F.lit(""))
    return F.unhex(F.substring(F.sha2(key, 256), 1, 32)).alias("digest")


def _with_shards(rows: DataFrame, n_shards: int, chunk_groups: int) -> DataFrame:
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    groups = rows.groupBy("digest").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n_rows")
    )
    # This minimum chunk size ensures that at most half of the groups are heavy, so the recursion terminates.
    assignments = _assign_group_shards(
        groups, n_shards, max(chunk_groups, 4 * _LIGHT_GROUPS_PER_SHARD * n_shards)
    )
    return join_lookup(
        rows,
        assignments.select("digest", "n_rows", "shard"),
        ["digest"],
        counts="n_rows",
    ).drop("n_rows")


def _assign_group_shards(
    groups: DataFrame, n_shards: int, chunk_groups: int
) -> MaterializedFrame:
    """Add a ``shard`` column to ``groups``, which has the columns ``digest``, ``bytes`` and ``n_rows``."""
    materialized = materialize(
        groups, as_table=True, total=F.sum("bytes"), largest=F.max("bytes")
    )
    n_chunks = max(1, math.ceil(materialized.n_rows / chunk_groups))
    total_bytes = materialized.metrics["total"] or 0
    heavy_threshold = (
        total_bytes / (n_chunks * n_shards * _LIGHT_GROUPS_PER_SHARD)
        if n_chunks > 1
        else total_bytes
    )

    loads, heavy_groups = np.zeros(n_shards), None
    if (materialized.metrics["largest"] or 0) > heavy_threshold:
        heavy_groups = _assign_group_shards(
            materialized.rows.where(F.col("bytes") > heavy_threshold),
            n_shards,
            chunk_groups,
        ).rows
        for shard, load in heavy_groups.groupBy("shard").sum("bytes").collect():
            loads[shard] = load
    loads_per_light_byte = loads / max(total_bytes - loads.sum(), 1)

    def balance_chunks(batch: pa.RecordBatch) -> list:
        batch = batch.sort_by([("chunk", "ascending"), ("digest", "ascending")])
        sizes = batch["bytes"].to_numpy()
        chunks = batch["chunk"].to_numpy()
        shards = []
        for start, end in pairwise(run_offsets(chunks)):
            # Rotate the shard indices by the chunk id, so that ties do not always favour the same shard.
            initial_loads = (
                np.roll(loads_per_light_byte, -chunks[start]) * sizes[start:end].sum()
            )
            shards.append(
                (largest_differencing(sizes[start:end], initial_loads) + chunks[start])
                % n_shards
            )
        return [
            batch["digest"],
            batch["bytes"],
            batch["n_rows"],
            np.concatenate(shards),
        ]

    light_groups = materialized.rows.where(
        F.col("bytes") <= heavy_threshold
    ).withColumn("chunk", F.pmod(F.xxhash64("digest"), n_chunks))
    assignments = map_groups(
        light_groups,
        "chunk",
        balance_chunks,
        "digest binary, bytes long, n_rows long, shard int",
    )
    return materialize(
        assignments if heavy_groups is None else assignments.unionByName(heavy_groups),
        as_table=True,
    )
