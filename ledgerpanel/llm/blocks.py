"""Run NumPy kernels over blocks of rows that are bounded by byte size, even when text lengths are skewed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerpanel.llm.ragged import run_offsets
from ledgerpanel.settings import MIB, get_shuffle_partitions

# A kernel returns its output columns in schema order, as Arrow arrays, NumPy arrays or lists.
Kernel = Callable[[pa.RecordBatch], Sequence]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * MIB


def map_blocks(
    df: DataFrame, kernel: Kernel, schema: str, block_bytes: int = MIB // 4
) -> DataFrame:
    """Apply ``kernel`` to row blocks with about ``block_bytes`` of text. The default keeps its arrays in CPU cache."""

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from split_by_bytes(batch, block_bytes)

    return _apply(df, iter_blocks, kernel, schema)


def map_groups(df: DataFrame, key: str, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, sorted by integer ``key``. The caller must bound group sizes.

    Unlike a grouped map, this passes many small groups in one call.
    """

    def iter_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            keys = combined[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            yield combined[:last_group_start]
            pending = [combined[last_group_start:]]
        yield from pending

    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), key
    ).sortWithinPartitions(key)
    return _apply(partitioned_df, iter_complete_groups, kernel, schema)


def split_by_bytes(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries. A block may exceed ``block_bytes``, by less than the size of its first row."""
    row_bytes = np.full(batch.num_rows, 8)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, end in pairwise(run_offsets(np.cumsum(row_bytes) // block_bytes)):
        yield batch[start:end]


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, since each task holds several off-heap copies."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _apply(df: DataFrame, rebatch: Callable, kernel: Kernel, schema: str) -> DataFrame:
    limit_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in filter(len, rebatch(filter(len, batches))):
            columns = zip(kernel(block), arrow_schema.types, strict=True)
            arrays = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in columns
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)
