"""Size-based batching helpers that bound a Python task's memory use regardless of partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

from ledgerpanel.settings import BATCH_BYTES

Item = TypeVar("Item")

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES`` for actions run in this context.

    Spark's default limit would put thousands of files in a single batch.
    """
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY, None)
    limit = str(BATCH_BYTES.of(spark))
    spark.conf.set(ARROW_BATCH_BYTES_KEY, limit)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        elif previous_limit != limit:
            spark.conf.set(ARROW_BATCH_BYTES_KEY, previous_limit)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts, copying one row at a time."""
    return (
        batch.slice(row_index, 1).to_pylist()[0]
        for batch in batches
        for row_index in range(len(batch))
    )


def chunk_by_bytes(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_bytes: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, flushing each as soon as it reaches ``target_bytes``."""
    chunk, chunk_bytes = [], 0
    for item in items:
        chunk.append(item)
        chunk_bytes += size_fn(item)
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
