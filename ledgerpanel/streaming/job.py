"""Base class and helpers for streaming jobs that read a file source and write micro-batches idempotently."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from ledgerpanel.schemas import LONG, require_schema, build_schema
from ledgerpanel.settings import is_local
from ledgerpanel.sources import folders
from ledgerpanel.sources.parquet import replace_parquet

# State is never evicted and grows without bound, so keep it on disk in RocksDB instead of on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a query temporarily modifies the session config, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()

# Raise maxFileAge: by default, the file source ignores files over a week older than the newest one it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class StreamJob(ABC):
    """Incrementally updates tables in ``out_dir``. The checkpoint is stored there too, so restarts resume from it.

    After a failure, Spark retries the last batch with the same ID. Every write is keyed by that ID, so no data is lost
    or duplicated. No job sets a watermark, so late-arriving filings are never dropped.
    """

    feed_schema: ClassVar[StructType]
    feed_format: ClassVar[str] = "parquet"
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally. Aggregations here are stateful."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(
        self, feed_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a trigger interval such as ``"5 minutes"``."""
        reader = (
            self.spark.readStream.format(self.feed_format)
            .schema(self.feed_schema)
            .options(**_FILE_SOURCE_OPTIONS)
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _QUERY_START_LOCK, _default_state_store_conf(self.spark):
            return (
                self.transform(reader.load(feed_dir))
                .writeStream.outputMode(self.output_mode)
                .trigger(**trigger)
                .option("checkpointLocation", f"{self.out_dir}/_progress")
                .foreachBatch(self.store)
                .start()
            )

    def replay(self, df: DataFrame, source_dir: str, min_batches: int = 3) -> DataFrame:
        """Stream a table read from the Parquet directory ``source_dir`` in at least ``min_batches`` micro-batches.

        The files are streamed in place. If there are too few files or ``df`` is not a plain scan of them, the data is
        copied by :meth:`backfill` instead. In both cases, an interrupted replay can be resumed.
        """
        require_schema(df, self.feed_schema, "the table to replay")
        n_files = (
            _count_streamable_files(df, source_dir)
            if self.feed_format == "parquet"
            else 0
        )
        if n_files < min_batches or folders.exists(
            self.spark, f"{self.out_dir}/backfill"
        ):
            return self.backfill(df, min_batches)
        self.start(source_dir, max_files=n_files // min_batches).awaitTermination()
        return self.read()

    def backfill(self, df: DataFrame, n_chunks: int = 3) -> DataFrame:
        """Split a stored table into chunks and run the job after moving each one into the feed directory.

        Chunks are staged in ``out_dir``, so an interrupted backfill resumes and rerunning a completed one is a no-op.
        """
        staging_dir = f"{self.out_dir}/backfill/outbox"
        feed_dir = f"{self.out_dir}/backfill/feed"
        if not folders.exists(self.spark, feed_dir):
            input_df = require_schema(
                df, self.feed_schema, "the table to backfill"
            ).select(*self.feed_schema.names)
            chunked_df = input_df.withColumn(
                "delivery", F.monotonically_increasing_id() % n_chunks
            )
            replace_parquet(chunked_df, staging_dir, partition_by=["delivery"])
            folders.make_folder(self.spark, feed_dir)

        pending_chunks = [
            name
            for name in folders.list_names(self.spark, staging_dir)
            if name.startswith("delivery=")
        ]
        for name in pending_chunks:
            folders.move(
                self.spark,
                f"{staging_dir}/{name}",
                f"{feed_dir}/{name.replace('=', '-')}",
            )
            self.start(feed_dir).awaitTermination()
        if not pending_chunks:
            self.start(feed_dir).awaitTermination()
        return self.read()


def append_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a batch to the ``batch=<id>`` partition of a plain Parquet dataset. A retry overwrites that partition."""
    return replace_parquet(rows, f"{path}/batch={batch_id}")


def read_batches(
    spark: SparkSession, path: str, schema: StructType, before: int | None = None
) -> DataFrame:
    """Read the rows written by :func:`append_batch`, optionally limited to batch IDs less than ``before``."""
    paths = [path] if folders.exists(spark, path) else []
    rows = spark.read.schema(build_schema(*schema, batch=LONG)).parquet(*paths)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop(
        "batch"
    )


def _count_streamable_files(df: DataFrame, source_dir: str) -> int:
    """Return the number of input files if streaming ``source_dir`` yields exactly the rows of ``df``, otherwise 0."""
    spark = df.sparkSession
    has_partition_columns = any(
        "=" in name for name in folders.list_names(spark, source_dir)
    )
    if has_partition_columns or not df.sameSemantics(
        spark.read.schema(df.schema).parquet(source_dir)
    ):
        return 0
    n_files = len(
        spark.read.schema(df.schema)
        .options(**_FILE_SOURCE_OPTIONS)
        .parquet(source_dir)
        .inputFiles()
    )
    return n_files if n_files == len(df.inputFiles()) else 0


@contextmanager
def _default_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for config keys the user has not set, so that a query can copy them at startup."""
    defaults = dict(_ROCKSDB_STATE_CONF)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
