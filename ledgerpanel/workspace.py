"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from ledgerpanel.settings import is_local

Key = TypeVar("Key")
Result = TypeVar("Result")

# Eight bytes for a field's fixed-width slot in a row, plus eight for padding and hash table overhead.
_BYTES_PER_FIELD = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can read and write"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerpanel-")
    if active_dir is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, namespaced by application ID."""
    return f"{get_checkpoint_dir(spark)}/ledgerpanel-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so that it is computed only once.

    Suited to large results and iterative jobs: reads benefit from column pruning, and the planner gets accurate sizes.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with size statistics, which joins use to decide whether to broadcast it."""

    rows: DataFrame
    n_rows: int
    column_bytes: dict[str, int]
    metrics: dict[str, Any]
    is_filtered: bool = False

    @property
    def n_bytes(self) -> int:
        return sum(self.column_bytes[name] for name in self.rows.columns)

    def select(self, *columns: str) -> MaterializedFrame:
        """Select a subset of columns, reducing the size estimate accordingly."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> MaterializedFrame:
        """Filter the rows, keeping the existing statistics as upper bounds."""
        return replace(self, rows=self.rows.where(condition), is_filtered=True)

    def renamed(self, *names: str) -> MaterializedFrame:
        sizes = {
            new: self.column_bytes[old]
            for old, new in zip(self.rows.columns, names, strict=True)
        }
        return replace(self, rows=self.rows.toDF(*names), column_bytes=sizes)


def materialize(
    df: DataFrame, *, as_table: bool = False, **metrics: Column
) -> MaterializedFrame:
    """Checkpoint or :func:`stage` ``df``, collecting size statistics and any extra ``metrics`` in the same pass."""
    variable_bytes = {field.name: _variable_length_bytes(field) for field in df.schema}
    size_exprs = {
        f"_bytes_{name}": F.sum(size)
        for name, size in variable_bytes.items()
        if size is not None
    }
    aggregates = {"_rows": F.count("*"), **size_exprs, **metrics}

    get_checkpoint_dir(df.sparkSession)
    observation = Observation()
    observed_df = df.observe(
        observation, *[column.alias(name) for name, column in aggregates.items()]
    )
    materialized_df = stage(observed_df) if as_table else observed_df.checkpoint()

    stats = observation.get
    n_rows = stats["_rows"]
    column_bytes = {
        name: n_rows * _BYTES_PER_FIELD + (stats.get(f"_bytes_{name}") or 0)
        for name in df.columns
    }
    return MaterializedFrame(
        materialized_df, n_rows, column_bytes, {name: stats[name] for name in metrics}
    )


def _variable_length_bytes(field: StructField) -> Column | None:
    """Return a field's variable-length size in bytes, or None if fixed-width. Nested values are measured as JSON."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.octet_length(field.name)
    return (
        None
        if isinstance(field.dataType, AtomicType)
        else F.octet_length(F.to_json(field.name))
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Collection[Key]
) -> dict[Key, Result]:
    """Run ``action`` concurrently for each key and return the results by key."""
    return dict(
        zip(keys, run_concurrently(spark, [partial(action, key) for key in keys]))
    )
