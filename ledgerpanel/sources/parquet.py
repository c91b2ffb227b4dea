"""Parquet helpers for reading dates from different writers and safely overwriting the output of any job."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerpanel.sources import folders

_MICROS_PER_DAY = 86_400_000_000
_NANOS_PER_MICRO = 1_000

# Matches data and marker files, their checksums, partition directories, and staging directories from failed writes.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-\d|_SUCCESS|_(common_)?metadata)|\w+=|_temporary|\.spark-staging-|__magic"
)

# Always write a _SUCCESS marker, regardless of the cluster's defaults.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Sibling directory holding an output's previous versions. The leading underscore makes Spark and Arrow skip it.
HISTORY_DIR = "_history"


def read_parquet(spark: SparkSession, path: str, day_column: str) -> DataFrame:
    """Read a Parquet table whose ``day_column`` may be a timestamp of any precision, which is how pandas stores dates.

    Timestamps in that column are converted to dates independently of the session time zone.
    """
    df = _read_with_nanos_support(spark, path)
    source_type = dict(df.dtypes).get(day_column)
    if source_type == "timestamp_ntz":
        return df.withColumn(day_column, F.col(day_column).cast("date"))
    if source_type == "timestamp":
        epoch_days = _floor_divide(F.unix_micros(day_column), _MICROS_PER_DAY)
        return df.withColumn(day_column, F.date_from_unix_date(epoch_days.cast("int")))
    return df


def replace_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the output at ``path`` with ``df`` and return a DataFrame over the written files.

    Nothing is deleted. Existing output stays readable until the new write completes, so it survives a failed write
    and ``df`` may be derived from it. It is then moved to ``_history/<name>/<time>/previous`` next to ``path``. Raises
    ``FileExistsError`` if ``path`` contains anything other than Spark output.
    """
    spark = df.sparkSession
    existing_names = folders.list_names(spark, path)
    if unexpected_names := [
        name for name in existing_names if not _SPARK_OUTPUT_PATTERN.match(name)
    ]:
        raise FileExistsError(
            f"{path} is not the output of an earlier run: it holds {unexpected_names[0]}"
        )
    writer = (
        df.write.mode("append").options(**_WRITE_OPTIONS).partitionBy(*partition_by)
    )
    if existing_names:
        parent, name = posixpath.split(folders.qualify_path(spark, path))
        swap_dir = f"{parent}/{HISTORY_DIR}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        writer.parquet(f"{swap_dir}/next")
        folders.move(spark, path, f"{swap_dir}/previous")
        folders.move(spark, f"{swap_dir}/next", path)
    else:
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return folders.exists(spark, f"{path}/_SUCCESS")


def _read_with_nanos_support(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, loading nanosecond timestamps (which Spark rejects) as int64 and converting to microseconds."""
    file_schema = _read_footer_schema(spark, path)
    nanos_cols = [
        column.name
        for column in file_schema or []
        if "nanoseconds" in str(column.logical_type)
    ]
    if not nanos_cols:
        return spark.read.parquet(path)
    fields = [
        field.with_type(pa.int64()) if field.name in nanos_cols else field
        for field in file_schema.to_arrow_schema()
    ]
    df = spark.read.schema(
        from_arrow_schema(pa.schema(fields), prefer_timestamp_ntz=True)
    ).parquet(path)
    micros_exprs = {
        name: _floor_divide(F.col(name), _NANOS_PER_MICRO) for name in nanos_cols
    }
    return df.withColumns(
        {name: F.timestamp_micros(micros) for name, micros in micros_exprs.items()}
    )


def _read_footer_schema(spark: SparkSession, path: str) -> pq.ParquetSchema | None:
    """Read the schema from one file's footer. A Parquet file ends with the footer, its length and the magic bytes."""
    sample_file = folders.find_data_file(spark, path)
    trailer = folders.read_bytes(spark, sample_file, last=8) if sample_file else b""
    if not trailer.endswith(b"PAR1"):
        return None
    footer = folders.read_bytes(
        spark, sample_file, last=int.from_bytes(trailer[:4], "little") + len(trailer)
    )
    return pq.read_metadata(pa.BufferReader(footer)).schema


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
