"""Readers for the input tables in a data directory, with schema validation on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from ledgerpanel.schemas import (
    AMENDMENT_SCHEMA,
    CORE_PANEL_SCHEMA,
    DOWNLOAD_SCHEMA,
    SERIES_SCHEMA,
    STRING,
    require_schema,
    build_schema,
)
from ledgerpanel.sources.archives import land_archives
from ledgerpanel.sources.panel import scan_panel
from ledgerpanel.workspace import new_scratch_path


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def panel(spark: SparkSession, data_dir: str, **extra_columns: DataType) -> DataFrame:
    return scan_panel(
        spark,
        table_path(data_dir, "bank_panel"),
        build_schema(*CORE_PANEL_SCHEMA, **extra_columns),
    )


def raw_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "raw_filings"))


def downloads(
    spark: SparkSession, data_dir: str, table_name: str = "filing_archives"
) -> DataFrame:
    return _read_validated(spark, table_path(data_dir, table_name), DOWNLOAD_SCHEMA)


def amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_validated(
        spark, table_path(data_dir, "filing_amendments"), AMENDMENT_SCHEMA
    )


def measure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_validated(
        spark,
        table_path(data_dir, "measure_series"),
        build_schema(*SERIES_SCHEMA, dataset=STRING),
    )


def write_landing_files(
    spark: SparkSession, data_dir: str, table_name: str = "filing_archives"
) -> str:
    """Write a downloads table as files for the archive jobs to read, and return the landing directory."""
    landing_dir = new_scratch_path(spark, "landing")
    land_archives(downloads(spark, data_dir, table_name), landing_dir)
    return landing_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_scratch_path(spark, "output")


def _read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return require_schema(spark.read.parquet(path), schema, path)
