"""I/O for published datasets: plain Parquet folders of ``(unique_id, ds, y)``, globally sorted in file name order."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.operators.joins import union_with_label
from ledgerpanel.operators.ranking import sort_rows
from ledgerpanel.schemas import SERIES_SCHEMA, require_schema
from ledgerpanel.sources.parquet import read_parquet, replace_parquet
from ledgerpanel.workspace import map_concurrently

log = logging.getLogger(__name__)

SERIES_ORDER = ("unique_id", "ds")

# Dataset names that are safe as folder names on every file system. Others are stored under their SHA-256 hash.
_SAFE_NAME_PATTERN = r"\A[a-z0-9][a-z0-9_.-]{0,99}\z"


def write_series(series: DataFrame, path: str) -> DataFrame:
    """Overwrite a dataset, sorted by id (as a string), then date, and return the written rows."""
    series = require_schema(series, SERIES_SCHEMA, "the dataset").select(
        *SERIES_SCHEMA.names
    )
    return replace_parquet(sort_rows(series, SERIES_ORDER), path)


def write_datasets(datasets: Mapping[str, DataFrame], folder: str) -> None:
    """Write datasets concurrently, each to ``<folder>/<name>``."""
    spark = next(iter(datasets.values())).sparkSession
    map_concurrently(
        spark, lambda name: write_series(datasets[name], f"{folder}/{name}"), datasets
    )


def write_report(report: DataFrame, path: str) -> None:
    """Collect a small, fixed-size report to the driver, then write and log it."""
    table = report.toArrow()
    replace_parquet(report.sparkSession.createDataFrame(table).coalesce(1), path)
    log.info("%s\n%s", path, table.to_pandas().to_string(index=False))


def scan_series(spark: SparkSession, path: str) -> DataFrame:
    """Read a long-format table, raising if ``unique_id``, ``ds`` or ``y`` is missing or has an incompatible type."""
    return require_schema(
        read_parquet(spark, path, day_column="ds"),
        SERIES_SCHEMA,
        f"the dataset at {path}",
    )


def scan_datasets(
    spark: SparkSession, folder: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Read and validate the named datasets from an output folder."""
    return map_concurrently(
        spark,
        lambda name: scan_series(spark, f"{folder}/{name}").select(
            *SERIES_SCHEMA.names
        ),
        names,
    )


def read_and_union_datasets(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> DataFrame:
    """Read and union the datasets just written by a pipeline run, labelling rows with a ``dataset`` column."""
    return union_with_label(
        {
            name: spark.read.schema(SERIES_SCHEMA).parquet(f"{folder}/{name}")
            for name in names
        }
    )


def write_by_dataset(df: DataFrame, folder: str, sort_column: str) -> DataFrame:
    """Overwrite ``folder`` with one Parquet partition per value of ``dataset``, each sorted by ``sort_column``.

    Partitions are written to ``name=<dataset>``. The ``dataset`` column is also kept in the files, so the
    original name is preserved even when the partition value is hashed.
    """
    partition_value = F.when(
        F.col("dataset").rlike(_SAFE_NAME_PATTERN), F.col("dataset")
    ).otherwise(F.sha2("dataset", 256))
    sorted_df = df.withColumn("name", partition_value).orderBy("name", sort_column)
    return replace_parquet(sorted_df, folder, partition_by=["name"]).drop("name")
