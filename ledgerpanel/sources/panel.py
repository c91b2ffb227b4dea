"""Read and write the panel: a Parquet table with one row per bank and report date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerpanel.operators.series import nans_to_nulls, cast_numeric_to_double
from ledgerpanel.schemas import CORE_PANEL_SCHEMA, MEASURE_COLUMNS, require_schema
from ledgerpanel.sources.parquet import read_parquet, replace_parquet


def scan_panel(
    spark: SparkSession, path: str, required_schema: StructType = CORE_PANEL_SCHEMA
) -> DataFrame:
    """Read a stored panel, raising if a required column is missing or has an incompatible type.

    Also supports panels written by pandas, with measures of any numeric width. Extra columns pass through. NaN values
    are left unchanged to preserve predicate pushdown on the measure columns.
    """
    panel = cast_numeric_to_double(
        read_parquet(spark, path, day_column="date"), MEASURE_COLUMNS
    )
    return require_schema(panel, required_schema, f"the panel at {path}")


def load_core_panel(spark: SparkSession, path: str) -> DataFrame:
    """Load the six core columns used by the jobs, normalising missing values to null regardless of the writer."""
    return nans_to_nulls(scan_panel(spark, path).select(*CORE_PANEL_SCHEMA.names))


def write_panel(panel: DataFrame, path: str) -> DataFrame:
    """Overwrite the panel at ``path`` and return a DataFrame over the written files."""
    return replace_parquet(require_schema(panel, CORE_PANEL_SCHEMA, "the panel"), path)
