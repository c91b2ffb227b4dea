"""Queries for the four ratio datasets, each written as sorted Parquet and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.plans import builds, ratios
from ledgerpanel.queries import inputs
from ledgerpanel.sources.datasets import write_series


def bank_leverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write leverage (assets / equity) for each bank."""
    series = ratios.bank_leverage(inputs.panel(spark, data_dir))
    return write_series(
        series, f"{inputs.resolve_output_dir(spark, out_dir)}/bank_leverage"
    )


def holding_leverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write leverage (total assets / total equity) for each holding company."""
    series = ratios.holding_leverage(inputs.panel(spark, data_dir))
    return write_series(
        series, f"{inputs.resolve_output_dir(spark, out_dir)}/holding_leverage"
    )


def bank_liquidity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write liquidity (cash / assets) for each bank, excluding constant series."""
    series = ratios.bank_liquidity(inputs.panel(spark, data_dir))
    return write_series(
        series, f"{inputs.resolve_output_dir(spark, out_dir)}/bank_liquidity"
    )


def holding_liquidity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write liquidity (total cash / total assets) for each holding company, excluding constant series."""
    series = ratios.holding_liquidity(inputs.panel(spark, data_dir))
    return write_series(
        series, f"{inputs.resolve_output_dir(spark, out_dir)}/holding_liquidity"
    )


def build_ratio_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all four ratio datasets in one run, with a report of the cleaning stages."""
    return builds.build_ratio_datasets(
        inputs.panel(spark, data_dir), inputs.resolve_output_dir(spark, out_dir)
    )


def constant_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the constant series excluded from the liquidity datasets."""
    return ratios.find_constant_series(inputs.panel(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each cleaning stage, per dataset."""
    return ratios.compute_cleaning_funnel(inputs.panel(spark, data_dir))
