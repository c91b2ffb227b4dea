"""Queries for system-wide banking metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.operators import sketches
from ledgerpanel.plans import ratios, system
from ledgerpanel.queries import inputs
from ledgerpanel.schemas import STRING


def system_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aggregate leverage and liquidity per date, by charter type and overall."""
    return system.compute_system_ratios(
        inputs.panel(spark, data_dir, chartertype=STRING)
    )


def bank_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filing banks, entries, exits and skipped filings per quarter."""
    return system.count_bank_entries_and_exits(inputs.panel(spark, data_dir))


def winsorized_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize bank leverage at the 1st and 99th percentiles for each date."""
    return system.winsorize_leverage(inputs.panel(spark, data_dir))


def approx_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of banks and quantiles of leverage per date, per year and overall."""
    estimates = sketches.approx_cross_section(
        ratios.bank_leverage(inputs.panel(spark, data_dir))
    )
    return estimates.withColumnRenamed("n_series", "n_banks")


def leverage_bank_and_date_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose capped leverage into bank and date fixed effects."""
    return system.fit_leverage_fixed_effects(inputs.panel(spark, data_dir))
