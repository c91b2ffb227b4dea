"""Holding company and ownership queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.plans import holdings, ownership
from ledgerpanel.queries import inputs


def holding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate balance sheets per holding company and date."""
    return holdings.holding_totals(inputs.panel(spark, data_dir))


def holding_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asset concentration across holding companies for each date."""
    return holdings.holding_concentration(inputs.panel(spark, data_dir))


def holding_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each holding company's quarterly asset change into organic growth, acquisitions, sales, entries, exits."""
    return holdings.holding_growth_sources(inputs.panel(spark, data_dir))


def largest_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten holding companies by assets for each date, with their leverage and liquidity."""
    return holdings.largest_holdings(inputs.panel(spark, data_dir))


def bank_versus_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bank's leverage with that of its holding company."""
    return holdings.bank_versus_parent(inputs.panel(spark, data_dir))


def ownership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bank's ownership history from the parent IDs in its filings."""
    return ownership.build_ownership_spells(inputs.panel(spark, data_dir))


def ownership_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group banks into connected components linked by current or former holding companies."""
    return ownership.find_ownership_families(inputs.panel(spark, data_dir))


def holding_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each holding company's acquisition chain to its final successor."""
    return ownership.find_holding_successors(inputs.panel(spark, data_dir))
