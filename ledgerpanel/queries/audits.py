"""Data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.plans import audits
from ledgerpanel.plans.ingest import FILING_RULES
from ledgerpanel.queries import inputs


def raw_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each code column that ingestion would set to null, truncate or reject."""
    return FILING_RULES.audit(inputs.raw_filings(spark, data_dir))


def duplicate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate filings by bank and date, distinguishing exact duplicates from conflicting versions."""
    return audits.duplicate_filings(inputs.panel(spark, data_dir))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filers and missing values on each report date."""
    return audits.panel_coverage(inputs.panel(spark, data_dir))


def validate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data-quality issues in each dataset that would break a quarterly forecast."""
    return audits.validate_series(inputs.measure_series(spark, data_dir))
