"""Queries for size cohorts, the two cohort leverage datasets, and related bank size analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.plans import builds, cohorts, size_studies
from ledgerpanel.queries import inputs
from ledgerpanel.sources.datasets import write_series


def ew_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank banks by initial assets and assign quartiles with roughly equal bank counts."""
    return cohorts.ew_cohorts(inputs.panel(spark, data_dir))


def vw_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket banks by cumulative initial assets into quartiles with roughly equal total assets."""
    return cohorts.vw_cohorts(inputs.panel(spark, data_dir))


def approx_size_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign equal-count quartiles using approximate quantiles instead of ranking."""
    return cohorts.approx_ew_cohorts(inputs.panel(spark, data_dir))


def cohort_bank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank count and the range of initial assets for each cohort."""
    return cohorts.cohort_bank_counts(
        cohorts.assign_cohorts(inputs.panel(spark, data_dir))
    )


def attach_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid filing to its bank's equal-weighted and value-weighted cohorts."""
    panel = inputs.panel(spark, data_dir)
    with_cohorts = cohorts.attach_cohorts(
        cohorts.valid_observations(panel), cohorts.assign_cohorts(panel)
    )
    return with_cohorts.select(
        "rssdid", "date", "assets", "leverage", "ew_quartile", "vw_quartile"
    )


def ew_cohort_leverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write mean leverage per equal-count quartile and date."""
    series = cohorts.ew_cohort_leverage(inputs.panel(spark, data_dir))
    return write_series(
        series, f"{inputs.resolve_output_dir(spark, out_dir)}/ew_cohort_leverage"
    )


def vw_cohort_leverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write asset-weighted leverage per equal-assets quartile and date."""
    series = cohorts.vw_cohort_leverage(inputs.panel(spark, data_dir))
    return write_series(
        series, f"{inputs.resolve_output_dir(spark, out_dir)}/vw_cohort_leverage"
    )


def build_cohort_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both cohort datasets in one run, with a report of bank counts per cohort."""
    return builds.build_cohort_datasets(
        inputs.panel(spark, data_dir), inputs.resolve_output_dir(spark, out_dir)
    )


def cohort_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cash liquidity per cohort and date for both weighting schemes."""
    return size_studies.compute_cohort_liquidity(inputs.panel(spark, data_dir))


def holding_cohort_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leverage per size cohort and date for consolidated holding companies."""
    return size_studies.compute_holding_cohort_leverage(inputs.panel(spark, data_dir))


def cohort_asset_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's share of total assets on each date."""
    return size_studies.compute_cohort_asset_shares(inputs.panel(spark, data_dir))


def cohort_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate banks by their initial and final size quartiles."""
    return size_studies.compute_cohort_migration(inputs.panel(spark, data_dir))


def rebalanced_decile_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leverage per size decile, rebalancing the deciles on each date."""
    return size_studies.compute_rebalanced_decile_leverage(
        inputs.panel(spark, data_dir)
    )
