"""Summary reports and chart tables for the published datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.functions.labels import EW_LABELS, VW_LABELS
from ledgerpanel.plans import cohorts, ratios, reports
from ledgerpanel.queries import inputs
from ledgerpanel.sources.datasets import scan_datasets, write_datasets


def dataset_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ratio datasets, then return the row count and first five rows of each."""
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    write_datasets(ratios.ratio_datasets(inputs.panel(spark, data_dir)), out_dir)
    return reports.dataset_preview(scan_datasets(spark, out_dir, ratios.RATIO_DATASETS))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for both bank-level datasets."""
    return reports.series_profile(
        ratios.build_bank_level(inputs.panel(spark, data_dir)).stacked()
    )


def cross_section_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, mean, standard deviation and sample size of both bank-level datasets by date."""
    return reports.cross_section_band(
        ratios.build_bank_level(inputs.panel(spark, data_dir)).stacked()
    )


def ratio_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin histogram for each ratio dataset, with leverage capped."""
    bank_ratios, holding_ratios = ratios.run_for_both_levels(
        inputs.panel(spark, data_dir), ratios.AggregationLevel.stacked
    )
    return reports.ratio_distributions(bank_ratios + holding_ratios)


def ew_chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled, sorted chart table for equal-weighted cohort leverage."""
    return reports.build_chart_table(
        cohorts.ew_cohort_leverage(inputs.panel(spark, data_dir)), EW_LABELS
    )


def vw_chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled, sorted chart table for value-weighted cohort leverage."""
    return reports.build_chart_table(
        cohorts.vw_cohort_leverage(inputs.panel(spark, data_dir)), VW_LABELS
    )


def cohort_chart_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both cohort datasets, then read them back and write a chart table for each."""
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    write_datasets(cohorts.cohort_datasets(inputs.panel(spark, data_dir)), out_dir)
    return reports.write_chart_tables(
        scan_datasets(spark, out_dir, cohorts.COHORT_DATASETS.values()), out_dir
    )
