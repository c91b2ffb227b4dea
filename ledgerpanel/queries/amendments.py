"""Jobs that merge the amendment feed, refresh published datasets and report the resulting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.plans import amendments, store
from ledgerpanel.plans.cohorts import cohort_datasets
from ledgerpanel.plans.ratios import ratio_datasets
from ledgerpanel.queries import inputs
from ledgerpanel.workspace import materialize


def upsert_amendments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a copy of the panel and upsert the amendments into it."""
    store_dir = inputs.resolve_output_dir(spark, out_dir)
    store.store_panel(inputs.panel(spark, data_dir), store_dir)
    return store.upsert_amendments(inputs.amendments(spark, data_dir), store_dir)


def refresh_ratio_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the ratio datasets, then replace the series affected by the amendments."""
    panel = inputs.panel(spark, data_dir)
    store_dir = inputs.resolve_output_dir(spark, out_dir)
    store.store_datasets(ratio_datasets(panel), store_dir)
    latest_amendments = materialize(
        amendments.get_latest_amendments(inputs.amendments(spark, data_dir))
    )
    return store.refresh_ratio_datasets(panel, latest_amendments, store_dir)


def refresh_cohort_leverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the cohort datasets, then rewrite the observations changed by the amendments."""
    panel = inputs.panel(spark, data_dir)
    store_dir = inputs.resolve_output_dir(spark, out_dir)
    store.store_datasets(cohort_datasets(panel), store_dir)
    latest_amendments = materialize(
        amendments.get_latest_amendments(inputs.amendments(spark, data_dir))
    )
    return store.refresh_cohort_datasets(panel, latest_amendments, store_dir)


def cohort_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the banks that the amendments reassign to a different fixed cohort."""
    return amendments.cohort_reassignments(
        inputs.panel(spark, data_dir), inputs.amendments(spark, data_dir)
    )


def holding_leverage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holding-company leverage observations that the amendments add, remove or change."""
    return amendments.holding_leverage_revisions(
        inputs.panel(spark, data_dir), inputs.amendments(spark, data_dir)
    )


def point_in_time_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute system leverage as of 90, 180 and 365 days after each report date."""
    return amendments.point_in_time_leverage(
        inputs.panel(spark, data_dir), inputs.amendments(spark, data_dir)
    )
