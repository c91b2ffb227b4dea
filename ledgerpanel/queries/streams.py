"""Queries that run each streaming job by replaying a stored table in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.queries import inputs
from ledgerpanel.schemas import CORE_PANEL_SCHEMA
from ledgerpanel.streaming.amendments import LatestAmendmentStream
from ledgerpanel.streaming.datasets import (
    BankLiquidityStream,
    CohortLeverageStream,
    HoldingLeverageStream,
)
from ledgerpanel.streaming.ingest import (
    ArchiveIngestStream,
    BankLeverageStream,
    LandingFolderStream,
)


def stream_ingest_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest downloaded archives into the stored panel."""
    job = ArchiveIngestStream(spark, inputs.resolve_output_dir(spark, out_dir))
    panel = job.replay(
        inputs.downloads(spark, data_dir),
        inputs.table_path(data_dir, "filing_archives"),
    )
    return panel.select("archive_id", *CORE_PANEL_SCHEMA.names)


def stream_landing_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest bulk archives as they arrive in the landing folder and return all stored and quarantined rows."""
    job = LandingFolderStream(spark, inputs.resolve_output_dir(spark, out_dir))
    records = job.backfill(inputs.downloads(spark, data_dir, "bulk_archives"))
    rejections = job.rejections()
    return rejections.unionByName(records, allowMissingColumns=True).select(
        *rejections.columns, *CORE_PANEL_SCHEMA.names
    )


def stream_bank_leverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append bank leverage as raw filings arrive."""
    job = BankLeverageStream(spark, inputs.resolve_output_dir(spark, out_dir))
    return job.replay(
        inputs.raw_filings(spark, data_dir), inputs.table_path(data_dir, "raw_filings")
    )


def stream_holding_leverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update holding-company leverage as subsidiary bank filings arrive."""
    job = HoldingLeverageStream(spark, inputs.resolve_output_dir(spark, out_dir))
    return job.replay(
        inputs.panel(spark, data_dir), inputs.table_path(data_dir, "bank_panel")
    )


def stream_bank_liquidity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update bank liquidity, excluding a series while it remains constant."""
    job = BankLiquidityStream(spark, inputs.resolve_output_dir(spark, out_dir))
    return job.replay(
        inputs.panel(spark, data_dir), inputs.table_path(data_dir, "bank_panel")
    )


def stream_cohort_leverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign static size cohorts, then incrementally update their leverage as filings arrive."""
    panel = inputs.panel(spark, data_dir)
    job = CohortLeverageStream(spark, inputs.resolve_output_dir(spark, out_dir))
    job.fix_cohorts(panel)
    return job.replay(panel, inputs.table_path(data_dir, "bank_panel"))


def stream_latest_amendments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of every amended filing."""
    job = LatestAmendmentStream(spark, inputs.resolve_output_dir(spark, out_dir))
    return job.replay(
        inputs.amendments(spark, data_dir),
        inputs.table_path(data_dir, "filing_amendments"),
    )
