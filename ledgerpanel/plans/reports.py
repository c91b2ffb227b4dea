"""Tables that describe the published datasets: previews, profiles, bands, histograms and chart data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpanel.functions.labels import (
    DISPLAY_NAMES,
    SCHEME_LABELS,
    label_position,
    map_labels,
)
from ledgerpanel.functions.numbers import clip
from ledgerpanel.functions.ratios import LEVERAGE, LEVERAGE_CAP
from ledgerpanel.operators import statistics
from ledgerpanel.operators.histogram import histogram
from ledgerpanel.operators.joins import complete_grid, union_with_label, union_all
from ledgerpanel.operators.series import StackedDatasets
from ledgerpanel.plans.cohorts import COHORT_DATASETS
from ledgerpanel.plans.ratios import RATIO_DATASETS
from ledgerpanel.schemas import SERIES_SCHEMA
from ledgerpanel.sources.datasets import scan_datasets
from ledgerpanel.sources.parquet import replace_parquet
from ledgerpanel.workspace import run_concurrently

Datasets = Mapping[str, DataFrame]


def head(series: DataFrame, n_rows: int = 5) -> DataFrame:
    """The first rows in published order. Each task keeps only its own best, so nothing is sorted in full."""
    return series.orderBy(*SERIES_SCHEMA.names).limit(n_rows)


def dataset_preview(datasets: Datasets, n_rows: int = 5) -> DataFrame:
    """The first rows of each dataset, numbered, beside the size of the whole dataset."""
    heads = union_with_label(
        {name: head(series, n_rows) for name, series in datasets.items()}
    )
    sizes = (
        union_with_label(datasets).groupBy("dataset").agg(F.count("*").alias("n_rows"))
    )
    row_no = (
        F.row_number()
        .over(Window.partitionBy("dataset").orderBy(*SERIES_SCHEMA.names))
        .cast("long")
    )
    return heads.select("dataset", row_no.alias("row_no"), *SERIES_SCHEMA.names).join(
        sizes, "dataset"
    )


def series_profile(datasets: Datasets | StackedDatasets) -> DataFrame:
    """One row per dataset, empty ones included: series, rows, date range and the exact distribution of ``y``."""
    stacked = StackedDatasets.of(datasets)
    described = statistics.describe(stacked.rows, "y", ["dataset"], ranges_of=["ds"])
    profiles = stacked.extents.select("dataset", "n_series").join(described, "dataset")
    return complete_grid(profiles, [], "dataset", stacked.names).fillna(
        {"n_series": 0, "n_rows": 0}
    )


def cross_section_band(datasets: Datasets | StackedDatasets) -> DataFrame:
    """Per dataset and date: median, mean, spread and sample size, and a band of one spread around the median."""
    return statistics.with_dispersion_band(
        statistics.cross_section(StackedDatasets.of(datasets).rows, ["dataset"])
    )


def ratio_distributions(
    datasets: Datasets | StackedDatasets, bins: int = 100
) -> DataFrame:
    """A histogram per dataset. Leverage is capped first, or a few banks with almost no equity would set the scale."""
    stacked = StackedDatasets.of(datasets)
    cap = F.when(F.col("dataset").endswith(LEVERAGE.name), LEVERAGE_CAP)
    rows = stacked.rows.withColumn("y", clip("y", upper=cap))
    extremes = stacked.extents.withColumns(
        {end: clip(end, upper=cap) for end in ("low", "high")}
    )
    return histogram(rows, "y", "dataset", bins, stacked.names, extremes)


def build_chart_table(series: DataFrame, labels: Sequence[str]) -> DataFrame:
    """A cohort dataset with display ``label``, ``sort_order`` and ``row_no``. An unknown cohort id stops the job.

    The dataset has one row per cohort and report date however many banks there are, so one task numbers them.
    """
    labelled = series.withColumns(
        {
            "label": map_labels("unique_id", dict(zip(labels, DISPLAY_NAMES))),
            "sort_order": label_position("unique_id", labels),
        }
    )
    return labelled.withColumn(
        "row_no", F.row_number().over(Window.orderBy("sort_order", "ds")).cast("long")
    )


def write_chart_tables(datasets: Datasets, out_dir: str) -> DataFrame:
    """Write the table behind each cohort chart to ``out_dir/charts/<scheme>`` and return the stored rows."""
    spark = next(iter(datasets.values())).sparkSession

    def write(scheme: str) -> DataFrame:
        table = union_with_label(
            {
                scheme: build_chart_table(
                    datasets[COHORT_DATASETS[scheme]], SCHEME_LABELS[scheme]
                )
            },
            "chart",
        )
        return replace_parquet(table.orderBy("row_no"), f"{out_dir}/charts/{scheme}")

    return union_all(
        run_concurrently(spark, [partial(write, scheme) for scheme in COHORT_DATASETS])
    )


def write_reports(spark: SparkSession, out_dir: str) -> None:
    """Describe the six datasets of a finished build, in its ``reports`` and ``charts`` folders."""
    stored = scan_datasets(spark, out_dir, [*RATIO_DATASETS, *COHORT_DATASETS.values()])
    ratios = {name: stored[name] for name in RATIO_DATASETS}
    banks = {name: stored[name] for name in ("bank_leverage", "bank_liquidity")}

    def write(report: Callable[[Datasets], DataFrame], datasets: Datasets) -> None:
        replace_parquet(report(datasets), f"{out_dir}/reports/{report.__name__}")

    scopes = {
        dataset_preview: ratios,
        ratio_distributions: ratios,
        series_profile: banks,
        cross_section_band: banks,
    }
    writes = [partial(write, report, datasets) for report, datasets in scopes.items()]
    run_concurrently(spark, [*writes, partial(write_chart_tables, stored, out_dir)])
