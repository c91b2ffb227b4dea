"""Individual pipeline steps as standalone full-table queries, for tracing the lineage of a published value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.functions import buckets, codes, labels, numbers
from ledgerpanel.functions.labels import DISPLAY_NAMES, EW_LABELS
from ledgerpanel.functions.ratios import LEVERAGE, LEVERAGE_CAP, LIQUIDITY
from ledgerpanel.operators import histogram as histograms
from ledgerpanel.operators import joins, ranking, series, statistics
from ledgerpanel.plans import cohorts, ratios, reports
from ledgerpanel.queries import inputs
from ledgerpanel.schemas import (
    CODE_COLUMNS,
    CORE_PANEL_SCHEMA,
    FILING_KEY,
    MEASURE_COLUMNS,
)
from ledgerpanel.sources import datasets, panel

_SIZE_ORDER = ("initial_assets", "rssdid")


# Reading and writing


def scan_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored panel and validate its required columns."""
    return inputs.panel(spark, data_dir)


def scan_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the long-format datasets and validate their schema."""
    return inputs.measure_series(spark, data_dir)


def write_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the panel and read it back."""
    return panel.write_panel(
        inputs.panel(spark, data_dir),
        f"{inputs.resolve_output_dir(spark, out_dir)}/panel",
    )


def write_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each bank's assets as a sorted long-format dataset and read it back."""
    return datasets.write_series(
        to_series(spark, data_dir),
        f"{inputs.resolve_output_dir(spark, out_dir)}/bank_assets",
    )


# Normalising codes


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing raw codes with the sentinel value."""
    return _convert_code_columns(spark, data_dir, codes.fill_missing)


def code_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the raw codes to integers."""
    return _convert_code_columns(spark, data_dir, codes.code_to_int)


def code_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw codes to unpadded digit strings, preserving the missing-value sentinel."""
    return _convert_code_columns(
        spark, data_dir, lambda name: codes.code_to_string(name, marker=None)
    )


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw codes to unpadded digit strings, replacing the missing-value sentinel with null."""
    return _convert_code_columns(spark, data_dir, codes.code_to_string)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string with its parsed date, which is null if the string is invalid."""
    digits_df = sentinel_to_null(spark, data_dir).select(F.col("date").alias("digits"))
    return digits_df.withColumn("date", codes.parse_date("digits"))


# Cleaning ratios


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six core panel columns used to build the datasets."""
    return inputs.panel(spark, data_dir).select(*CORE_PANEL_SCHEMA.names)


def valid_leverage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings that pass the leverage validity check."""
    return series.nans_to_nulls(project(spark, data_dir).where(LEVERAGE.guard))


def valid_liquidity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings that pass the liquidity validity check."""
    return series.nans_to_nulls(project(spark, data_dir).where(LIQUIDITY.guard))


def ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leverage and liquidity for every filing, without validity checks."""
    ratio_cols = [
        numbers.nan_to_null(spec.quotient).alias(spec.name)
        for spec in (LEVERAGE, LIQUIDITY)
    ]
    return inputs.panel(spark, data_dir).select(*FILING_KEY, *ratio_cols)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unvalidated leverage, dropping rows with a null bank id, date or value."""
    return ratio(spark, data_dir).drop("liquidity").dropna()


def drop_infinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unvalidated leverage for filings with a bank id, a date and a finite value."""
    return series.drop_infinite(drop_missing(spark, data_dir), "leverage")


def sum_to_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the measures by holding company id and date, including the placeholder id."""
    return series.sum_by_key(
        inputs.panel(spark, data_dir), ["bhcid", "date"], MEASURE_COLUMNS
    )


def drop_placeholder_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the measures by holding company id and date, excluding the placeholder id."""
    return ratios.aggregate_holdings(inputs.panel(spark, data_dir))


def to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's assets in long format."""
    return series.nans_to_nulls(
        series.to_series(inputs.panel(spark, data_dir), *FILING_KEY, "assets")
    )


def drop_constant_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid bank liquidity, excluding constant series."""
    return ratios.bank_liquidity(inputs.panel(spark, data_dir))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all filing keys by bank id (as a string), then date, with nulls last."""
    return ranking.ordinal_rank(
        inputs.panel(spark, data_dir).select(*FILING_KEY), FILING_KEY
    ).drop("n_ranked")


# Assigning cohorts


def first_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and assets of each bank's first valid filing."""
    return cohorts.initial_sizes(inputs.panel(spark, data_dir))


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum initial assets across all banks."""
    return first_observation(spark, data_dir).agg(
        numbers.sum_or_zero("initial_assets").alias("initial_assets")
    )


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank banks by initial assets."""
    return ranking.ordinal_rank(
        first_observation(spark, data_dir).drop("first_date"), _SIZE_ORDER
    )


def quantile_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bank a quartile number based on its rank."""
    bucket = buckets.rank_bucket("rank", "n_ranked", len(EW_LABELS))
    return ordinal_rank(spark, data_dir).select(
        "rssdid", "rank", bucket.alias("bucket")
    )


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of initial assets in ascending order of bank size."""
    return _compute_cumulative_assets(spark, data_dir).select(
        "rssdid", "initial_assets", "running_total"
    )


def cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's running total as a share of total initial assets."""
    return _compute_cumulative_assets(spark, data_dir).select("rssdid", "running_share")


def threshold_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bank a quartile number based on its cumulative share."""
    bucket = buckets.threshold_bucket(
        "running_share", buckets.even_cuts(len(EW_LABELS))
    )
    return cumulative_share(spark, data_dir).withColumn("bucket", bucket)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count banks per equal-weighted quartile, including empty quartiles."""
    return statistics.value_counts(
        _assign_ew_quartiles(spark, data_dir), "quartile", EW_LABELS
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct value-weighted quartiles that contain at least one bank."""
    return (
        cohorts.vw_cohorts(inputs.panel(spark, data_dir)).select("quartile").distinct()
    )


def attach_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid, dated filing to its bank's equal-weighted quartile."""
    observations = cohorts.dated_observations(inputs.panel(spark, data_dir)).select(
        *FILING_KEY, "assets", "leverage"
    )
    return cohorts.attach_cohorts(observations, _assign_ew_quartiles(spark, data_dir))


def grouped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean leverage by date and equal-weighted quartile, for non-empty groups only."""
    return (
        attach_cohort(spark, data_dir)
        .groupBy("date", "quartile")
        .agg(F.avg("leverage").alias("leverage"))
    )


def complete_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean leverage with a row for all four equal-weighted quartiles on every date."""
    return joins.complete_grid(
        grouped_mean(spark, data_dir), ["date"], "quartile", EW_LABELS
    )


def weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asset-weighted mean leverage by date and equal-weighted quartile."""
    grouped = attach_cohort(spark, data_dir).groupBy("date", "quartile")
    return grouped.agg(numbers.weighted_mean("leverage", "assets").alias("leverage"))


def map_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each bank's quartile to its chart label."""
    label = labels.map_labels("quartile", dict(zip(EW_LABELS, DISPLAY_NAMES)))
    return _assign_ew_quartiles(spark, data_dir).withColumn("label", label)


def label_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each bank's quartile to its position in the chart legend."""
    return _assign_ew_quartiles(spark, data_dir).withColumn(
        "sort_order", labels.label_position("quartile", EW_LABELS)
    )


def sort_by_label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the quartile means by legend order, then date."""
    means = grouped_mean(spark, data_dir).withColumn(
        "sort_order", labels.label_position("quartile", EW_LABELS)
    )
    return ranking.ordinal_rank(means, ["sort_order", "date"]).drop("n_ranked")


# Summarising bank leverage


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of bank leverage in published sort order."""
    return reports.head(_leverage(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the bank leverage dataset."""
    leverage = _leverage(spark, data_dir)
    return leverage.agg(
        F.count("*").alias("n_rows"), F.lit(len(leverage.columns)).alias("n_columns")
    )


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of banks in the bank leverage dataset."""
    return _leverage(spark, data_dir).agg(
        F.count_distinct("unique_id").alias("n_series")
    )


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates in the bank leverage dataset."""
    return _leverage(spark, data_dir).agg(*statistics.date_range())


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of bank leverage."""
    return statistics.describe(_leverage(spark, data_dir), "y")


def describe_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of bank leverage per calendar year."""
    return statistics.describe(
        _leverage(spark, data_dir).withColumn("year", F.year("ds")), "y", ["year"]
    )


def cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median, mean, standard deviation and count of bank leverage per date."""
    return statistics.cross_section(_leverage(spark, data_dir))


def dispersion_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median bank leverage plus and minus one standard deviation per date."""
    band_df = statistics.with_dispersion_band(cross_section(spark, data_dir))
    return band_df.select("ds", "band_low", "median", "band_high")


def clip_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip bank leverage to the upper bound used for its histogram."""
    return _leverage(spark, data_dir).withColumn(
        "y", numbers.clip("y", upper=LEVERAGE_CAP)
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin histogram of capped bank leverage."""
    return histograms.histogram(clip_upper(spark, data_dir), "y")


def histogram_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin histogram of capped bank leverage per calendar year."""
    return histograms.histogram(
        clip_upper(spark, data_dir).withColumn("year", F.year("ds")), "y", "year"
    )


def _convert_code_columns(
    spark: SparkSession, data_dir: str, convert: Callable[[str], Column]
) -> DataFrame:
    return inputs.raw_filings(spark, data_dir).select(
        *[convert(name).alias(name) for name in CODE_COLUMNS]
    )


def _compute_cumulative_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.running_sum(
        first_observation(spark, data_dir), "initial_assets", _SIZE_ORDER
    )


def _assign_ew_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.ew_cohorts(inputs.panel(spark, data_dir)).select(
        "rssdid", "quartile"
    )


def _leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratios.bank_leverage(inputs.panel(spark, data_dir))
