"""Cleaning, outlier detection and forecasting for long-format datasets of other bank measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.operators import sketches, time_series
from ledgerpanel.operators.series import quarterly_points, filter_usable_observations
from ledgerpanel.plans import series
from ledgerpanel.queries import inputs
from ledgerpanel.schemas import SERIES_KEY


def publish_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean each dataset for forecasting and write it sorted by series and date."""
    return series.publish_series(
        inputs.measure_series(spark, data_dir),
        inputs.resolve_output_dir(spark, out_dir),
    )


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers within each series using the median absolute deviation (MAD)."""
    return series.find_series_outliers(inputs.measure_series(spark, data_dir))


def approx_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dataset in one pass, with approximate quartiles and distinct series counts."""
    return sketches.approx_profile(
        filter_usable_observations(inputs.measure_series(spark, data_dir)), ["dataset"]
    )


def regular_quarterly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to quarterly frequency and forward-fill gaps."""
    return time_series.fill_forward(_load_quarterly_points(spark, data_dir), SERIES_KEY)


def series_rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add quarter-over-quarter and year-over-year changes and a trailing one-year mean and standard deviation."""
    return time_series.rolling_statistics(
        _load_quarterly_points(spark, data_dir), SERIES_KEY
    )


def naive_forecast_mase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a naive forecast on each series' last year using mean absolute scaled error (MASE)."""
    return time_series.naive_forecast_scores(
        _load_quarterly_points(spark, data_dir), SERIES_KEY
    )


def series_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each series and forecast the next quarter."""
    return time_series.autoregression(
        _load_quarterly_points(spark, data_dir), SERIES_KEY
    )


def series_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series one step ahead with simple exponential smoothing, tuning alpha on its history."""
    return time_series.exponential_smoothing(
        _load_quarterly_points(spark, data_dir), SERIES_KEY
    )


def _load_quarterly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_points(inputs.measure_series(spark, data_dir), SERIES_KEY)
