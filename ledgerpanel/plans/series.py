"""Jobs on long-format datasets of ``(dataset, unique_id, ds, y)``: publishing, outlier detection and forecasting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.ratios import LEVERAGE
from ledgerpanel.operators import forecasting
from ledgerpanel.operators.joins import union_with_label
from ledgerpanel.operators.quantiles import with_median_and_mad
from ledgerpanel.operators.ranking import rank_within
from ledgerpanel.operators.series import (
    drop_constant_series,
    quarterly_points,
    filter_usable_observations,
)
from ledgerpanel.schemas import SERIES_SCHEMA, SERIES_KEY
from ledgerpanel.sources.datasets import write_by_dataset

# Scaling constant and recommended threshold for the Iglewicz-Hoaglin modified z-score.
MAD_TO_SIGMA = 0.6745
OUTLIER_THRESHOLD = 3.5


def publish_series(series: DataFrame, out_dir: str) -> DataFrame:
    """Clean datasets for forecasting, add row numbers, write each under ``out_dir/series`` and return them."""
    cleaned = drop_constant_series(
        filter_usable_observations(series).select("dataset", *SERIES_SCHEMA.names),
        SERIES_KEY,
    )
    numbered = rank_within(cleaned, ["dataset"], SERIES_SCHEMA.names).withColumnRenamed(
        "rank", "row_no"
    )
    return write_by_dataset(
        numbered.select("dataset", "row_no", *SERIES_SCHEMA.names),
        f"{out_dir}/series",
        "row_no",
    )


def find_series_outliers(
    series: DataFrame, threshold: float = OUTLIER_THRESHOLD, min_rows: int = 8
) -> DataFrame:
    """Find outliers within each series by modified z-score, based on the median absolute deviation (MAD)."""
    with_stats = with_median_and_mad(
        filter_usable_observations(series).select("dataset", *SERIES_SCHEMA.names),
        "y",
        SERIES_KEY,
    )
    scored = with_stats.withColumn(
        "score", F.try_divide(MAD_TO_SIGMA * (F.col("y") - F.col("median")), "mad")
    )
    return scored.where(
        (F.col("n_rows") >= min_rows) & (F.abs("score") > threshold)
    ).drop("n_rows")


def forecast_ratios(datasets: Mapping[str, DataFrame], horizon: int = 8) -> DataFrame:
    """Forecast every series of the ratio datasets, with prediction intervals calibrated per dataset."""
    return forecasting.auto_forecast(
        _union_quarterly_points(datasets),
        SERIES_KEY,
        horizon,
        **_get_forecast_options(),
    )


def backtest_ratio_forecasts(
    datasets: Mapping[str, DataFrame], horizon: int = 8, rolling: bool = False
) -> DataFrame:
    """Measure the error and interval coverage of :func:`forecast_ratios`, per dataset and horizon.

    The holdout is each series' last quarters or, if ``rolling``, the quarters after the end of every fifth year.
    """
    backtest_fn = forecasting.rolling_backtest if rolling else forecasting.backtest
    return backtest_fn(
        _union_quarterly_points(datasets),
        SERIES_KEY,
        ["dataset"],
        horizon,
        **_get_forecast_options(),
    )


def _union_quarterly_points(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate each dataset by quarter before the union, to avoid shuffling the dataset name with every row."""
    return union_with_label(
        {
            name: quarterly_points(df, ["unique_id"], by_year=True)
            for name, df in datasets.items()
        }
    )


def _get_forecast_options() -> dict:
    """Floor both ratios at zero. Use log scale for leverage, which varies multiplicatively, more so at low equity."""
    return {
        "floor": 0.0,
        "in_logs": F.col("dataset").endswith(LEVERAGE.name),
        "calibrate_by": ["dataset"],
    }
