"""Model fitting queries. Models with a test period write and log their evaluation metrics as a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.plans import models, series
from ledgerpanel.plans.ratios import ratio_datasets
from ledgerpanel.queries import inputs
from ledgerpanel.sources.datasets import write_report


def pooled_liquidity_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast next-quarter liquidity from 2011 onwards, using a pooled model trained on earlier years."""
    evaluation = models.pooled_liquidity_forecast(inputs.panel(spark, data_dir))
    write_report(
        evaluation.measures,
        f"{inputs.resolve_output_dir(spark, out_dir)}/reports/liquidity_forecast",
    )
    return evaluation.predictions


def capital_shortfall_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each bank's capital ratio falls below 2% within a year, from 2011 onwards."""
    evaluation = models.capital_shortfall_classifier(inputs.panel(spark, data_dir))
    write_report(
        evaluation.measures,
        f"{inputs.resolve_output_dir(spark, out_dir)}/reports/capital_shortfall",
    )
    return evaluation.predictions


def bank_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster banks into four peer groups by size, capital and liquidity."""
    return models.bank_peer_clusters(inputs.panel(spark, data_dir))


def auto_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a trend and seasonal model per ratio series and forecast eight quarters with prediction intervals."""
    return series.forecast_ratios(ratio_datasets(inputs.panel(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the automatic forecasts on each series' last eight quarters against a naive baseline."""
    return series.backtest_ratio_forecasts(
        ratio_datasets(inputs.panel(spark, data_dir))
    )


def rolling_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rolling-origin backtest of the automatic forecasts, with a cutoff at the end of every fifth year."""
    return series.backtest_ratio_forecasts(
        ratio_datasets(inputs.panel(spark, data_dir)), rolling=True
    )
