"""MLlib models trained across all banks: a liquidity forecast, a capital shortfall classifier, and peer clustering."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import clip, is_finite, sample_std
from ledgerpanel.functions.quarters import (
    QUARTERS_PER_YEAR,
    first_quarter_of,
    quarter_end,
    quarter_index,
)
from ledgerpanel.functions.ratios import DENOMINATOR_FLOOR, LEVERAGE_CAP, LIQUIDITY
from ledgerpanel.operators.ranking import running_sum
from ledgerpanel.operators.series import drop_null_keys, quarterly_points
from ledgerpanel.operators.time_series import time_series_window, lag_by_quarters
from ledgerpanel.plans.ratios import build_ratio_series
from ledgerpanel.schemas import FILING_KEY
from ledgerpanel.workspace import map_concurrently, materialize

# Equity-to-assets thresholds. Below MIN_CAPITAL, leverage exceeds its cap; below THIN_CAPITAL, risk rises more steeply.
MIN_CAPITAL = 1 / LEVERAGE_CAP
THIN_CAPITAL = 3 * MIN_CAPITAL

# Minimal L2 regularisation to keep the fit well defined when features are collinear or the classes are separable.
_RIDGE = 1e-5


@dataclass(frozen=True)
class Evaluation:
    """Test-period predictions and a single row of evaluation metrics."""

    predictions: DataFrame
    measures: DataFrame


def pooled_liquidity_forecast(panel: DataFrame, test_from: int = 2011) -> Evaluation:
    """Forecast each bank's next-quarter liquidity with a pooled regression fitted on data before year ``test_from``.

    The model learns reversion to the bank's own recent and long-run means, plus seasonality. With no training data,
    it falls back to a no-change forecast.
    """
    in_training = F.col("quarter") < first_quarter_of(test_from)
    examples = materialize(
        _liquidity_examples(panel), as_table=True, n_train=F.count_if(in_training)
    )

    previous = _cap_liquidity("previous_y")
    season = F.col("quarter") % QUARTERS_PER_YEAR
    features = [
        F.col("recent") - previous,
        F.col("usual") - previous,
        *[
            F.when(season == quarter, F.col("recent")).otherwise(0.0)
            for quarter in range(QUARTERS_PER_YEAR)
        ],
    ]
    change = F.lit(0.0)
    if examples.metrics["n_train"]:
        training = _assemble_features(
            examples.rows.where(in_training), features, _cap_liquidity("y") - previous
        )
        change = _linear_prediction(
            LinearRegression(solver="normal", regParam=_RIDGE).fit(training), features
        )

    predictions = examples.rows.where(~in_training).select(
        "unique_id",
        quarter_end("quarter").alias("ds"),
        "y",
        "previous_y",
        F.greatest(previous + change, F.lit(0.0)).alias("forecast"),
    )
    metrics = predictions.agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs(F.col("y") - F.col("forecast"))).alias("mae"),
        F.avg(F.abs(F.col("y") - F.col("previous_y"))).alias("no_change_mae"),
    )
    return Evaluation(predictions, metrics)


def capital_shortfall_classifier(panel: DataFrame, test_from: int = 2011) -> Evaluation:
    """Estimate the probability that an adequately capitalised bank falls below 2% capital within a year.

    Fits a logistic regression on the level and recent decline of capital. Training ends a year before ``test_from`` to
    prevent label leakage from the test period. If the training data has only one class, its label is used as the score.
    """
    in_training = F.col("quarter") < first_quarter_of(test_from - 1)
    label = F.col("shortfall").cast("double")
    examples = materialize(
        _capital_examples(panel),
        as_table=True,
        base_rate=F.avg(F.when(in_training, label)),
    )
    base_rate = examples.metrics["base_rate"] or 0.0

    log_capital = F.col("level")
    features = [
        log_capital,
        clip(log_capital - math.log(THIN_CAPITAL), upper=0.0),
        clip(F.zeroifnull(log_capital - F.col("last_level")), -1.0, 0.0),
        clip(F.zeroifnull(log_capital - F.col("peak_level")), -1.0, 0.0),
    ]
    score = F.lit(base_rate)
    if 0 < base_rate < 1:
        training = _assemble_features(examples.rows.where(in_training), features, label)
        log_odds = _linear_prediction(
            LogisticRegression(regParam=_RIDGE, tol=1e-4).fit(training), features
        )
        score = 1 / (1 + F.exp(-log_odds))

    predictions = examples.rows.where(
        F.col("quarter") >= first_quarter_of(test_from)
    ).select(
        "rssdid",
        quarter_end("quarter").alias("quarter_end"),
        "capital",
        "shortfall",
        score.alias("score"),
    )
    return Evaluation(
        predictions, classifier_metrics(predictions, "shortfall", "score", base_rate)
    )


def classifier_metrics(
    predictions: DataFrame, label_col: str, score_col: str, base_rate: float
) -> DataFrame:
    """Compute the exact ROC AUC, the mean squared error, and the baseline MSE of always predicting ``base_rate``."""
    by_score = predictions.groupBy(score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    n_test = F.sum(positives + negatives)

    def mean_squared_error(estimate: Column) -> Column:
        return F.try_divide(
            F.sum(positives * (1 - estimate) ** 2 + negatives * estimate**2), n_test
        )

    negatives_below = F.col("running_total") - negatives / 2
    return running_sum(by_score, "negatives", [score_col]).agg(
        F.zeroifnull(n_test).alias("n_test"),
        F.try_divide(
            F.sum(positives * negatives_below), F.sum(positives * F.col("grand_total"))
        ).alias("auc"),
        mean_squared_error(F.col(score_col)).alias("mse"),
        mean_squared_error(F.lit(base_rate)).alias("base_rate_mse"),
    )


def bank_peer_clusters(
    panel: DataFrame, n_clusters: int = 4, n_restarts: int = 3
) -> DataFrame:
    """Cluster banks by k-means on standardised mean size, capital and liquidity, keeping the lowest-cost restart."""
    features = _bank_features(panel)
    moments = {
        name: F.struct(F.avg(name), sample_std(name))
        for name in features.columns
        if name != "rssdid"
    }
    banks = materialize(features, as_table=True, **moments)
    standardised = [
        (F.col(name) - mean) / std if std else F.lit(0.0)
        for name, (mean, std) in banks.metrics.items()
    ]
    feature_array = F.array(*standardised)

    # MLlib's k-means fails when asked for more clusters than there are distinct points.
    k = len(banks.rows.select(feature_array).distinct().take(n_clusters))
    if k < 2:
        return banks.rows.withColumn("cluster", F.lit(0))
    points = banks.rows.withColumn("features", array_to_vector(feature_array))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
        ).fit(points)

    models = map_concurrently(panel.sparkSession, fit, range(n_restarts))
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def _cap_liquidity(liquidity_col: str) -> Column:
    """Cap liquidity at 1. Cash above assets is a reporting error, and a single such outlier could skew the fit."""
    return clip(liquidity_col, upper=1.0)


def _liquidity_examples(panel: DataFrame) -> DataFrame:
    """Return bank-quarters with a previous-quarter value, adding trailing-year and expanding means of prior quarters."""
    keys = ["unique_id"]
    mean = F.avg(_cap_liquidity("y"))
    window_columns = {
        "previous_y": lag_by_quarters("y", 1, keys),
        "recent": mean.over(
            time_series_window(keys).rangeBetween(-QUARTERS_PER_YEAR, -1)
        ),
        "usual": mean.over(
            time_series_window(keys).rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    points = quarterly_points(build_ratio_series(panel, "rssdid", LIQUIDITY), keys)
    return points.withColumns(window_columns).where(F.isnotnull("previous_y"))


def _capital_examples(panel: DataFrame) -> DataFrame:
    """Return bank-quarters with adequate capital and a known label, adding current and past log capital.

    The label uses each quarter's minimum capital. ``level`` is the mean over all of the quarter's filings, so it is
    robust to one bad filing among many.
    """
    capital = F.col("equity") / F.col("assets")
    bank_window = time_series_window(["rssdid"])
    window_columns = {
        "last_level": F.lag("level").over(bank_window),
        "peak_level": F.max("level").over(
            bank_window.rangeBetween(-QUARTERS_PER_YEAR, -1)
        ),
        "shortfall": F.min("capital").over(
            bank_window.rangeBetween(1, QUARTERS_PER_YEAR)
        )
        < MIN_CAPITAL,
    }
    return (
        drop_null_keys(panel, FILING_KEY)
        .where(
            is_finite("equity")
            & is_finite("assets")
            & (F.col("assets") > DENOMINATOR_FLOOR)
        )
        .groupBy("rssdid", quarter_index("date").alias("quarter"))
        .agg(
            F.min(capital).alias("capital"),
            F.avg(F.log(clip(capital, MIN_CAPITAL, 1.0))).alias("level"),
        )
        .withColumns(window_columns)
        .where((F.col("capital") >= MIN_CAPITAL) & F.isnotnull("shortfall"))
    )


def _bank_features(panel: DataFrame) -> DataFrame:
    """Average log assets, capital and liquidity per bank, over filings with equity and cash between zero and assets."""
    assets = F.col("assets")
    equity = F.col("equity")
    cash = F.col("cash")
    is_valid = (
        is_finite(assets)
        & (equity > DENOMINATOR_FLOOR)
        & (equity <= assets)
        & cash.between(0, assets)
    )
    return (
        panel.where(F.isnotnull("rssdid") & is_valid)
        .groupBy("rssdid")
        .agg(
            F.avg(F.log(assets)).alias("log_assets"),
            F.avg(equity / assets).alias("capital"),
            F.avg(cash / assets).alias("liquidity"),
        )
    )


def _assemble_features(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    return examples.select(
        array_to_vector(F.array(*features)).alias("features"), label.alias("label")
    )


def _linear_prediction(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Convert a fitted linear model to a column expression, so scoring runs in whole-stage codegen."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
