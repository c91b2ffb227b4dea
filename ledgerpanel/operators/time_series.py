"""Operators for processing many quarterly time series at once.

They take the output of :func:`~ledgerpanel.operators.series.quarterly_points`, in which a series has at most one row
per quarter. Each window partition is therefore bounded by the number of quarters, regardless of the raw input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerpanel.functions.quarters import QUARTERS_PER_YEAR, quarter_end

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 11))
_TIE_TOLERANCE = 1e-9


def time_series_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("quarter")


def lag_by_quarters(value: Column | str, quarters: int, keys: Sequence[str]) -> Column:
    """Lag a value by calendar quarters. Unlike the row-based ``lag``, this returns null if that quarter is missing."""
    return F.max(value).over(
        time_series_window(keys).rangeBetween(-quarters, -quarters)
    )


def histories(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into time-ordered ``quarters`` and ``values`` arrays. Accepts quarterly or yearly rows."""
    if isinstance(points.select("y").schema[0].dataType, ArrayType):
        return _merge_yearly_histories(points, keys)
    collected = points.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("quarter", "y"))).alias("points")
    )
    return collected.select(
        *keys,
        F.col("points.quarter").alias("quarters"),
        F.col("points.y").alias("values"),
    )


def _merge_yearly_histories(yearly_points: DataFrame, keys: Sequence[str]) -> DataFrame:
    def year_to_quarters(year: Column) -> Column:
        return F.sequence(year * QUARTERS_PER_YEAR, (year + 1) * QUARTERS_PER_YEAR - 1)

    # Spark sorts rows to collect them, which is only fast if the first grouping column has high cardinality.
    groups = (
        yearly_points.groupBy(F.xxhash64(*keys), *keys)
        if keys
        else yearly_points.groupBy()
    )
    collected = groups.agg(
        F.sort_array(F.collect_list(F.struct("year", "y"))).alias("years")
    )
    all_quarters = F.flatten(F.transform("years.year", year_to_quarters))
    observed_quarters = F.filter(
        all_quarters, lambda _, index: F.isnotnull(F.get("slots", index))
    )
    with_gaps = collected.withColumn("slots", F.flatten("years.y"))
    return with_gaps.select(
        *keys,
        observed_quarters.alias("quarters"),
        F.array_compact("slots").alias("values"),
    )


def hold_out(points: DataFrame, keys: Sequence[str], quarters: int) -> DataFrame:
    """Flag each series' final quarters with ``is_test`` and add ``last_known``, its latest training value."""
    window = Window.partitionBy(*keys)
    is_test = F.col("quarter") > F.max("quarter").over(window) - quarters
    last_known = F.max_by("y", F.when(~F.col("is_test"), F.col("quarter"))).over(window)
    return points.withColumn("is_test", is_test).withColumn("last_known", last_known)


def fill_forward(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill missing quarters up to each series' last observation, with the value's age in ``quarters_stale``."""
    return (
        points.withColumn(
            "gap",
            F.lead("quarter").over(time_series_window(keys)) - F.col("quarter") - 1,
        )
        .withColumn(
            "quarters_stale", F.explode(F.sequence(F.lit(0), F.zeroifnull("gap")))
        )
        .select(
            *keys,
            quarter_end(F.col("quarter") + F.col("quarters_stale")).alias("ds"),
            "y",
            "quarters_stale",
        )
    )


def rolling_statistics(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quarterly and year-on-year changes, and the trailing four-quarter count, mean and standard deviation."""
    trailing_year = time_series_window(keys).rangeBetween(
        1 - QUARTERS_PER_YEAR, Window.currentRow
    )
    return points.select(
        *keys,
        quarter_end("quarter").alias("ds"),
        "y",
        (F.col("y") - lag_by_quarters("y", 1, keys)).alias("change_quarter"),
        (F.col("y") - lag_by_quarters("y", QUARTERS_PER_YEAR, keys)).alias(
            "change_year"
        ),
        F.count("y").over(trailing_year).alias("n_year"),
        F.avg("y").over(trailing_year).alias("mean_year"),
        F.stddev_samp("y").over(trailing_year).alias("std_year"),
    )


def naive_forecast_scores(
    points: DataFrame, keys: Sequence[str], holdout: int = QUARTERS_PER_YEAR
) -> DataFrame:
    """Score a naive forecast of each series' last ``holdout`` quarters by mean absolute scaled error (MASE).

    The scale is the mean absolute year-on-year change before the holdout. MASE is null if the scale is null or zero.
    """
    is_test = F.col("is_test")
    return (
        hold_out(
            points.withColumn(
                "year_ago", lag_by_quarters("y", QUARTERS_PER_YEAR, keys)
            ),
            keys,
            holdout,
        )
        .groupBy(*keys)
        .agg(
            F.count_if(~is_test).alias("n_train"),
            F.count_if(is_test).alias("n_test"),
            F.max("last_known").alias("forecast"),
            F.avg(F.when(is_test, F.abs(F.col("y") - F.col("last_known")))).alias(
                "mae"
            ),
            F.avg(F.when(~is_test, F.abs(F.col("y") - F.col("year_ago")))).alias(
                "scale"
            ),
        )
        .where(F.col("n_train") > 0)
        .withColumn("mase", F.try_divide("mae", "scale"))
    )


def autoregression(
    points: DataFrame, keys: Sequence[str], min_pairs: int = 8
) -> DataFrame:
    """Fit an AR(1) model to each series and forecast the quarter after its last observation."""
    return (
        points.withColumn("previous", lag_by_quarters("y", 1, keys))
        .groupBy(*keys)
        .agg(
            F.count("previous").alias("n_pairs"),
            F.regr_intercept("y", "previous").alias("intercept"),
            F.regr_slope("y", "previous").alias("slope"),
            quarter_end(F.max("quarter") + 1).alias("forecast_ds"),
            F.max_by("y", "quarter").alias("last"),
            (F.min("previous") < F.max("previous")).alias("varies"),
        )
        .where((F.col("n_pairs") >= min_pairs) & F.col("varies"))
        .withColumn("forecast", F.col("intercept") + F.col("slope") * F.col("last"))
        .drop("last", "varies")
    )


def exponential_smoothing(
    points: DataFrame,
    keys: Sequence[str],
    weights: Sequence[float] = SMOOTHING_WEIGHTS,
    min_points: int = 8,
) -> DataFrame:
    """Smooth each series with the weight that minimises one-step MSE, choosing the smallest weight on near ties."""
    mse_threshold = F.array_min("fits.mse") * (1 + _TIE_TOLERANCE)
    return (
        histories(points, keys)
        .withColumn("n_points", F.size("values").cast("long"))
        .where(F.col("n_points") >= min_points)
        .withColumn(
            "fits",
            F.transform(
                F.lit(sorted(weights)), lambda alpha: _smooth(F.col("values"), alpha)
            ),
        )
        .withColumn(
            "best", F.filter("fits", lambda fit: fit["mse"] <= mse_threshold)[0]
        )
        .select(*keys, "n_points", "best.*")
    )


def _smooth(values: Column, alpha: Column) -> Column:
    """Apply simple exponential smoothing to an array, returning alpha, the one-step MSE and the final level."""

    def make_state(level: Column, squared_error: Column) -> Column:
        return F.struct(level.alias("level"), squared_error.alias("squared_error"))

    def update(acc: Column, value: Column) -> Column:
        error = value - acc["level"]
        return make_state(
            acc["level"] + alpha * error, acc["squared_error"] + error * error
        )

    def finish(acc: Column) -> Column:
        mse = acc["squared_error"] / (F.size(values) - 1)
        return F.struct(
            alpha.alias("alpha"), mse.alias("mse"), acc["level"].alias("forecast")
        )

    return F.aggregate(values, make_state(values[0], F.lit(0.0)), update, finish)
