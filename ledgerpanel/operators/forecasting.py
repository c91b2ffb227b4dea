"""Automatic trend and seasonal forecasting and backtesting for many quarterly series.

Points are shuffled once, into one row per series. Each row is split, fitted and compared with its holdout within its
partition, so extra origins and calibration add no sort or join of the points. Forecasts and backtests also accept
points grouped by year, as :func:`~ledgerpanel.operators.series.quarterly_points` can produce, which aggregate faster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerpanel.functions.numbers import clip
from ledgerpanel.functions.quarters import quarter_end
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.operators.smoothing_models import select_and_forecast
from ledgerpanel.operators.spikes import flatten_spike_values
from ledgerpanel.operators.time_series import histories
from ledgerpanel.schemas import DOUBLE, LONG, STRING, build_schema
from ledgerpanel.settings import get_shuffle_partitions
from ledgerpanel.workspace import stage

INTERVAL_LEVELS = (80, 95)
# A point this many typical step sizes beyond both its neighbours is treated as a reporting error.
SPIKE_STEPS = 10

# Minimum number of backtest errors needed to estimate the tail quantiles that calibrate an interval.
_MIN_BACKTEST_POINTS = 40
# Series fitted together: enough to amortise NumPy's overhead, few enough for the states to stay in cache.
_SERIES_PER_BLOCK = 256
_DOUBLES = ArrayType(DOUBLE)
_FIT_SCHEMA = build_schema(
    n_points=LONG,
    n_flattened=LONG,
    model=STRING,
    freedom=LONG,
    means=_DOUBLES,
    std_errors=_DOUBLES,
)
_BOUND_SIGNS = {"lower": -1, "upper": 1}


def auto_forecast(
    points: DataFrame,
    keys: Sequence[str],
    horizon: int = 8,
    floor: float = -math.inf,
    in_logs: Column | bool = False,
    calibrate_by: Sequence[str] | None = None,
    spike_steps: float = SPIKE_STEPS,
) -> DataFrame:
    """Forecast the ``horizon`` quarters after each series' last point, selecting the best model per series.

    Candidate models cover level only, linear or damped trend, and seasonality. Gaps are skipped, not imputed.
    Forecasts and their 80% and 95% intervals are clipped at ``floor``; a single-point series gets no interval.

    ``in_logs``, a condition on the keys, selects non-negative series to fit as log(1 + y).
    ``calibrate_by`` names the groups whose intervals are widened to match backtest errors on their latest quarters.
    ``n_flattened`` counts the points adjusted by :func:`flatten_spikes`; an infinite ``spike_steps`` disables this.
    """
    last = F.element_at("quarters", -1)
    targets = F.transform(
        F.sequence(last + 1, last + horizon),
        lambda quarter: F.struct(quarter.alias("quarter")),
    )
    series = _prepare_histories(points, keys, calibrate_by).withColumn(
        "targets", targets
    )
    forecasts = _forecast(
        series, keys, horizon, floor, in_logs, calibrate_by, spike_steps
    )
    bounds = [f"{side}_{level}" for level in INTERVAL_LEVELS for side in _BOUND_SIGNS]
    return forecasts.select(
        *keys, "ds", "horizon", "model", "n_points", "n_flattened", "forecast", *bounds
    )


def backtest(
    points: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    horizon: int = 8,
    **options,
) -> DataFrame:
    """Hold out each series' last ``horizon`` quarters, forecast them, and score per ``by`` group and horizon.

    Results are pessimistic when series end for a reason, such as a bank failure. ``options`` are the same as for
    :func:`auto_forecast`.
    """
    splits = _hold_out_last(
        _prepare_histories(points, keys, options.get("calibrate_by")), horizon
    )
    return _score_forecasts(
        _forecast(splits, keys, horizon, **options), points, keys, by
    )


def rolling_backtest(
    points: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    horizon: int = 8,
    every: int = 20,
    **options,
) -> DataFrame:
    """Like :func:`backtest`, but simulate real use with calendar-aligned forecast origins ``every`` quarters apart."""
    origins = F.filter("quarters", lambda quarter: quarter % every == every - 1)
    series = _prepare_histories(points, keys, options.get("calibrate_by")).withColumn(
        "origin", F.explode(origins)
    )
    splits = _hold_out_after(series, F.col("origin"), horizon)
    if options.get("calibrate_by") is not None:
        # Calibrate per origin so that later data does not leak into earlier forecasts.
        options["calibrate_by"] = [*options["calibrate_by"], "origin"]
    return _score_forecasts(
        _forecast(splits, keys, horizon, **options), points, keys, by
    )


def flatten_spikes(
    points: DataFrame, keys: Sequence[str], steps: float = SPIKE_STEPS
) -> DataFrame:
    """Replace each isolated spike with the closer neighbouring value, so it cannot dominate a least-squares fit.

    A peak that recurs in the same quarter of an adjacent year is kept as seasonal. A level shift is kept because it has
    a neighbour at the same level. The last point is always kept, since it may be the start of a level shift.
    """

    def flatten_batch(quarters: pa.Array, values: pa.Array) -> pa.Array:
        n_points = values.value_lengths().to_numpy()
        raw_values = values.flatten().to_numpy(zero_copy_only=False)
        flattened = flatten_spike_values(
            quarters.flatten().to_numpy(), raw_values, n_points, steps
        )
        return _to_list_array(flattened, n_points)

    sorted_points = F.array_sort(
        F.collect_list(F.struct("*")),
        lambda a, b: (a["quarter"] - b["quarter"]).cast("int"),
    )
    values = F.arrow_udf(flatten_batch, _DOUBLES)(
        "points.quarter", F.col("points.y").cast(_DOUBLES)
    )
    series = (
        points.groupBy(*keys)
        .agg(sorted_points.alias("points"))
        .select("points", values.alias("values"))
    )
    adjusted_points = F.zip_with(
        "points",
        "values",
        lambda point, y: point.withField("y", F.coalesce(y, point["y"])),
    )
    return series.select(F.inline(adjusted_points))


def _prepare_histories(
    points: DataFrame, keys: Sequence[str], calibrate_by: Sequence[str] | None
) -> DataFrame:
    """Collect points into one row per series, staging the result if calibration will reuse it."""
    # Use a multiple of the core count. A few leftover partitions would add a whole wave of tasks to each fit.
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    n_partitions = get_shuffle_partitions(points.sparkSession) // n_cores * n_cores
    # Repartition first: map-side aggregation would build lists of about one point, costing more than the raw points.
    series = histories(
        points.repartition(n_partitions, *keys) if keys else points, keys
    )
    return series if calibrate_by is None else stage(series)


def _hold_out_last(series: DataFrame, horizon: int) -> DataFrame:
    return _hold_out_after(series, F.element_at("quarters", -1) - horizon, horizon)


def _hold_out_after(series: DataFrame, cutoff: Column, horizon: int) -> DataFrame:
    """Truncate histories at ``cutoff``, adding the final value as ``last_known`` and the holdout as ``targets``."""
    n_known = F.col("n_known")
    quarters, values = (
        F.slice(name, n_known + 1, horizon) for name in ("quarters", "values")
    )
    split_cols = {
        "quarters": F.slice("quarters", 1, n_known),
        "values": F.slice("values", 1, n_known),
        "last_known": F.element_at("values", n_known),
        "targets": F.arrays_zip(quarters.alias("quarter"), values.alias("y")),
    }
    has_history = F.element_at("quarters", 1) <= F.col("_cut")
    count = F.when(
        has_history,
        F.size(F.filter("quarters", lambda quarter: quarter <= F.col("_cut"))),
    )
    # The explode blocks predicate pushdown, which would move the filter below an earlier split and recompute it.
    counted = series.withColumn("_cut", cutoff).withColumn(
        "n_known", F.explode(F.array(count))
    )
    return counted.where(n_known > 0).withColumns(split_cols).drop("_cut", "n_known")


def _forecast(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int,
    floor: float = -math.inf,
    in_logs: Column | bool = False,
    calibrate_by: Sequence[str] | None = None,
    spike_steps: float = SPIKE_STEPS,
) -> DataFrame:
    """Forecast each history's ``targets`` as in :func:`auto_forecast`, keeping target fields and extra columns."""
    log_values = F.transform("values", lambda y: F.log1p(y))
    scaled = series.withColumn(
        "values", F.when(F.lit(in_logs), log_values).otherwise(F.col("values"))
    )
    if calibrate_by is None:
        fitted = _fit(scaled, horizon, spike_steps)
    else:
        fitted = _fit_and_calibrate(scaled, keys, horizon, spike_steps, calibrate_by)

    def back_transform(value: Column) -> Column:
        return clip(F.when(F.lit(in_logs), F.expm1(value)).otherwise(value), floor)

    bounds = {
        f"{side}_{level}": back_transform(
            F.col("mean") + sign * F.col(f"width_{level}")
        )
        for level in INTERVAL_LEVELS
        for side, sign in _BOUND_SIGNS.items()
    }
    return fitted.withColumns(
        {"ds": quarter_end("quarter"), "forecast": back_transform(F.col("mean"))}
        | bounds
    )


def _fit(series: DataFrame, horizon: int, spike_steps: float) -> DataFrame:
    """Return the forecast ``mean`` and interval half-widths ``width_<level>`` for each target within the horizon."""
    last = F.element_at("quarters", -1)
    series = series.withColumns(
        {"last_quarter": last, "span": last - F.element_at("quarters", 1) + 1}
    )
    keep_cols = [
        name for name in series.columns if name not in ("quarters", "values", "span")
    ]

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([("span", "descending")])
            for start in range(0, len(batch), _SERIES_PER_BLOCK):
                yield _forecast_block(
                    sorted_batch.slice(start, _SERIES_PER_BLOCK),
                    keep_cols,
                    horizon,
                    spike_steps,
                )

    step = F.col("horizon")
    return (
        series.mapInArrow(
            forecast_partition,
            build_schema(*[series.schema[name] for name in keep_cols], *_FIT_SCHEMA),
        )
        .select("*", F.inline("targets"))
        .withColumn("quarter", F.col("quarter").cast("int"))
        .withColumn("horizon", (F.col("quarter") - F.col("last_quarter")).cast("int"))
        .where(step <= horizon)
        .withColumns(
            {
                "mean": F.get("means", step - 1),
                "std_error": F.get("std_errors", step - 1),
            }
        )
        .withColumns(
            {
                f"width_{level}": _t_quantile(level) * F.col("std_error")
                for level in INTERVAL_LEVELS
            }
        )
        .drop("targets", "means", "std_errors")
    )


def _fit_and_calibrate(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int,
    spike_steps: float,
    by: Sequence[str],
) -> DataFrame:
    """Fit each series and widen its intervals to reach nominal coverage in a backtest on the latest known quarters."""
    holdout = _exclude_null_key_errors(
        _fit(_hold_out_last(series, horizon), horizon, spike_steps), keys
    )
    group_cols = [*by, "horizon"]
    abs_error = F.abs(F.col("y") - F.col("mean"))
    factor_exprs = [
        F.percentile_approx(
            F.try_divide(abs_error, f"width_{level}"), level / 100
        ).alias(f"stretch_{level}")
        for level in INTERVAL_LEVELS
    ]
    factors = (
        holdout.groupBy(*group_cols)
        .agg(*factor_exprs, F.count("*").alias("n"))
        .where(F.col("n") >= _MIN_BACKTEST_POINTS)
    )

    fitted = join_lookup(
        _fit(series, horizon, spike_steps), factors, group_cols, "left"
    )
    prev_width = F.lit(None)
    for level in INTERVAL_LEVELS:
        scaled_width = F.col(f"width_{level}") * F.greatest(
            f"stretch_{level}", F.lit(1.0)
        )
        fitted = fitted.withColumn(
            f"width_{level}", F.greatest(scaled_width, prev_width)
        )
        prev_width = f"width_{level}"
    return fitted


def _score_forecasts(
    forecasts: DataFrame, points: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute MAE and interval coverage on held-out points, joining any missing ``by`` columns from ``points``."""
    if missing_cols := [name for name in by if name not in forecasts.columns]:
        forecasts = forecasts.join(
            points.select(*keys, "quarter", *missing_cols), [*keys, "quarter"]
        )
    y = F.col("y")
    covered = {
        level: y.between(F.col(f"lower_{level}"), F.col(f"upper_{level}"))
        for level in INTERVAL_LEVELS
    }
    return (
        _exclude_null_key_errors(forecasts, keys)
        .groupBy(*by, "horizon")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg(F.abs(y - F.col("forecast"))).alias("mae"),
            F.avg(F.abs(y - F.col("last_known"))).alias("no_change_mae"),
            *[
                F.avg(in_interval.cast("double")).alias(f"coverage_{level}")
                for level, in_interval in covered.items()
            ],
        )
    )


def _exclude_null_key_errors(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key. They may mix unrelated series, so their errors are not meaningful."""
    return reduce(lambda df, key: df.where(F.isnotnull(key)), keys, forecasts)


def _forecast_block(
    block: pa.RecordBatch, keep_cols: Sequence[str], horizon: int, spike_steps: float
) -> pa.RecordBatch:
    """Flatten spikes in variable-length histories, align them in a NaN-padded matrix, and forecast each row."""
    spans = block["span"].to_numpy()
    n_points = block["quarters"].value_lengths().to_numpy().astype("int64")
    quarters, raw_values = (
        block[name].flatten().to_numpy() for name in ("quarters", "values")
    )
    values = flatten_spike_values(quarters, raw_values, n_points, spike_steps)
    series_ids = np.repeat(np.arange(len(block)), n_points)
    first_quarter = quarters[np.cumsum(n_points) - n_points]
    aligned = np.full((len(block), spans[0]), np.nan)
    aligned[series_ids, quarters - first_quarter[series_ids]] = values

    result = select_and_forecast(aligned, spans, horizon)
    n_steps = np.full(len(block), horizon)
    fitted = {
        "n_points": n_points,
        "n_flattened": np.bincount(
            series_ids[np.abs(values - raw_values) > 0], minlength=len(block)
        ),
        "model": pa.array(result.model),
        "freedom": result.freedom,
        "means": _to_list_array(result.mean.ravel(), n_steps, nan_is_null=False),
        "std_errors": _to_list_array(result.std_error.ravel(), n_steps),
    }
    return pa.record_batch({name: block[name] for name in keep_cols} | fitted)


def _to_list_array(
    values: np.ndarray, lengths: np.ndarray, nan_is_null: bool = True
) -> pa.Array:
    offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values, from_pandas=nan_is_null))


def _t_quantile(level: int) -> Column:
    """Approximate the two-sided Student's t quantile (Cornish-Fisher), which widens intervals for short series."""
    z = NormalDist().inv_cdf(0.5 + level / 200)
    dof = F.col("freedom")
    return z + (z**3 + z) / 4 / dof + (5 * z**5 + 16 * z**3 + 3 * z) / 96 / (dof * dof)
