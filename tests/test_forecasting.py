import numpy as np
import pytest

from ledgerpanel.functions.quarters import first_quarter_of
from ledgerpanel.operators.forecasting import auto_forecast, backtest, flatten_spikes
from ledgerpanel.queries import models, ratios
from tests.compare import assert_same_rows
from tests.tables import make_dataframe, quarter_end

SEASON = np.array([3.0, -1.0, 0.0, -2.0])


def points(spark, series):
    """Build a DataFrame of quarterly points from a name-to-values mapping, starting in 2007 Q1. NaN marks a gap."""
    rows = [
        (name, first_quarter_of(2007) + offset, float(y))
        for name, values in series.items()
        for offset, y in enumerate(values)
        if not np.isnan(y)
    ]
    return make_dataframe(spark, rows, "name string, quarter int, y double")


def run_forecasts(spark, series, **options):
    forecast_pdf = (
        auto_forecast(points(spark, series), ["name"], **options)
        .toPandas()
        .sort_values("horizon")
    )
    return dict(list(forecast_pdf.groupby("name")))


def test_selects_and_extrapolates_trend_and_seasonality_despite_gaps(spark):
    time = np.arange(67)
    noise = np.random.default_rng(1).normal(0, 0.1, 59)
    noise[[9, 30, 31]] = np.nan
    signals = {
        "level": 20 + 0 * time,
        "trend": 20 + 0.5 * time,
        "season": 20 + SEASON[time % 4],
    }
    signals["trend+season"] = signals["trend"] + SEASON[time % 4]

    forecasts = run_forecasts(
        spark, {name: signal[:59] + noise for name, signal in signals.items()}
    )
    for name, signal in signals.items():
        assert forecasts[name].model.iloc[0].endswith(name)
        assert forecasts[name].ds.tolist() == [
            quarter_end(quarter) for quarter in range(59, 67)
        ]
        np.testing.assert_allclose(forecasts[name].forecast, signal[59:], atol=0.3)


def test_forecasts_short_and_constant_series(spark):
    forecasts = run_forecasts(
        spark,
        {
            "one": [4.0],
            "two": [4.0, np.nan, 6.0],
            "flat": [0.1] * 30,
            "zero": [0.0] * 30,
        },
    )
    for name, level in {"one": 4.0, "two": 6.0, "flat": 0.1, "zero": 0.0}.items():
        np.testing.assert_allclose(forecasts[name].forecast, [level] * 8)
        assert set(forecasts[name].model) == {"level"}
    assert forecasts["one"].upper_95.isna().all()
    np.testing.assert_allclose(forecasts["flat"].upper_95, 0.1)


def test_flattens_isolated_spikes_but_preserves_level_shifts_and_last_points(spark):
    series = {
        "spiked": [1e9, 1, 2, 1, 1e14, 2, 1, 2, 1],
        "jump": [1, 2, 1, 90, 91, 90, 91, 500],
        "pair": [1, 1e9],
    }
    expected = series | {"spiked": [2, 1, 2, 1, 2, 2, 1, 2, 1]}
    assert_same_rows(
        flatten_spikes(points(spark, series), ["name"]), points(spark, expected)
    )


def test_floor_applies_to_forecasts_and_intervals(spark):
    forecast_pdf = run_forecasts(spark, {"falling": np.linspace(20, 1, 30)}, floor=0.0)[
        "falling"
    ]
    assert forecast_pdf.forecast.iloc[-1] == 0 and forecast_pdf.lower_95.min() == 0


def test_forecast_is_independent_of_other_series_in_batch(spark):
    random_walks = {
        str(length): np.random.default_rng(length).normal(size=length).cumsum()
        for length in (13, 50, 90)
    }
    batched_df = auto_forecast(points(spark, random_walks), ["name"]).where(
        "name = '13'"
    )
    assert_same_rows(
        batched_df, auto_forecast(points(spark, {"13": random_walks["13"]}), ["name"])
    )


def test_holdout_interval_coverage_is_close_to_nominal(spark):
    rng = np.random.default_rng(2)
    time = np.arange(80)
    series = {
        str(n): rng.normal(0, 0.4, 80).cumsum() + rng.normal(size=80) + SEASON[time % 4]
        for n in range(400)
    }
    scores = backtest(points(spark, series), ["name"], by=[]).toPandas()
    assert scores.n_forecasts.tolist() == [400] * 8
    assert scores.coverage_80.mean() == pytest.approx(0.80, abs=0.04)
    assert scores.coverage_95.mean() == pytest.approx(0.95, abs=0.025)
    assert scores.mae.mean() < 0.6 * scores.no_change_mae.mean()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_every_published_series_gets_eight_forecasts_within_nested_intervals(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    forecast_pdf = models.auto_model_forecasts(spark, data_dir).toPandas()
    published_keys = (
        ratios.build_ratio_datasets(spark, data_dir)
        .select("dataset", "unique_id")
        .distinct()
        .collect()
    )
    horizon_counts = forecast_pdf.groupby(["dataset", "unique_id"]).horizon.nunique()
    assert horizon_counts.to_dict() == dict.fromkeys(map(tuple, published_keys), 8)
    assert np.isfinite(forecast_pdf.forecast).all()
    quantiles = forecast_pdf[forecast_pdf.n_points > 1][
        ["lower_95", "lower_80", "forecast", "upper_80", "upper_95"]
    ].to_numpy()
    assert (quantiles >= 0).all() and (np.diff(quantiles, axis=1) >= 0).all()


def test_liquidity_forecasts_beat_naive_baseline_on_sample_data(spark, sample_dir):
    scores = (
        models.forecast_backtest(spark, sample_dir).toPandas().groupby("dataset").mean()
    )
    liquidity_scores = scores.loc[["bank_liquidity", "holding_liquidity"]]
    assert (liquidity_scores.mae < liquidity_scores.no_change_mae).all() and (
        liquidity_scores.coverage_95 > 0.85
    ).all()


def test_annual_peak_is_modeled_as_seasonality_for_any_quarter_and_length(spark):
    rng = np.random.default_rng(3)
    time = np.arange(51)
    signals = {
        (peak, length): 0.05 + 0.05 * (time % 4 == peak)
        for peak in range(4)
        for length in range(40, 44)
    }
    series = {
        str(case): signal[: case[1]] + rng.normal(0, 0.0005, case[1])
        for case, signal in signals.items()
    }
    forecasts = run_forecasts(spark, series)
    for (peak, length), signal in signals.items():
        forecast_pdf = forecasts[str((peak, length))]
        assert (
            forecast_pdf.model.str.endswith("season").all()
            and not forecast_pdf.n_flattened.any()
        )
        np.testing.assert_allclose(
            forecast_pdf.forecast, signal[length : length + 8], rtol=0.05
        )


def test_flattened_points_are_counted_and_flattening_can_be_disabled(spark):
    series = {
        "spiked": [1, 2, 1, 2, 1, 900, 1, 2, 1, 2, 1],
        "otherwise flat": [1, 1, 1, 900, 1, 1, 1],
    }
    for spike_steps, expected in [(10, 1), (np.inf, 0)]:
        for forecast_pdf in run_forecasts(
            spark, series, spike_steps=spike_steps
        ).values():
            assert (forecast_pdf.n_flattened == expected).all()


def test_extrapolates_exponential_growth_on_log_scale(spark):
    signal = 1.1 ** np.arange(48) - 1
    np.testing.assert_allclose(
        run_forecasts(spark, {"a": signal[:40]}, in_logs=True)["a"].forecast,
        signal[40:],
        rtol=1e-6,
    )


def test_rolling_backtest_coverage_is_close_to_nominal_for_all_four_datasets(
    spark, sample_dir
):
    scores = (
        models.rolling_forecast_backtest(spark, sample_dir)
        .toPandas()
        .groupby("dataset")
        .mean()
    )
    assert len(scores) == 4
    assert (
        scores.coverage_95.between(0.9, 0.99).all()
        and scores.coverage_80.between(0.75, 0.9).all()
    )
