"""Test time series operators on synthetic series with hand-calculated expected results."""

from datetime import date
from math import inf

import pytest

from ledgerpanel.operators import time_series
from ledgerpanel.operators.series import quarterly_points
from ledgerpanel.plans.audits import validate_series
from ledgerpanel.plans.series import find_series_outliers
from tests.compare import assert_same_rows
from tests.tables import make_dataframe, quarter_end

SCHEMA = "dataset string, unique_id string, ds date, y double"
KEYS = ["unique_id"]


@pytest.fixture
def series(spark):
    """Return a factory that builds a single quarterly series, where None marks a missing value."""
    return lambda *values: make_dataframe(
        spark, [("d", "a", quarter_end(n), y) for n, y in enumerate(values)], SCHEMA
    )


@pytest.fixture
def points(series):
    return lambda *values: quarterly_points(series(*values), KEYS)


def test_fill_forward_uses_last_valid_value_for_interior_gaps_only(points):
    filled = time_series.fill_forward(points(None, 1, None, inf, 4, None), KEYS)
    expected = [(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 4, 0)]
    assert_same_rows(
        filled,
        [
            ("a", quarter_end(quarter), y, staleness)
            for quarter, y, staleness in expected
        ],
    )


def test_rolling_statistics_lag_by_calendar_quarter_not_row_offset(points):
    last_quarter = time_series.rolling_statistics(
        points(1, 3, 5, None, 10), KEYS
    ).where("y = 10")
    assert_same_rows(last_quarter, [("a", quarter_end(4), 10, None, 9, 3, 6, 13**0.5)])


def test_mase_scale_uses_only_year_over_year_training_pairs(points):
    scores = time_series.naive_forecast_scores(
        points(1, 2, None, 4, 3, 8, 9, 12, None, 6), KEYS
    )
    assert_same_rows(scores, [("a", 5, 3, 8, 7 / 3, 4, 7 / 12)])


def test_autoregression_recovers_exact_coefficients_across_gap(points):
    segment = [2 + 1024 / 2**step for step in range(5)]
    fit = time_series.autoregression(points(*segment, None, *segment), KEYS)
    assert_same_rows(fit, [("a", 8, 1, 0.5, quarter_end(11), 34)])


@pytest.mark.parametrize(
    ("values", "expected"), [([5] * 8, (0.1, 0, 5)), (range(8), (1.0, 1, 7))]
)
def test_smoothing_selects_min_alpha_for_constant_series_and_max_for_linear_trend(
    points, values, expected
):
    assert_same_rows(
        time_series.exponential_smoothing(points(*values), KEYS), [("a", 8, *expected)]
    )


def test_outlier_detection_requires_eight_rows_and_nonzero_mad(series):
    outliers = find_series_outliers(series(1, 2, 3, 4, 5, 6, 7, 104.5))
    assert_same_rows(outliers, [("d", "a", quarter_end(7), 104.5, 4.5, 2, 33.725)])
    assert find_series_outliers(series(1, 2, 3, 4, 5, 6, 900)).count() == 0
    assert find_series_outliers(series(*[1] * 8, 900)).count() == 0


def test_validate_series_distinguishes_same_quarter_dates_from_duplicates(spark):
    dates = [
        date(2020, 1, 31),
        date(2020, 1, 1),
        date(2020, 2, 1),
        date(2020, 3, 31),
        date(2020, 3, 31),
    ]
    report = validate_series(
        make_dataframe(spark, [("d", "a", ds, 1.0) for ds in dates], SCHEMA)
    )
    assert_same_rows(
        report.select("n_repeated", "n_off_quarter", "n_constant", "n_with_gaps"),
        [(1, 3, 1, 0)],
    )
