"""Tests that backtests score forecasts correctly without re-sorting or re-joining the points for each fold."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerpanel.functions.quarters import quarter_end
from ledgerpanel.operators import forecasting
from ledgerpanel.operators.forecasting import (
    auto_forecast,
    backtest,
    flatten_spikes,
    rolling_backtest,
)
from ledgerpanel.operators.series import quarterly_points
from ledgerpanel.operators.time_series import histories, hold_out
from ledgerpanel.plans.series import backtest_ratio_forecasts
from tests.compare import assert_same_rows
from tests.event_log import profile_queries
from tests.tables import make_dataframe

OPTIONS = {"floor": 0.0, "in_logs": True}


@pytest.fixture(scope="module")
def walks(spark):
    """Random walks of 1 to 70 quarters with gaps and spikes. One series has a null name."""
    rng, rows = np.random.default_rng(4), []
    for index in range(140):
        start, length = 8000 + index % 7, 1 + index // 2
        values = np.exp(rng.normal(0, 0.1, length).cumsum()) * rng.choice(
            [1, 500], length, p=[0.95, 0.05]
        )
        name = str(index) if index != 100 else None
        rows += [
            (name, start + offset, float(y))
            for offset, y in enumerate(values)
            if rng.random() > 0.15
        ]
    return make_dataframe(spark, rows, "name string, quarter int, y double").withColumn(
        "season", F.col("quarter") % 4
    )


def backtest_with_join(split_df, keys, calibrate_by):
    """Compute reference scores by forecasting from the training rows and joining to the ``is_test`` rows."""
    forecast_df = auto_forecast(
        split_df.where("not is_test"), keys, calibrate_by=calibrate_by, **OPTIONS
    )
    joined_df = forecast_df.join(
        split_df.where("is_test").withColumn("ds", quarter_end("quarter")),
        [*keys, "ds"],
    )
    metrics = ["count(*)", "avg(abs(y - forecast))", "avg(abs(y - last_known))"]
    metrics += [
        f"avg(double(y between lower_{level} and upper_{level}))" for level in (80, 95)
    ]
    return joined_df.groupBy("season", "horizon").agg(*map(F.expr, metrics))


def get_window_and_join_operators(query, data_dir, log_dir):
    operators = profile_queries([query], data_dir, log_dir)[query].operators
    assert any("MapInArrow" in operator for operator in operators)
    return [
        operator
        for operator in operators
        if re.match(r"Window|\w+Join .*unique_id", operator)
    ]


def test_flatten_spikes_preserves_other_columns_and_nulls(spark):
    values = [1.0, 2.0, 1.0, 900.0, 2.0, 1.0, 900.0, None, 1.0, 2.0, 1.0]
    schema = "name string, quarter int, y double"
    df = make_dataframe(
        spark, [(None, quarter, y) for quarter, y in enumerate(values)], schema
    ).withColumn("kept", F.col("y"))
    expected = [
        (None, quarter, 2.0 if quarter == 3 else y, y)
        for quarter, y in enumerate(values)
    ]
    assert_same_rows(flatten_spikes(df, ["name"]), expected)


def test_rolling_backtest_scores_forecasts_from_each_origin(walks):
    origins_df = walks.where("quarter % 20 = 19").selectExpr(
        "name", "quarter as origin", "y as last_known"
    )
    split_df = walks.join(origins_df, "name").withColumn(
        "is_test", F.expr("quarter > origin")
    )
    expected = backtest_with_join(split_df, ["name", "origin"], ["origin"])
    assert_same_rows(
        rolling_backtest(walks, ["name"], ["season"], calibrate_by=[], **OPTIONS),
        expected,
    )


def test_backtest_scores_forecasts_of_holdout_quarters(walks):
    expected = backtest_with_join(hold_out(walks, ["name"], 8), ["name"], [])
    assert_same_rows(
        backtest(walks, ["name"], ["season"], calibrate_by=[], **OPTIONS), expected
    )


@pytest.fixture(scope="module")
def observations(walks):
    """The random walks as a dataset in which each quarter also has a smaller value, a null, a NaN and an infinity."""
    values = F.array("y", F.col("y") / 2, F.lit(None), F.lit(np.nan), F.lit(np.inf))
    return walks.select("name", quarter_end("quarter"), F.explode(values)).toDF(
        "unique_id", "ds", "y"
    )


@pytest.mark.parametrize("keys", [["unique_id"], []])
def test_grouping_points_by_year_preserves_histories(observations, keys):
    by_year_df = histories(quarterly_points(observations, keys, by_year=True), keys)
    by_quarter_df = histories(quarterly_points(observations, keys), keys)
    assert by_year_df.dtypes == by_quarter_df.dtypes
    assert sorted(by_year_df.collect()) == sorted(by_quarter_df.collect())


def test_ratio_backtest_builds_histories_from_yearly_rows_with_same_scores(
    observations, monkeypatch
):
    points_df = quarterly_points(
        observations.withColumn("dataset", F.lit("bank_leverage")),
        ["dataset", "unique_id"],
    )
    expected = backtest(
        points_df,
        ["dataset", "unique_id"],
        ["dataset"],
        calibrate_by=["dataset"],
        **OPTIONS,
    )
    input_row_counts = []

    def histories_spy(rows, keys):
        input_row_counts.append(rows.count())
        return histories(rows, keys)

    monkeypatch.setattr(forecasting, "histories", histories_spy)
    assert_same_rows(
        backtest_ratio_forecasts({"bank_leverage": observations}), expected
    )
    assert input_row_counts == [
        points_df.selectExpr("unique_id", "quarter div 4").distinct().count()
    ]
