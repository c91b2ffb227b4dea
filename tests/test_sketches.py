"""Check that approximate results are within their documented error bounds."""

import math

import numpy as np
import pytest

from ledgerpanel.functions.labels import EW_LABELS
from ledgerpanel.queries import cohorts, series, system
from ledgerpanel.queries.common_sql import SERIES_POINTS_CTES
from ledgerpanel.queries.ratios_sql import BANK_LEVERAGE
from ledgerpanel.queries.steps_sql import FIRST_OBSERVATION
from tests.compare import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, p, rank_error):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((p - rank_error) * n), 1)
    max_rank = min(math.ceil((p + rank_error) * n + 1), n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_series_profile(spark, data_dir):
    rows = run_sql(
        f"WITH {SERIES_POINTS_CTES} SELECT * FROM usable", data_dir
    ).to_pandas()
    profiles = {
        row.dataset: row
        for row in series.approx_series_profile(spark, data_dir).collect()
    }
    assert set(profiles) == set(rows.dataset)
    for name, group in rows.groupby("dataset"):
        actual = profiles[name]
        assert (actual.n_rows, actual.first_ds, actual.last_ds) == (
            len(group),
            group.ds.min(),
            group.ds.max(),
        )
        assert (actual.min, actual.mean, actual.max) == pytest.approx(
            (group.y.min(), group.y.mean(), group.y.max())
        )
        assert actual.n_series == pytest.approx(group.unique_id.nunique(), rel=0.03)
        for estimate, p in (
            (actual.q25, 0.25),
            (actual.median, 0.5),
            (actual.q75, 0.75),
        ):
            assert_near_quantile(estimate, group.y, p, 0.001)


def test_cross_section(spark, data_dir):
    periods_sql = f"SELECT *, unnest([ds::VARCHAR, year(ds)::VARCHAR, 'all']) AS period FROM ({BANK_LEVERAGE})"
    rows = run_sql(periods_sql, data_dir).to_pandas()
    estimates = {
        row.period: row
        for row in system.approx_cross_section(spark, data_dir).collect()
    }
    assert set(estimates) == set(rows.period)
    for period, group in rows.groupby("period"):
        actual = estimates[period]
        assert actual.n_rows == len(group) and actual.n_banks == pytest.approx(
            group.unique_id.nunique(), rel=0.03
        )
        for estimate, p in (
            (actual.p05, 0.05),
            (actual.median, 0.5),
            (actual.p95, 0.95),
        ):
            assert_near_quantile(estimate, group.y, p, 0.003)


def test_size_cohorts(spark, data_dir):
    sizes = run_sql(FIRST_OBSERVATION, data_dir).to_pandas()
    assignments = (
        cohorts.approx_size_cohorts(spark, data_dir)
        .toPandas()
        .sort_values("initial_assets")
    )
    assert dict(zip(assignments.rssdid, assignments.initial_assets)) == dict(
        zip(sizes.rssdid, sizes.initial_assets)
    )
    lower_cut = -math.inf
    for label, group in assignments.groupby("quartile"):
        (upper_cut,) = group.upper_cut.unique()
        assert group.initial_assets.min() > lower_cut
        if label == EW_LABELS[-1]:
            assert np.isnan(upper_cut)
        else:
            assert group.initial_assets.max() <= upper_cut
            assert_near_quantile(
                upper_cut, sizes.initial_assets, (EW_LABELS.index(label) + 1) / 4, 0.001
            )
        lower_cut = upper_cut
