"""Compare ranks, running sums, quantiles and histograms with plain Python and NumPy results."""

from fractions import Fraction
from itertools import accumulate
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerpanel.operators.cohorts import equal_count_cohorts, equal_share_cohorts
from ledgerpanel.operators.histogram import histogram
from ledgerpanel.operators.quantiles import (
    exact_quantiles,
    quantile_buckets,
    with_median_and_mad,
)
from ledgerpanel.operators.ranking import rank_within, running_sum, sort_rows
from ledgerpanel.operators.statistics import describe
from tests.compare import assert_same_rows
from tests.conftest import LARGE_SCALE_CONF
from tests.tables import make_dataframe

VALUES = st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0, 1.0001, -1.0])
GROUPED_VALUES = st.lists(
    st.tuples(st.sampled_from("aab"), VALUES), min_size=1, max_size=40
)
EXTREMES = [
    ("a", value) for value in (-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1e300)
]
MOSTLY_EQUAL = [("a", 7.0)] * 20 + [("a", 7.0001), ("a", 1.0), ("b", 3.0)]
SCHEMA = "group string, value double"


def group_sorted_values(rows):
    return {
        group: sorted(value for key, value in rows if key == group) for group, _ in rows
    }


@given(rows=GROUPED_VALUES)
@example(rows=EXTREMES)
@example(rows=MOSTLY_EQUAL)
def test_quantiles_match_numpy(spark, at_any_size, rows):
    probabilities = {
        "lowest": 0.0,
        "low": 0.01,
        "median": 0.5,
        "high": 0.75,
        "highest": 1.0,
    }
    expected = [
        (group, *np.quantile(values, list(probabilities.values())))
        for group, values in group_sorted_values(rows).items()
    ]
    df_with_missing = make_dataframe(spark, [*rows, ("a", None), ("a", nan)], SCHEMA)
    assert_same_rows(
        exact_quantiles(df_with_missing, "value", ["group"], probabilities), expected
    )


@given(rows=GROUPED_VALUES)
@example(rows=MOSTLY_EQUAL)
def test_quantile_buckets_match_full_sort(spark, at_any_size, rows):
    expected = [
        (
            group,
            value,
            next(k for k in range(1, 11) if 10 * index <= k * (len(values) - 1)),
        )
        for group, values in group_sorted_values(rows).items()
        for index, value in enumerate(values)
    ]
    assert_same_rows(
        quantile_buckets(make_dataframe(spark, rows, SCHEMA), ["value"], ["group"], 10),
        expected,
    )


def test_median_and_mad_of_small_and_large_groups(spark, at_any_size):
    rows = [("a", value) for value in (1.0, 2.0, 3.0, 10.0)] + [("b", 5.0), ("b", 8.0)]
    summary = with_median_and_mad(
        make_dataframe(spark, rows, SCHEMA), "value", ["group"]
    ).drop("value")
    assert_same_rows(summary, [("a", 4, 2.5, 1.0)] * 4 + [("b", 2, 6.5, 1.5)] * 2)


def test_rank_within_keeps_null_groups_and_sorts_nulls_last(spark, at_any_size):
    rows = [("a", 2.0), (None, 5.0), ("a", None), ("a", 2.0), (None, 4.0), ("a", 1.0)]
    expected = [
        ("a", 1.0, 1),
        ("a", 2.0, 2),
        ("a", 2.0, 3),
        ("a", None, 4),
        (None, 4.0, 1),
        (None, 5.0, 2),
    ]
    assert_same_rows(
        rank_within(make_dataframe(spark, rows, SCHEMA), ["group"], ["value"]), expected
    )


def test_sort_distributes_duplicate_rows_across_partitions(spark, configure):
    configure(LARGE_SCALE_CONF)
    duplicates = spark.range(0, 8000, numPartitions=8).select(
        (F.col("id") < 0).alias("key")
    )
    partition_sizes = sort_rows(duplicates, ["key"]).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 3000


@given(sizes=st.lists(st.decimals(0, 10**6, places=3), min_size=1, max_size=30))
def test_running_totals_are_exact_regardless_of_partitioning(spark, at_any_size, sizes):
    df = make_dataframe(spark, [(float(size),) for size in sizes], "size double")
    totals = [
        row.running_total
        for row in running_sum(df, "size", ["size"]).orderBy("rank").collect()
    ]
    assert totals == [
        float(total) for total in accumulate(map(Fraction, sorted(sizes)))
    ]


@pytest.mark.parametrize("unit", [1e-300, 1e-20, 1e40, 1e300])
def test_running_shares_are_scale_invariant(spark, unit):
    df = make_dataframe(spark, [(unit,), (3 * unit,)], "size double")
    assert_same_rows(
        running_sum(df, "size", ["size"]).select("running_share"), [(0.25,), (1.0,)]
    )


def get_cohorts_in_size_order(spark, assign_cohorts, sizes):
    entities = make_dataframe(
        spark,
        [(f"{i:02}", size) for i, size in enumerate(sizes)],
        "id string, size double",
    )
    return "".join(
        row.cohort
        for row in assign_cohorts(entities, "id", "size", list("1234"))
        .orderBy("rank")
        .collect()
    )


@pytest.mark.parametrize("expected", ["1", "14", "124", "112344", "1122344"])
def test_equal_count_cohorts(spark, expected):
    assert (
        get_cohorts_in_size_order(spark, equal_count_cohorts, [5.0] * len(expected))
        == expected
    )


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [([25] * 4, "1234"), ([0.1] * 4, "1234"), ([1, 1, 98], "114"), ([3], "4")],
)
def test_equal_share_cohorts(spark, sizes, expected):
    assert get_cohorts_in_size_order(spark, equal_share_cohorts, sizes) == expected


@given(
    values=st.lists(st.integers(-500, 500).map(lambda tenths: tenths / 10), max_size=60)
)
@example(values=[0.0, 1.0, 2.0, 3.0, 4.0])
@example(values=[7.0, 7.0])
@example(values=[])
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=20)
    df = make_dataframe(
        spark, [("a", value) for value in [*values, None, nan, inf]], SCHEMA
    )
    expected = [
        ("a", i, edges[i], edges[i + 1], int(count)) for i, count in enumerate(counts)
    ]
    assert_same_rows(histogram(df, "value", "group", bins=20, groups=["a"]), expected)


def test_histogram_counts_are_consistent_with_duplicate_bin_edges(spark):
    values = [1.0, 1.0 + 2**-52, 1.0 + 2**-51]
    for row in histogram(
        make_dataframe(spark, [("a", value) for value in values], SCHEMA),
        "value",
        "group",
    ).collect():
        assert row["count"] == sum(
            row.bin_low <= value and (value < row.bin_high or row.bin == 99)
            for value in values
        )


def test_running_totals_preserve_precision_of_tiny_values(spark, at_any_size):
    df = make_dataframe(spark, [(1e-30,), (3e-30,), (1e12,), (None,)], "size double")
    totals = [
        row.running_total
        for row in running_sum(df, "size", ["size"]).orderBy("rank").collect()
    ]
    assert totals == pytest.approx([1e-30, 4e-30, 1e12, 1e12], rel=1e-15, abs=0)


@pytest.mark.parametrize("size", [1e-301, 1e-21, 0.1, 1.1e40, 1.1e300])
def test_equal_share_cohort_boundaries_are_exact_at_any_magnitude(
    spark, at_any_size, size
):
    assert (
        get_cohorts_in_size_order(spark, equal_share_cohorts, [size] * 40)[:20]
        == "1" * 10 + "2" * 10
    )


@pytest.mark.parametrize(
    "values", [np.random.default_rng(0).lognormal(size=500) - 1, [7.0, 7.0], [3.0], []]
)
def test_ungrouped_describe_and_histogram_match_pandas_and_numpy(
    spark, at_any_size, values
):
    df = make_dataframe(
        spark, [(value,) for value in [*values, None, nan]], "value double"
    )
    expected_stats = [
        None if np.isnan(stat) else stat
        for stat in pd.Series(values, dtype=float).describe()
    ]
    assert_same_rows(describe(df, "value"), [expected_stats])
    counts, edges = np.histogram(values, bins=20)
    expected = [
        (i, edges[i], edges[i + 1], int(count)) for i, count in enumerate(counts)
    ]
    assert_same_rows(histogram(df, "value", bins=20), expected)
