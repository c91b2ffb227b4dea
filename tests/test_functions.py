from datetime import date
from math import inf, isnan, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerpanel.functions import buckets, codes, labels, numbers, quarters
from ledgerpanel.functions.ratios import LEVERAGE, LIQUIDITY
from tests.tables import make_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column_fn, values, data_type="double"):
        return [
            row[0]
            for row in make_dataframe(spark, zip(values), f"x {data_type}")
            .select(column_fn("x"))
            .collect()
        ]

    return evaluate_column


def test_code_to_string_truncates_toward_zero_without_padding(evaluate):
    assert evaluate(codes.code_to_string, [37.0, 12.9, -12.9, -0.4, 19760331.0]) == [
        "37",
        "12",
        "-12",
        "0",
        "19760331",
    ]


def test_missing_value_sentinel_must_match_entire_code(evaluate):
    assert evaluate(codes.code_to_string, [99999.0, 99999.5, 199999.0, nan, None]) == [
        None,
        None,
        "199999",
        None,
        None,
    ]
    assert evaluate(lambda x: codes.code_to_string(x, marker=None), [99999.0]) == [
        "99999"
    ]


def test_code_to_int_returns_null_outside_int64_range(evaluate):
    assert evaluate(codes.code_to_int, [-(2.0**63), 2.0**63, inf, -inf]) == [
        -(2**63),
        None,
        None,
        None,
    ]


def test_parse_date_requires_valid_yyyymmdd(evaluate):
    date_strings = [
        "20000229",
        "19000229",
        "19990231",
        "1999331",
        "0",
        "-1990331",
        None,
    ]
    assert evaluate(codes.parse_date, date_strings, "string") == [
        date(2000, 2, 29),
        *[None] * 6,
    ]


def test_strict_parse_date_raises_on_invalid_date_but_allows_null(evaluate):
    assert evaluate(lambda x: codes.parse_date(x, strict=True), [None], "string") == [
        None
    ]
    with pytest.raises(PySparkException, match="19760231"):
        evaluate(lambda x: codes.parse_date(x, strict=True), ["19760231"], "string")


def test_clip_preserves_null_and_nan(evaluate):
    *clipped, nan_result = evaluate(
        lambda x: numbers.clip(x, upper=50.0), [49.0, 60.0, None, nan]
    )
    assert clipped == [49.0, 50.0, None] and isnan(nan_result)


@pytest.mark.parametrize(
    ("assets", "equity", "cash", "leverage", "liquidity"),
    [
        (100, 10, 0, 10, 0),
        (100, 1e-10, -1, None, None),
        (1e-10, 1, 1, 1e-10, None),
        (nan, 10, 5, None, None),
        (100, nan, nan, None, None),
        (100, inf, inf, 0, None),
        (inf, 10, 5, None, 0),
        (1e308, 1e-9, 0, None, 0),
    ],
)
def test_ratio_guards(spark, assets, equity, cash, leverage, liquidity):
    df = make_dataframe(
        spark, [(assets, equity, cash)], "assets double, equity double, cash double"
    )
    assert tuple(df.select(LEVERAGE.value, LIQUIDITY.value).first()) == (
        leverage,
        liquidity,
    )


def test_weighted_mean_is_not_ratio_of_sums_and_skips_nulls(spark):
    df = make_dataframe(
        spark, [(10, 100), (20, 300), (None, 900)], "y double, weight double"
    )
    assert df.agg(numbers.weighted_mean("y", "weight")).first()[0] == 17.5


def test_rank_bucket_matches_pandas_qcut(spark):
    ranks_df = spark.range(2, 60).select(
        F.col("id").alias("n"), F.explode(F.sequence(F.lit(1), "id")).alias("rank")
    )
    bucketed_pdf = ranks_df.withColumn(
        "bucket", buckets.rank_bucket("rank", "n", 4)
    ).toPandas()
    for n, group in bucketed_pdf.groupby("n"):
        assert (
            group.bucket.tolist()
            == (pd.qcut(np.arange(n), 4, labels=False) + 1).tolist()
        )


def test_rank_bucket_assigns_single_row_to_first_bucket(evaluate):
    assert evaluate(lambda x: buckets.rank_bucket(x, x, 4), [1], "long") == [1]


def test_threshold_bucket_assigns_boundary_value_to_lower_bucket(evaluate):
    shares = [0.0, 0.25, 0.2500001, 0.5, 0.75, 1.0]
    assert evaluate(
        lambda x: buckets.threshold_bucket(x, buckets.even_cuts(4)), shares
    ) == [1, 1, 2, 2, 3, 4]


def test_unknown_label_maps_to_null_but_raises_in_label_position(evaluate):
    assert evaluate(
        lambda x: labels.map_labels(x, {"a": "A"}), ["a", "b"], "string"
    ) == ["A", None]
    assert evaluate(
        lambda x: labels.label_position(x, ["b", "a"]), ["a", "b"], "string"
    ) == [1, 0]
    with pytest.raises(PySparkException, match="unknown label: c"):
        evaluate(lambda x: labels.label_position(x, ["b", "a"]), ["c"], "string")


def test_date_maps_to_quarter_end(evaluate):
    dates = [date(2020, 1, 1), date(1500, 5, 9), date(1999, 12, 31)]
    quarter_ends = evaluate(
        lambda x: quarters.quarter_end(quarters.quarter_index(x)), dates, "date"
    )
    assert quarter_ends == [date(2020, 3, 31), date(1500, 6, 30), date(1999, 12, 31)]
