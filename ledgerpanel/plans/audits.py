"""Data-quality reports on the panel and on long-format datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import is_finite, is_missing
from ledgerpanel.functions.quarters import quarter_end, quarter_index
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.operators.series import nans_to_nulls, drop_null_keys
from ledgerpanel.plans.ratios import has_parent
from ledgerpanel.schemas import (
    CORE_PANEL_SCHEMA,
    FILING_KEY,
    MEASURE_COLUMNS,
    SERIES_KEY,
)


def duplicate_filings(panel: DataFrame) -> DataFrame:
    """Report duplicate bank-date keys. ``n_versions`` is 1 for exact duplicates and higher for conflicting rows.

    Duplicates are rare, so they are detected from the keys alone and only their rows are compared in full.
    """
    filings = drop_null_keys(panel.select(*CORE_PANEL_SCHEMA.names), FILING_KEY)
    duplicate_keys = (
        filings.groupBy(*FILING_KEY)
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    versions = nans_to_nulls(
        join_lookup(filings, duplicate_keys, FILING_KEY)
    ).distinct()
    return versions.groupBy(*FILING_KEY, "n_rows").agg(
        F.count("*").alias("n_versions"), F.count_distinct("bhcid").alias("n_parents")
    )


def panel_coverage(panel: DataFrame) -> DataFrame:
    """Count rows, banks, holding companies and missing values per report date, including the null date."""
    return panel.groupBy("date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("rssdid").alias("n_banks"),
        F.count_distinct(F.when(has_parent(), F.col("bhcid"))).alias("n_holdings"),
        *[
            F.count_if(F.isnull(name)).alias(f"missing_{name}")
            for name in ("rssdid", "bhcid")
        ],
        *[
            F.count_if(is_missing(name)).alias(f"missing_{name}")
            for name in MEASURE_COLUMNS
        ],
    )


def validate_series(series: DataFrame) -> DataFrame:
    """Count the data-quality issues in each ``dataset`` that would break a quarterly forecast.

    Rows are rolled up by quarter, then by series, then by dataset, with fixed-size aggregates at every level.
    """
    has_key = F.isnotnull("unique_id") & F.isnotnull("ds")
    is_valid = has_key & is_finite("y")
    # Group each series' invalid rows under a null quarter.
    by_quarter = series.groupBy(
        *SERIES_KEY, F.when(is_valid, quarter_index("ds")).alias("quarter")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~has_key).alias("n_null_key"),
        F.count_if(is_valid).alias("n_usable"),
        F.count_if(is_valid & (F.col("ds") != quarter_end(quarter_index("ds")))).alias(
            "n_off_quarter"
        ),
        _distinct_days_of_quarter(F.when(is_valid, F.col("ds"))).alias("n_days"),
        F.min(F.when(is_valid, F.col("y"))).alias("lowest"),
        F.max(F.when(is_valid, F.col("y"))).alias("highest"),
    )
    by_series = by_quarter.groupBy(*SERIES_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_rows", "n_null_key", "n_usable", "n_off_quarter", "n_days")
        ],
        (F.min("lowest") == F.max("highest")).alias("is_flat"),
        (F.count("quarter") <= F.max("quarter") - F.min("quarter")).alias("has_gap"),
    )
    n_usable = F.col("n_usable")
    return by_series.groupBy("dataset").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_null_key").alias("n_null_key"),
        F.sum(F.col("n_rows") - F.col("n_null_key") - n_usable).alias("n_bad_y"),
        F.count_if(n_usable > 0).alias("n_series"),
        F.sum(n_usable - F.col("n_days")).alias("n_repeated"),
        F.sum("n_off_quarter").alias("n_off_quarter"),
        F.count_if(F.col("is_flat") & (n_usable > 1)).alias("n_constant"),
        F.count_if("has_gap").alias("n_with_gaps"),
    )


def _distinct_days_of_quarter(day: Column) -> Column:
    """Count distinct dates within one quarter, aggregating one day bitmask per month to avoid another shuffle."""
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)
    month_masks = [
        F.bit_or(F.when(F.month(day) % 3 == month, day_bit).otherwise(0))
        for month in range(3)
    ]
    return sum(map(F.bit_count, month_masks))
