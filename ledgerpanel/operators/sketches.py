"""Single-pass approximate series profiling using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.operators.statistics import QUARTILES, date_range

TAIL_QUANTILES = {"p05": 0.05, "median": 0.5, "p95": 0.95}

# 2**14 HyperLogLog registers give a standard error of 0.8% of the count.
_HLL_LOG_REGISTERS = 14
# The rank error of the Greenwald-Khanna summary is at most 1 / accuracy.
_SUMMARY_ACCURACY = 5_000
# The rank error of a KLL sketch of this size is under 0.08% with 99% confidence.
_KLL_SIZE = 4_096


def approx_profile(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact row count, date range, mean, min and max, and estimated series count and quartiles."""
    profile = series.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(_id_sketch()).alias("n_series"),
        *date_range(),
        F.avg("y").alias("mean"),
        F.min("y").alias("min"),
        F.percentile_approx("y", list(QUARTILES.values()), _SUMMARY_ACCURACY).alias(
            "quantiles"
        ),
        F.max("y").alias("max"),
    )
    return profile.select(*profile.columns[:-2], *_unpack_quantiles(QUARTILES), "max")


def approx_cross_section(
    series: DataFrame, probabilities: Mapping[str, float] = TAIL_QUANTILES
) -> DataFrame:
    """Compute the row count, estimated series count and estimated quantiles for each date, each year and ``all``.

    Sketches are built once per date, then merged for the yearly and overall rollups.
    """
    by_date = series.groupBy("ds").agg(
        F.count("*").alias("n_rows"),
        _id_sketch().alias("ids"),
        F.kll_sketch_agg_double("y", _KLL_SIZE).alias("values"),
    )
    periods = F.array(
        F.date_format("ds", "yyyy-MM-dd"), F.date_format("ds", "yyyy"), F.lit("all")
    )
    merged_sketch = F.kll_merge_agg_double("values", _KLL_SIZE)
    return (
        by_date.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("n_series"),
            F.kll_sketch_get_quantile_double(
                merged_sketch, F.lit(list(probabilities.values()))
            ).alias("quantiles"),
        )
        .select("period", "n_rows", "n_series", *_unpack_quantiles(probabilities))
    )


def _id_sketch() -> Column:
    """Build a HyperLogLog sketch of series IDs. IDs are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64("unique_id"), _HLL_LOG_REGISTERS)


def _unpack_quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    return [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    ]
