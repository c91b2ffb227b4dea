"""Panel regression computed from aggregated sums, so no group, period or cluster has to fit in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.workspace import stage

# Variation in x below this threshold is rounding noise, so the slope is not identified.
_MIN_VARIATION = 1e-12


def within_slope(
    df: DataFrame, x: str, y: str, by: str, period: str, cluster: str
) -> DataFrame:
    """Estimate the OLS slope of ``y`` on ``x`` for each ``by`` group, after demeaning within each ``period``.

    Returns ``n_obs``, ``n_clusters``, ``slope`` and its cluster-robust ``std_error``, without a small-sample
    correction. The slope and standard error are null where ``x`` does not vary within periods.
    """
    panel = stage(df.select(by, period, cluster, x, y))
    means = panel.groupBy(by, period).agg(
        F.avg(x).alias("_x"), F.avg(y).alias("_y"), F.count("*").alias("_rows")
    )
    x_within = F.col(x) - F.col("_x")
    y_within = F.col(y) - F.col("_y")
    sums = (
        F.count("*").alias("n"),
        F.sum(x_within * x_within).alias("xx"),
        F.sum(x_within * y_within).alias("xy"),
    )
    cluster_sums = stage(
        join_lookup(panel, means, [by, period], counts="_rows")
        .groupBy(by, cluster)
        .agg(*sums)
    )

    fits = cluster_sums.groupBy(by).agg(
        F.sum("n").alias("n_obs"),
        F.count("*").alias("n_clusters"),
        F.when(F.sum("xx") >= _MIN_VARIATION, F.sum("xy") / F.sum("xx")).alias("slope"),
    )
    score = F.col("xy") - F.col("slope") * F.col("xx")
    std_error = F.try_divide(F.sqrt(F.sum(score * score)), F.sum("xx")).alias(
        "std_error"
    )
    return (
        join_lookup(cluster_sums, fits, [by], counts="n_clusters")
        .groupBy(*fits.columns)
        .agg(std_error)
    )
