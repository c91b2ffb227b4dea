"""Bank size analyses: other cohort measures, holding company cohorts, cohort migration and rebalanced deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerpanel.functions.buckets import rank_bucket
from ledgerpanel.functions.labels import EW_LABELS
from ledgerpanel.functions.numbers import is_finite, weighted_mean
from ledgerpanel.functions.ratios import LIQUIDITY
from ledgerpanel.operators.cohorts import earliest, latest
from ledgerpanel.operators.joins import complete_grid, union_all
from ledgerpanel.operators.quantiles import quantile_buckets
from ledgerpanel.operators.ranking import ordinal_rank
from ledgerpanel.operators.series import (
    drop_constant_series,
    drop_null_keys,
    with_valid_ratio,
)
from ledgerpanel.plans import cohorts
from ledgerpanel.plans.ratios import aggregate_holdings
from ledgerpanel.schemas import FILING_KEY
from ledgerpanel.workspace import materialize, run_concurrently, stage


def compute_cohort_liquidity(panel: DataFrame) -> DataFrame:
    """Average published bank liquidity over the same size cohorts as leverage."""
    ratios = with_valid_ratio(drop_null_keys(panel, FILING_KEY), LIQUIDITY)
    observations = ratios.select(
        *FILING_KEY, "assets", F.col(LIQUIDITY.name).alias("y")
    )
    steps = [
        lambda: drop_constant_series(observations, ["rssdid"]),
        lambda: materialize(cohorts.assign_cohorts(panel)),
    ]
    published, assignments = run_concurrently(panel.sparkSession, steps)
    return cohorts.cohort_means(
        cohorts.attach_cohorts(published.where(is_finite("assets")), assignments), "y"
    )


def compute_holding_cohort_leverage(panel: DataFrame) -> DataFrame:
    """Compute both cohort leverage datasets for consolidated holding companies instead of banks."""
    companies = stage(
        aggregate_holdings(panel, ["assets", "equity"]).withColumnRenamed(
            "bhcid", "rssdid"
        )
    )
    return union_all(cohorts.cohort_datasets(companies).values())


def compute_cohort_asset_shares(panel: DataFrame) -> DataFrame:
    """Compute the bank count and share of current assets for each fixed cohort and date."""
    with_cohorts = cohorts.attach_cohorts(
        cohorts.dated_observations(panel), cohorts.assign_cohorts(panel)
    )
    # Each bank has one quartile pair, so distinct counts per pair are additive within either scheme.
    pair_totals = with_cohorts.groupBy("date", "ew_quartile", "vw_quartile").agg(
        F.count_distinct("rssdid").alias("n_banks"), F.sum("assets").alias("assets")
    )
    cohort_totals = (
        cohorts.unpivot_cohort_schemes(pair_totals)
        .groupBy("unique_id", F.col("date").alias("ds"))
        .agg(F.sum("n_banks").alias("n_banks"), F.sum("assets").alias("assets"))
    )
    scheme_window = Window.partitionBy("ds", F.col("unique_id").isin(*EW_LABELS))
    return cohort_totals.withColumn(
        "share", F.col("assets") / F.sum("assets").over(scheme_window)
    )


def compute_cohort_migration(panel: DataFrame) -> DataFrame:
    """Build the transition matrix of banks from initial to final size quartile, including zero counts."""
    n_quartiles = len(EW_LABELS)
    by_bank = cohorts.valid_observations(panel).groupBy("rssdid")
    banks = by_bank.agg(
        earliest("assets", "date").alias("initial"),
        latest("assets", "date").alias("final"),
    )
    for size_col in ("initial", "final"):
        quartile = rank_bucket("rank", "n_ranked", n_quartiles).alias(
            f"{size_col}_quartile"
        )
        banks = ordinal_rank(banks, [size_col, "rssdid"]).select(
            *banks.columns, quartile
        )

    cell_index = (
        (F.col("initial_quartile") - 1) * n_quartiles + F.col("final_quartile") - 1
    )
    counts = complete_grid(
        banks.groupBy(cell_index.alias("cell")).count(),
        [],
        "cell",
        range(n_quartiles**2),
    )
    matrix = counts.select(
        (F.floor(F.col("cell") / n_quartiles) + 1)
        .cast("int")
        .alias("initial_quartile"),
        (F.col("cell") % n_quartiles + 1).alias("final_quartile"),
        F.zeroifnull("count").alias("n_banks"),
    )
    initial_quartile_total = F.sum("n_banks").over(
        Window.partitionBy("initial_quartile")
    )
    return matrix.withColumn("share", F.try_divide("n_banks", initial_quartile_total))


def compute_rebalanced_decile_leverage(panel: DataFrame) -> DataFrame:
    """Compute equal-weighted and asset-weighted mean leverage by size decile, rebalanced on each date."""
    observations = cohorts.dated_observations(panel).select(
        *FILING_KEY, "assets", "equity", "leverage"
    )
    bucketed = quantile_buckets(
        observations, ["assets", "rssdid", "equity"], ["date"], buckets=10
    )
    return bucketed.groupBy(
        F.col("date").alias("ds"), F.col("bucket").alias("decile")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg("leverage").alias("mean_leverage"),
        weighted_mean("leverage", "assets").alias("weighted_leverage"),
    )
