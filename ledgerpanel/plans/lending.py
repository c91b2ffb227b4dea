"""Lending analyses: a loan-loss capital stress test and a regression of loan growth on deposit growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import is_finite
from ledgerpanel.functions.quarters import quarter_index
from ledgerpanel.functions.ratios import LEVERAGE_CAP
from ledgerpanel.operators.regression import within_slope
from ledgerpanel.operators.series import drop_null_keys
from ledgerpanel.operators.time_series import lag_by_quarters
from ledgerpanel.plans.cohorts import attach_cohorts, ew_cohorts
from ledgerpanel.plans.ratios import has_parent
from ledgerpanel.schemas import FILING_KEY

LOSS_PERCENTAGES = (0, 2, 5, 10)
# Amounts up to this tolerance are treated as rounding error.
_NEGLIGIBLE = 1e-6


def capital_stress_test(
    panel: DataFrame,
    loss_percentages: Sequence[int] = LOSS_PERCENTAGES,
    max_leverage: float = LEVERAGE_CAP,
) -> DataFrame:
    """Write off a percentage of each filing's loans and compute the equity shortfall against ``max_leverage`` per date.

    ``shortfall`` treats each bank as standalone. ``pooled_shortfall`` nets surpluses against shortfalls within each
    holding company. Filings whose loans are negative or exceed their assets are excluded.
    """
    assets = F.col("assets")
    equity = F.col("equity")
    loans = F.col("loans")
    is_valid = (
        is_finite(assets) & is_finite(equity) & (assets > 0) & loans.between(0, assets)
    )
    filings = drop_null_keys(panel, FILING_KEY).where(is_valid)
    loss = loans * (F.col("loss_pct") / 100)
    capital_gap = (assets - loss) / max_leverage - (equity - loss)

    def to_shortfall(amount: Column) -> Column:
        return F.when(amount > _NEGLIGIBLE, amount).otherwise(0.0)

    per_company = (
        filings.withColumn("loss_pct", F.explode(F.lit(list(loss_percentages))))
        .groupBy(
            F.col("date").alias("ds"),
            "loss_pct",
            F.when(has_parent(), F.col("bhcid")).alias("company"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(capital_gap > _NEGLIGIBLE).alias("n_short"),
            F.count_if(equity - loss <= _NEGLIGIBLE).alias("n_insolvent"),
            F.sum(to_shortfall(capital_gap)).alias("shortfall"),
            F.sum(capital_gap).alias("net_gap"),
        )
    )
    pooled_shortfall = F.when(F.isnull("company"), F.col("shortfall")).otherwise(
        to_shortfall(F.col("net_gap"))
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("n_rows", "n_short", "n_insolvent", "shortfall")
    ]
    return per_company.groupBy("ds", "loss_pct").agg(
        *totals, F.sum(pooled_shortfall).alias("pooled_shortfall")
    )


def deposit_lending_regression(panel: DataFrame) -> DataFrame:
    """Estimate the elasticity of loans with respect to deposits per size quartile, from quarterly log growth.

    The regression uses quarter fixed effects and standard errors clustered by bank.
    """
    measures = ("deposits", "loans")
    filings = drop_null_keys(panel, FILING_KEY)
    for name in measures:
        filings = filings.where(is_finite(name) & (F.col(name) > 0))
    by_quarter = filings.groupBy("rssdid", quarter_index("date").alias("quarter"))
    levels = by_quarter.agg(*[F.log(F.max(name)).alias(name) for name in measures])
    growth = levels.withColumns(
        {name: F.col(name) - lag_by_quarters(name, 1, ["rssdid"]) for name in measures}
    ).dropna()
    observations = attach_cohorts(
        growth, ew_cohorts(panel).select("rssdid", "quartile")
    )
    estimates = within_slope(
        observations,
        x="deposits",
        y="loans",
        by="quartile",
        period="quarter",
        cluster="rssdid",
    )
    return estimates.withColumnRenamed("n_clusters", "n_banks")
