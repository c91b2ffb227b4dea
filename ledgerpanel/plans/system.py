"""System-wide banking metrics: aggregate ratios, entries and exits, and the distribution and trend of leverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import clip, is_finite, sum_or_zero
from ledgerpanel.functions.quarters import quarter_end, quarter_index
from ledgerpanel.functions.ratios import LEVERAGE, LEVERAGE_CAP, LIQUIDITY
from ledgerpanel.operators.fixed_effects import two_way_effects
from ledgerpanel.operators.joins import complete_grid, join_lookup
from ledgerpanel.operators.quantiles import exact_quantiles
from ledgerpanel.operators.series import drop_null_keys
from ledgerpanel.plans.ratios import bank_leverage
from ledgerpanel.schemas import FILING_KEY, MEASURE_COLUMNS


def compute_system_ratios(panel: DataFrame) -> DataFrame:
    """Compute aggregate ratios by date and charter type, plus a total per date. Only finite values are summed."""
    groups = panel.where(F.isnotnull("date")).groupBy(
        F.col("date").alias("ds"), "chartertype"
    )
    finite_sums = [
        sum_or_zero(F.when(is_finite(name), F.col(name))).alias(name)
        for name in MEASURE_COLUMNS
    ]
    by_type = groups.agg(F.count("*").alias("n_rows"), *finite_sums)

    additive_cols = ["n_rows", *MEASURE_COLUMNS]
    with_totals = by_type.groupingSets(
        [["ds", "chartertype"], ["ds"]], "ds", "chartertype"
    ).agg(
        (F.grouping("chartertype") == 1).alias("is_total"),
        *[F.sum(name).alias(name) for name in additive_cols],
    )
    ratios = [ratio.value.alias(ratio.name) for ratio in (LEVERAGE, LIQUIDITY)]
    return with_totals.select("ds", "is_total", "chartertype", *additive_cols, *ratios)


def count_bank_entries_and_exits(panel: DataFrame) -> DataFrame:
    """Count filing banks, entries, exits and banks with a reporting gap in each calendar quarter."""
    filings = drop_null_keys(panel, FILING_KEY).select(
        "rssdid", quarter_index("date").alias("quarter")
    )
    filer_counts = filings.groupBy("quarter").agg(
        F.count_distinct("rssdid").alias("n_filing")
    )

    # Pre-aggregate banks by first and last quarter before exploding the quarter range.
    quarter = F.col("quarter")
    n_banks = F.col("count")
    active_counts = (
        filings.groupBy("rssdid")
        .agg(F.min(quarter).alias("first"), F.max(quarter).alias("last"))
        .groupBy("first", "last")
        .count()
        .withColumn("quarter", F.explode(F.sequence("first", "last")))
        .groupBy(quarter)
        .agg(
            F.sum(n_banks).alias("n_alive"),
            F.sum(F.when(quarter == F.col("first"), n_banks)).alias("n_first"),
            F.sum(F.when(quarter == F.col("last"), n_banks)).alias("n_last"),
        )
    )

    quarter_range = F.sequence(F.min("quarter"), F.max("quarter"))
    quarters = complete_grid(
        active_counts.join(filer_counts, "quarter", "left"),
        [],
        "quarter",
        quarter_range,
    ).fillna(0)
    n_skipping = (F.col("n_alive") - F.col("n_filing")).alias("n_skipping")
    return quarters.select(
        quarter_end("quarter").alias("quarter_end"),
        "n_filing",
        "n_first",
        "n_last",
        n_skipping,
    )


def winsorize_leverage(
    panel: DataFrame, lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Return bank leverage with a ``y_clipped`` column, winsorized at exact per-date quantiles."""
    leverage = bank_leverage(panel)
    bounds = exact_quantiles(leverage, "y", ["ds"], {"lower": lower, "upper": upper})
    clipped = clip("y", F.col("lower"), F.col("upper")).alias("y_clipped")
    return join_lookup(leverage, bounds, ["ds"]).select(*leverage.columns, clipped)


def fit_leverage_fixed_effects(panel: DataFrame) -> DataFrame:
    """Fit bank and date fixed effects to capped leverage, giving a trend that entry and exit do not distort."""
    capped = bank_leverage(panel).withColumn("y", clip("y", upper=LEVERAGE_CAP))
    return two_way_effects(capped, "unique_id", "ds", "y").withColumnRenamed(
        "entity_effect", "bank_effect"
    )
