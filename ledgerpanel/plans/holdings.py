"""Holding-company reports: consolidated totals, concentration, asset growth and bank-to-parent comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import is_finite, sum_or_zero
from ledgerpanel.functions.quarters import quarter_end, quarter_index
from ledgerpanel.functions.ratios import DENOMINATOR_FLOOR, LEVERAGE, LIQUIDITY
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.operators.series import drop_null_keys, with_valid_ratio
from ledgerpanel.operators.time_series import lag_by_quarters
from ledgerpanel.plans.cohorts import dated_observations
from ledgerpanel.plans.ratios import has_parent, aggregate_holdings
from ledgerpanel.schemas import FILING_KEY, MEASURE_COLUMNS
from ledgerpanel.workspace import materialize, stage


def holding_totals(panel: DataFrame) -> DataFrame:
    """Sum measures and count filings and banks per holding id and date, including the no-parent placeholder id."""
    groups = drop_null_keys(panel, ["bhcid", "date"]).groupBy("bhcid", "date")
    sums = [sum_or_zero(name).alias(name) for name in MEASURE_COLUMNS]
    return groups.agg(
        *sums, F.count("*").alias("n_rows"), F.count_distinct("rssdid").alias("n_banks")
    )


def largest_holdings(panel: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` holding companies by total assets per date, with their ratios where defined."""
    return _top_n_by_assets(
        _filter_positive_assets(aggregate_holdings(panel)), top
    ).select(
        "ds",
        "size_rank",
        "bhcid",
        "assets",
        LEVERAGE.value.alias("leverage"),
        LIQUIDITY.value.alias("liquidity"),
    )


def holding_concentration(panel: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index of holding-company assets and the top-10 share per date."""
    sizes = stage(_filter_positive_assets(aggregate_holdings(panel, ["assets"])))
    date_totals = sizes.groupBy("ds").agg(
        F.count("*").alias("n_holdings"), F.sum("assets").alias("total_assets")
    )
    total = F.col("total_assets")
    by_date = join_lookup(sizes, date_totals, ["ds"], counts="n_holdings").groupBy(
        *date_totals.columns
    )
    hhi = by_date.agg(F.sum((F.col("assets") / total) ** 2).alias("hhi"))
    top10_totals = (
        _top_n_by_assets(sizes, 10)
        .groupBy("ds")
        .agg(F.sum("assets").alias("top_assets"))
    )
    return hhi.join(top10_totals, "ds").select(
        *hhi.columns, (F.col("top_assets") / total).alias("top10_share")
    )


def holding_growth_sources(panel: DataFrame) -> DataFrame:
    """Decompose each holding company's quarterly asset change by source, to explain jumps in its series.

    ``organic`` is the change for banks held in both quarters. A bank held only in the current quarter is ``acquired``
    if it filed in the previous quarter, otherwise ``entered``. A bank held only in the previous quarter is ``sold``
    if it filed in the current quarter, otherwise ``exited``. The components satisfy
    ``assets = previous_assets + organic + acquired + entered - sold - exited``.
    """
    filing = F.struct("bhcid", "assets")
    parent = F.col("bhcid")
    assets = F.col("assets")
    adjacent = {
        "before": lag_by_quarters(filing, 1, ["rssdid"]),
        "after": lag_by_quarters(filing, -1, ["rssdid"]),
    }
    filings = materialize(
        _latest_quarterly_filings(panel), as_table=True, last_quarter=F.max("quarter")
    )
    was_held = parent.eqNullSafe(F.col("before.bhcid"))
    is_retained = parent.eqNullSafe(F.col("after.bhcid"))

    # Each filing contributes twice: to its own quarter, and as the opening balance of the next.
    current_quarter = {
        "organic": F.when(was_held, assets - F.col("before.assets")),
        "acquired": F.when(~was_held & F.isnotnull("before"), assets),
        "entered": F.when(F.isnull("before"), assets),
        "assets": assets,
    }
    next_quarter = {
        "previous_assets": assets,
        "sold": F.when(~is_retained & F.isnotnull("after"), assets),
        "exited": F.when(F.isnull("after"), assets),
    }
    totals = {
        name: F.zeroifnull(F.sum(F.when(F.col("ahead") == offset, amount))).alias(name)
        for offset, amounts in enumerate([current_quarter, next_quarter])
        for name, amount in amounts.items()
    }
    columns = (
        "previous_assets",
        "organic",
        "acquired",
        "entered",
        "sold",
        "exited",
        "assets",
    )
    quarter = F.col("quarter") + F.col("ahead")
    return (
        filings.rows.withColumns(adjacent)
        .where(has_parent())
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .where(quarter <= filings.metrics["last_quarter"])
        .groupBy("bhcid", quarter_end(quarter).alias("ds"))
        .agg(*[totals[name] for name in columns])
    )


def bank_versus_parent(panel: DataFrame) -> DataFrame:
    """Return each subsidiary bank's leverage, its parent's leverage, and its share of the parent's assets."""
    consolidated = with_valid_ratio(aggregate_holdings(panel), LEVERAGE).select(
        "bhcid", "date", "assets", "leverage"
    )
    parents = consolidated.toDF("bhcid", "date", "parent_assets", "parent_leverage")
    joined = join_lookup(
        dated_observations(panel).where(has_parent()),
        parents,
        ["bhcid", "date"],
        "left",
    )
    asset_share = F.try_divide("assets", "parent_assets").alias("asset_share")
    return joined.select(
        "rssdid", "bhcid", "date", "leverage", "parent_leverage", asset_share
    )


def _latest_quarterly_filings(panel: DataFrame) -> DataFrame:
    """Deduplicate per bank and ``quarter`` by latest date, then largest assets, then lowest parent id (nulls last)."""
    valid = drop_null_keys(panel, FILING_KEY).where(
        is_finite("assets") & (F.col("assets") > DENOMINATOR_FLOOR)
    )
    sort_key = F.struct(
        -F.unix_date("date"), -F.col("assets"), F.isnull("bhcid"), "bhcid", "assets"
    )
    latest = valid.groupBy("rssdid", quarter_index("date").alias("quarter")).agg(
        F.min(sort_key).alias("filing")
    )
    return latest.select("rssdid", "quarter", "filing.bhcid", "filing.assets")


def _filter_positive_assets(totals: DataFrame) -> DataFrame:
    return totals.where(is_finite("assets") & (F.col("assets") > 0)).withColumnRenamed(
        "date", "ds"
    )


def _top_n_by_assets(sizes: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` rows by assets per date.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles only its top rows per date.
    """
    size_rank = F.row_number().over(
        Window.partitionBy("ds").orderBy(F.desc("assets"), "bhcid")
    )
    return sizes.withColumn("size_rank", size_rank).where(F.col("size_rank") <= top)
