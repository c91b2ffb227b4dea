"""The four ratio datasets: leverage and cash liquidity, per bank and per holding company."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import is_constant
from ledgerpanel.functions.ratios import LEVERAGE, LIQUIDITY, Ratio
from ledgerpanel.operators.joins import join_lookup, union_with_label
from ledgerpanel.operators.series import (
    StackedDatasets,
    constant_series,
    drop_constant_series,
    with_valid_ratio,
    sum_by_key,
    to_series,
)
from ledgerpanel.schemas import MEASURE_COLUMNS
from ledgerpanel.settings import GROUP_ROWS
from ledgerpanel.workspace import (
    MaterializedFrame,
    Result,
    materialize,
    run_concurrently,
    stage,
)

# Placeholder holding company id for banks without a parent.
NO_PARENT_ID = "0"

RATIO_DATASETS = (
    "bank_leverage",
    "holding_leverage",
    "bank_liquidity",
    "holding_liquidity",
)

_RATIOS = (LEVERAGE, LIQUIDITY)


def has_parent() -> Column:
    """Return a predicate that is false for the placeholder ``bhcid`` and null for a null one, so filters drop both."""
    return F.col("bhcid") != NO_PARENT_ID


def parent_sums(
    panel: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Sum measures by holding company id and date, including the placeholder id.

    Invalid filings are included: a subsidiary's negative equity is part of its parent's balance sheet.
    """
    return sum_by_key(panel, ["bhcid", "date"], measures)


def aggregate_holdings(
    panel: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Sum measures by holding company and date, excluding banks without a parent."""
    return parent_sums(panel.where(has_parent()), measures)


def build_ratio_series(balances: DataFrame, key: str, ratio: Ratio) -> DataFrame:
    """Return the valid values of a ratio as one series per key, without deduplicating."""
    return to_series(with_valid_ratio(balances, ratio), key, "date", ratio.name)


def bank_leverage(panel: DataFrame) -> DataFrame:
    """Compute assets over equity for each filing."""
    return build_ratio_series(panel, "rssdid", LEVERAGE)


def bank_liquidity(panel: DataFrame) -> DataFrame:
    """Compute cash over assets for each filing, excluding constant series."""
    return drop_constant_series(build_ratio_series(panel, "rssdid", LIQUIDITY))


def holding_leverage(panel: DataFrame) -> DataFrame:
    """Compute total assets over total equity per holding company and date."""
    return build_ratio_series(aggregate_holdings(panel), "bhcid", LEVERAGE)


def holding_liquidity(panel: DataFrame) -> DataFrame:
    """Compute total cash over total assets per holding company and date, excluding constant series."""
    return drop_constant_series(
        stage(build_ratio_series(aggregate_holdings(panel), "bhcid", LIQUIDITY))
    )


@dataclass(frozen=True)
class AggregationLevel:
    """Builds both ratio datasets for banks or holding companies using shared scans of their balance sheets.

    One scan summarises every series, giving the constant-series flags, the row counts after each cleaning stage, and
    each dataset's size and value range. Each later scan produces the rows of both datasets at once.
    """

    name: str
    balances: DataFrame
    key: str
    publishable: Column

    @property
    def dataset_names(self) -> dict[str, str]:
        """Mapping from ratio name to dataset name."""
        return {ratio.name: f"{self.name}_{ratio.name}" for ratio in _RATIOS}

    @cached_property
    def summary(self) -> MaterializedFrame:
        return materialize(self.summarise())

    def both_ratios(self) -> DataFrame:
        """Return ``unique_id``, ``ds`` and both ratios for rows in either dataset. An excluded ratio is null."""
        # Include the longest series in the lookup so that the join can salt skewed keys.
        is_skewed = F.col("input") > GROUP_ROWS.of(self.balances.sparkSession)
        lookup = self.summary.where(F.col("is_constant") | is_skewed).select(
            self.key, "is_constant", "input"
        )
        candidates = self.balances.where(
            self.publishable & (LEVERAGE.guard | LIQUIDITY.guard)
        )
        projected = candidates.select(self.key, "date", *MEASURE_COLUMNS)
        flagged = join_lookup(projected, lookup, [self.key], "left", counts="input")
        liquidity = F.when(~F.col("is_constant").eqNullSafe(True), LIQUIDITY.value)
        rows = flagged.select(self.key, "date", LEVERAGE.value, liquidity)
        return rows.toDF("unique_id", "ds", *self.dataset_names).dropna(
            how="all", subset=list(self.dataset_names)
        )

    def datasets(self, rows: DataFrame | None = None) -> dict[str, DataFrame]:
        """Split :meth:`both_ratios`, or ``rows`` derived from it, into two datasets keyed by name."""
        rows = self.both_ratios() if rows is None else rows
        return {
            name: rows.where(F.isnotnull(ratio)).select(
                "unique_id", "ds", F.col(ratio).alias("y")
            )
            for ratio, name in self.dataset_names.items()
        }

    def stacked(self) -> StackedDatasets:
        def build_dataset_structs(**fields: Callable[[str], Column]) -> Column:
            def build_struct(ratio: str, name: str) -> Column:
                return F.struct(
                    F.lit(name).alias("dataset"),
                    *[fn(ratio).alias(field) for field, fn in fields.items()],
                )

            return F.array(
                *[build_struct(*item) for item in self.dataset_names.items()]
            )

        rows = (
            self.both_ratios()
            .select("unique_id", "ds", F.inline(build_dataset_structs(y=F.col)))
            .where(F.isnotnull("y"))
        )
        totals = build_dataset_structs(
            n_series=lambda ratio: F.count_if(F.col(f"final_{ratio}") > 0),
            n_rows=lambda ratio: F.sum(f"final_{ratio}"),
            low=lambda ratio: F.min(
                F.when(F.col(f"final_{ratio}") > 0, F.col(f"low_{ratio}"))
            ),
            high=lambda ratio: F.max(
                F.when(F.col(f"final_{ratio}") > 0, F.col(f"high_{ratio}"))
            ),
        )
        extents = self.summary.rows.agg(totals.alias("totals")).select(
            F.inline("totals")
        )
        return StackedDatasets(list(self.dataset_names.values()), rows, extents)

    def summarise(self) -> DataFrame:
        """Compute per-series row counts by cleaning stage, min and max ratios, and a constant-liquidity flag."""
        leverage, liquidity = (
            F.when(self.publishable, ratio.value) for ratio in _RATIOS
        )
        return self.balances.groupBy(self.key).agg(
            F.count("*").alias("input"),
            F.count_if(LEVERAGE.guard).alias("guarded_leverage"),
            F.count_if(LEVERAGE.is_valid).alias("valid_leverage"),
            F.count(leverage).alias("final_leverage"),
            F.min(leverage).alias("low_leverage"),
            F.max(leverage).alias("high_leverage"),
            F.count_if(LIQUIDITY.guard).alias("guarded_liquidity"),
            F.count(liquidity).alias("cleaned_liquidity"),
            is_constant(liquidity).alias("is_constant"),
            F.when(is_constant(liquidity), 0)
            .otherwise(F.count(liquidity))
            .alias("final_liquidity"),
            F.min(liquidity).alias("low_liquidity"),
            F.max(liquidity).alias("high_liquidity"),
        )


def build_bank_level(panel: DataFrame) -> AggregationLevel:
    return AggregationLevel(
        "bank", panel, "rssdid", F.isnotnull("rssdid") & F.isnotnull("date")
    )


def build_holding_level(panel: DataFrame) -> AggregationLevel:
    """Build the holding company level, staging the sums so that the panel is aggregated only once."""
    return AggregationLevel("holding", stage(parent_sums(panel)), "bhcid", has_parent())


def run_for_both_levels(
    panel: DataFrame, action: Callable[[AggregationLevel], Result]
) -> list[Result]:
    """Run an action concurrently for the bank and holding company levels."""
    actions = [
        lambda: action(build_bank_level(panel)),
        lambda: action(build_holding_level(panel)),
    ]
    return run_concurrently(panel.sparkSession, actions)


def ratio_datasets(panel: DataFrame) -> dict[str, DataFrame]:
    """Return all four ratio datasets, keyed by name."""
    banks, holdings = run_for_both_levels(panel, AggregationLevel.datasets)
    return banks | holdings


def find_constant_series(panel: DataFrame) -> DataFrame:
    """Return the constant series excluded from the liquidity datasets, each with its ratio."""
    return union_with_label(
        {
            "bank_liquidity": constant_series(
                build_ratio_series(panel, "rssdid", LIQUIDITY)
            ),
            "holding_liquidity": constant_series(
                build_ratio_series(aggregate_holdings(panel), "bhcid", LIQUIDITY)
            ),
        }
    )


def compute_cleaning_funnel(panel: DataFrame) -> DataFrame:
    """Count the rows left after each cleaning stage, as ``(dataset, stage, n)``, in one pass per level."""
    holdings = AggregationLevel("holding", parent_sums(panel), "bhcid", has_parent())
    return build_funnel_from_summaries(
        build_bank_level(panel).summarise(), holdings.summarise()
    )


def build_funnel_from_summaries(
    bank_summary: DataFrame, holding_summary: DataFrame
) -> DataFrame:
    """Build the :func:`compute_cleaning_funnel` result from the bank and holding company summaries."""
    bank_stages = _stage_count_exprs("bank") | {
        ("cohorts", "observations"): F.sum("valid_leverage"),
        ("cohorts", "banks"): F.count_if(
            F.isnotnull("rssdid") & (F.col("valid_leverage") > 0)
        ),
    }
    return _unpivot_stage_counts(bank_summary, bank_stages).union(
        _unpivot_stage_counts(holding_summary, _stage_count_exprs("holding"))
    )


def _stage_count_exprs(level: str) -> dict[tuple[str, str], Column]:
    leverage = f"{level}_leverage"
    liquidity = f"{level}_liquidity"
    return {
        (leverage, "input"): F.sum("input"),
        (leverage, "guarded"): F.sum("guarded_leverage"),
        (leverage, "final"): F.sum("final_leverage"),
        (liquidity, "input"): F.sum("input"),
        (liquidity, "guarded"): F.sum("guarded_liquidity"),
        (liquidity, "cleaned"): F.sum("cleaned_liquidity"),
        (liquidity, "constant_series"): F.count_if("is_constant"),
        (liquidity, "final"): F.sum("final_liquidity"),
    }


def _unpivot_stage_counts(
    counts: DataFrame, stages: dict[tuple[str, str], Column]
) -> DataFrame:
    structs = [
        F.struct(F.lit(dataset), F.lit(name), F.zeroifnull(total))
        for (dataset, name), total in stages.items()
    ]
    return (
        counts.agg(F.array(*structs).alias("stages"))
        .select(F.inline("stages"))
        .toDF("dataset", "stage", "n")
    )
