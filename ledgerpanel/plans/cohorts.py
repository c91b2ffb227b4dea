"""Bank size quartiles and the two cohort leverage datasets built on them.

Each bank is assigned a fixed cohort based on the assets in its first valid filing. Equal-weighted (``ew``) quartiles
have roughly equal bank counts and report unweighted means. Value-weighted (``vw``) quartiles have roughly equal total
initial assets and report means weighted by current assets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.labels import EW_LABELS, VW_LABELS
from ledgerpanel.functions.numbers import weighted_mean
from ledgerpanel.functions.ratios import LEVERAGE
from ledgerpanel.operators import cohorts
from ledgerpanel.operators.joins import complete_grid, join_lookup, union_with_label
from ledgerpanel.operators.ranking import running_sum
from ledgerpanel.operators.series import with_valid_ratio, to_series
from ledgerpanel.workspace import MaterializedFrame, materialize

COHORT_DATASETS = {"ew": "ew_cohort_leverage", "vw": "vw_cohort_leverage"}


def valid_observations(panel: DataFrame) -> DataFrame:
    """Return filings with a bank id and valid ``leverage``. Undated rows are kept as they can still set initial size."""
    return with_valid_ratio(panel.where(F.isnotnull("rssdid")), LEVERAGE)


def dated_observations(panel: DataFrame) -> DataFrame:
    return valid_observations(panel).where(F.isnotnull("date"))


def initial_sizes(panel: DataFrame) -> DataFrame:
    """Return one row per bank with the ``first_date`` and ``initial_assets`` of its earliest valid filing."""
    first_filings = cohorts.first_observation(
        valid_observations(panel), "rssdid", "date", "assets"
    )
    return first_filings.toDF("rssdid", "first_date", "initial_assets")


def ew_cohorts(panel: DataFrame) -> DataFrame:
    """Return each bank's rank by initial size and its equal-weighted quartile."""
    ranked = cohorts.equal_count_cohorts(
        initial_sizes(panel), "rssdid", "initial_assets", EW_LABELS
    )
    return ranked.drop("n_ranked").withColumnsRenamed(
        {"rank": "size_rank", "cohort": "quartile"}
    )


def vw_cohorts(panel: DataFrame) -> DataFrame:
    """Return each bank's cumulative share of initial assets and its value-weighted quartile."""
    cumulative = cohorts.equal_share_cohorts(
        initial_sizes(panel), "rssdid", "initial_assets", VW_LABELS
    )
    renames = {
        "running_total": "cum_assets",
        "running_share": "cum_share",
        "cohort": "quartile",
    }
    return cumulative.select("rssdid", "initial_assets", *renames).withColumnsRenamed(
        renames
    )


def approx_ew_cohorts(panel: DataFrame) -> DataFrame:
    """Assign equal-weighted quartiles from approximate quantiles, for when there are too many banks to sort."""
    assignments = cohorts.approx_count_cohorts(
        initial_sizes(panel).drop("first_date"), "initial_assets", EW_LABELS
    )
    return assignments.withColumnRenamed("cohort", "quartile")


def assign_cohorts(panel: DataFrame) -> DataFrame:
    """Compute each bank's ``initial_assets``, ``ew_quartile`` and ``vw_quartile`` with a single sort."""
    sizes = initial_sizes(panel).drop("first_date")
    return running_sum(sizes, "initial_assets", ["initial_assets", "rssdid"]).select(
        "rssdid",
        "initial_assets",
        cohorts.equal_count_label(EW_LABELS).alias("ew_quartile"),
        cohorts.equal_share_label(VW_LABELS).alias("vw_quartile"),
    )


def attach_cohorts(
    observations: DataFrame, assignments: DataFrame | MaterializedFrame
) -> DataFrame:
    """Join observations to their bank's cohort assignments, dropping unmatched rows."""
    return join_lookup(observations, assignments, ["rssdid"])


def cohort_bank_counts(assignments: DataFrame) -> DataFrame:
    """Return the bank count and initial size range per cohort. Empty cohorts are included for ``ew`` only."""

    def summarise(scheme: str) -> DataFrame:
        return assignments.groupBy(F.col(f"{scheme}_quartile").alias("quartile")).agg(
            F.count("*").alias("n_banks"),
            F.min("initial_assets").alias("min_initial_assets"),
            F.max("initial_assets").alias("max_initial_assets"),
        )

    equal_weighted = complete_grid(summarise("ew"), [], "quartile", EW_LABELS).fillna(
        {"n_banks": 0}
    )
    return union_with_label({"ew": equal_weighted, "vw": summarise("vw")}, "scheme")


def unpivot_cohort_schemes(observations: DataFrame) -> DataFrame:
    """Unpivot to one row per observation and scheme, with the cohort as ``unique_id`` and the scheme's ``weight``."""
    memberships = F.array(
        F.struct(F.col("ew_quartile").alias("unique_id"), F.lit(1.0).alias("weight")),
        F.struct(
            F.col("vw_quartile").alias("unique_id"), F.col("assets").alias("weight")
        ),
    )
    return observations.select("*", F.inline(memberships))


def cohort_means(observations: DataFrame, value: Column | str) -> DataFrame:
    """Compute ``n_rows`` and the mean ``y`` per cohort and date, using each scheme's weights."""
    grouped = unpivot_cohort_schemes(observations).groupBy(
        "unique_id", F.col("date").alias("ds")
    )
    return grouped.agg(
        F.count("*").alias("n_rows"), weighted_mean(value, "weight").alias("y")
    )


def ew_cohort_leverage(panel: DataFrame) -> DataFrame:
    """Compute mean leverage per equal-weighted quartile. Every date has all four quartiles, with null for empty ones."""
    observations = attach_cohorts(
        dated_observations(panel), ew_cohorts(panel).select("rssdid", "quartile")
    )
    means = observations.groupBy("quartile", "date").agg(F.avg("leverage").alias("y"))
    return _with_empty_quartiles(to_series(means, "quartile", "date", "y"))


def vw_cohort_leverage(panel: DataFrame) -> DataFrame:
    """Compute asset-weighted mean leverage per value-weighted quartile and date. Empty groups are omitted."""
    observations = attach_cohorts(
        dated_observations(panel), vw_cohorts(panel).select("rssdid", "quartile")
    )
    means = observations.groupBy("quartile", "date").agg(
        weighted_mean("leverage", "assets").alias("y")
    )
    return to_series(means, "quartile", "date", "y")


def cohort_datasets(
    panel: DataFrame, assignments: MaterializedFrame | None = None
) -> dict[str, DataFrame]:
    """Build both cohort leverage datasets, keyed by name, from one ranking and one join."""
    observations = attach_cohorts(
        dated_observations(panel), assignments or materialize(assign_cohorts(panel))
    )
    means = materialize(cohort_means(observations, "leverage").drop("n_rows")).rows
    return {
        COHORT_DATASETS["ew"]: _with_empty_quartiles(
            means.where(F.col("unique_id").isin(*EW_LABELS))
        ),
        COHORT_DATASETS["vw"]: means.where(F.col("unique_id").isin(*VW_LABELS)),
    }


def _with_empty_quartiles(means: DataFrame) -> DataFrame:
    return complete_grid(means, ["ds"], "unique_id", EW_LABELS).select(
        "unique_id", "ds", "y"
    )
