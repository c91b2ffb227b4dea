"""Apply restated, late and withdrawn filings, and measure their impact on published history.

An amendment is keyed by bank and date and holds a full replacement record. Amendments are deduplicated by latest
``received_at``, then highest id. The latest one replaces all panel rows for its key, or deletes them if it is a
withdrawal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.labels import SCHEME_LABELS
from ledgerpanel.functions.numbers import sum_or_zero, weighted_mean
from ledgerpanel.functions.ratios import LEVERAGE
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.operators.series import nans_to_nulls, with_valid_ratio
from ledgerpanel.plans.cohorts import assign_cohorts, dated_observations
from ledgerpanel.plans.ratios import has_parent
from ledgerpanel.schemas import CORE_PANEL_SCHEMA, FILING_KEY, MEASURE_COLUMNS
from ledgerpanel.workspace import MaterializedFrame, materialize, run_concurrently

PRECEDENCE = ("received_at", "amendment_id")
REPORTING_LAGS = (90, 180, 365)
REVISION_TOLERANCE = 1e-9

_RELEASES = ("old", "new")


def has_filing_key() -> Column:
    return F.isnotnull("rssdid") & F.isnotnull("date")


def latest_amendment_struct(*extra_columns: Column | str) -> Column:
    """Aggregate to the latest amendment as a struct. All fields come from the same row, including nulls."""
    return F.max(
        F.struct(*PRECEDENCE, "withdrawn", "bhcid", *MEASURE_COLUMNS, *extra_columns)
    )


def get_latest_amendments(amendments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest amendment per filing, within each ``by`` group if given. Duplicates have no effect."""
    latest = (
        amendments.where(has_filing_key())
        .groupBy(*by, *FILING_KEY)
        .agg(latest_amendment_struct().alias("winner"))
    )
    return latest.select(*by, *FILING_KEY, "winner.*")


def apply_amendments(panel: DataFrame, latest: MaterializedFrame) -> DataFrame:
    """Merge the ``latest`` amendments into the panel. ``amendment_id`` is null on unamended rows."""
    unamended = join_lookup(
        panel, latest.select(*FILING_KEY), FILING_KEY, "left_anti"
    ).select(*CORE_PANEL_SCHEMA.names)
    restated = latest.rows.where(~F.col("withdrawn")).select(
        *CORE_PANEL_SCHEMA.names, "amendment_id"
    )
    return nans_to_nulls(unamended.unionByName(restated, allowMissingColumns=True))


def cohort_reassignments(panel: DataFrame, amendments: DataFrame) -> DataFrame:
    """Return banks whose cohort changes after the merge, due to their own amendments or those of other banks."""
    assignment_tasks = [
        lambda: assign_cohorts(panel),
        lambda: assign_cohorts(
            apply_amendments(panel, materialize(get_latest_amendments(amendments)))
        ),
    ]
    old, new = run_concurrently(panel.sparkSession, assignment_tasks)

    def build_comparison_struct(scheme: str) -> Column:
        quartiles = [
            F.col(f"{release}.{scheme}_quartile").alias(f"{release}_quartile")
            for release in _RELEASES
        ]
        sizes = [
            F.col(f"{release}.initial_assets").alias(f"{release}_initial_assets")
            for release in _RELEASES
        ]
        return F.struct(F.lit(scheme).alias("scheme"), "rssdid", *quartiles, *sizes)

    return (
        old.alias("old")
        .join(new.alias("new"), "rssdid", "full")
        .select(F.inline(F.array(*map(build_comparison_struct, SCHEME_LABELS))))
        .where(~F.col("old_quartile").eqNullSafe(F.col("new_quartile")))
    )


def holding_leverage_revisions(panel: DataFrame, amendments: DataFrame) -> DataFrame:
    """Return the holding-company leverage observations that the merge adds, removes or changes.

    Each row is flagged with the releases it belongs to, so one aggregation sums both and no outer join is needed.
    """
    latest = materialize(get_latest_amendments(amendments))
    columns = ["bhcid", "date", "assets", "equity"]
    original = join_lookup(
        panel, latest.select(*FILING_KEY, "amendment_id"), FILING_KEY, "left"
    )
    original = original.select(
        *columns, F.lit(True).alias("old"), F.isnull("amendment_id").alias("new")
    )
    restated = latest.rows.select(
        *columns, F.lit(False).alias("old"), (~F.col("withdrawn")).alias("new")
    )

    sums = [
        sum_or_zero(F.when(F.col(release), F.col(measure))).alias(
            f"{release}_{measure}"
        )
        for release in _RELEASES
        for measure in ("assets", "equity")
    ]
    leverages = {
        f"{release}_y": replace(
            LEVERAGE, numerator=f"{release}_assets", denominator=f"{release}_equity"
        ).value
        for release in _RELEASES
    }
    old, new = F.col("old_y"), F.col("new_y")
    revision = (
        F.when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "removed")
        .when(F.abs(new - old) > old * REVISION_TOLERANCE, "changed")
    )
    return (
        original.unionByName(restated)
        .where(has_parent() & F.isnotnull("date"))
        .groupBy(F.col("bhcid").alias("unique_id"), F.col("date").alias("ds"))
        .agg(*sums)
        .withColumns(leverages)
        .select("unique_id", "ds", revision.alias("revision"), old, new)
        .where(F.isnotnull("revision"))
    )


def point_in_time_leverage(
    panel: DataFrame, amendments: DataFrame, lags: Sequence[int] = REPORTING_LAGS
) -> DataFrame:
    """Compute asset-weighted system leverage per report date, as of each lag (in days) after that date."""
    delay, lag = F.col("delay"), F.col("lag_days")
    exploded_lags = F.explode(F.lit(list(lags)))
    eligible = (
        amendments.where(has_filing_key())
        .withColumn("delay", F.datediff(F.col("received_at").cast("date"), "date"))
        .where(delay <= max(lags))
    )

    # The original filing applies until its first amendment is received.
    min_delays = eligible.groupBy(*FILING_KEY).agg(F.min("delay").alias("delay"))
    original = join_lookup(dated_observations(panel), min_delays, FILING_KEY, "left")
    unamended = original.withColumn("lag_days", exploded_lags).where(
        delay.isNull() | (delay > lag)
    )

    latest = get_latest_amendments(
        eligible.withColumn("lag_days", exploded_lags).where(delay <= lag),
        by=["lag_days"],
    )
    restated = with_valid_ratio(latest.where(~F.col("withdrawn")), LEVERAGE)

    columns = [F.col("date").alias("ds"), "lag_days", "leverage", "assets"]
    return (
        unamended.select(*columns)
        .unionByName(restated.select(*columns))
        .groupBy("ds", "lag_days")
        .agg(
            F.count("*").alias("n_rows"), weighted_mean("leverage", "assets").alias("y")
        )
    )
