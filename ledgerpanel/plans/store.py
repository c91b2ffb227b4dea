"""A store directory holding the panel and the six datasets as tables updated incrementally from the amendment feed.

``create_store`` runs the initial load, ``amend_store`` applies each batch of amendments, and ``export_datasets``
publishes the current snapshot as the plain, sorted Parquet that a full build would write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.operators.joins import join_lookup, union_with_label
from ledgerpanel.operators.series import nans_to_nulls
from ledgerpanel.plans import ratios
from ledgerpanel.plans.amendments import (
    PRECEDENCE,
    apply_amendments,
    has_filing_key,
    get_latest_amendments,
)
from ledgerpanel.plans.cohorts import COHORT_DATASETS, cohort_datasets
from ledgerpanel.schemas import (
    AMENDMENT_SCHEMA,
    CORE_PANEL_SCHEMA,
    FILING_KEY,
    SERIES_SCHEMA,
    require_schema,
    build_schema,
)
from ledgerpanel.sources import folders
from ledgerpanel.sources.datasets import write_datasets
from ledgerpanel.sources.keyed_table import KeyedTable
from ledgerpanel.workspace import (
    MaterializedFrame,
    map_concurrently,
    materialize,
    run_concurrently,
    stage,
)

ALL_DATASETS = (*ratios.RATIO_DATASETS, *COHORT_DATASETS.values())

# Rows record their latest amendment (withdrawals as tombstones), so a late-arriving older one cannot overwrite them.
_STORED_FILING_SCHEMA = build_schema(
    *CORE_PANEL_SCHEMA, *[AMENDMENT_SCHEMA[name] for name in (*PRECEDENCE, "withdrawn")]
)
# Floating-point sums depend on summation order. Differences within this relative tolerance are not written.
_FLOAT_TOLERANCE = 1e-12


def get_panel_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_dir}/panel", _STORED_FILING_SCHEMA, FILING_KEY)


def get_quarantine_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Return the table of amendments without a filing key, deduplicated by ``amendment_id``."""
    return KeyedTable(
        spark, f"{store_dir}/quarantine", AMENDMENT_SCHEMA, ("amendment_id",)
    )


def get_dataset_table(spark: SparkSession, store_dir: str, name: str) -> KeyedTable:
    """Return a dataset's table. Ratio datasets are replaced by series, cohort datasets by observation."""
    keys = ("unique_id",) if name in ratios.RATIO_DATASETS else ("unique_id", "ds")
    return KeyedTable(spark, f"{store_dir}/{name}", SERIES_SCHEMA, keys)


def read_panel(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the current merged panel, excluding withdrawn filings."""
    filings = (
        _require_table_exists(get_panel_table(spark, store_dir))
        .read()
        .where(~F.col("withdrawn"))
    )
    return nans_to_nulls(filings.select(*CORE_PANEL_SCHEMA.names, "amendment_id"))


def read_datasets(
    spark: SparkSession, store_dir: str, names: Sequence[str] = ALL_DATASETS
) -> dict[str, DataFrame]:
    return map_concurrently(
        spark,
        lambda name: _require_table_exists(
            get_dataset_table(spark, store_dir, name)
        ).read(),
        names,
    )


def store_panel(panel: DataFrame, store_dir: str) -> None:
    require_schema(panel, CORE_PANEL_SCHEMA, "the panel")
    unamended = panel.withColumns(
        {
            "received_at": F.lit(None),
            "amendment_id": F.lit(None),
            "withdrawn": F.lit(False),
        }
    )
    get_panel_table(panel.sparkSession, store_dir).overwrite(unamended)


def store_datasets(datasets: Mapping[str, DataFrame], store_dir: str) -> None:
    spark = next(iter(datasets.values())).sparkSession
    map_concurrently(
        spark,
        lambda name: get_dataset_table(spark, store_dir, name).overwrite(
            datasets[name]
        ),
        datasets,
    )


def create_store(panel: DataFrame, store_dir: str) -> None:
    """Initialize a store with a panel and the six datasets built from it."""
    steps = [
        lambda: store_panel(panel, store_dir),
        lambda: store_datasets(ratios.ratio_datasets(panel), store_dir),
        lambda: store_datasets(cohort_datasets(panel), store_dir),
    ]
    run_concurrently(panel.sparkSession, steps)


def upsert_amendments(amendments: DataFrame, store_dir: str) -> DataFrame:
    """Atomically upsert amendments into the stored panel and return it. The datasets are not refreshed."""
    spark = amendments.sparkSession
    latest_amendments = _stage_amendments(amendments, store_dir)
    if latest_amendments.n_rows:
        get_panel_table(spark, store_dir).upsert(latest_amendments.rows)
    return read_panel(spark, store_dir)


def amend_store(amendments: DataFrame, store_dir: str) -> int:
    """Apply amendments to the panel and all six datasets, and return the number of changed filings.

    The panel is upserted last, so an interrupted job leaves the amendments pending and a rerun completes the update.
    """
    spark = amendments.sparkSession
    latest_amendments = _stage_amendments(amendments, store_dir)
    if latest_amendments.n_rows:
        panel = read_panel(spark, store_dir)
        refresh_fns = (refresh_ratio_datasets, refresh_cohort_datasets)
        run_concurrently(
            spark,
            [
                partial(refresh, panel, latest_amendments, store_dir)
                for refresh in refresh_fns
            ],
        )
        get_panel_table(spark, store_dir).upsert(latest_amendments.rows)
    return latest_amendments.n_rows


def refresh_ratio_datasets(
    panel: DataFrame, winners: MaterializedFrame, store_dir: str
) -> DataFrame:
    """Replace the ratio series affected by ``winners`` (the latest amendment per filing) and return all stored rows.

    Whole series are recomputed, because one filing can change whether a series is constant. A change of parent
    affects both the old and the new holding company. The panel is read once for banks and once for holding companies.
    """
    spark = panel.sparkSession

    def get_filings(affected_keys: MaterializedFrame) -> DataFrame:
        return join_lookup(
            panel.select(*CORE_PANEL_SCHEMA.names),
            affected_keys,
            affected_keys.rows.columns,
            "left_semi",
        )

    def replace_series(
        affected_keys: MaterializedFrame, level: ratios.AggregationLevel
    ) -> None:
        datasets = level.datasets()

        def update_dataset(name: str) -> None:
            get_dataset_table(spark, store_dir, name).append(
                datasets[name], clearing=affected_keys.rows.toDF("unique_id")
            )

        map_concurrently(spark, update_dataset, datasets)

    banks = materialize(winners.rows.select("rssdid").distinct())
    bank_filings = stage(get_filings(banks))

    def refresh_banks() -> None:
        replace_series(
            banks, ratios.build_bank_level(apply_amendments(bank_filings, winners))
        )

    def refresh_holdings() -> None:
        old_parents = join_lookup(
            bank_filings, winners.select(*FILING_KEY), FILING_KEY, "left_semi"
        ).select("bhcid")
        new_parents = winners.rows.where(~F.col("withdrawn")).select("bhcid")
        parents = materialize(
            old_parents.union(new_parents).where(ratios.has_parent()).distinct()
        )
        replace_series(
            parents,
            ratios.build_holding_level(apply_amendments(get_filings(parents), winners)),
        )

    run_concurrently(spark, [refresh_banks, refresh_holdings])
    return union_with_label(read_datasets(spark, store_dir, ratios.RATIO_DATASETS))


def refresh_cohort_datasets(
    panel: DataFrame, winners: MaterializedFrame, store_dir: str
) -> DataFrame:
    """Refresh both cohort datasets from the merged panel and return their rows, with previous values in ``old_y``.

    One amendment can shift a quartile boundary and affect any date. The datasets are therefore recomputed in full,
    and only changed observations are written.
    """
    spark = panel.sparkSession
    recomputed = cohort_datasets(apply_amendments(panel, winners))

    def refresh_dataset(name: str) -> DataFrame:
        table = get_dataset_table(spark, store_dir, name)
        old = table.read().withColumnRenamed("y", "old_y")
        changes = materialize(_diff_observations(old, recomputed[name]))
        if changes.n_rows:
            table.upsert(changes.rows, keep=F.isnotnull("in_new"))
        return table.read().join(old, list(table.keys), "left")

    return union_with_label(map_concurrently(spark, refresh_dataset, recomputed))


def export_datasets(spark: SparkSession, store_dir: str, out_dir: str) -> None:
    """Export the store's six datasets as sorted Parquet, one directory each."""
    if folders.qualify_path(spark, out_dir) == folders.qualify_path(spark, store_dir):
        raise ValueError("exporting into the store would replace its own tables")
    write_datasets(read_datasets(spark, store_dir), out_dir)


def _require_table_exists(table: KeyedTable) -> KeyedTable:
    """Raise if the table does not exist, so that a mistyped path is not read as an empty store."""
    if not table.exists():
        raise FileNotFoundError(f"no stored table at {table.path}")
    return table


def _stage_amendments(amendments: DataFrame, store_dir: str) -> MaterializedFrame:
    """Quarantine amendments without a filing key. Return the latest per filing, if newer than the stored version."""
    spark = require_schema(amendments, AMENDMENT_SCHEMA, "the amendments").sparkSession
    precedence = F.struct(*PRECEDENCE)
    amended_filings = (
        _require_table_exists(get_panel_table(spark, store_dir))
        .read()
        .where(F.isnotnull("amendment_id"))
    )
    pending = (
        get_latest_amendments(amendments)
        .join(
            amended_filings.select(*FILING_KEY, precedence.alias("held")),
            list(FILING_KEY),
            "left",
        )
        .where(F.isnull("held") | (precedence > F.col("held")))
        .drop("held")
    )
    invalid = amendments.where(~has_filing_key()).dropDuplicates(["amendment_id"])
    steps = [
        lambda: materialize(pending),
        lambda: get_quarantine_table(spark, store_dir).upsert(invalid),
    ]
    latest_amendments, _ = run_concurrently(spark, steps)
    return latest_amendments


def _diff_observations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and changed observations. ``in_new`` is null for removed rows."""
    y, old_y = F.col("y"), F.col("old_y")
    in_both = F.col("in_old") & F.col("in_new")
    unchanged = in_both & (
        y.eqNullSafe(old_y) | (F.abs(y - old_y) < y * _FLOAT_TOLERANCE)
    )
    return (
        new.withColumn("in_new", F.lit(True))
        .join(old.withColumn("in_old", F.lit(True)), ["unique_id", "ds"], "full")
        .where(~unchanged.eqNullSafe(True))
    )
