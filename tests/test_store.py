"""Compare amendments applied incrementally to a store with a full rebuild."""

import pytest

from ledgerpanel.operators.joins import union_with_label
from ledgerpanel.plans import store
from ledgerpanel.plans.amendments import get_latest_amendments
from ledgerpanel.plans.cohorts import cohort_datasets
from ledgerpanel.schemas import AMENDMENT_SCHEMA, CORE_PANEL_SCHEMA
from ledgerpanel.workspace import materialize
from tests.compare import assert_same_rows
from tests.tables import DEC, EDGE_PANEL, JUN, MAR, SEP, make_amendment, make_dataframe

STOPS_BEING_CONSTANT = ("10", "100", JUN, 120, 6, 60)
BECOMES_CONSTANT = ("2", "0", MAR, 100, 10, 10)
CHANGES_PARENT = ("4", "300", JUN, 400, 25, 100)
NEW_BANK = ("11", "700", DEC, 1, 1, 1)
RESTATED = [STOPS_BEING_CONSTANT, BECOMES_CONSTANT, CHANGES_PARENT, NEW_BANK]
WITHDRAWN = ("1", "100", SEP, 1, 1, 1)

AMENDMENTS = [
    *[
        make_amendment(amendment_id, 9, filing)
        for amendment_id, filing in enumerate(RESTATED)
    ],
    make_amendment(20, 9, WITHDRAWN, withdrawn=True),
    *[make_amendment(21, 9, (None, "100", MAR, 5, 5, 5), remark="no bank")] * 2,
]
AMENDED_KEYS = {
    (bank, report_date) for bank, _, report_date, *_ in [*RESTATED, WITHDRAWN]
}
MERGED = [row for row in EDGE_PANEL if (row[0], row[2]) not in AMENDED_KEYS] + RESTATED


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


def test_late_arriving_amendment_does_not_overwrite_newer_one(spark, store_dir):
    store.store_panel(
        make_dataframe(
            spark,
            [("1", "9", MAR, 1, 1, 1), ("2", "9", MAR, 1, 1, 1)],
            CORE_PANEL_SCHEMA,
        ),
        store_dir,
    )
    newer = [
        make_amendment(1, 20, ("1", "9", MAR, 7, 7, 7)),
        make_amendment(2, 20, ("2", "9", MAR, 7, 7, 7), withdrawn=True),
    ]
    older = [
        make_amendment(3, 10, ("1", "9", MAR, 3, 3, 3)),
        make_amendment(4, 10, ("2", "9", MAR, 3, 3, 3)),
    ]
    for batch in (newer, older):
        merged = store.upsert_amendments(
            make_dataframe(spark, batch, AMENDMENT_SCHEMA), store_dir
        )
        assert_same_rows(merged, [("1", "9", MAR, 7, 7, 7, 1)])


def test_repeated_cohort_refresh_is_noop(spark, store_dir, tmp_path):
    panel = make_dataframe(spark, EDGE_PANEL, CORE_PANEL_SCHEMA)
    store.store_datasets(cohort_datasets(panel), store_dir)
    latest_amendments = materialize(
        get_latest_amendments(make_dataframe(spark, AMENDMENTS, AMENDMENT_SCHEMA))
    )
    store.refresh_cohort_datasets(panel, latest_amendments, store_dir)
    files = set(tmp_path.rglob("*"))
    assert (
        store.refresh_cohort_datasets(panel, latest_amendments, store_dir)
        .where("NOT y <=> old_y")
        .count()
        == 0
    )
    assert set(tmp_path.rglob("*")) == files


def test_missing_store_raises_file_not_found(spark, store_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.amend_store(
            make_dataframe(spark, AMENDMENTS, AMENDMENT_SCHEMA), store_dir
        )
    with pytest.raises(FileNotFoundError):
        store.export_datasets(spark, store_dir, str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())


def test_export_rejects_store_directory_as_destination(spark, store_dir):
    with pytest.raises(ValueError, match="its own tables"):
        store.export_datasets(spark, store_dir, f"{store_dir}/")
