"""Tests for ownership and amendment histories on synthetic data with hand-computed expected results."""

from datetime import datetime, timedelta

from ledgerpanel.plans import amendments, ownership, system
from ledgerpanel.schemas import AMENDMENT_SCHEMA, CORE_PANEL_SCHEMA
from tests.compare import assert_same_rows
from tests.tables import MAR, make_dataframe, quarter_end


def make_panel(spark, parents_by_bank):
    """Build a panel from one string per bank. Each character is the parent ID for one quarter; a dot means no filing."""
    rows = [
        (bank_id, parent_id, quarter_end(quarter), 1, 1, 1)
        for bank_id, parent_ids in parents_by_bank.items()
        for quarter, parent_id in enumerate(parent_ids)
        if parent_id != "."
    ]
    return make_dataframe(spark, rows, CORE_PANEL_SCHEMA)


def test_ownership_spell_spans_missing_quarter_and_restarts_on_return_to_parent(spark):
    spells_df = ownership.build_ownership_spells(make_panel(spark, {"1": "A.A0A"}))
    assert_same_rows(
        spells_df.select("spell_no", "bhcid", "n_dates"),
        [(1, "A", 2), (2, "0", 1), (3, "A", 1)],
    )


def test_successor_is_most_common_next_parent_of_final_subsidiaries(spark):
    panel = make_panel(
        spark,
        {"1": "AACD", "2": "AACE", "3": "AAB.", "4": "AB..", "5": "AB..", "6": "AA0."},
    )
    expected = [
        ("A", "C", "D", 2),
        ("B", None, "B", 0),
        ("C", "D", "D", 1),
        ("D", None, "D", 0),
        ("E", None, "E", 0),
    ]
    assert_same_rows(
        ownership.find_holding_successors(panel).drop("last_date"), expected
    )


def test_families_are_not_linked_by_placeholder_parent_or_id_collision(spark):
    families_df = ownership.find_ownership_families(
        make_panel(spark, {"2": "A0", "10": "B", "3": "AB", "A": "0"})
    )
    assert_same_rows(
        families_df,
        [("2", "10", 3, 2), ("10", "10", 3, 2), ("3", "10", 3, 2), ("A", "A", 1, 0)],
    )


def test_entry_and_exit_counts_include_empty_quarters(spark):
    counts = [(1, 1, 0, 0), (0, 0, 0, 1), (1, 0, 1, 0), (0, 0, 0, 0), (1, 1, 1, 0)]
    expected = [(quarter_end(quarter), *row) for quarter, row in enumerate(counts)]
    assert_same_rows(
        system.count_bank_entries_and_exits(
            make_panel(spark, {"1": "A.A", "2": "....A"})
        ),
        expected,
    )


def test_point_in_time_leverage_applies_amendments_from_receipt_date(spark):
    def get_receipt_time(delay_days):
        return datetime(2019, 3, 31, 23, 59) + timedelta(days=delay_days)

    panel = make_dataframe(spark, [("1", "9", MAR, 100, 10, 0)] * 2, CORE_PANEL_SCHEMA)
    restated_filing = ("1", "9", MAR, 100, 5, 0)
    rows = [
        (*restated_filing, 2, get_receipt_time(180), False, None),
        (*restated_filing, 1, get_receipt_time(181), True, None),
    ]
    amendments_df = make_dataframe(spark, rows, AMENDMENT_SCHEMA)
    assert_same_rows(
        amendments.point_in_time_leverage(panel, amendments_df),
        [(MAR, 90, 2, 10), (MAR, 180, 1, 20)],
    )
