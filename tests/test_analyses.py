"""Tests for audits and analyses on small synthetic panels with hand-computed expected results."""

from math import exp, inf, nan

import pytest

from ledgerpanel.plans import (
    amendments,
    audits,
    cohorts,
    holdings,
    lending,
    size_studies,
    system,
)
from ledgerpanel.schemas import (
    AMENDMENT_SCHEMA,
    CORE_PANEL_SCHEMA,
    DOUBLE,
    STRING,
    build_schema,
)
from tests.compare import assert_same_rows
from tests.tables import JUN, MAR, SEP, make_amendment, make_dataframe

# The equal-weighted quartiles are 1, 2, 3 and 4. Cumulative asset shares of 0.1, 0.2, 0.5 and 1 give value-weighted 1, 1, 2 and 4.
FOUR_BANKS = [
    ("a", "X", MAR, 10, 1, 1),
    ("b", "X", MAR, 10, 4, 3),
    ("c", "Y", MAR, 30, 2, 6),
    ("d", "0", MAR, 50, 10, 25),
    ("a", "X", JUN, 30, 2, 12),
    ("b", "Y", JUN, 10, 2, 2),
]
SCHEMA_WITH_LOANS = build_schema(*CORE_PANEL_SCHEMA, deposits=DOUBLE, loans=DOUBLE)


@pytest.fixture(scope="module")
def panel(spark):
    return make_dataframe(spark, FOUR_BANKS, CORE_PANEL_SCHEMA)


def test_cohorts_are_assigned_by_initial_bank_size(panel):
    cohort_df = cohorts.attach_cohorts(
        cohorts.dated_observations(panel), cohorts.assign_cohorts(panel)
    )
    bank_a = ("a", "Q1_small_ew", "Q1_small_vw")
    bank_b = ("b", "Q2_ew", "Q1_small_vw")
    expected = [
        bank_a,
        bank_a,
        bank_b,
        bank_b,
        ("c", "Q3_ew", "Q2_vw"),
        ("d", "Q4_large_ew", "Q4_large_vw"),
    ]
    assert_same_rows(cohort_df.select("rssdid", "ew_quartile", "vw_quartile"), expected)


def test_cohort_shares_and_liquidity_use_current_assets(panel):
    expected_shares = [
        ("Q1_small_ew", 1, 30, 0.75),
        ("Q2_ew", 1, 10, 0.25),
        ("Q1_small_vw", 2, 40, 1.0),
    ]
    assert_same_rows(
        size_studies.compute_cohort_asset_shares(panel)
        .where(f"ds = '{JUN}'")
        .drop("ds"),
        expected_shares,
    )
    expected_liquidity = [
        ("Q1_small_ew", 1, 0.4),
        ("Q2_ew", 1, 0.2),
        ("Q1_small_vw", 2, 14 / 40),
    ]
    assert_same_rows(
        size_studies.compute_cohort_liquidity(panel).where(f"ds = '{JUN}'").drop("ds"),
        expected_liquidity,
    )


def test_cohort_migration_captures_quartile_swap(panel):
    matrix = size_studies.compute_cohort_migration(panel).collect()
    assert len(matrix) == 16
    expected = [(1, 2, 1, 1), (2, 1, 1, 1), (3, 3, 1, 1), (4, 4, 1, 1)]
    assert_same_rows([cell for cell in matrix if cell.n_banks], expected)


def test_holding_cohorts_are_assigned_at_company_level(panel):
    x_leverage = {MAR: 4, JUN: 15}
    y_leverage = {MAR: 15, JUN: 5}
    by_cohort = {
        "Q1_small_ew": x_leverage,
        "Q2_ew": {},
        "Q3_ew": {},
        "Q4_large_ew": y_leverage,
        "Q2_vw": x_leverage,
        "Q4_large_vw": y_leverage,
    }
    expected = [
        (cohort, ds, values.get(ds))
        for cohort, values in by_cohort.items()
        for ds in (MAR, JUN)
    ]
    assert_same_rows(size_studies.compute_holding_cohort_leverage(panel), expected)


def test_holding_totals_count_filings_and_banks_and_skip_missing_values(spark):
    rows = [
        ("a", "X", MAR, 10, nan, None),
        ("a", "X", MAR, 5, -1, None),
        (None, "X", MAR, 1, 3, None),
        FOUR_BANKS[3],
    ]
    totals_df = holdings.holding_totals(make_dataframe(spark, rows, CORE_PANEL_SCHEMA))
    assert_same_rows(
        totals_df, [("X", MAR, 16, 2, 0, 3, 1), ("0", MAR, 50, 10, 25, 1, 1)]
    )


def test_largest_holdings_and_concentration_per_date(panel):
    expected_largest = [(MAR, 1, "Y", 30, 15, 0.2), (JUN, 1, "X", 30, 15, 0.4)]
    assert_same_rows(holdings.largest_holdings(panel, top=1), expected_largest)
    assert_same_rows(
        holdings.holding_concentration(panel),
        [(MAR, 2, 50, 0.52, 1), (JUN, 2, 40, 0.625, 1)],
    )


@pytest.mark.parametrize("size", [1e-200, 1e200])
def test_concentration_is_scale_invariant(spark, size):
    equal_size_df = make_dataframe(
        spark,
        [(str(n), str(n), MAR, size, 1, 1) for n in range(1, 21)],
        CORE_PANEL_SCHEMA,
    )
    assert_same_rows(
        holdings.holding_concentration(equal_size_df).select("hhi", "top10_share"),
        [(0.05, 0.5)],
    )


def test_bank_versus_parent_reports_leverage_and_asset_share(panel):
    comparison_df = (
        holdings.bank_versus_parent(panel).where(f"date = '{MAR}'").drop("date")
    )
    assert_same_rows(
        comparison_df,
        [("a", "X", 10, 4, 0.5), ("b", "X", 2.5, 4, 0.5), ("c", "Y", 15, 15, 1)],
    )


def test_growth_is_decomposed_into_entries_organic_growth_transfers_and_exits(panel):
    expected = [
        ("X", MAR, 0, 0, 0, 20, 0, 0, 20),
        ("Y", MAR, 0, 0, 0, 30, 0, 0, 30),
        ("X", JUN, 20, 20, 0, 0, 10, 0, 30),
        ("Y", JUN, 30, 0, 10, 0, 0, 30, 10),
    ]
    assert_same_rows(holdings.holding_growth_sources(panel), expected)


def test_restated_first_filing_also_reassigns_other_banks(spark, panel):
    # Sizes become b 10, a 20, c 30 and d 50, with cumulative shares of 1/11, 3/11, 6/11 and 1.
    amendments_df = make_dataframe(
        spark, [make_amendment(1, 1, ("a", "X", MAR, 20, 1, 1))], AMENDMENT_SCHEMA
    )
    expected = [
        ("ew", "a", "Q1_small_ew", "Q2_ew", 10, 20),
        ("ew", "b", "Q2_ew", "Q1_small_ew", 10, 10),
        ("vw", "a", "Q1_small_vw", "Q2_vw", 10, 20),
        ("vw", "c", "Q2_vw", "Q3_vw", 30, 30),
    ]
    assert_same_rows(amendments.cohort_reassignments(panel, amendments_df), expected)


def test_parent_change_and_withdrawal_revise_holding_leverage(spark, panel):
    amendment_rows = [
        make_amendment(1, 1, ("b", "Z", MAR, 10, 4, 3)),
        make_amendment(2, 1, FOUR_BANKS[2], withdrawn=True),
    ]
    revisions_df = amendments.holding_leverage_revisions(
        panel, make_dataframe(spark, amendment_rows, AMENDMENT_SCHEMA)
    )
    expected = [
        ("X", MAR, "changed", 4, 10),
        ("Y", MAR, "removed", 15, None),
        ("Z", MAR, "added", None, 2.5),
    ]
    assert_same_rows(revisions_df, expected)


def test_audits_count_duplicates_conflicts_and_missing_values(spark):
    duplicates = [("a", "X", MAR, 1, nan, 1), ("a", "X", MAR, 1, None, 1)]
    conflicts = [
        ("b", "0", MAR, 1, 1, 1),
        ("b", "Y", MAR, 2, 1, 1),
        ("b", None, MAR, 2, 1, 1),
    ]
    filings_df = make_dataframe(
        spark,
        [*duplicates, *conflicts, *[(None, "X", None, None, 1, 1)] * 2],
        CORE_PANEL_SCHEMA,
    )
    assert_same_rows(
        audits.duplicate_filings(filings_df), [("a", MAR, 2, 1, 1), ("b", MAR, 3, 3, 2)]
    )
    assert_same_rows(
        audits.panel_coverage(filings_df),
        [(MAR, 5, 2, 2, 0, 1, 0, 2, 0), (None, 2, 0, 1, 2, 0, 2, 0, 0)],
    )


def test_system_ratios_distinguish_total_from_null_charter_type(spark):
    rows = [("a", "X", MAR, 30, 2, 3, "200"), ("b", "X", MAR, 10, 3, inf, None)]
    ratios_df = system.compute_system_ratios(
        make_dataframe(
            spark, rows, build_schema(*CORE_PANEL_SCHEMA, chartertype=STRING)
        )
    )
    expected = [
        (False, "200", 1, 15, 0.1),
        (False, None, 1, 10 / 3, 0),
        (True, None, 2, 8, 0.075),
    ]
    assert_same_rows(
        ratios_df.select("is_total", "chartertype", "n_rows", "leverage", "liquidity"),
        expected,
    )


def test_leverage_is_winsorized_at_interpolated_percentiles(panel):
    clipped_df = (
        system.winsorize_leverage(panel).where(f"ds = '{MAR}'").select("y", "y_clipped")
    )
    assert_same_rows(
        clipped_df, [(2.5, 2.5 + 0.03 * 2.5), (5, 5), (10, 10), (15, 15 - 0.03 * 5)]
    )


def test_capital_surplus_offsets_shortfall_only_within_holding_company(spark):
    # A loss of 10 leaves assets of 100, which require equity of 2.
    parent_equity_pairs = [("X", 9), ("X", 14), ("0", 11), ("0", 50)]
    rows = [
        (str(n), parent_id, MAR, 110, equity, 0, 0, 100)
        for n, (parent_id, equity) in enumerate(parent_equity_pairs)
    ]
    stressed_df = lending.capital_stress_test(
        make_dataframe(
            spark, [*rows, ("5", "X", MAR, 1, 0, 0, 0, 2)], SCHEMA_WITH_LOANS
        ),
        [0, 10],
    )
    assert_same_rows(
        stressed_df, [(MAR, 0, 4, 0, 0, 0, 0), (MAR, 10, 4, 2, 1, 3 + 1, 1 + 1)]
    )


def test_lending_regression_slope_and_clustered_standard_error(spark):
    # In the first quartile, demeaned x is -1, 0, 1 and demeaned y is -1, -1, 2, giving a slope of 1.5 and scores of -0.5, 0, 0.5.
    rows = [(str(bank_id), None, MAR, bank_id, 1, 1, 1, 1) for bank_id in range(1, 13)]
    log_growth = {"1": (1, 4), "2": (2, 4), "3": (3, 7), "12": (5, 5)}
    rows += [
        (bank_id, None, JUN, 1, 1, 1, exp(x), exp(y))
        for bank_id, (x, y) in log_growth.items()
    ]
    row_after_gap = ("5", None, SEP, 1, 1, 1, 9, 9)
    regression_df = lending.deposit_lending_regression(
        make_dataframe(spark, [*rows, *rows, row_after_gap], SCHEMA_WITH_LOANS)
    )
    assert_same_rows(
        regression_df,
        [("Q1_small_ew", 3, 3, 1.5, 0.5**0.5 / 2), ("Q4_large_ew", 1, 1, None, None)],
    )
