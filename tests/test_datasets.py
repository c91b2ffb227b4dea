"""Tests for the six datasets and their reports on a small panel with hand-computed expected results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerpanel.plans import cohorts, ratios, reports
from ledgerpanel.plans.series import publish_series
from ledgerpanel.schemas import CORE_PANEL_SCHEMA, SERIES_SCHEMA, SchemaError
from ledgerpanel.sources.datasets import scan_series, write_series
from ledgerpanel.sources.parquet import is_complete, replace_parquet
from tests.compare import assert_same_rows
from tests.tables import EDGE_PANEL, JUN, MAR, SEP, make_dataframe

NO_ROW = object()

# Expected values for March, June and September.
EXPECTED = {
    "bank_leverage": {
        "1": (10, 12, 60),
        "10": (5,),
        "2": (10, 20),
        "3": (NO_ROW, 8),
        "4": (10, 16),
        "5": (20, 20, 20),
    },
    "holding_leverage": {"100": (4, 60, 60), "200": (10, 20, 20), "300": (20, 20)},
    "bank_liquidity": {
        "1": (0.1, 0.2, 0.1),
        "2": (0, 0.1),
        "3": (0.1,),
        "4": (NO_ROW, 0.25),
        "7": (NO_ROW, 0.5),
        "8": (0.1,),
        "9": (0,),
    },
    "holding_liquidity": {
        "100": (0.2, 42 / 180, 0.1),
        "200": (0, 0.3, 0),
        "500": (0.1,),
        "600": (0,),
    },
    "ew_cohort_leverage": {
        "Q1_small_ew": (7.5, 12, 60),
        "Q2_ew": (10, 20, None),
        "Q3_ew": (None, 8, None),
        "Q4_large_ew": (15, 18, 20),
    },
    "vw_cohort_leverage": {
        "Q1_small_vw": (8, 4720 / 260, 60),
        "Q2_vw": (NO_ROW, 8),
        "Q3_vw": (10, 16),
        "Q4_large_vw": (20, 20, 20),
    },
}
EXPECTED_ROWS = [
    (dataset, series_id, ds, y)
    for dataset, values_by_series in EXPECTED.items()
    for series_id, values in values_by_series.items()
    for ds, y in zip((MAR, JUN, SEP), values)
    if y is not NO_ROW
]


@pytest.fixture
def panel(spark):
    return make_dataframe(spark, EDGE_PANEL, CORE_PANEL_SCHEMA)


def read_rows_in_file_order(directory):
    files = sorted(Path(directory).glob("*.parquet"))
    return [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def test_overwrite_archives_previous_output_and_can_use_it_as_input(spark, tmp_path):
    original_df = write_series(
        make_dataframe(spark, [("a", MAR, 1)], SERIES_SCHEMA), f"{tmp_path}/series"
    )
    updated_df = write_series(
        original_df.withColumn("y", original_df.y * 2), f"{tmp_path}/series/"
    )
    assert_same_rows(updated_df, [("a", MAR, 2)])
    assert [
        read_rows_in_file_order(archive_dir)
        for archive_dir in tmp_path.glob("_history/series/*/*")
    ] == [[("a", MAR, 1)]]


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    replace_parquet(spark.range(2), path)
    with pytest.raises(Exception, match="broken input"):
        replace_parquet(
            spark.range(5).where("id < 4 or raise_error('broken input') is null"), path
        )
    assert is_complete(spark, path)
    assert_same_rows(spark.read.parquet(path), [(0,), (1,)])


def test_refuses_to_overwrite_unrelated_files(panel, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_series(ratios.bank_leverage(panel), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("name", [".git", "_drafts"])
def test_refuses_to_overwrite_unrelated_hidden_directories(panel, tmp_path, name):
    (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError, match=name):
        write_series(ratios.bank_leverage(panel), str(tmp_path))
    assert (tmp_path / name).is_dir()


def test_overwrites_staging_directories_from_interrupted_write(panel, tmp_path):
    for name in ("_temporary", ".spark-staging-1"):
        (tmp_path / name).mkdir()
    assert_same_rows(
        write_series(ratios.bank_leverage(panel), str(tmp_path)),
        ratios.bank_leverage(panel),
    )


def test_size_ties_are_broken_lexicographically_by_id(panel):
    banks = cohorts.assign_cohorts(panel).collect()
    quartiles = [
        (bank.rssdid, bank.ew_quartile[1], bank.vw_quartile[1]) for bank in banks
    ]
    assert sorted(quartiles) == list(
        zip(["1", "10", "2", "3", "4", "5"], "112344", "111234")
    )


def test_bank_with_only_null_dates_gets_initial_size(spark):
    undated_df = make_dataframe(
        spark,
        [("1", None, None, 7, 1, 1), ("1", None, None, 5, 1, 1)],
        CORE_PANEL_SCHEMA,
    )
    assert_same_rows(cohorts.initial_sizes(undated_df), [("1", None, 5)])


def test_duplicate_row_counts_twice_and_makes_series_constant(spark):
    duplicates_df = make_dataframe(
        spark, [("1", None, MAR, 10, 2, 1)] * 2, CORE_PANEL_SCHEMA
    )
    assert (
        ratios.bank_leverage(duplicates_df).count(),
        ratios.bank_liquidity(duplicates_df).count(),
    ) == (2, 0)


def test_bank_leverage_profile_and_cross_section_band(panel):
    datasets = {"d": ratios.bank_leverage(panel)}
    expected_profile = ("d", 6, 12, MAR, SEP, 17.583333, 14.393549, 5, 10, 14, 20, 60)
    assert_same_rows(
        reports.series_profile(datasets), [expected_profile], tolerance=1e-6
    )
    stats_by_date = [
        (MAR, 10, 11, 30**0.5, 5),
        (JUN, 16, 15.2, 27.2**0.5, 5),
        (SEP, 40, 40, 800**0.5, 2),
    ]
    expected_band = [
        ("d", ds, median, mean, std, n, median - std, median + std)
        for ds, median, mean, std, n in stats_by_date
    ]
    assert_same_rows(reports.cross_section_band(datasets), expected_band)


def test_constant_values_have_exactly_zero_standard_deviation(spark):
    constant_df = make_dataframe(
        spark, [(str(bank_id), MAR, 0.1) for bank_id in range(57)], SERIES_SCHEMA
    ).repartition(5)
    assert reports.cross_section_band({"d": constant_df}).first().std == 0.0


def test_write_chart_tables_raises_on_unknown_cohort(spark, tmp_path):
    unknown_cohort_df = make_dataframe(spark, [("Q2_vw", MAR, 1.0)], SERIES_SCHEMA)
    with pytest.raises(Exception, match="unknown label: Q2_vw"):
        reports.write_chart_tables(
            dict.fromkeys(cohorts.COHORT_DATASETS.values(), unknown_cohort_df),
            str(tmp_path),
        )
    assert not (tmp_path / "charts" / "ew").exists()


def test_series_schema_is_validated_on_write_and_read(spark, tmp_path):
    numeric_id_df = make_dataframe(
        spark, [(1, MAR, 1.0)], "unique_id long, ds date, y double"
    )
    with pytest.raises(SchemaError, match="unique_id is bigint, not string"):
        write_series(numeric_id_df, str(tmp_path / "out"))
    numeric_id_df.write.parquet(str(tmp_path / "in"))
    with pytest.raises(SchemaError, match="unique_id"):
        scan_series(spark, str(tmp_path / "in"))


def test_publish_series_sorts_fully_overwrites_and_is_idempotent(
    spark, at_any_size, tmp_path
):
    schema = "dataset string, unique_id string, ds date, y double"
    publish_series(
        make_dataframe(spark, [("old", "1", MAR, 1.0)], schema), str(tmp_path)
    )
    rows = [
        ("new", "2", MAR, 1.0),
        ("new", "10", JUN, 3.0),
        ("new", "10", MAR, 2.0),
        *[("new", "flat", MAR, 5.0)] * 2,
    ]
    published_df = publish_series(make_dataframe(spark, rows, schema), str(tmp_path))

    expected = [
        ("new", 1, "10", MAR, 2.0),
        ("new", 2, "10", JUN, 3.0),
        ("new", 3, "2", MAR, 1.0),
    ]
    assert read_rows_in_file_order(tmp_path / "series" / "name=new") == expected
    assert not (tmp_path / "series" / "name=old").exists()
    assert_same_rows(publish_series(published_df, str(tmp_path / "again")), expected)
