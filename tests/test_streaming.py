"""Test streaming jobs with restarts and crashes between micro-batches. All rows and archives are synthetic."""

import os
from collections import Counter
from dataclasses import replace
from datetime import datetime
from math import nan

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerpanel.plans.ratios import holding_leverage
from ledgerpanel.queries.streams import stream_holding_leverage
from ledgerpanel.schemas import CORE_PANEL_SCHEMA, SERIES_SCHEMA
from ledgerpanel.sources.keyed_table import KeyedTable
from ledgerpanel.streaming.amendments import LatestAmendmentStream
from ledgerpanel.streaming.datasets import (
    BankLiquidityStream,
    CohortLeverageStream,
    HoldingLeverageStream,
)
from ledgerpanel.streaming.ingest import (
    ArchiveIngestStream,
    BankLeverageStream,
    LandingFolderStream,
)
from tests.archives import filings, write_archives, build_stata_bytes, build_zip_bytes
from tests.compare import assert_same_rows
from tests.tables import (
    DEC,
    EDGE_PANEL,
    JUN,
    MAR,
    SEP,
    make_amendment,
    make_arrow_table,
    make_dataframe,
)


@pytest.fixture(params=["clean stop", "crash before the batch is acknowledged"])
def feed(request, tmp_path, monkeypatch):
    """Provide a helper that writes input rows, runs a job on all available data and returns its stored output."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def run_batch(job, *rows):
        pq.write_table(
            make_arrow_table(rows, job.feed_schema),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )
        if request.param != "clean stop":
            original_store = job.store

            def store_and_crash(batch, batch_id):
                original_store(batch, batch_id)
                raise RuntimeError("crashed")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="crashed"
            ):
                patch.setattr(job, "store", store_and_crash)
                job.start(str(feed_dir)).awaitTermination()
        job.start(str(feed_dir)).awaitTermination()
        return job.read()

    return run_batch


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


def test_archives_are_ingested_exactly_once_and_corrupt_ones_are_quarantined(
    spark, feed, out_dir
):
    job = ArchiveIngestStream(spark, out_dir)
    content = build_zip_bytes(
        {"a.dta": build_stata_bytes(filings(2, date=[20190331, 7]))}
    )
    feed(
        job,
        (1, "a.zip", datetime(2021, 5, 1), content),
        (2, "b.zip", datetime(2021, 5, 2), content[:50]),
    )
    stored = feed(job, (3, "a.zip", datetime(1999, 1, 1), content))
    expected = [(archive_id, "1", "90", MAR, 100, 8, 5) for archive_id in (1, 3)]
    assert_same_rows(stored.select("archive_id", *CORE_PANEL_SCHEMA.names), expected)
    rejected = spark.read.parquet(f"{out_dir}/quarantine").select("archive_id", "level")
    assert_same_rows(rejected, [(1, "record"), (2, "archive"), (3, "record")])


def test_bank_leverage_keeps_duplicates_and_quarantines_invalid_dates(
    spark, feed, out_dir
):
    def make_raw_filing(date_code):
        return (37.9, 200, 5, 90, date_code, 2019, 3, 1, 31, 100, 8, 5, None, None, "")

    job = BankLeverageStream(spark, out_dir)
    feed(job, make_raw_filing(20190331), make_raw_filing(20190231))
    assert_same_rows(feed(job, make_raw_filing(20190331)), [("37", MAR, 12.5)] * 2)
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == 1


def test_holding_leverage_deletes_and_reinserts_rows_as_equity_changes(
    spark, feed, out_dir
):
    job = HoldingLeverageStream(spark, out_dir)
    assert_same_rows(
        feed(job, ("1", "9", MAR, 100, 10, 0), ("2", "0", MAR, 1, 1, 0)),
        [("9", MAR, 1, 10)],
    )
    assert_same_rows(
        feed(job, ("2", "9", MAR, 50, -10, 0), ("1", "9", JUN, 6, 3, 0)),
        [("9", JUN, 1, 2)],
    )
    assert_same_rows(
        feed(job, (None, "9", MAR, nan, 5, 0)), [("9", MAR, 3, 30), ("9", JUN, 1, 2)]
    )


def test_bank_liquidity_excludes_constant_series_and_restores_history_once_it_varies(
    spark, feed, out_dir
):
    job = BankLiquidityStream(spark, out_dir)
    other_bank_rows = [("2", MAR, 0.1), ("2", JUN, 0.2)]
    initial_output = feed(
        job,
        ("1", None, MAR, 10, 1, 5),
        ("2", None, MAR, 10, 1, 1),
        ("2", None, JUN, 10, 1, 2),
    )
    assert_same_rows(initial_output, [("1", MAR, 0.5), *other_bank_rows])
    assert_same_rows(
        feed(job, ("1", None, JUN, 20, 1, 10), ("1", None, JUN, 20, 1, 10)),
        other_bank_rows,
    )

    history = [
        ("1", MAR, 0.5),
        ("1", JUN, 0.5),
        ("1", JUN, 0.5),
        ("1", SEP, 0.3),
        *other_bank_rows,
    ]
    assert_same_rows(feed(job, ("1", None, SEP, 10, 1, 3)), history)
    assert_same_rows(feed(job, ("1", None, DEC, 10, 1, 5)), [*history, ("1", DEC, 0.5)])


def test_cohort_means_update_incrementally_with_fixed_cohorts(spark, feed, out_dir):
    job = CohortLeverageStream(spark, out_dir)
    job.fix_cohorts(
        make_dataframe(spark, [("1", None, MAR, 100, 10, 0)], CORE_PANEL_SCHEMA)
    )
    feed(job, ("1", None, JUN, 100, 10, 0), ("unknown", None, JUN, 5, 1, 0))
    stored = feed(job, ("1", None, JUN, 300, 15, 0))
    assert_same_rows(
        stored, [("Q1_small_ew", JUN, 2, 15), ("Q4_large_vw", JUN, 2, 17.5)]
    )


def test_redelivered_and_late_amendments_do_not_restore_withdrawn_filing(
    spark, feed, out_dir
):
    job = LatestAmendmentStream(spark, out_dir)
    invalid_row = make_amendment(9, 1, ("1", "9", None, 1, 1, 1), remark="no date")
    withdrawal = make_amendment(1, 20, ("1", None, MAR, nan, 2, 3), withdrawn=True)
    feed(job, withdrawal, invalid_row)
    stored = feed(
        job, make_amendment(5, 10, ("1", "9", MAR, 7, 7, 7)), withdrawal, invalid_row
    )
    assert_same_rows(stored, [("1", MAR, 1, True, None, None, 2, 3, 2)])
    assert_same_rows(job.quarantine.read(), [invalid_row])


def test_landing_stream_ingests_new_files_with_old_mtimes(
    spark, at_any_size, out_dir, tmp_path
):
    job = LandingFolderStream(spark, out_dir)
    landing_dir = write_archives(
        tmp_path / "new arrivals",
        {
            1: build_zip_bytes({"a.dta": build_stata_bytes(filings(40))}),
            2: b"not a zip",
        },
    )
    job.start(landing_dir).awaitTermination()
    write_archives(
        tmp_path / "new arrivals",
        {3: build_zip_bytes({"a.dta": build_stata_bytes(filings(2))})},
    )
    os.utime(f"{landing_dir}/download_3.zip", (1e9, 1e9))
    job.start(landing_dir).awaitTermination()

    assert_same_rows(job.read().groupBy("archive_id").count(), [(1, 40), (3, 2)])
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/quarantine").select("archive_id", "level"),
        [(2, "archive")],
    )


def test_backfill_resumes_after_failure_and_is_idempotent(spark, out_dir):
    class FailOnLastBatchStream(HoldingLeverageStream):
        def store(self, batch, batch_id):
            assert batch_id < 2, "crashed"
            super().store(batch, batch_id)

    panel = make_dataframe(spark, EDGE_PANEL, CORE_PANEL_SCHEMA)
    original_conf = spark.conf.getAll
    with pytest.raises(StreamingQueryException, match="crashed"):
        FailOnLastBatchStream(spark, out_dir).backfill(panel)
    for _ in range(2):
        stored = HoldingLeverageStream(spark, out_dir).backfill(panel)
        assert_same_rows(stored.drop("n_rows"), holding_leverage(panel))
        assert sum(row.n_rows for row in stored.collect()) == 12
    assert spark.conf.getAll == original_conf


def test_multi_file_table_is_streamed_in_place_exactly_once(spark, out_dir, tmp_path):
    panel = make_dataframe(spark, EDGE_PANEL, CORE_PANEL_SCHEMA)
    panel.repartition(3).write.parquet(f"{tmp_path}/bank_panel.parquet")
    for _ in range(2):
        stored = stream_holding_leverage(spark, str(tmp_path), out_dir)
        assert_same_rows(stored.drop("n_rows"), holding_leverage(panel))
        assert sum(row.n_rows for row in stored.collect()) == 12
    assert os.path.exists(f"{out_dir}/_progress/commits/2") and not os.path.exists(
        f"{out_dir}/backfill"
    )


@pytest.mark.parametrize("difference", ["partition column", "filter", "nested folder"])
def test_replay_uses_backfill_when_table_differs_from_source_files(
    spark, out_dir, tmp_path, monkeypatch, difference
):
    path = f"{tmp_path}/panel"
    panel = make_dataframe(spark, EDGE_PANEL, CORE_PANEL_SCHEMA).repartition(3)
    panel.write.partitionBy(
        ["date"] if difference == "partition column" else []
    ).parquet(path)
    if difference == "nested folder":
        panel.write.parquet(f"{path}/old")
    df = spark.read.parquet(path)
    job = HoldingLeverageStream(spark, out_dir)
    monkeypatch.setattr(job, "backfill", lambda *_: "copied")
    assert (
        job.replay(df.where("assets > 50") if difference == "filter" else df, path)
        == "copied"
    )


def test_running_stream_picks_up_new_files_across_compactions(spark, out_dir, tmp_path):
    job = HoldingLeverageStream(spark, out_dir)
    job.dataset = replace(job.dataset, max_changes=1)
    (tmp_path / "feed").mkdir()
    query = job.start(str(tmp_path / "feed"), every="100 milliseconds")
    try:
        for count in (1, 2, 3):
            pq.write_table(
                make_arrow_table([("1", "9", MAR, 100, 10, 0)], CORE_PANEL_SCHEMA),
                tmp_path / "draft",
            )
            (tmp_path / "draft").rename(tmp_path / "feed" / f"{count}.parquet")
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_same_rows(job.read(), [("9", MAR, count, 10)])
    finally:
        query.stop()


def test_single_bank_batch_scans_only_its_bucket_and_evicts_published_rows_from_state(
    spark, out_dir, monkeypatch
):
    job = BankLiquidityStream(spark, out_dir)
    job.store(
        make_dataframe(
            spark,
            [(str(bank), ds, 0.5) for bank in range(200) for ds in (MAR, JUN)],
            SERIES_SCHEMA,
        ),
        0,
    )

    rows_scanned = Counter()
    original_scan = KeyedTable._scan

    def instrumented_scan(table, parts):
        rows_scanned[os.path.basename(table.path)] += original_scan(
            table, parts
        ).count()
        return original_scan(table, parts)

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_scan", instrumented_scan)
        job.store(make_dataframe(spark, [("7", SEP, 0.3)], SERIES_SCHEMA), 1)
    assert 0 < rows_scanned["banks"] < 200 / 8 and 0 < rows_scanned["held"] < 400 / 8
    assert_same_rows(job.read(), [("7", MAR, 0.5), ("7", JUN, 0.5), ("7", SEP, 0.3)])
    assert job.held.read().count() == 398
