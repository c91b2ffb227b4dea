"""Tests for Arrow batch sizes between Spark and Python workers. The corrupt file is synthetic."""

import random
import zipfile

import pandas as pd
import pytest
from pyspark import AccumulatorParam
from ledgerpanel.settings import MIB
from ledgerpanel.sources.batches import ARROW_BATCH_BYTES_KEY, small_batches
from ledgerpanel.streaming.ingest import LandingFolderStream
from tests.archives import filings, write_archives, build_stata_bytes, build_zip_bytes
from tests.compare import assert_same_rows

# A batch includes the chunk that reaches the limit, so it can be slightly over twice the configured size.
MAX_BYTES = 3 * MIB


@pytest.fixture
def largest_batch(spark, monkeypatch):
    """Return an accumulator tracking the largest Arrow batch, in bytes, that any task received or returned."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    dataframe_class = type(spark.range(0))
    map_in_arrow = dataframe_class.mapInArrow

    def track_sizes(batches):
        for batch in batches:
            max_batch_bytes.add(batch.nbytes)
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: track_sizes(func(track_sizes(batches))), schema
        )

    monkeypatch.setattr(dataframe_class, "mapInArrow", instrumented_map_in_arrow)
    return max_batch_bytes


@pytest.mark.parametrize("own_limit", [None, "5000000"])
def test_small_batches_restores_session_limit_after_failure(
    spark, configure, own_limit
):
    configure({ARROW_BATCH_BYTES_KEY: own_limit or "1"})
    if own_limit is None:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    with pytest.raises(InterruptedError), small_batches(spark):
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == str(MIB)
        raise InterruptedError
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) == own_limit


def test_landing_stream_limits_batch_size_for_small_and_large_members(
    spark, largest_batch, tmp_path
):
    small_member = build_stata_bytes(filings(400, name="x" * 500))
    archives = {1: build_zip_bytes({f"{i}.dta": small_member for i in range(50)})}
    archives[2] = build_zip_bytes({"large.dta": build_stata_bytes(filings(50_000))})
    job = LandingFolderStream(spark, str(tmp_path / "out"))
    job.start(write_archives(tmp_path / "landing", archives)).awaitTermination()
    expected = [
        (1, member, row, str(row)) for member in range(1, 51) for row in range(1, 401)
    ]
    expected += [(2, 1, row, str(row)) for row in range(1, 50_001)]
    assert_same_rows(
        job.read().select("archive_id", "member_no", "row_no", "rssdid"), expected
    )
    assert 0 < largest_batch.value < MAX_BYTES


def test_landing_stream_passes_large_archive_to_python_in_chunks(
    spark, largest_batch, tmp_path
):
    large_archive = build_zip_bytes(
        {"large.dta": build_stata_bytes(filings(12_000, name="x" * 500))},
        zipfile.ZIP_STORED,
    )
    job = LandingFolderStream(spark, str(tmp_path))
    stored = job.backfill(
        spark.createDataFrame(
            [(1, large_archive), (2, b"")], "archive_id long, content binary"
        )
    )
    assert_same_rows(
        stored.select("archive_id", "row_no", "rssdid"),
        [(1, row, str(row)) for row in range(1, 12_001)],
    )
    assert_same_rows(job.rejections().drop("reason"), [(2, 0, 0)])
    assert 0 < largest_batch.value < MAX_BYTES < len(large_archive)
