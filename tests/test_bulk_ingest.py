"""Tests for ingesting large, wide and partially corrupt Stata files. The corrupt files are synthetic."""

import io
import struct
import zipfile
from datetime import date, datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from ledgerpanel.schemas import CODE_COLUMNS
from ledgerpanel.sources.panel import scan_panel
from ledgerpanel.streaming.ingest import LandingFolderStream
from tests.archives import filings, write_archives, build_stata_bytes, build_zip_bytes
from tests.compare import assert_same_rows

MISSING_STRL_ERROR = "undecodable member: a record refers to an absent long string"


def test_landing_stream_quarantines_each_empty_file_once_even_without_other_input(
    spark, tmp_path
):
    stream = LandingFolderStream(spark, str(tmp_path / "out"))
    valid_archive = build_zip_bytes({"a.dta": build_stata_bytes(filings(2))})
    for batch in ({1: b"", 2: valid_archive}, {3: valid_archive}, {4: b""}):
        stream.start(
            write_archives(tmp_path / "new arrivals", batch)
        ).awaitTermination()
    assert_same_rows(stream.rejections().drop("reason"), [(1, 0, 0), (4, 0, 0)])
    assert stream.read().count() == 4


def normalise_record(record):
    """Return the record with its code columns converted, or None if it must be rejected."""
    int_codes = {
        name: int(record[name]) for name in CODE_COLUMNS if record[name] is not None
    }
    if not all(-(2**63) <= code < 2**63 for code in int_codes.values()):
        return None
    string_codes = dict.fromkeys(CODE_COLUMNS) | {
        name: str(code) for name, code in int_codes.items() if code != 99999
    }
    try:
        report_date = (
            string_codes["date"]
            and datetime.strptime(string_codes["date"], "%Y%m%d").date()
        )
    except ValueError:
        return None
    return (
        record | string_codes | {"date": report_date}
        if report_date is None or len(string_codes["date"]) == 8
        else None
    )
