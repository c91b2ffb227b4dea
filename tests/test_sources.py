"""Round-trip tests for ZIP, Stata and Parquet files. The corrupt files are synthetic."""

import hashlib
import struct
import zipfile
from datetime import date, datetime
from math import inf, nan

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerpanel.schemas import CORE_PANEL_SCHEMA, SchemaError
from ledgerpanel.sources.datasets import scan_series
from ledgerpanel.sources.panel import load_core_panel, scan_panel
from tests.compare import assert_same_rows


def make_legacy_table(date_type):
    dates = [datetime(1969, 12, 31), datetime(2020, 3, 31), None]
    measures = {
        "assets": pa.array([1.5, inf, None], pa.float32()),
        "equity": pa.array([1, 2, 3], pa.int32()),
    }
    keys = {
        "rssdid": ["1", "2", None],
        "bhcid": ["0"] * 3,
        "date": pa.array(dates).cast(date_type),
    }
    return pa.table(keys | measures | {"cash": [0.0] * 3})


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Pacific/Kiritimati"])
@pytest.mark.parametrize(
    ("date_type", "options"),
    [
        (pa.timestamp("ns"), {}),
        (pa.timestamp("ns"), {"use_deprecated_int96_timestamps": True}),
        (pa.timestamp("us"), {}),
        (pa.date32(), {}),
    ],
)
def test_scan_panel_preserves_pandas_dates_across_time_zones(
    spark, configure, tmp_path, zone, date_type, options
):
    configure({"spark.sql.session.timeZone": zone})
    pq.write_table(make_legacy_table(date_type), tmp_path / "panel.parquet", **options)
    expected = [
        ("1", "0", date(1969, 12, 31), 1.5, 1, 0),
        ("2", "0", date(2020, 3, 31), inf, 2, 0),
        (None, "0", None, None, 3, 0),
    ]
    assert_same_rows(scan_panel(spark, str(tmp_path)), expected)


def test_load_core_panel_selects_core_columns_and_converts_nan_to_null(spark, tmp_path):
    table = (
        make_legacy_table(pa.timestamp("ns"))
        .drop_columns("cash")
        .append_column("cash", pa.array([nan, -inf, 1.0]))
    )
    pq.write_table(
        table.append_column("name", pa.array(["a", "b", "c"])),
        tmp_path / "panel.parquet",
    )
    loaded = load_core_panel(spark, str(tmp_path))
    assert loaded.columns == CORE_PANEL_SCHEMA.names and [
        row.cash for row in loaded.collect()
    ] == [None, -inf, 1.0]


def test_scan_panel_raises_error_listing_missing_columns(spark, tmp_path):
    pq.write_table(
        make_legacy_table(pa.timestamp("ns")).drop_columns(["cash", "bhcid"]),
        tmp_path / "panel.parquet",
    )
    with pytest.raises(SchemaError, match="bhcid, cash"):
        scan_panel(spark, str(tmp_path / "panel.parquet"))


def test_scan_series_reads_pandas_categorical_ids(spark, tmp_path):
    data = {
        "ds": pd.to_datetime(["2019-03-31"] * 2),
        "unique_id": pd.Categorical(["a", "b"]),
        "y": [9.0, nan],
    }
    pd.DataFrame(data).to_parquet(tmp_path / "cohorts.parquet")
    loaded = scan_series(spark, str(tmp_path / "cohorts.parquet"))
    assert_same_rows(
        loaded, [(date(2019, 3, 31), "a", 9.0), (date(2019, 3, 31), "b", None)]
    )
