"""Test helpers for building synthetic ZIP archives of Stata files."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping
from pathlib import Path

import pandas as pd


def filings(count: int = 3, first_bank: int = 1, **overrides) -> pd.DataFrame:
    """Build valid filings with the twelve required columns."""
    ids = {
        "rssdid": range(first_bank, first_bank + count),
        "chartertype": 200,
        "cert": 5,
        "bhcid": 90,
    }
    date_fields = {"date": 20190331, "year": 2019, "month": 3, "quarter": 1, "day": 31}
    measures = {"assets": 100.0, "equity": 8.0, "cash": 5.0}
    return pd.DataFrame(ids | date_fields | measures | overrides)


def build_stata_bytes(records: pd.DataFrame, version: int = 118, **options) -> bytes:
    buffer = io.BytesIO()
    records.to_stata(buffer, version=version, write_index=False, **options)
    return buffer.getvalue()


def build_zip_bytes(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_archives(folder: Path, archives: Mapping[int, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for archive_id, content in archives.items():
        (folder / f"download_{archive_id}.zip").write_bytes(content)
    return str(folder)


def build_stata_with_missing_strls(count: int, corrupt_row_numbers: list[int]) -> bytes:
    """Build a corrupt Stata file in which the given rows (1-based) reference a missing long string (strL)."""
    content = build_stata_bytes(
        filings(count, remark=[f"remark {n}" for n in range(count)]),
        convert_strl=["remark"],
    )
    data_offset = content.index(b"<data>") + len(b"<data>")
    record_size = (content.index(b"</data>") - data_offset) // count
    corrupted = bytearray(content)
    for row_number in corrupt_row_numbers:
        corrupted[data_offset + row_number * record_size - 1] = 0x7F
    return bytes(corrupted)
