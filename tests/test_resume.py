import os
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ledgerpanel.sources.folders import fingerprint
from tests.archives import filings


@pytest.fixture
def source(tmp_path):
    (tmp_path / "filings").mkdir()
    write_source_file(tmp_path / "filings", first_bank=1)
    return tmp_path / "filings"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def write_source_file(source_dir, first_bank):
    pq.write_table(
        pa.Table.from_pandas(filings(5, first_bank, assets=100)),
        source_dir / f"{first_bank}.parquet",
    )


def get_file_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_fingerprint_tracks_names_sizes_mtimes_and_empty_files_but_ignores_hidden_files(
    spark, tmp_path
):
    def get_fingerprint():
        return fingerprint(spark, [str(tmp_path), f"{tmp_path}-absent"])

    file = tmp_path / "year=2020" / "a.zip"
    file.parent.mkdir()
    fingerprints = [get_fingerprint()]
    for content, mtime in (("x", 1), ("x", 2), ("xy", 2)):
        file.write_text(content)
        os.utime(file, (mtime, mtime))
        fingerprints.append(get_fingerprint())
    (tmp_path / "empty.zip").touch()
    fingerprints.append(get_fingerprint())
    (tmp_path / "_SUCCESS").write_text("done")
    assert len(set(fingerprints)) == 5 and get_fingerprint() == fingerprints[-1]
