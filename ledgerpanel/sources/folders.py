"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme Spark would use for it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, last: int | None = None) -> bytes:
    """Read a small file in full, or only the trailing ``last`` bytes of a file of any size."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        if last is not None:
            stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - last, 0))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the path of a non-empty data file that Spark would read at ``path``, or None if there is none."""
    return next(
        (
            status.getPath().toString()
            for status in _iter_data_files(spark, path)
            if status.getLen()
        ),
        None,
    )


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the names, sizes and modification times of the data files at ``paths`` without reading their contents.

    Spark lists the files and hashes their metadata in tasks, avoiding a Python call for each of millions of files.
    """
    paths_with_files = [
        path for path in paths if next(_iter_data_files(spark, path), None) is not None
    ]
    if not paths_with_files:
        return "no files"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths_with_files)
    )
    metadata_hash = F.xxhash64("path", "length", "modificationTime").cast(
        "decimal(38,0)"
    )
    (hash_sum,) = (
        files_df.coalesce(spark.sparkContext.defaultParallelism)
        .agg(F.sum(metadata_hash))
        .first()
    )
    # Empty files produce no rows, so include the file listing to account for them by name.
    file_paths = spark._jvm.org.apache.hadoop.util.StringUtils.arrayToString(
        files_df._jdf.inputFiles()
    ).split(",")
    return hashlib.sha256(
        "\n".join([str(hash_sum), *sorted(file_paths)]).encode()
    ).hexdigest()


def _iter_data_files(spark: SparkSession, path: str) -> Iterator:
    """Yield the ``FileStatus`` of each file at or under a path or glob, skipping names that Spark treats as hidden."""
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def walk(status) -> Iterator:
        if not status.isDirectory():
            yield status
            return
        for child in fs.listStatus(status.getPath()):
            if not child.getPath().getName().startswith(("_", ".")):
                yield from walk(child)

    for match in fs.globStatus(hadoop_path) or []:
        yield from walk(match)
