"""A versioned Parquet table with atomic upserts whose cost is proportional to the size of the change.

Parquet files are immutable and overwriting a directory is not atomic, so each write adds a versioned directory: a full
``snapshot``, an incremental ``change``, or a ``compaction`` that merges the preceding changes. A directory is committed
once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the previous state readable. Superseded files
are no longer read, and their cleanup is left to the storage retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.schemas import BOOLEAN, LONG, build_schema
from ledgerpanel.sources import folders
from ledgerpanel.sources.parquet import is_complete, replace_parquet

_VERSION_DIR_PATTERN = re.compile(r"(\d{10})-(snapshot|compaction|change)")
_BUCKET_DIR_PATTERN = re.compile(r"bucket=(\d+)")

# Per-row metadata: whether the row deletes its key's older rows, whether it holds data, and the version that wrote it.
_METADATA_SCHEMA = build_schema(_clears_key=BOOLEAN, _is_row=BOOLEAN, _version=LONG)


class _BucketSegment(NamedTuple):
    """The output of a single write for one bucket."""

    version: int
    kind: str
    bucket: int
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A table with any number of rows per key. Rows with a null key column are retained and never replaced.

    Writes take an optional ``version``. Writing an already committed version is a no-op, which makes micro-batch
    retries idempotent. Concurrent writers are not supported.

    Keys are hashed into ``n_buckets`` buckets, and that count must not change once the table exists. Reads can prune
    buckets. When the number of changes exceeds ``max_changes``, only the affected buckets are compacted.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    max_changes: int = 32
    n_buckets: int = 1

    def bucket(self) -> Column:
        """Return an expression that hashes a row's key to its bucket ID."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.n_buckets)).cast("int")

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to version ``before``. Scan only ``buckets``, if given."""
        segments = [
            segment
            for segment in self._current_parts(before)
            if buckets is None or segment.bucket in buckets
        ]
        df = self._scan(segments).where("_is_row")
        min_version = min((segment.version for segment in segments), default=0)
        if changes := [
            segment
            for segment in segments
            if segment.kind == "change" and segment.version > min_version
        ]:
            deletes = self._scan(changes).where("_clears_key")
            latest_deletes = deletes.groupBy(*self.keys).agg(
                F.max("_version").alias("_cleared_in")
            )
            df = join_lookup(df, latest_deletes, self.keys, "left")
            df = df.where(F.col("_version") >= F.zeroifnull("_cleared_in"))
        return df.select(*self.schema.names)

    def exists(self) -> bool:
        return any(
            is_complete(self.spark, self._folder(*version))
            for version in self._versions()
        )

    def has(self, version: int) -> bool:
        return is_complete(self.spark, self._folder(version, "change"))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(
            self._mark(df, clears_key=False, is_row=True),
            self._next_version(),
            "snapshot",
        )

    def upsert(
        self, df: DataFrame, keep: Column | bool = True, version: int | None = None
    ) -> None:
        """Delete the existing rows for every key in ``df`` and insert the rows that satisfy ``keep``, if any."""
        self._commit(self._mark(df, clears_key=True, is_row=keep), version)

    def append(
        self,
        df: DataFrame,
        clearing: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Append ``df`` after deleting the existing rows for the keys in ``clearing``."""
        change_df = self._mark(df, clears_key=False, is_row=True)
        if clearing is not None:
            tombstones = self._mark(
                clearing.select(*self.keys), clears_key=True, is_row=False
            )
            change_df = change_df.unionByName(tombstones, allowMissingColumns=True)
        self._commit(change_df, version)

    def _commit(self, change_df: DataFrame, version: int | None) -> None:
        version = self._next_version() if version is None else version
        if self.has(version):
            return
        self._write(change_df, version, "change")
        changes = [
            segment for segment in self._current_parts() if segment.kind == "change"
        ]
        if len({segment.version for segment in changes}) > self.max_changes:
            self._compact({segment.bucket for segment in changes}, version)

    def _compact(self, buckets: set[int], version: int) -> None:
        df = self._mark(self.read(buckets=buckets), clears_key=False, is_row=True)
        # Placeholder rows ensure that every compacted bucket gets a partition directory, even if it is now empty.
        placeholders = self.spark.range(1).select(
            F.explode(F.lit(sorted(buckets))).alias("bucket")
        )
        self._write(
            df.unionByName(placeholders, allowMissingColumns=True),
            version,
            "compaction",
        )

    def _mark(
        self, df: DataFrame, clears_key: bool, is_row: Column | bool
    ) -> DataFrame:
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in self.schema
            if field.name in df.columns
        ]
        flagged_df = df.select(
            *columns,
            F.lit(clears_key).alias("_clears_key"),
            F.lit(is_row).alias("_is_row"),
        )
        return flagged_df.withColumn("bucket", self.bucket())

    def _write(self, flagged_df: DataFrame, version: int, kind: str) -> None:
        partition_cols = ["bucket"] if self.n_buckets > 1 else []
        output_df = flagged_df.withColumn("_version", F.lit(version).cast("long"))
        output_df = output_df.select(
            *self.schema.names, *_METADATA_SCHEMA.names, *partition_cols
        )
        # Rebalancing coalesces a small bucket into one file while still splitting a large bucket across tasks.
        output_df = (
            output_df.hint("rebalance", "bucket") if partition_cols else output_df
        )
        replace_parquet(output_df, self._folder(version, kind), partition_cols)

    def _scan(self, segments: list[_BucketSegment]) -> DataFrame:
        return self.spark.read.schema(
            build_schema(*self.schema, *_METADATA_SCHEMA)
        ).parquet(*[segment.path for segment in segments])

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}-{kind}"

    def _versions(self) -> list[tuple[int, str]]:
        """List all versions, committed or not, newest first. A compaction sorts as newer than the change it merges."""
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, folders.list_names(self.spark, self.path)
        )
        return sorted(
            ((int(match[1]), match[2]) for match in matches if match), reverse=True
        )

    def _next_version(self) -> int:
        return max((version for version, _ in self._versions()), default=-1) + 1

    def _current_parts(self, before: int | None = None) -> list[_BucketSegment]:
        """Return the committed, uncompacted change segments and each bucket's latest snapshot or compaction."""
        active_segments, covered_buckets = [], set()
        for version, kind in self._versions():
            is_superseded = bool(covered_buckets) and kind == "change"
            is_too_new = before is not None and version >= before
            if (
                is_superseded
                or is_too_new
                or not is_complete(self.spark, self._folder(version, kind))
            ):
                continue
            segments = [
                segment
                for segment in self._parts(version, kind)
                if segment.bucket not in covered_buckets
            ]
            active_segments += segments
            covered_buckets |= {
                segment.bucket for segment in segments if kind != "change"
            }
            if kind == "snapshot" or len(covered_buckets) == self.n_buckets:
                break
        return active_segments

    def _parts(self, version: int, kind: str) -> list[_BucketSegment]:
        folder = self._folder(version, kind)
        if self.n_buckets == 1:
            return [_BucketSegment(version, kind, 0, folder)]
        matches = map(
            _BUCKET_DIR_PATTERN.fullmatch, folders.list_names(self.spark, folder)
        )
        return [
            _BucketSegment(version, kind, int(match[1]), f"{folder}/{match[0]}")
            for match in matches
            if match
        ]
