"""Append-only streaming jobs that process each input row independently."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType
from pyspark.sql.streaming import StreamingQuery

from ledgerpanel.plans.ingest import (
    PANEL,
    QUARANTINE,
    decode_archives,
    screen_filings,
    screen_records,
)
from ledgerpanel.plans.ratios import bank_leverage
from ledgerpanel.schemas import (
    BINARY,
    DOWNLOAD_SCHEMA,
    LONG,
    PANEL_FILING_SCHEMA,
    RAW_FILING_SCHEMA,
    SERIES_SCHEMA,
    STRING,
    build_schema,
)
from ledgerpanel.sources import folders
from ledgerpanel.sources.archives import (
    archives_in_files,
    archives_in_table,
    land_archives,
    spread_over_cores,
)
from ledgerpanel.sources.blobs import blob_sizes
from ledgerpanel.sources.stata import PROVENANCE
from ledgerpanel.streaming.job import StreamJob, append_batch, read_batches
from ledgerpanel.workspace import materialize, run_concurrently

_PROVENANCE_FIELDS = [
    PROVENANCE[name] for name in ("archive_id", "member_no", "row_no")
]
_STREAMED_PANEL_SCHEMA = build_schema(*_PROVENANCE_FIELDS, *PANEL_FILING_SCHEMA)


class ArchiveIngestStream(StreamJob):
    """Decodes each downloaded archive once, appending valid records to ``panel`` and rejections to ``quarantine``."""

    feed_schema = DOWNLOAD_SCHEMA

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return archives_in_table(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted, rejected = screen_records(
            decode_archives(spread_over_cores(batch_df))
        )
        _append_outputs(
            self,
            {
                PANEL: accepted.select(*_STREAMED_PANEL_SCHEMA.names),
                QUARANTINE: rejected,
            },
            batch_id,
        )

    def read(self) -> DataFrame:
        return read_batches(
            self.spark, f"{self.out_dir}/{PANEL}", _STREAMED_PANEL_SCHEMA
        )

    def rejections(self) -> DataFrame:
        """Return the provenance and rejection reason of each quarantined row.

        Archive-level rejections have ``member_no`` 0, and member-level rejections have ``row_no`` 0.
        """
        schema = build_schema(*_PROVENANCE_FIELDS, PROVENANCE["reason"])
        return read_batches(self.spark, f"{self.out_dir}/{QUARANTINE}", schema).fillna(
            {"row_no": 0}
        )


class LandingFolderStream(ArchiveIngestStream):
    """Ingests ZIP archives as they are moved into a landing directory."""

    feed_format = "binaryFile"
    feed_schema = build_schema(
        path=STRING, modificationTime=TimestampType(), length=LONG, content=BINARY
    )

    def start(
        self, feed_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        self._landing_dir = folders.qualify_path(self.spark, feed_dir)
        return super().start(feed_dir, every, max_files)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Stream file paths without their content. Tasks open the files directly, so there is no file size limit."""
        return archives_in_files(
            stream_df.where(F.col("length") > 0).withColumn(
                "content", F.lit(None).cast(BINARY)
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df.unionByName(self._new_empty_files(batch_id)), batch_id)

    def backfill(self, df: DataFrame, n_chunks: int = 3) -> DataFrame:
        """Backfill a table of downloads by moving its archives into the landing directory in chunks.

        A running query processes all but the last chunk, then restarts from its checkpoint to process the last one.
        """
        staging_dir = f"{self.out_dir}/backfill/outbox"
        feed_dir = f"{self.out_dir}/backfill/feed"
        if not folders.exists(self.spark, feed_dir):
            land_archives(
                df,
                staging_dir,
                subfolder=F.format_string(
                    "wave-%d", F.pmod("archive_id", F.lit(n_chunks))
                ),
            )
            folders.make_folder(self.spark, feed_dir)

        pending_chunks = folders.list_names(self.spark, staging_dir)
        query = self.start(feed_dir, every="100 milliseconds")
        try:
            for chunk in pending_chunks[:-1]:
                folders.move(
                    self.spark, f"{staging_dir}/{chunk}", f"{feed_dir}/{chunk}"
                )
                # Call twice: the first call may return based on a directory listing that started before the move.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
        for chunk in pending_chunks[-1:]:
            folders.move(self.spark, f"{staging_dir}/{chunk}", f"{feed_dir}/{chunk}")
        self.start(feed_dir).awaitTermination()
        return self.read()

    def _new_empty_files(self, batch_id: int) -> DataFrame:
        """Record and return the empty files that no previous batch has processed.

        An empty file triggers a batch but produces no row, so these files must be tracked separately.
        """
        tracking_dir = f"{self.out_dir}/empty_files"
        schema = build_schema(path=STRING)
        paths = [
            path for path, size in blob_sizes(self._landing_dir).items() if size == 0
        ]
        files_df = self.spark.createDataFrame(
            pa.table({"path": pa.array(paths, pa.string())}), schema
        )
        if paths:
            files_df = files_df.join(
                read_batches(self.spark, tracking_dir, schema, before=batch_id),
                "path",
                "left_anti",
            )
            files_df = append_batch(materialize(files_df).rows, tracking_dir, batch_id)
        return archives_in_files(
            files_df.withColumns({"length": F.lit(0).cast(LONG), "content": F.lit(b"")})
        )


class BankLeverageStream(StreamJob):
    """Normalises raw filings, appending their leverage to ``bank_leverage`` and rejections to ``quarantine``."""

    feed_schema = RAW_FILING_SCHEMA

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted, rejected = screen_filings(batch_df)
        _append_outputs(
            self,
            {"bank_leverage": bank_leverage(accepted), QUARANTINE: rejected},
            batch_id,
        )

    def read(self) -> DataFrame:
        return read_batches(self.spark, f"{self.out_dir}/bank_leverage", SERIES_SCHEMA)


def _append_outputs(
    job: StreamJob, outputs: dict[str, DataFrame], batch_id: int
) -> None:
    writes = [
        partial(append_batch, df, f"{job.out_dir}/{name}", batch_id)
        for name, df in outputs.items()
    ]
    run_concurrently(job.spark, writes)
