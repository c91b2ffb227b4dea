"""Maintain the latest version of each amended filing from a feed with duplicate and out-of-order rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.operators.series import nans_to_nulls
from ledgerpanel.plans.amendments import latest_amendment_struct, has_filing_key
from ledgerpanel.plans.store import get_quarantine_table
from ledgerpanel.schemas import (
    AMENDMENT_SCHEMA,
    FILING_KEY,
    LONG,
    MEASURE_COLUMNS,
    build_schema,
)
from ledgerpanel.sources.keyed_table import KeyedTable
from ledgerpanel.streaming.job import StreamJob
from ledgerpanel.workspace import materialize, run_concurrently

LATEST_AMENDMENT_SCHEMA = build_schema(
    *[
        AMENDMENT_SCHEMA[name]
        for name in (
            *FILING_KEY,
            "amendment_id",
            "withdrawn",
            "bhcid",
            *MEASURE_COLUMNS,
        )
    ],
    n_amendments=LONG,
)


class LatestAmendmentStream(StreamJob):
    """Upserts the latest amendment for each filing into ``latest_amendments``.

    If the latest amendment is a withdrawal, it is kept as a tombstone so that an older amendment cannot restore the
    filing. Amendments without a filing key are routed to ``quarantine``.
    """

    feed_schema = AMENDMENT_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.latest = KeyedTable(
            spark, f"{out_dir}/latest_amendments", LATEST_AMENDMENT_SCHEMA, FILING_KEY
        )
        self.quarantine = get_quarantine_table(spark, out_dir)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Put each amendment without a filing key in its own group so that it is quarantined intact.
        unkeyed_id = F.when(~has_filing_key(), F.col("amendment_id")).alias("stray_id")
        unkeyed_remark = F.when(~has_filing_key(), F.col("remark"))
        return (
            stream_df.withColumn("remark", unkeyed_remark)
            .mapInArrow(_deduplicate_before_shuffle, stream_df.schema)
            .dropDuplicates(["amendment_id"])
            .groupBy(*FILING_KEY, unkeyed_id)
            .agg(
                latest_amendment_struct("remark").alias("winner"),
                F.count("*").alias("n_amendments"),
            )
            .select(*FILING_KEY, "winner.*", "n_amendments")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df).rows
        writes = [
            partial(
                self.latest.upsert,
                nans_to_nulls(updates.where(has_filing_key())),
                version=batch_id,
            ),
            partial(
                self.quarantine.upsert,
                updates.where(~has_filing_key()),
                version=batch_id,
            ),
        ]
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        return self.latest.read()


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``amendment_id`` to limit skew.

    Streaming deduplication has no map-side step, so every copy of an amendment would be shuffled to a single task.
    """
    for batch in batches:
        _, first_indices = np.unique(
            batch["amendment_id"].to_numpy(), return_index=True
        )
        yield batch.take(first_indices)
