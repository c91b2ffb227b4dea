"""Common input columns for corpus operators, and helpers for joining their results back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.bloom import split_by_membership
from ledgerpanel.operators.joins import join_lookup, salted_join
from ledgerpanel.settings import MIB, get_broadcast_limit
from ledgerpanel.workspace import MaterializedFrame

# Default Parquet row group size. A scan cannot split a row group.
_ROW_GROUP_BYTES = 128 * MIB


def repartition_small_table(docs: DataFrame) -> DataFrame:
    """Repartition a stored table if its scan would leave most cores idle, targeting at least 1 MiB per partition.

    This applies to tables with a few files that together fit in one row group. Larger tables are returned unchanged.
    """
    n_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    n_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism, n_bytes // MIB
    )
    if n_bytes > _ROW_GROUP_BYTES or not 0 < 2 * len(docs.inputFiles()) <= n_partitions:
        return docs
    return docs.repartition(n_partitions, "doc_id")


def whole_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), whole_text())


def row_key() -> Column:
    """Hash the id and text into a key that identifies a document even when ids are null or not unique."""
    return F.xxhash64(F.col("doc_id").cast("long"), whole_text()).alias("row_key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def drop_rows_by_key(docs: DataFrame, keys_to_drop: MaterializedFrame) -> DataFrame:
    """Drop the rows whose ``row_key`` is in ``keys_to_drop``, preserving all columns."""
    return join_findings(
        with_row_key(docs), keys_to_drop.select("row_key"), "left_anti"
    ).select("row.*")


def join_findings(
    rows: DataFrame, findings: MaterializedFrame, how: str = "inner"
) -> DataFrame:
    """Join full documents to ``findings`` on ``row_key``, broadcasting the findings if within the size limit."""
    if findings.n_bytes <= get_broadcast_limit(rows.sparkSession):
        return join_lookup(rows, findings, ["row_key"], how)
    return bloom_filtered_join(rows, findings.rows, how)


def bloom_filtered_join(rows: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Inner, left or anti join to materialized findings of any size, shuffling only rows that pass a Bloom filter."""
    candidates, unmatched = split_by_membership(rows, findings, "row_key")
    joined = salted_join(candidates, findings, ["row_key"], how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )
