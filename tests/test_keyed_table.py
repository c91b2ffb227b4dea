from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerpanel.schemas import LONG, STRING, build_schema
from ledgerpanel.sources.keyed_table import KeyedTable
from tests.compare import assert_same_rows
from tests.tables import make_dataframe

SCHEMA = build_schema(key=STRING, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ("key",), max_changes=3)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_dataframe(spark, pairs, SCHEMA)


def test_unwritten_table_is_empty(table):
    assert (
        table.read().dtypes == [("key", "string"), ("value", "bigint")]
        and table.read().count() == 0
    )


def test_upsert_replaces_inserts_and_deletes_by_key(table, rows, at_any_size):
    table.overwrite(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4), (None, 5)))
    table.upsert(
        rows(("a", 6), ("b", -1), ("d", 7), ("e", None)), keep=F.col("value") > 0
    )
    assert_same_rows(table.read(), [("a", 6), ("c", 4), ("c", 4), ("d", 7), (None, 5)])


def test_append_keeps_existing_rows_unless_key_is_cleared(table, rows):
    table.append(rows(("a", 1), ("b", 2)))
    table.append(rows(("a", 3), ("b", 4), ("b", 5)), clearing=rows(("b", 0)))
    assert_same_rows(table.read(), [("a", 1), ("a", 3), ("b", 4), ("b", 5)])


def test_append_is_idempotent_per_version(table, rows):
    for _ in range(2):
        table.append(rows(("a", 1)), version=0)
    assert_same_rows(table.read(), [("a", 1)])


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark, table, rows):
    table.overwrite(rows(("a", 1)))
    failing_df = spark.range(8).select(
        F.lit("a").alias("key"), (1 / (F.col("id") - 7)).cast("long").alias("value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df, version=1)
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(rows(("a", 2)), version=1)
    assert_same_rows(table.read(), [("a", 2)])


def test_compaction_preserves_version_history(table, rows):
    for version in range(6):
        table.upsert(
            rows(("latest", version), (f"k{version}", version)), version=version
        )
    assert (
        len({path.split("/")[-2] for path in table.read().inputFiles()})
        <= table.max_changes
    )
    for before in (3, 4, 6):
        inserted = [(f"k{i}", i) for i in range(before)]
        assert_same_rows(table.read(before), [("latest", before - 1), *inserted])


def test_reads_prune_buckets_and_only_modified_buckets_are_compacted(table, rows):
    table = replace(table, n_buckets=8, max_changes=1)
    table.overwrite(rows(("a", 1), ("b", 2), ("c", 3)))
    bucket_by_key = dict(table.read().select("key", table.bucket()).collect())
    assert len(set(bucket_by_key.values())) == 3
    unmodified_files = table.read(buckets=[bucket_by_key["c"]]).inputFiles()

    for key, value in [("a", 4), ("a", None), ("b", 5), ("b", 6)]:
        table.upsert(rows((key, value)), keep=F.isnotnull("value"))
    assert_same_rows(table.read(), [("b", 6), ("c", 3)])
    assert_same_rows(table.read(before=2), [("a", 4), ("b", 2), ("c", 3)])
    assert table.read(buckets=[bucket_by_key["c"]]).inputFiles() == unmodified_files
    assert not any("-change" in path for path in table.read().inputFiles())
