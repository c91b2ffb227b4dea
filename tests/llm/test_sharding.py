import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerpanel.llm import queries
from ledgerpanel.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def assert_valid_sharding(assignments):
    assert (assignments.groupby("text_crc32").shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


@pytest.mark.parametrize(("n_shards", "loads"), [(2, [14, 16]), (3, [8, 11, 11])])
def test_largest_differencing_matches_known_partitions(n_shards, loads):
    # Greedy largest-first assignment would give loads of 13 and 17 for two shards.
    sizes = np.array([8, 7, 6, 5, 4])
    assert (
        sorted(np.bincount(largest_differencing(sizes, np.zeros(n_shards)), sizes))
        == loads
    )


def test_largest_differencing_accounts_for_existing_shard_loads():
    assert largest_differencing(
        np.array([3, 10, 7]), np.array([3.0, 10.0, 0.0, 7.0])
    ).tolist() == [3, 2, 0]


def test_sample_corpus_shards_are_balanced_within_20_bytes(spark, sample_dir):
    assignments = queries.balanced_shards(spark, sample_dir).toPandas()
    assert_valid_sharding(assignments)
    loads = assignments.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(24)) and loads.max() - loads.min() < 20


@pytest.mark.parametrize("copies", [300, 1500], ids=["heavy", "larger_than_a_shard"])
def test_chunked_assignment_balances_shards_with_skewed_groups(spark, copies):
    rng = random.Random(0)
    texts = (
        [f"{n} " + "x" * rng.randint(0, 200) for n in range(3000)]
        + ["a" * 100] * copies
        + ["b" * 100] * 150
    )
    assignments = assign_shards(documents(spark, texts), 6, chunk_groups=200).toPandas()
    assert_valid_sharding(assignments)
    loads = np.sort(assignments.groupby("shard")["size"].sum())
    assert loads[-1] <= max(copies * 108, 1.002 * loads.mean())
    assert loads[-2] - loads[0] < 0.003 * loads.mean()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_tables(spark, at_any_size, rows):
    assignments = assign_shards(documents(spark, rows, clashing=True), 24)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert_same_rows(assignments.select("doc_id", "size", "text_crc32"), expected)
    assert_valid_sharding(assignments.toPandas())


def test_writes_assigned_rows_in_slot_order_regardless_of_ties_and_partitioning(
    spark, tmp_path
):
    docs = documents(spark, [f"{n:03}" for n in range(60)])
    group_key = F.col("doc_id") % 12
    write_shards(docs.repartition(7), str(tmp_path / "shards"), 4, group_key)
    assignments = assign_shards(docs, 4, group_key).toPandas().sort_values("slot")
    for shard, rows in assignments.groupby("shard"):
        assert pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "doc_id"
        ].to_pylist() == list(rows.doc_id)
        assert (rows.doc_id % 12).nunique() == 3
