import random

from ledgerpanel.llm import corpus
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

# Synthetic texts holding 3 MiB of incompressible random data in total.
RANDOM_HEX_DOCS = [
    (100 + n, random.Random(n).randbytes(1 << 15).hex()) for n in range(96)
]


def round_trip_parquet(spark, rows, path, n_files):
    documents(spark, rows).repartition(n_files).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_repartitions_single_small_file_and_preserves_rows(spark, tmp_path):
    docs = round_trip_parquet(
        spark, [*RANDOM_HEX_DOCS, *EDGE_CASE_ROWS], tmp_path / "docs", n_files=1
    )
    repartitioned_df = corpus.repartition_small_table(docs)
    n_partitions = (
        repartitioned_df.selectExpr("spark_partition_id()").distinct().count()
    )
    assert n_partitions >= min(3, spark.sparkContext.defaultParallelism)
    assert_same_rows(repartitioned_df, docs)


def test_skips_repartition_for_tiny_large_and_multi_file_tables(
    spark, tmp_path, monkeypatch
):
    tiny_df = round_trip_parquet(spark, [], tmp_path / "tiny", n_files=1)
    multi_file_df = round_trip_parquet(
        spark, RANDOM_HEX_DOCS, tmp_path / "many", n_files=8
    )
    assert (
        corpus.repartition_small_table(tiny_df) is tiny_df
        and corpus.repartition_small_table(multi_file_df) is multi_file_df
    )
    monkeypatch.setattr(corpus, "_ROW_GROUP_BYTES", 1 << 20)
    large_df = round_trip_parquet(spark, RANDOM_HEX_DOCS, tmp_path / "large", n_files=1)
    assert corpus.repartition_small_table(large_df) is large_df
