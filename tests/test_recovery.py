"""Shuffles salted with partition IDs must assign each row to the same partition when recomputed."""

from pyspark.sql import functions as F

from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.operators.ranking import running_sum, sort_rows
from tests.compare import assert_same_rows
from tests.conftest import LARGE_SCALE_CONF


def read_with_executor_loss(df):
    """Collect one partition at a time, periodically discarding all shuffle output to simulate losing every executor."""
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    rows = []
    for i, row in enumerate(df.toLocalIterator()):
        rows.append(row)
        if i % 20 == 0:
            spark_env.mapOutputTracker().removeOutputsOnHost(host)
    return rows


def test_sorts_salted_joins_and_running_sums_are_correct_after_executor_loss(
    spark, configure
):
    configure(LARGE_SCALE_CONF)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("key")
    df = spark.range(0, 600, numPartitions=6).select("id", key).repartition(5, "id")
    lookup = df.groupBy("key").count()

    assert_same_rows(read_with_executor_loss(sort_rows(df, ["key"])), df)
    assert_same_rows(
        read_with_executor_loss(join_lookup(df, lookup, ["key"])),
        df.join(lookup, "key"),
    )
    totals = running_sum(df, "id", ["id"]).select("id", "running_total")
    assert_same_rows(
        read_with_executor_loss(totals), [(i, sum(range(i + 1))) for i in range(600)]
    )
