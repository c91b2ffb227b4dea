"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.plans import holdings, ratios
from ledgerpanel.queries import inputs
from ledgerpanel.settings import BROADCAST_BYTES, GROUP_ROWS
from ledgerpanel.workspace import materialize
from tests.compare import assert_same_rows

JIT_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df, mode="simple"):
        df.collect()
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_bank_leverage_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(ratios.bank_leverage(inputs.panel(spark, sample_dir)))
    assert (
        "ReadSchema: struct<rssdid:string,date:date,assets:double,equity:double>"
        in plan
    )
    assert "GreaterThan(equity,1.0E-10)" in plan and "GreaterThan(assets,0.0)" in plan
    assert "Exchange" not in plan


def test_holding_leverage_pushes_down_filter_and_preaggregates_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(ratios.holding_leverage(inputs.panel(spark, sample_dir)))
    assert "Not(EqualTo(bhcid,0))" in plan and "cash" not in plan
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_largest_holdings_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(holdings.largest_holdings(inputs.panel(spark, sample_dir)))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_lookup_is_broadcast_based_on_measured_size(spark, plan_of, configure):
    configure({BROADCAST_BYTES.key: "5000"})
    lookup = materialize(spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000)))
    assert "SortMergeJoin" in plan_of(join_lookup(spark.range(50), lookup, ["id"]))
    assert "BroadcastHashJoin" in plan_of(
        join_lookup(spark.range(50), lookup.select("id"), ["id"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_aqe_splits_skewed_key_below_salting_threshold(spark, plan_of, configure, how):
    configure(
        {
            BROADCAST_BYTES.key: "0",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    df = spark.range(0, 30_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    assert "skew=true" in plan_of(
        join_lookup(df, df.groupBy("key").count(), ["key"], how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_duplicate_rows_and_null_keys_across_partitions(
    spark, configure, how
):
    configure({BROADCAST_BYTES.key: "0", GROUP_ROWS.key: "500"})
    configure(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    remainder = F.col("id") % 3
    key = (
        F.when(remainder == 0, 0).when(remainder == 1, F.col("id") % 1000).alias("key")
    )
    df = spark.range(0, 30_000, numPartitions=16).select(key)
    lookup = spark.range(0, 1000, 2).select(
        F.col("id").alias("key"), (F.col("id") + 7).alias("value")
    )

    joined = join_lookup(df, lookup, ["key"], how)
    assert_same_rows(joined, df.join(lookup, "key", how))
    assert (
        max(
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 3000
    )
