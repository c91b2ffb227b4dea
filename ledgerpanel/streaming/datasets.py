"""Streaming jobs over normalised filings where new rows can update or retract previously published results."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import sum_or_zero
from ledgerpanel.functions.ratios import LEVERAGE, LIQUIDITY
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.plans import cohorts
from ledgerpanel.plans.ratios import has_parent, build_ratio_series
from ledgerpanel.schemas import (
    CORE_PANEL_SCHEMA,
    DATE,
    DOUBLE,
    LONG,
    SERIES_SCHEMA,
    STRING,
    build_schema,
)
from ledgerpanel.sources.keyed_table import KeyedTable
from ledgerpanel.sources.parquet import is_complete, replace_parquet
from ledgerpanel.streaming.job import StreamJob
from ledgerpanel.workspace import MaterializedFrame, materialize, run_concurrently

COUNTED_SERIES_SCHEMA = build_schema(unique_id=STRING, ds=DATE, n_rows=LONG, y=DOUBLE)


class HoldingLeverageStream(StreamJob):
    """Maintains running sums per company and date in Spark's state store and upserts the groups each batch updates.

    A group is deleted when its sums fail the leverage validity check, and reinserted if they pass again.
    """

    feed_schema = CORE_PANEL_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.dataset = KeyedTable(
            spark,
            f"{out_dir}/holding_leverage",
            COUNTED_SERIES_SCHEMA,
            ("unique_id", "ds"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        subsidiary_filings = stream_df.where(has_parent() & F.isnotnull("date"))
        sums = subsidiary_filings.groupBy(
            F.col("bhcid").alias("unique_id"), F.col("date").alias("ds")
        ).agg(
            F.count("*").alias("n_rows"),
            sum_or_zero("assets").alias("assets"),
            sum_or_zero("equity").alias("equity"),
        )
        return sums.withColumn("y", LEVERAGE.value)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.dataset.has(batch_id):
            # This retried batch is already written, but Spark only commits its state once the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.dataset.upsert(batch_df, keep=F.isnotnull("y"), version=batch_id)

    def read(self) -> DataFrame:
        return self.dataset.read()


class BankLiquidityStream(StreamJob):
    """Publishes bank liquidity, withholding a bank while its series is constant across two or more observations.

    ``banks`` stores each bank's row count and min/max ratio. Rows of constant series are buffered in ``held``, which
    is a table rather than per-key state because a bank's buffer is unbounded. Once a series varies, its summary needs
    no further updates and new rows are appended directly to ``bank_liquidity``. Each batch scans only the ``banks``
    buckets containing its banks and the ``held`` buckets with rows to release.
    """

    feed_schema = CORE_PANEL_SCHEMA

    def __init__(self, spark: SparkSession, out_dir: str, n_buckets: int = 16):
        super().__init__(spark, out_dir)
        summary_schema = build_schema(
            unique_id=STRING, n_rows=LONG, lowest=DOUBLE, highest=DOUBLE
        )
        self.banks = KeyedTable(
            spark,
            f"{out_dir}/banks",
            summary_schema,
            ("unique_id",),
            n_buckets=n_buckets,
        )
        self.held = KeyedTable(
            spark, f"{out_dir}/held", SERIES_SCHEMA, ("unique_id",), n_buckets=n_buckets
        )
        self.dataset = KeyedTable(
            spark, f"{out_dir}/bank_liquidity", SERIES_SCHEMA, ("unique_id",)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return build_ratio_series(stream_df, "rssdid", LIQUIDITY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        was_withheld = _is_withheld("earlier_")
        is_withheld = _is_withheld()
        is_released = was_withheld & ~is_withheld
        bank_stats = materialize(
            self._advance(batch_df, batch_id),
            releasing=F.collect_set(F.when(is_released, self.held.bucket())),
        )

        enriched_df = join_lookup(batch_df, bank_stats, ["unique_id"], counts="n_rows")
        buffered_df = self.held.read(
            before=batch_id, buckets=bank_stats.metrics["releasing"]
        )
        released_df = join_lookup(
            buffered_df,
            bank_stats.where(is_released).select("unique_id"),
            ["unique_id"],
        )
        to_publish = (
            enriched_df.where(~is_withheld)
            .select(*SERIES_SCHEMA.names)
            .unionByName(released_df)
        )
        to_retract = bank_stats.rows.where(is_withheld & ~was_withheld)
        to_buffer = enriched_df.where(~_is_non_constant()).select(*SERIES_SCHEMA.names)
        to_evict = bank_stats.rows.where(
            _is_non_constant()
            & ~_is_non_constant("earlier_")
            & F.isnotnull("earlier_n_rows")
        )

        writes = [
            partial(
                self.dataset.append, to_publish, clearing=to_retract, version=batch_id
            ),
            partial(self.held.append, to_buffer, clearing=to_evict, version=batch_id),
            partial(
                self.banks.upsert,
                bank_stats.rows.where(~_is_non_constant("earlier_")),
                version=batch_id,
            ),
        ]
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        return self.dataset.read()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated summary for each bank in the batch, with its previous values in ``earlier_*`` columns."""
        summaries = batch_df.groupBy("unique_id").agg(
            F.count("*").alias("n_rows"),
            F.min("y").alias("lowest"),
            F.max("y").alias("highest"),
        )
        batch_stats = materialize(summaries, buckets=F.collect_set(self.banks.bucket()))
        stored_stats = self.banks.read(
            before=batch_id, buckets=batch_stats.metrics["buckets"]
        )
        previous_stats = stored_stats.toDF(
            "unique_id", "earlier_n_rows", "earlier_lowest", "earlier_highest"
        )
        return batch_stats.rows.join(previous_stats, "unique_id", "left").withColumns(
            {
                "n_rows": F.col("n_rows") + F.zeroifnull("earlier_n_rows"),
                "lowest": F.least("lowest", "earlier_lowest"),
                "highest": F.greatest("highest", "earlier_highest"),
            }
        )


def _is_non_constant(prefix: str = "") -> Column:
    return ~F.col(f"{prefix}lowest").eqNullSafe(F.col(f"{prefix}highest"))


def _is_withheld(prefix: str = "") -> Column:
    return (F.zeroifnull(f"{prefix}n_rows") > 1) & ~_is_non_constant(prefix)


class CohortLeverageStream(StreamJob):
    """Incrementally updates cohort leverage using the assignments previously persisted by :meth:`fix_cohorts`.

    Each micro-batch is joined and aggregated as a batch query, so that a skewed bank key can be split across tasks.
    Its sums are added to the running totals stored alongside the means. Filings of banks without a cohort are excluded.
    """

    feed_schema = CORE_PANEL_SCHEMA

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        aggregate_schema = build_schema(
            *COUNTED_SERIES_SCHEMA, weighted=DOUBLE, weight=DOUBLE
        )
        self.dataset = KeyedTable(
            spark, f"{out_dir}/cohort_leverage", aggregate_schema, ("unique_id", "ds")
        )
        self.cohorts_dir = f"{out_dir}/cohorts"

    def fix_cohorts(self, panel: DataFrame) -> None:
        """Persist each bank's two quartiles. They are never recomputed, because the stored sums depend on them."""
        if not is_complete(self.spark, self.cohorts_dir):
            replace_parquet(cohorts.assign_cohorts(panel), self.cohorts_dir)

    @cached_property
    def assignments(self) -> MaterializedFrame:
        return materialize(
            self.spark.read.parquet(self.cohorts_dir).drop("initial_assets")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return cohorts.dated_observations(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = cohorts.unpivot_cohort_schemes(
            cohorts.attach_cohorts(batch_df, self.assignments)
        ).select(
            "unique_id",
            F.col("date").alias("ds"),
            F.lit(1).alias("n_rows"),
            (F.col("leverage") * F.col("weight")).alias("weighted"),
            "weight",
            F.lit(True).alias("is_new"),
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_rows", "weighted", "weight")
        ]
        updated_aggregates = (
            increments.unionByName(
                self.dataset.read(before=batch_id), allowMissingColumns=True
            )
            .groupBy("unique_id", "ds")
            .agg(*sum_exprs, F.bool_or("is_new").alias("is_changed"))
            .where("is_changed")
            .withColumn("y", F.try_divide("weighted", "weight"))
        )
        self.dataset.upsert(updated_aggregates, version=batch_id)

    def read(self) -> DataFrame:
        return self.dataset.read().select(*COUNTED_SERIES_SCHEMA.names)
