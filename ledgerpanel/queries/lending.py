"""Lending queries: a capital stress test and a regression of loan growth on deposit growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.plans import lending
from ledgerpanel.queries import inputs
from ledgerpanel.schemas import DOUBLE


def capital_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the capital shortfall after loan losses, with and without pooling capital within holding companies."""
    return lending.capital_stress_test(inputs.panel(spark, data_dir, loans=DOUBLE))


def deposit_lending_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress loan growth on deposit growth for each size quartile."""
    return lending.deposit_lending_regression(
        inputs.panel(spark, data_dir, deposits=DOUBLE, loans=DOUBLE)
    )
