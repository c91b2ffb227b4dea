from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from ledgerpanel.session import build_session
from ledgerpanel.settings import BROADCAST_BYTES, FILE_BYTES, GROUP_ROWS, MATRIX_PERIODS
from tests import tables

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Force small inputs through the large-table code paths: no broadcasts, many partitions, split files.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES.key: "-1",
    GROUP_ROWS.key: "2",
    FILE_BYTES.key: "600",
    MATRIX_PERIODS.key: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SESSION_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SESSION_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda values: stack.enter_context(session_settings(spark, values))


@pytest.fixture(params=["small", "as_if_huge"])
def at_any_size(request, configure) -> None:
    configure(LARGE_SCALE_CONF if request.param == "as_if_huge" else {})


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return tables.write_tables(
        tables.generate_edge_case_tables(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = {
        name: table.slice(0, 0)
        for name, table in tables.generate_edge_case_tables().items()
    }
    return tables.write_tables(empty_tables, tmp_path_factory.mktemp("empty"))
