"""Size thresholds for selecting execution strategies. They never affect results.

Each is read from the Spark session config, so it can be set with ``--conf`` or ``spark.conf.set``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1 << 20


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup table to broadcast. Larger tables use a shuffle join.
BROADCAST_BYTES = ConfigLimit("spark.ledgerpanel.broadcastBytes", 64 * MIB)

# Maximum rows per group that a single task may sort or buffer. Larger groups are split across tasks.
GROUP_ROWS = ConfigLimit("spark.ledgerpanel.groupRows", 500_000)

# Maximum bytes of an archive or Stata file that a task keeps in memory. Larger files are read in chunks.
FILE_BYTES = ConfigLimit("spark.ledgerpanel.fileBytes", 32 * MIB)

# Flush threshold in bytes for batches of archives, members or decoded records passed between Spark and a Python task.
BATCH_BYTES = ConfigLimit("spark.ledgerpanel.batchBytes", MIB)

# Maximum number of periods for building a period-by-period matrix. Above this, fixed effects are solved iteratively.
MATRIX_PERIODS = ConfigLimit("spark.ledgerpanel.matrixPeriods", 1_500)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return ``BROADCAST_BYTES``, reduced for small driver heaps: a hash table build needs many times its input size."""
    amount, unit = re.match(
        r"(\d+)([kmgt]?)", spark.conf.get("spark.driver.memory", "1g").strip().lower()
    ).groups()
    heap_bytes = int(amount) << {"k": 10, "m": 20, "": 20, "g": 30, "t": 40}[unit]
    return min(BROADCAST_BYTES.of(spark), heap_bytes // 40)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
