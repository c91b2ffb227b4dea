"""Run queries in a separate Spark session and collect their executed plans from its event log.

A returned DataFrame's plan omits the work upstream of a checkpoint or materialized table. The event log includes it.
"""

from __future__ import annotations

import json
import subprocess
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

from ledgerpanel.queries import get_all_queries
from ledgerpanel.session import build_session
from ledgerpanel.settings import BROADCAST_BYTES

NO_BROADCASTS = "without_broadcasts:"


@dataclass
class ExecutionSummary:
    """The physical operators of one run, and its panel scans as (stage ID, accumulator ID) pairs."""

    operators: list[str] = field(default_factory=list)
    panel_scans: set[tuple[int, int]] = field(default_factory=set)


def profile_queries(
    runs: Iterable[str], data_dir: str, log_dir: Path
) -> dict[str, ExecutionSummary]:
    """Execute and summarize each run. A run is a query name, optionally prefixed with ``NO_BROADCASTS``."""
    command = [sys.executable, "-m", __name__, data_dir, str(log_dir), *runs]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=900)

    summaries = defaultdict(ExecutionSummary)
    run_by_execution_id = {}
    run_by_accumulator_id = {}
    for event in map(
        json.loads, next(log_dir.glob("local-*")).read_text().splitlines()
    ):
        if "sparkPlanInfo" in event:
            run = run_by_execution_id.setdefault(
                event["executionId"], event.get("description")
            )
            for node in _walk_plan(event["sparkPlanInfo"]):
                summaries[run].operators.append(node["simpleString"])
                if "bank_panel.parquet" in node["metadata"].get("Location", ""):
                    row_metrics = (
                        metric
                        for metric in node["metrics"]
                        if metric["name"] == "number of output rows"
                    )
                    run_by_accumulator_id[next(row_metrics)["accumulatorId"]] = run
        elif event["Event"] == "SparkListenerTaskEnd":
            for counter in event["Task Info"]["Accumulables"]:
                if counter["ID"] in run_by_accumulator_id:
                    summaries[run_by_accumulator_id[counter["ID"]]].panel_scans.add(
                        (event["Stage ID"], counter["ID"])
                    )
    return dict(summaries)


def _walk_plan(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _walk_plan(child)


def _run_queries(data_dir: str, log_dir: str, *runs: str) -> None:
    settings = {
        "enabled": "true",
        "dir": log_dir,
        "compress": "false",
        "rolling.enabled": "false",
    }
    config = {f"spark.eventLog.{key}": value for key, value in settings.items()}
    config |= {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    spark = build_session("local[4]", config)
    spark.sparkContext.setLogLevel("OFF")
    for run in runs:
        for key in (BROADCAST_BYTES.key, "spark.sql.autoBroadcastJoinThreshold"):
            spark.conf.set(key, "-1" if run.startswith(NO_BROADCASTS) else "10000000")
        spark.sparkContext.setJobDescription(run)
        get_all_queries()[run.removeprefix(NO_BROADCASTS)](
            spark, data_dir
        ).write.format("noop").mode("append").save()
    spark.stop()


if __name__ == "__main__":
    _run_queries(*sys.argv[1:])
