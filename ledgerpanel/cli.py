"""Build, maintain and inspect bank leverage and liquidity datasets."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from ledgerpanel.plans import builds, ingest, reports, resume, store
from ledgerpanel.queries import TOPICS, get_all_queries, get_topic_queries
from ledgerpanel.schemas import SchemaError
from ledgerpanel.session import build_session
from ledgerpanel.sources.panel import scan_panel
from ledgerpanel.streaming.amendments import LatestAmendmentStream
from ledgerpanel.streaming.datasets import (
    BankLiquidityStream,
    CohortLeverageStream,
    HoldingLeverageStream,
)
from ledgerpanel.streaming.ingest import (
    ArchiveIngestStream,
    BankLeverageStream,
    LandingFolderStream,
)

log = logging.getLogger("ledgerpanel")

STREAMS = {
    "landing": LandingFolderStream,
    "downloads": ArchiveIngestStream,
    "bank-leverage": BankLeverageStream,
    "holding-leverage": HoldingLeverageStream,
    "bank-liquidity": BankLiquidityStream,
    "cohort-leverage": CohortLeverageStream,
    "amendments": LatestAmendmentStream,
}
BUILDS = {
    "all": builds.build_datasets,
    "ratios": builds.build_ratio_datasets,
    "cohorts": builds.build_cohort_datasets,
}

# Errors caused by invalid input or arguments, which are logged without a stack trace.
_INPUT_ERRORS = (
    SchemaError,
    ingest.RejectedInput,
    AnalysisException,
    FileNotFoundError,
    FileExistsError,
)


def run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the panel and the six datasets, skipping stages that are up to date."""
    options = {
        "archives": not args.decoded,
        "strict": args.strict,
        "all_variables": args.all_variables,
    }
    resume.resume_build(spark, args.source, args.out_dir, **options)


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest zipped Stata files from a landing directory and write the panel."""
    ingest.ingest_archives(
        spark, args.landing_dir, args.out_dir, args.strict, args.all_variables
    )


def run_datasets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build datasets from an existing panel."""
    BUILDS[args.only](scan_panel(spark, args.panel), args.out_dir)


def run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add previews, profiles, bands, histograms and chart tables to a finished build."""
    reports.write_reports(spark, args.out_dir)


def run_store_create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create an updatable store from a panel."""
    store.create_store(scan_panel(spark, args.panel), args.store_dir)


def run_store_amend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a Parquet table of amendments to a store."""
    log.info(
        "%d filings changed",
        store.amend_store(spark.read.parquet(args.amendments), args.store_dir),
    )


def run_store_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a store's datasets as sorted Parquet."""
    store.export_datasets(spark, args.store_dir, args.out_dir)


def run_fix_cohorts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the size cohorts that the cohort-leverage stream will use."""
    CohortLeverageStream(spark, args.out_dir).fix_cohorts(scan_panel(spark, args.panel))


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume a streaming job on a feed directory."""
    STREAMS[args.job](spark, args.out_dir).start(
        args.feed_dir, args.every, args.max_files
    ).awaitTermination()


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def list_queries() -> None:
    for topic in TOPICS:
        print(topic)
        for name, query in get_topic_queries(topic).items():
            print(f"  {name:32}{inspect.getdoc(query)}")


def make_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerpanel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, /, *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument, allowed in choices.items():
            subparser.add_argument(
                argument, choices=allowed, metavar=argument, help="one of: %(choices)s"
            )
        for argument in paths:
            subparser.add_argument(argument)
        return subparser

    build_parser = add_command("build", run_build, "source", "out_dir")
    build_parser.add_argument(
        "--decoded",
        action="store_true",
        help="the source is Parquet of raw filings, not archives",
    )
    ingest_parser = add_command("ingest", run_ingest, "landing_dir", "out_dir")
    for subparser in (build_parser, ingest_parser):
        subparser.add_argument(
            "--all-variables",
            action="store_true",
            help="keep every variable that the files hold",
        )
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="stop on any rejection instead of quarantining it",
        )
    add_command("datasets", run_datasets, "panel", "out_dir").add_argument(
        "--only", choices=list(BUILDS), default="all"
    )
    add_command("report", run_report, "out_dir")
    add_command("store-create", run_store_create, "panel", "store_dir")
    add_command("store-amend", run_store_amend, "amendments", "store_dir")
    add_command("store-export", run_store_export, "store_dir", "out_dir")
    add_command("fix-cohorts", run_fix_cohorts, "panel", "out_dir")
    stream_parser = add_command(
        "stream", run_stream, "feed_dir", "out_dir", job=list(STREAMS)
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep watching at this interval, such as "5 minutes"',
    )
    stream_parser.add_argument("--max-files", type=int, help="most files in one batch")
    query_parser = add_command(
        "query", run_query, "data_dir", name=list(get_all_queries())
    )
    query_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = make_parser().parse_args(argv)
    if args.command == "list":
        list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except _INPUT_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
