"""The command line: land extracts, run the jobs on a warehouse, and query it."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from closebook.errors import ControlError
from closebook.jobs import ingest, late_claims, periods, views
from closebook.jobs.base_load import LoadSettings, run_base_load
from closebook.jobs.quality import read_parent_tables
from closebook.jobs.semantic import SemanticSettings
from closebook.plans.batches import list_batches
from closebook.plans.entities import BASE_ENTITIES, ENTITIES, LATE_CLAIM
from closebook.run import Run
from closebook.semantic.hosted import HostedJudge
from closebook.semantic.learned import LearnedJudge
from closebook.session import build_session
from closebook.sources.schemas import read_steward_reviews
from closebook.sources.warehouse import Warehouse
from closebook.streaming.billing import start_collected_premium
from closebook.streaming.feed import Feed
from closebook.streaming.ingest import start_raw_ingest
from closebook.streaming.journals import start_late_journals
from closebook.streaming.quality import start_conform, start_monitor

logger = logging.getLogger(__name__)

Command = Callable[[Warehouse, argparse.Namespace], None]


def land(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Drop extracts into the landing area, one folder per source system."""
    extracts = [ENTITIES[name].extract for name in options.entities]
    ingest.land(warehouse, extracts, options.extracts, partial=options.partial)
    ingest.get_landing_inventory(warehouse, extracts).orderBy(
        "entity", "source_system"
    ).show(100, truncate=False)


def load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the book from what has landed, and book again the late batches that it had."""
    spark = warehouse.spark
    run = Run.start(options.run_id)
    if options.reviews:
        judge = LearnedJudge(read_steward_reviews(spark, options.reviews))
    else:
        judge = HostedJudge.configured(spark)
    semantic = (
        SemanticSettings(judge, options.sample_rows)
        if judge and options.sample_rows
        else None
    )
    settings = LoadSettings(
        tolerance=options.tolerance, quarantine=options.quarantine, semantic=semantic
    )
    run_base_load(warehouse, run, settings)
    late_claims.rebook_landed_batches(warehouse, run)
    periods.log_period_status(warehouse)


def late(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Close periods and book the late claims of one day."""
    rows = LATE_CLAIM.extract.read(warehouse.spark, options.extracts)
    late_claims.run_late_batch(
        warehouse,
        rows,
        options.booking_date,
        options.close_through,
        Run.start(options.run_id),
    )
    periods.log_period_status(warehouse)


def backlog(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Book every batch of a late extract in date order."""
    rows = LATE_CLAIM.extract.read(warehouse.spark, options.extracts)
    late_claims.run_late_batches(
        warehouse,
        rows,
        list_batches(rows, options.close_lag),
        Run.start(options.run_id),
    )
    periods.log_period_status(warehouse)


def stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Keep tables current from a folder in which files keep landing."""
    feed = Feed(options.feed, options.files_per_increment, options.interval)
    run = Run.start(options.run_id)
    entity = ENTITIES[options.entity]
    start = {
        "raw": lambda: start_raw_ingest(warehouse, entity.extract, feed, run),
        "conform": lambda: start_conform(
            warehouse, entity, feed, read_parent_tables(warehouse, entity), run
        ),
        "monitor": lambda: start_monitor(
            warehouse, entity, feed, read_parent_tables(warehouse, entity), run
        ),
        "journals": lambda: start_late_journals(
            warehouse, feed, read_parent_tables(warehouse, LATE_CLAIM), run
        ),
        "premium": lambda: start_collected_premium(warehouse, feed, run),
    }
    start[options.job]().awaitTermination()


def sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a query over the reports, the dashboard and the tables. SHOW VIEWS lists them."""
    views.register_all_views(warehouse, options.group)
    result = warehouse.spark.sql(options.statement)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def compact(warehouse: Warehouse, _options: argparse.Namespace) -> None:
    """Fold the booked batches into their tables, and partition large tables so that small batches read little."""
    late_claims.compact_tables(warehouse)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "closebook", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the root folder of the stored tables"
    )
    parser.add_argument(
        "--run-id", help="the id of a stopped run to resume; a new one by default"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> Callable[..., argparse.Action]:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    option = add(land)
    option("extracts", help="the folder that holds raw_<entity>.parquet")
    option(
        "--entities",
        nargs="+",
        choices=ENTITIES,
        default=[entity.name for entity in BASE_ENTITIES],
    )
    option(
        "--partial",
        action="store_true",
        help="replace only the sources that the extracts contain",
    )

    option = add(load)
    option(
        "--tolerance",
        type=Decimal,
        default=Decimal(0),
        help="the share by which a control total may differ",
    )
    option(
        "--quarantine",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="hold failing rows back",
    )
    option(
        "--reviews",
        help="the folder that holds steward_review.parquet; turns on the learned semantic checks",
    )
    option(
        "--sample-rows",
        type=int,
        default=SemanticSettings.sample_rows,
        help="rows per semantic check; 0 for none",
    )

    option = add(late)
    option("extracts", help="the folder that holds raw_claim_late.parquet")
    option(
        "--booking-date",
        type=date.fromisoformat,
        required=True,
        help="yyyy-MM-dd; a close cannot be undone",
    )
    option(
        "--close-through", help="yyyy-MM; the month before the booking date by default"
    )

    option = add(backlog)
    option("extracts", help="the folder that holds raw_claim_late.parquet")
    option(
        "--close-lag",
        type=int,
        default=1,
        help="each batch closes up to this many months before its own",
    )

    option = add(stream)
    option("job", choices=("raw", "conform", "monitor", "journals", "premium"))
    option("feed", help="the folder in which the files land")
    option(
        "--entity",
        choices=ENTITIES,
        default="claim",
        help="for the jobs raw, conform and monitor",
    )
    option(
        "--interval",
        help="such as '5 minutes'; without it the job ends once it has caught up",
    )
    option("--files-per-increment", type=int, default=Feed.files_per_increment)

    option = add(sql)
    option("statement")
    option(
        "--group",
        action="append",
        default=[],
        help="a group that the reader belongs to",
    )
    option("--output", help="a new folder for the whole result as Parquet")
    option(
        "--rows", type=int, default=20, help="how many rows to print without --output"
    )

    add(compact)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit code is 1 if a control stopped it."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    try:
        options.command(Warehouse(spark or build_session(), options.warehouse), options)
    except ControlError as stop:
        logger.error("%s", stop)
        return 1
    return 0
