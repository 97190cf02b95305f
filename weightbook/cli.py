"""Jobs and reports for daily snapshots of index portfolios."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from weightbook import schemas
from weightbook.jobs.extract import extract
from weightbook.jobs.holdings import write_holdings
from weightbook.jobs.housekeeping import DEFAULT_ROWS_PER_FILE, compact, quarantine
from weightbook.jobs.incremental import backfill
from weightbook.jobs.ingest import ingest
from weightbook.jobs.load import load, sync_partitions, repair_partitions
from weightbook.jobs.publish import (
    export_watchlist,
    publish_dashboard,
    query_dashboard,
    serve_watchlist,
)
from weightbook.jobs.refresh import refresh
from weightbook.jobs.transform import transform, transform_files
from weightbook.jobs.versions import VersionedTable
from weightbook.plans.dashboard import DEFAULT_WATCHLIST
from weightbook.queries.registry import QUERIES
from weightbook.session import build_session
from weightbook.sources.catalog import ExternalTable
from weightbook.sources.partition_lists import PartitionRegistry
from weightbook.sources.tables import (
    get_raw_dataset,
    get_refined_dataset,
    scan_uploads,
    get_uploads_dataset,
)
from weightbook.streaming.notifications import NotificationSessions, RefreshRequests
from weightbook.streaming.refresh import refresh_on_arrival, refresh_on_notification
from weightbook.streaming.sources import read_table_stream, read_uploads_stream
from weightbook.streaming.summaries import DailyTotals, LatestStatistics, UploadLedger

log = logging.getLogger(__name__)

_LAYOUTS = {
    "code-date": schemas.PARTITION_BY_CODE_AND_DATE,
    "date": schemas.PARTITION_BY_DATE,
}
_UPLOAD_SUMMARIES = {
    "ledger": UploadLedger,
    "totals": DailyTotals,
    "latest": LatestStatistics,
}
_NOTIFICATION_SUMMARIES = {"requests": RefreshRequests, "bursts": NotificationSessions}

_OPTIONS = {
    "raw": {"help": "root of the raw date folders"},
    "refined": {"help": "root of the refined table"},
    "layout": {
        "choices": _LAYOUTS,
        "default": "code-date",
        "help": "use date for large runs",
    },
    "database": {"default": "default"},
    "raw-table": {"default": "snapshots"},
    "refined-table": {"default": "snapshots_refined"},
    "inventory": {"help": "Parquet listing of the root, read instead of listing it"},
    "partition-list": {"help": "folder of the stored partition list"},
    "uploads": {"help": "root of the raw rows that remember their upload"},
    "batch": {"help": "Parquet rows of the new uploads, with object_key and landed_at"},
    "register": {"help": "Parquet rows of object_key and portfolio_id"},
    "first": {"help": "first day, yyyy-MM-dd"},
    "last": {"help": "last day, yyyy-MM-dd"},
    "watchlist": {"nargs": "+", "default": DEFAULT_WATCHLIST, "metavar": "CODE"},
    "as-of": {
        "type": date.fromisoformat,
        "help": "the charts show the day before; default today",
    },
    "rows-per-file": {"type": int, "default": DEFAULT_ROWS_PER_FILE},
    "summary": {"choices": [*_UPLOAD_SUMMARIES, *_NOTIFICATION_SUMMARIES]},
    "source": {"help": "input location"},
    "notifications": {
        "help": "folder in which storage notifications arrive as Parquet"
    },
    "progress": {"help": "folder in which the stream records what it has read"},
    "interval": {
        "help": "keep polling, such as '1 minute'; default is to stop when caught up"
    },
    "files-per-batch": {"type": int, "help": "default is all that are waiting"},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "data": {"help": "folder of the input tables"},
    "target": {"help": "output location"},
}
_RAW_TABLE_OPTIONS = ("database", "raw-table")
_REFINED_TABLE_OPTIONS = ("database", "refined-table", "layout")
_BOTH_TABLE_OPTIONS = ("raw-table", *_REFINED_TABLE_OPTIONS)

CommandHandler = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class _Command:
    run: CommandHandler
    required: Sequence[str]
    optional: Sequence[str]


_COMMANDS: dict[str, _Command] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a scheduler sees a non-zero exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    _COMMANDS[args.command].run(build_session(), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="weightbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for option in (*command.required, *command.optional):
            subparser.add_argument(
                f"--{option}", required=option in command.required, **_OPTIONS[option]
            )
    return parser


def _register_command(
    name: str, *required: str, optional: Sequence[str] = ()
) -> Callable[[CommandHandler], CommandHandler]:
    def decorator(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = _Command(handler, required, optional)
        return handler

    return decorator


def _get_raw_table(spark: SparkSession, args: Namespace) -> ExternalTable:
    return ExternalTable(
        args.database, args.raw_table, get_raw_dataset(spark, args.raw)
    )


def _get_refined_table(spark: SparkSession, args: Namespace) -> ExternalTable:
    dataset = get_refined_dataset(spark, args.refined, _LAYOUTS[args.layout])
    return ExternalTable(args.database, args.refined_table, dataset)


def _get_refined_table_name(spark: SparkSession, args: Namespace) -> str:
    if args.refined:
        sync_partitions(_get_refined_table(spark, args))
    return f"{args.database}.{args.refined_table}"


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.target:
        df.write.parquet(args.target)
    else:
        df.show(truncate=False)


def _read_registered_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    table = _get_raw_table(spark, args)
    extract(table)
    return table.read()


def _get_listing(table: ExternalTable, args: Namespace) -> DataFrame:
    if args.inventory:
        return table.spark.read.schema(schemas.OBJECT_LISTING_SCHEMA).parquet(
            args.inventory
        )
    return table.folder.list_objects()


@_register_command("extract", "raw", optional=(*_RAW_TABLE_OPTIONS, "inventory"))
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Create the raw table if needed and register its new date partitions."""
    table = _get_raw_table(spark, args)
    extract(table, _get_listing(table, args))


@_register_command(
    "transform", "raw", "refined", optional=(*_RAW_TABLE_OPTIONS, "layout")
)
def _transform(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw rows, add the rolling statistics and overwrite the refined dataset."""
    dataset = get_refined_dataset(spark, args.refined, _LAYOUTS[args.layout])
    transform(_read_registered_rows(spark, args), dataset)


@_register_command("transform-files", "source", "refined", optional=("layout",))
def _transform_files(spark: SparkSession, args: Namespace) -> None:
    """Transform Parquet files with the raw schema, regardless of date, without a catalog."""
    transform_files(spark, args.source, args.refined, _LAYOUTS[args.layout])


@_register_command(
    "load", "refined", optional=(*_REFINED_TABLE_OPTIONS, "inventory", "partition-list")
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Create the refined table if needed and register its new partitions."""
    table = _get_refined_table(spark, args)
    registry = args.partition_list and PartitionRegistry(
        spark, args.partition_list, table.folder.keys
    )
    load(table, _get_listing(table, args), registry).raise_if_incomplete()


@_register_command("refresh", "raw", "refined", optional=_BOTH_TABLE_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run extract, transform and load."""
    refresh(_get_raw_table(spark, args), _get_refined_table(spark, args))


@_register_command(
    "watch", "raw", "refined", "progress", optional=(*_BOTH_TABLE_OPTIONS, "interval")
)
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Refresh the refined table whenever raw files arrive."""
    raw = _get_raw_table(spark, args)
    refined = _get_refined_table(spark, args)
    refresh_on_arrival(raw, refined, args.progress, args.interval).awaitTermination()


@_register_command(
    "listen",
    "notifications",
    "raw",
    "refined",
    "progress",
    optional=(*_BOTH_TABLE_OPTIONS, "interval"),
)
def _listen(spark: SparkSession, args: Namespace) -> None:
    """Fully refresh the refined table whenever storage notifications arrive."""
    raw = _get_raw_table(spark, args)
    refined = _get_refined_table(spark, args)
    query = refresh_on_notification(
        raw, refined, args.notifications, args.progress, args.interval
    )
    query.awaitTermination()


@_register_command("refresh-version", "raw", "target", optional=_RAW_TABLE_OPTIONS)
def _refresh_version(spark: SparkSession, args: Namespace) -> None:
    """Refresh into a new table version. Safe with concurrent readers and refreshes."""
    table = VersionedTable(spark, args.target)
    if not table.refresh(lambda: _read_registered_rows(spark, args), datetime.now(UTC)):
        if not table.versions():
            raise RuntimeError(
                f"There are no rows to publish, and {args.target} has no version"
            )
        log.warning("Nothing published; version %s stays live", table.versions()[-1])


@_register_command(
    "ingest", "uploads", "batch", optional=("refined", *_REFINED_TABLE_OPTIONS)
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Merge new, late and corrected files, and update the refined table if one is given."""
    batch_df = spark.read.schema(schemas.UPLOADED_SCHEMA).parquet(args.batch)
    refined = _get_refined_table(spark, args) if args.refined else None
    ingest(get_uploads_dataset(spark, args.uploads), batch_df, refined)


@_register_command(
    "backfill", "raw", "refined", "first", "last", optional=_BOTH_TABLE_OPTIONS
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a date range, leaving all other dates unchanged."""
    backfill(
        _get_refined_table(spark, args),
        _read_registered_rows(spark, args),
        args.first,
        args.last,
    )


@_register_command(
    "repair",
    "refined",
    "partition-list",
    optional=(*_REFINED_TABLE_OPTIONS, "inventory"),
)
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the partition list and the catalog with the refined files."""
    table = _get_refined_table(spark, args)
    registry = PartitionRegistry(spark, args.partition_list, table.folder.keys)
    repair_partitions(_get_listing(table, args), registry, table).groupBy(
        "action"
    ).count().show()


@_register_command("compact", "raw", "target", optional=("rows-per-file",))
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of the uploads, with a few large files per date."""
    compact(
        scan_uploads(get_raw_dataset(spark, args.raw)), args.target, args.rows_per_file
    )


@_register_command("quarantine", "raw", "target")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Validate the raw rows and write them to accepted/ and rejected/ under the target."""
    uploads_df = scan_uploads(get_raw_dataset(spark, args.raw))
    quarantine(uploads_df, f"{args.target}/accepted", f"{args.target}/rejected")


@_register_command(
    "publish",
    "target",
    optional=("refined", *_REFINED_TABLE_OPTIONS, "watchlist", "as-of"),
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the dataset for each chart. With --refined, register the table first."""
    publish_dashboard(
        spark,
        _get_refined_table_name(spark, args),
        args.target,
        args.watchlist,
        args.as_of,
    )


@_register_command(
    "charts",
    optional=("refined", *_REFINED_TABLE_OPTIONS, "watchlist", "as-of", "target"),
)
def _charts(spark: SparkSession, args: Namespace) -> None:
    """Query the data for the four charts; show the first rows or write all rows as one table."""
    _write_or_show(
        query_dashboard(
            spark, _get_refined_table_name(spark, args), args.watchlist, args.as_of
        ),
        args,
    )


@_register_command(
    "export", "raw", "target", optional=(*_RAW_TABLE_OPTIONS, "watchlist")
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the refined rows for the watchlist, partitioned by code and date."""
    target = get_refined_dataset(spark, args.target)
    export_watchlist(_read_registered_rows(spark, args), args.watchlist, target)


@_register_command(
    "serve",
    "raw",
    "refined",
    "refined-table",
    optional=(*_RAW_TABLE_OPTIONS, "watchlist"),
)
def _serve(spark: SparkSession, args: Namespace) -> None:
    """Export the refined rows for the watchlist and register them as a separate table."""
    table = ExternalTable(
        args.database, args.refined_table, get_refined_dataset(spark, args.refined)
    )
    serve_watchlist(
        _read_registered_rows(spark, args), args.watchlist, table
    ).raise_if_incomplete()


@_register_command("holdings", "raw", "register", "target")
def _holdings(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the daily portfolio holdings table."""
    portfolio_files_df = spark.read.schema(schemas.PORTFOLIO_FILES_SCHEMA).parquet(
        args.register
    )
    write_holdings(
        scan_uploads(get_raw_dataset(spark, args.raw)), portfolio_files_df, args.target
    )


@_register_command(
    "follow",
    "summary",
    "source",
    "target",
    "progress",
    optional=("interval", "files-per-batch"),
)
def _follow(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming summary of raw uploads, or of notifications for requests and bursts."""
    if args.summary in _UPLOAD_SUMMARIES:
        job = _UPLOAD_SUMMARIES[args.summary](spark, args.target)
        stream_df = read_uploads_stream(
            get_raw_dataset(spark, args.source), args.files_per_batch
        )
    else:
        job = _NOTIFICATION_SUMMARIES[args.summary](spark, args.target)
        stream_df = read_table_stream(
            spark, args.source, schemas.NOTIFICATIONS_SCHEMA, args.files_per_batch
        )
    job.follow(stream_df, args.progress, args.interval).awaitTermination()


@_register_command("query", "name", "data", optional=("target",))
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report over a directory of input tables; show its first rows or write all of them."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)
