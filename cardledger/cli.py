"""Command-line interface to create, load, query and maintain a transactions table."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardledger import catalog
from cardledger.operators.feeds import (
    BATCH_FEED,
    EXPORT_FEED,
    FILE_FEED,
    MESSAGE_FEED,
    Feed,
)
from cardledger.plans.loading import publish_export
from cardledger.plans.maintenance import (
    upsert_corrections,
    archive_chunks,
    redrive_long_states,
    repair_zips,
)
from cardledger.plans.recovery import check_integrity
from cardledger.plans.repair import repair_table
from cardledger.plans.sharing import offload
from cardledger.session import build_session
from cardledger.sources.compaction import compact_store, find_unreferenced_folders
from cardledger.sources.csv_files import check_order_column, read_export, watch_folder
from cardledger.sources.sql_table import JDBC_CONF_PREFIX, SqlTable
from cardledger.sources.store import Store
from cardledger.sources.table import TransactionTable
from cardledger.sources.topic import open_topic
from cardledger.streaming.batches import recover_failed_batches
from cardledger.streaming.database import resend_failed_batches, start_sql_append
from cardledger.streaming.ingest import load_export_through_topic, start_ingest
from cardledger.streaming.landing import reconcile_files, start_folder_ingest
from cardledger.streaming.live import LIVE_JOBS, enable_forwarding
from cardledger.streaming.service import supervise_stream
from cardledger.streaming.sink import SERVICE_SETTINGS, StreamSettings

Arguments = argparse.Namespace

_FEEDS = {
    feed.name: feed for feed in (MESSAGE_FEED, EXPORT_FEED, FILE_FEED, BATCH_FEED)
}

_ARGUMENTS = {
    "table": {"help": "the table's root folder"},
    "csv": {"help": "a CSV file with a header, or a folder of them"},
    "topic": {"help": "kafka://host:port/name, or a folder that stands in for a topic"},
    "folder": {"help": "the folder that CSV files land in"},
    "store": {"help": "a folder for the job's progress, log and results"},
    "live_job": {"choices": list(LIVE_JOBS), "help": "a live table or alert"},
    "source": {"help": "a --forward folder; for feed-health and state-hours, a topic"},
    "quarantine": {"help": "a folder for the rows that cannot be read"},
    "feed": {
        "choices": list(_FEEDS),
        "help": "the kind of input that the rows came from",
    },
    "statement": {
        "help": "Spark SQL over transactions or transactions_between(since, before)"
    },
    "name": {"help": "the name of a view, such as cards.transactions"},
    "job": {"help": "a name from 'cardledger jobs'"},
    "data": {
        "help": "a data folder, or a table for jobs that read only stored transactions"
    },
    "parameters": {
        "nargs": "*",
        "metavar": "name=value",
        "help": "the job's own parameters",
    },
    "cutoff": {"type": datetime.fromisoformat, "help": "a date or a date and time"},
    "--history": {"help": "Parquet rows of an earlier table to start from"},
    "--order-column": {
        "help": "a column that numbers the rows, instead of their file order"
    },
    "--date-format": {
        "action": "append",
        "default": [],
        "help": "a further Spark date pattern",
    },
    "--true-value": {
        "action": "append",
        "type": str.lower,
        "help": "a chip label that means true",
    },
    "--trigger": {
        "default": SERVICE_SETTINGS.trigger,
        "help": "time between batches (%(default)s)",
    },
    "--drain": {"action": "store_true", "help": "take in what is there, then stop"},
    "--checkpoint": {
        "help": "where to record progress; a new folder starts from the beginning"
    },
    "--on-error": {
        "choices": ["fail", "quarantine"],
        "help": "what a failed batch does (fail)",
    },
    "--forward": {
        "help": "a folder that gets every stored transaction, for live jobs to follow"
    },
    "--create": {"action": "store_true", "help": "create the database table first"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--show": {
        "type": int,
        "default": 20,
        "help": "how many rows to show (%(default)s)",
    },
}


def create(spark: SparkSession, args: Arguments) -> None:
    """Create a table, optionally seeded with historical rows."""
    history_df = spark.read.parquet(args.history) if args.history else None
    TransactionTable.create(spark, args.table, history_df)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a CSV export to a topic, one JSON message per parseable row."""
    export_df = _load_export(spark, args)
    topic = open_topic(spark, args.topic)
    publish_export(
        export_df, topic, args.quarantine, _apply_format_options(EXPORT_FEED, args)
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Consume a topic into a table until stopped."""
    table = TransactionTable.open(spark, args.table)
    messages_df = open_topic(spark, args.topic).subscribe()
    supervise_stream(
        spark,
        partial(start_ingest, messages_df, table, _build_ingest_settings(args, table)),
    )


def ingest_sql(spark: SparkSession, args: Arguments) -> None:
    """Consume a topic into the database table named by spark.cardledger.jdbc.url and .table."""
    target = _get_database_table(spark)
    if args.create:
        target.create()
    messages_df = open_topic(spark, args.topic).subscribe()
    start_query = partial(start_sql_append, target=target, feed=MESSAGE_FEED)
    supervise_stream(
        spark,
        partial(
            start_query,
            messages_df,
            Store(spark, args.store),
            _build_stream_settings(args),
        ),
    )


def resend(spark: SparkSession, args: Arguments) -> None:
    """Resend the batches quarantined by ingest-sql to the database table."""
    store = Store(spark, args.store)
    target = _get_database_table(spark)
    print(resend_failed_batches(store, target, MESSAGE_FEED), "batches resent")


def copy_from_database(spark: SparkSession, args: Arguments) -> None:
    """Incrementally copy new rows from the database table into a transactions table."""
    print(
        offload(_get_database_table(spark), TransactionTable.open(spark, args.table)),
        "rows copied",
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Ingest CSV files from a landing folder into a table until stopped."""
    table = TransactionTable.open(spark, args.table)
    landing_df = watch_folder(spark, args.folder)
    start_query = partial(
        start_folder_ingest, feed=_apply_format_options(FILE_FEED, args)
    )
    supervise_stream(
        spark,
        partial(start_query, landing_df, table, _build_ingest_settings(args, table)),
    )


def accounts(spark: SparkSession, args: Arguments) -> None:
    """Reconcile each file in a landing folder, reporting record outcomes and skipped files."""
    _write_or_show(
        reconcile_files(TransactionTable.open(spark, args.table), args.folder), args
    )


def live(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table or alert up to date until stopped."""
    job = LIVE_JOBS[args.live_job]
    stream_df = job.follow(spark, args.source)
    supervise_stream(
        spark,
        partial(
            job.start, stream_df, Store(spark, args.store), _build_stream_settings(args)
        ),
    )


def show(spark: SparkSession, args: Arguments) -> None:
    """Read a live table or alert, even while its stream is running."""
    if not Store.exists(spark, args.store):
        raise SystemExit(f"{args.store} holds no results yet")
    _write_or_show(LIVE_JOBS[args.live_job].read(Store(spark, args.store)), args)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load a CSV export into a new table via an empty topic."""
    order_column = _resolve_order_column(spark, args)
    feed = _apply_format_options(EXPORT_FEED, args)
    load_export_through_topic(
        spark, args.csv, args.topic, args.table, order_column, feed
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a table's missing transactions from a CSV export."""
    export_df = _load_export(spark, args)
    print(
        TransactionTable.open(spark, args.table).load(
            export_df, _apply_format_options(EXPORT_FEED, args)
        )
    )


def correct(spark: SparkSession, args: Arguments) -> None:
    """Upsert corrections from a CSV export into a table, matching on id."""
    export_df = _load_export(spark, args)
    upsert_corrections(
        TransactionTable.open(spark, args.table),
        export_df,
        _apply_format_options(EXPORT_FEED, args),
    )


def redrive(spark: SparkSession, args: Arguments) -> None:
    """Reload rows quarantined only for an overlong state, setting the state to null."""
    feed = _apply_format_options(_FEEDS[args.feed], args)
    print(
        redrive_long_states(TransactionTable.open(spark, args.table), feed),
        "rows recovered",
    )


def salvage(spark: SparkSession, args: Arguments) -> None:
    """Recover the valid rows from a stream's quarantined batches."""
    report = recover_failed_batches(
        TransactionTable.open(spark, args.table), _FEEDS[args.feed]
    )
    print(report or "no failed batches")


def check(spark: SparkSession, args: Arguments) -> None:
    """Count the rows in each chunk that violate a table constraint."""
    _write_or_show(check_integrity(TransactionTable.open(spark, args.table)), args)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement on a table, even during concurrent writes."""
    _write_or_show(TransactionTable.open(spark, args.table).sql(args.statement), args)


def name_table(spark: SparkSession, args: Arguments) -> None:
    """Register a table in the catalog as a view that tracks its latest commit."""
    TransactionTable.open(spark, args.table).publish(args.name)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a table's small files and list its unreferenced folders."""
    table = TransactionTable.open(spark, args.table)
    compact_store(table)
    print(*find_unreferenced_folders(table), sep="\n")


def archive(spark: SparkSession, args: Arguments) -> None:
    """Move the chunks that end at or before a cutoff to the table's archive."""
    print(
        archive_chunks(TransactionTable.open(spark, args.table), args.cutoff),
        "chunks archived",
    )


def repair(spark: SparkSession, args: Arguments) -> None:
    """Quarantine invalid and duplicate rows, and move misplaced rows to the correct chunks."""
    print(
        repair_table(TransactionTable.open(spark, args.table)) or "the table is sound"
    )


def restore_zips(spark: SparkSession, args: Arguments) -> None:
    """Repair stored ZIP codes that were previously parsed as numbers."""
    print(repair_zips(TransactionTable.open(spark, args.table)), "zips repaired")


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a report or any other job by name."""
    job = catalog.discover_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"there is no job {args.job}; see 'cardledger jobs'")
    raw_params = dict(map(_parse_key_value, args.parameters))
    _write_or_show(
        job(spark, args.data, **catalog.parse_parameters(job, raw_params)), args
    )


_STREAM_OPTIONS = ("--trigger", "--drain", "--checkpoint")
_OUTPUT_OPTIONS = ("--output", "--show")
_FORMAT_OPTIONS = ("--date-format", "--true-value")
_CSV_OPTIONS = ("--order-column", *_FORMAT_OPTIONS)

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]
] = {
    "create": (create, ("table", "--history")),
    "publish": (publish, ("csv", "topic", "quarantine", *_CSV_OPTIONS)),
    "ingest": (ingest, ("topic", "table", *_STREAM_OPTIONS, "--on-error", "--forward")),
    "ingest-sql": (
        ingest_sql,
        ("topic", "store", *_STREAM_OPTIONS, "--on-error", "--create"),
    ),
    "resend": (resend, ("store",)),
    "offload": (copy_from_database, ("table",)),
    "watch": (
        watch,
        (
            "folder",
            "table",
            *_STREAM_OPTIONS,
            "--on-error",
            "--forward",
            *_FORMAT_OPTIONS,
        ),
    ),
    "accounts": (accounts, ("folder", "table", *_OUTPUT_OPTIONS)),
    "live": (live, ("live_job", "source", "store", *_STREAM_OPTIONS)),
    "show": (show, ("live_job", "store", *_OUTPUT_OPTIONS)),
    "load": (load, ("csv", "topic", "table", *_CSV_OPTIONS)),
    "backfill": (backfill, ("csv", "table", *_CSV_OPTIONS)),
    "correct": (correct, ("csv", "table", *_CSV_OPTIONS)),
    "redrive": (redrive, ("table", "feed", *_FORMAT_OPTIONS)),
    "salvage": (salvage, ("table", "feed")),
    "check": (check, ("table", *_OUTPUT_OPTIONS)),
    "sql": (sql, ("table", "statement", *_OUTPUT_OPTIONS)),
    "name": (name_table, ("table", "name")),
    "compact": (compact, ("table",)),
    "archive": (archive, ("table", "cutoff")),
    "repair": (repair, ("table",)),
    "repair-zips": (restore_zips, ("table",)),
    "run": (run, ("job", "data", "parameters", *_OUTPUT_OPTIONS)),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments. The resulting ``action`` takes ``(spark, args)``."""
    parser = argparse.ArgumentParser(prog="cardledger", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
    )
    parser.set_defaults(action=None, on_error=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.")
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session, stopping the session even on failure."""
    args = parse_arguments(argv)
    if args.action is None:
        for name, job in catalog.discover_jobs().items():
            print(f"{name:32} {catalog.summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardledger").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        args.action(spark, args)
    finally:
        spark.stop()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise SystemExit(f"expected name=value, got {text}")
    return key, value


def _get_database_table(spark: SparkSession) -> SqlTable:
    for conf_key in (f"{JDBC_CONF_PREFIX}url", f"{JDBC_CONF_PREFIX}table"):
        if not spark.conf.get(conf_key, None):
            raise SystemExit(f"set {conf_key}")
    return SqlTable.from_settings(spark)


def _resolve_order_column(spark: SparkSession, args: Arguments) -> str | None:
    if args.order_column:
        check_order_column(spark, args.csv, args.order_column)
    return args.order_column


def _load_export(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_export(spark, args.csv, _resolve_order_column(spark, args))


def _apply_format_options(feed: Feed, args: Arguments) -> Feed:
    if feed not in (EXPORT_FEED, FILE_FEED):
        return feed
    return feed.reading(date_formats=args.date_format, true_values=args.true_value)


def _build_stream_settings(args: Arguments) -> StreamSettings:
    trigger = None if args.drain else args.trigger
    return StreamSettings(
        trigger, args.checkpoint, args.on_error or SERVICE_SETTINGS.on_error
    )


def _build_ingest_settings(args: Arguments, table: TransactionTable) -> StreamSettings:
    settings = _build_stream_settings(args)
    return (
        enable_forwarding(settings, table, args.forward) if args.forward else settings
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
