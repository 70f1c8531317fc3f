"""The command line: one sub-command for each job."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchweir.generators.events import DEFAULT_AS_OF, DEFAULT_SEED
from watchweir.jobs import archive_upkeep, exports, loads, publishing
from watchweir.jobs.event_store import EventStore
from watchweir.plans.catalog import discover_queries
from watchweir.schemas import (
    EVENT_TABLE,
    FORMATS,
    LOGS,
    PEOPLE,
    SALES,
    SENSORS,
    TOPIC_BY_NAME,
    TRANSACTIONS,
)
from watchweir.session import build_session
from watchweir.sources.folders import folder_manifest, list_folder, stream_folder
from watchweir.sources.sql_files import DIALECTS
from watchweir.sources.tables import read_events, read_table, stream_table
from watchweir.sources.topics import FolderTopics, KafkaTopics
from watchweir.streaming.archive import TopicArchive
from watchweir.streaming.denials import DeniedThenPaid
from watchweir.streaming.job import StreamJob
from watchweir.streaming.record_metrics import (
    HourlyRevenue,
    LogErrorWindows,
    SensorStates,
)
from watchweir.streaming.security_totals import SecurityTotals
from watchweir.streaming.sessions import AttackSessions
from watchweir.streaming.topic_metrics import DeliveryLag, RunningCounts
from watchweir.streaming.topic_tables import PeopleTable, TopicTables

_CONSUMERS = {
    "archive": TopicArchive,
    "counts": RunningCounts,
    "lag": DeliveryLag,
    "tables": TopicTables,
    "people": PeopleTable,
}
_TABLE_STREAM_JOBS = {
    "revenue": (HourlyRevenue, [SALES.table]),
    "log-errors": (LogErrorWindows, [LOGS.table]),
    "sensors": (SensorStates, [SENSORS.table]),
    "sessions": (AttackSessions, [EVENT_TABLE]),
    "denied-then-paid": (DeniedThenPaid, [TRANSACTIONS.table, LOGS.table]),
}
_ARCHIVE_MAINTENANCE_JOBS = {
    "split": archive_upkeep.split_by_topic,
    "compact": archive_upkeep.compact_json_archives,
    "rebuild": archive_upkeep.rebuild_lost_records,
}
_OPTIONS = {
    "--data": {"required": True, "help": "folder of the stored Parquet tables"},
    "--exports": {"required": True, "help": "folder of export files"},
    "--output": {"required": True, "help": "folder in which the job keeps its results"},
    "--rows": {
        "type": int,
        "default": 100_000,
        "help": "number of rows to make (default: %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the same seed gives the same rows",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "default": DEFAULT_AS_OF,
        "help": "all times lie before this one",
    },
    "--every": {
        "help": "keep running with a micro-batch this often, such as '30 seconds'"
    },
    "--show": {
        "type": int,
        "default": 20,
        "help": "number of rows to print (default: %(default)s)",
    },
}


def report(spark: SparkSession, args: Namespace) -> None:
    """Print and save the standard security report for a folder of JSON exports."""
    for name, rows in (
        loads.report_on_folder(spark, args.exports, args.output).sections().items()
    ):
        print(name)
        rows.show(truncate=False)


def generate_events(spark: SparkSession, args: Namespace) -> None:
    """Write synthetic security events as JSON, CSV and SQL exports."""
    exports.generate_event_exports(spark, args.rows, args.output, args.seed, args.as_of)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the stored security events as JSON, CSV and SQL exports, and list the files."""
    files = exports.export_events(
        read_events(spark, args.data), args.output, DIALECTS[args.dialect]
    )
    files.orderBy("path").show(args.show, truncate=False)


def manifest(spark: SparkSession, args: Namespace) -> None:
    """List the files of an export folder with their sizes and line counts."""
    folder_manifest(spark, args.exports).show(args.show, truncate=False)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load export files into a typed table and a quarantine; with all formats, events keep their file order."""
    if args.format == "all":
        loaded = loads.load_in_file_order(
            spark, args.exports, args.output, DIALECTS[args.dialect]
        )
    else:
        loaded = loads.load_folder(
            spark, args.exports, args.format, args.output, DIALECTS[args.dialect]
        )
    print(
        f"{loaded.accepted.count()} events loaded, {loaded.quarantined.count()} files or records quarantined"
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert JSON exports into an event store, which the first run fills from the stored events."""
    store = EventStore(spark, args.output).seed(read_events(spark, args.data))
    store.merge(list_folder(spark, args.exports)).accepted.groupBy(
        "action"
    ).count().show()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the five stored record tables to their topics."""
    publishing.publish_records(
        publishing.read_record_tables(spark, args.data), args.transport
    )


def generate_messages(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic records, mixed evenly over the topics."""
    topics = [TOPIC_BY_NAME[name] for name in args.topics]
    publishing.publish_synthetic(
        spark, args.rows, args.transport, args.seed, args.as_of, topics
    )


def publish_and_archive(spark: SparkSession, args: Namespace) -> None:
    """Publish the five record tables, archive the topics, and fail unless every record arrived."""
    archive = TopicArchive(spark, args.output)
    publishing.publish_and_archive(
        publishing.read_record_tables(spark, args.data), args.transport, archive
    )
    archive.totals().show()


def consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the topics into the archives or a live table, resuming where the last run stopped."""
    job = _CONSUMERS[args.job](spark, args.output)
    if isinstance(job, PeopleTable) and args.data:
        job.seed(read_table(spark, args.data, PEOPLE.table))
    _run_stream(job, [args.transport.subscribe(spark)], args.every)


def follow_tables(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current as files are added to the stored tables."""
    job, tables = _TABLE_STREAM_JOBS[args.job]
    _run_stream(
        job(spark, args.output),
        [stream_table(spark, args.data, name) for name in tables],
        args.every,
    )


def follow_exports(spark: SparkSession, args: Namespace) -> None:
    """Keep event totals current as JSON exports arrive in a folder."""
    _run_stream(
        SecurityTotals(spark, args.output),
        [stream_folder(spark, args.exports)],
        args.every,
    )


def load_archives(spark: SparkSession, args: Namespace) -> None:
    """Load the nodes' old archive files as the stored table that tidy-archives and replay-archives read."""
    loaded = archive_upkeep.load_node_archives(spark, args.archives, args.output)
    print(
        f"{loaded.accepted.count()} lines loaded, {loaded.quarantined.count()} other files skipped"
    )


def replay_archives(spark: SparkSession, args: Namespace) -> None:
    """Publish the records of the nodes' old archives to their topics again."""
    lines = read_table(spark, args.data, "archive_lines")
    unusable = archive_upkeep.replay_archives(lines, args.transport, args.output)
    print(f"{unusable.count()} lines quarantined")


def tidy_archives(spark: SparkSession, args: Namespace) -> None:
    """Split the nodes' old archives by topic, compact them, or rebuild records whose JSON line is lost."""
    result = _ARCHIVE_MAINTENANCE_JOBS[args.job](
        read_table(spark, args.data, "archive_lines"), args.output
    )
    print(f"{result.quarantined.count()} lines quarantined")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the stored tables, and print its first rows or save all of them."""
    result = discover_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all sub-commands; each sets ``run`` to its function."""
    parser = argparse.ArgumentParser(
        "watchweir", description="Security-event analytics and message archiving."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL; by default that of spark-submit, or all local cores",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, *options: str, with_transport: bool = False
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=summary, description=summary
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        if with_transport:
            group = command.add_mutually_exclusive_group(required=True)
            group.add_argument(
                "--brokers", dest="transport", type=KafkaTopics, metavar="HOST:PORT,..."
            )
            group.add_argument(
                "--messages", dest="transport", type=FolderTopics, metavar="FOLDER"
            )
        return command

    synthetic = ("--rows", "--seed", "--as-of")
    add(report, "--exports", "--output")
    add(generate_events, "--output", *synthetic)
    add(export, "--data", "--output", "--show").add_argument(
        "--dialect", choices=DIALECTS, default="standard"
    )
    add(manifest, "--exports", "--show")
    loader = add(load, "--exports", "--output")
    loader.add_argument("format", choices=(*FORMATS, "all"))
    loader.add_argument("--dialect", choices=DIALECTS, default="legacy")
    add(merge, "--data", "--exports", "--output")
    add(publish, "--data", with_transport=True)
    generator = add(generate_messages, *synthetic, with_transport=True)
    generator.add_argument(
        "--topics", nargs="+", choices=TOPIC_BY_NAME, default=list(TOPIC_BY_NAME)
    )
    add(publish_and_archive, "--data", "--output", with_transport=True)
    consumer = add(consume, "--output", "--every", with_transport=True)
    consumer.add_argument("job", choices=_CONSUMERS)
    consumer.add_argument(
        "--data", help="folder of the stored table that the people job starts from"
    )
    add(follow_tables, "--data", "--output", "--every").add_argument(
        "job", choices=_TABLE_STREAM_JOBS
    )
    add(follow_exports, "--exports", "--output", "--every")
    add(load_archives, "--output").add_argument(
        "--archives", required=True, help="folder of the nodes' archive files"
    )
    add(replay_archives, "--data", "--output", with_transport=True)
    add(tidy_archives, "--data", "--output").add_argument(
        "job", choices=_ARCHIVE_MAINTENANCE_JOBS
    )
    named = add(query, "--data", "--show")
    named.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    named.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the sub-command that ``argv`` names."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("watchweir").setLevel(logging.INFO)
    args.run(build_session(args.master), args)


def _run_stream(
    job: StreamJob, streams: Sequence[DataFrame], every: str | None
) -> None:
    """Run a streaming job until it ends by itself or the process is asked to stop."""
    stop_requested = threading.Event()
    handlers = {
        number: signal.signal(number, lambda *_: stop_requested.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        job.run_until(stop_requested, *streams, every=every)
    finally:
        for number, handler in handlers.items():
            signal.signal(number, handler)
