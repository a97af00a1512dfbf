"""Run the dimension jobs and the ready-made queries from the command line."""

from argparse import ArgumentParser
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dimsync.dimensions.daily_merge import DailyMerge
from dimsync.dimensions.loading import backfill, bootstrap
from dimsync.functions.times import parse_utc
from dimsync.operators.rules import RULE_SCHEMA, final_rules, rule_events
from dimsync.queries.catalog import discover_queries
from dimsync.session import build_session
from dimsync.sinks.dimensions import CELL_SCHEMA, DimensionTables
from dimsync.sinks.namespace import Namespace
from dimsync.sources.archive import MESSAGE_SCHEMA, ParquetFeed
from dimsync.sources.jdbc import JdbcSource
from dimsync.sources.topics import (
    EARLIEST,
    LATEST,
    RECORD_SCHEMA,
    KafkaBroker,
    Subscription,
    TopicArchive,
)
from dimsync.streaming.job import JobSettings, StreamJob
from dimsync.streaming.sync import DimensionSync, TopicSync

_SHOWN_ROWS, _SHOWN_WIDTH = 50, 60


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    arguments = build_parser().parse_args(argv)
    arguments.command(arguments)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(prog="dimsync", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[[Arguments], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _run_list)

    run_parser = add_command("run", _run)
    run_parser.add_argument("query", choices=discover_queries(), metavar="QUERY")
    run_parser.add_argument("folder", help="the folder with the shop's tables")
    run_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    sync_parser = add_command("sync", _run_sync)
    _add_stream_options(sync_parser)
    sync_parser.add_argument("--changes", required=True, help="the Parquet change feed")
    sync_parser.add_argument("--rule-feed", required=True, help="the Parquet rule feed")
    sync_parser.add_argument(
        "--initial-cells", help="Parquet cells to load at the first start"
    )

    topic_parser = add_command("sync-topic", _run_sync_topic)
    _add_stream_options(topic_parser)
    source_group = topic_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument("--archive", help="a Parquet archive of broker records")
    topic_parser.add_argument("--topic", required=True)
    topic_parser.add_argument(
        "--batch-records", type=int, help="how many Kafka records a batch takes"
    )
    topic_parser.add_argument(
        "--group", help="the consumer group (default: the job name)"
    )
    topic_parser.add_argument(
        "--start", type=_start, default=LATEST, help="latest, earliest or a time"
    )
    rule_source_group = topic_parser.add_mutually_exclusive_group()
    rule_source_group.add_argument("--rule-feed", help="a Parquet rule feed to follow")
    rule_source_group.add_argument(
        "--rule-topic", help="a topic of rule events to follow"
    )

    backfill_parser = add_command("backfill", _run_backfill)
    _add_routing_options(backfill_parser)
    backfill_parser.add_argument(
        "--changes", required=True, help="the Parquet change feed"
    )
    backfill_parser.add_argument(
        "--rule-feed", help="a Parquet rule feed whose final rules to use"
    )

    bootstrap_parser = add_command("bootstrap", _run_bootstrap)
    _add_routing_options(bootstrap_parser)
    bootstrap_parser.add_argument(
        "--messages", required=True, help="a new folder for the messages"
    )
    bootstrap_parser.add_argument(
        "tables",
        nargs="+",
        type=_parse_key_value,
        metavar="TABLE=PATH",
        help="Parquet exports",
    )

    merge_parser = add_command("merge-daily", _run_merge_daily)
    _add_routing_options(merge_parser)
    merge_parser.add_argument(
        "--changes", required=True, help="the Parquet change feed"
    )
    merge_parser.add_argument(
        "--since", type=date.fromisoformat, help="first day that may still change"
    )
    merge_parser.add_argument(
        "--until", type=date.fromisoformat, help="first open day (default: today)"
    )

    show_parser = add_command("show", _run_show)
    _add_namespace_options(show_parser)
    show_parser.add_argument("sink", nargs="?", help="a table whose cells to show")
    show_parser.add_argument("row_key", nargs="?", help="the one row to show")
    return parser


def _add_namespace_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--namespace", required=True, help="the catalog database of the dimensions"
    )
    parser.add_argument("--location", required=True, help="the folder of that database")


def _add_routing_options(parser: ArgumentParser) -> None:
    _add_namespace_options(parser)
    parser.add_argument(
        "--database", required=True, help="the source database to follow"
    )
    parser.add_argument(
        "--rules", required=True, help="rules to preload: Parquet, or a JDBC URL"
    )
    parser.add_argument(
        "--rules-query", help="the SELECT that reads the rules over JDBC"
    )
    parser.add_argument(
        "--jdbc-options", help="a file of KEY=VALUE lines, such as the password"
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    _add_routing_options(parser)
    parser.add_argument(
        "--name", required=True, help="the job name; the same name resumes"
    )
    parser.add_argument(
        "--checkpoints", required=True, help="the folder for job checkpoints"
    )
    parser.add_argument(
        "--batch-bytes", type=int, help="how much of a Parquet feed a batch takes"
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="stop at the end of present input"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _start(text: str) -> str | datetime:
    return text if text in (LATEST, EARLIEST) else parse_utc(text)


def _run_list(arguments: Arguments) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{query.__doc__}")


def _run(arguments: Arguments) -> None:
    """Run a ready-made query on a folder of tables."""
    result = discover_queries()[arguments.query](
        _get_session(arguments), arguments.folder
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(_SHOWN_ROWS, truncate=_SHOWN_WIDTH)


def _run_sync(arguments: Arguments) -> None:
    """Stream a change feed into the dimensions, following a rule feed on the same seq scale."""
    change_feed = _feed(arguments, arguments.changes)
    rule_feed = _feed(arguments, arguments.rule_feed)
    initial_cells = None
    if arguments.initial_cells:
        initial_cells = _feed(arguments, arguments.initial_cells, CELL_SCHEMA).history()
    job = DimensionSync(
        _build_job_settings(arguments),
        change_feed,
        rule_feed,
        _rules(arguments),
        initial_cells,
    )
    _start_and_await(job, arguments)


def _run_sync_topic(arguments: Arguments) -> None:
    """Stream a broker topic into the dimensions."""
    if arguments.kafka:
        if arguments.batch_bytes:
            raise SystemExit(
                "Kafka batches are measured in records; use --batch-records"
            )
        max_offsets = arguments.batch_records
        broker = KafkaBroker(
            arguments.kafka,
            {"maxOffsetsPerTrigger": str(max_offsets)} if max_offsets else {},
        )
    else:
        broker = TopicArchive(_feed(arguments, arguments.archive, RECORD_SCHEMA))
    subscription = Subscription(
        arguments.topic, arguments.group or arguments.name, arguments.start
    )
    rule_feed = _feed(arguments, arguments.rule_feed) if arguments.rule_feed else None
    rule_feed = rule_feed or arguments.rule_topic
    job = TopicSync(
        _build_job_settings(arguments),
        broker,
        subscription,
        _rules(arguments),
        rule_feed,
    )
    _start_and_await(job, arguments)


def _run_backfill(arguments: Arguments) -> None:
    """Rebuild the dimensions from an archived feed under today's rules."""
    rules = _rules(arguments)
    if arguments.rule_feed:
        rules = final_rules(
            rule_events(rules, _feed(arguments, arguments.rule_feed).history())
        )
    messages = _feed(arguments, arguments.changes).history()
    output = _build_namespace(arguments)
    rejects = _build_namespace(arguments, "_rejects")
    backfill(messages, rules, arguments.database, output, rejects)


def _run_bootstrap(arguments: Arguments) -> None:
    """Replace the sinks of some source tables by the whole of these tables."""
    sources = {
        table: _get_session(arguments).read.parquet(path)
        for table, path in arguments.tables
    }
    output = _build_namespace(arguments)
    bootstrap(
        sources, _rules(arguments), arguments.database, output, arguments.messages
    )


def _run_merge_daily(arguments: Arguments) -> None:
    """Merge the days of an archived feed that are new, or have grown since they were merged."""
    output = _build_namespace(arguments)
    run_metadata = _build_namespace(arguments, "_merge_runs")
    job = DailyMerge(_rules(arguments), arguments.database, output, run_metadata)
    until = arguments.until or datetime.now(timezone.utc).date()
    messages = _feed(arguments, arguments.changes).history()
    merged_days = job.merge_pending(messages, until, since=arguments.since)
    print(f"days merged: {len(merged_days)}")


def _run_show(arguments: Arguments) -> None:
    """Show the sizes of the dimension tables, or some cells of one."""
    dimensions = DimensionTables(_build_namespace(arguments))
    if arguments.sink is None:
        dimensions.inventory().orderBy("sink_table").show(
            len(dimensions.names()), truncate=False
        )
    elif dimensions.describe(arguments.sink):
        cells = dimensions.namespace.read(arguments.sink)
        filtered = (
            cells.filter(cells.row_key == arguments.row_key)
            if arguments.row_key
            else cells
        )
        filtered.show(_SHOWN_ROWS, truncate=_SHOWN_WIDTH)
    else:
        raise SystemExit(f"no table {arguments.sink} in {arguments.namespace}")


def _get_session(arguments: Arguments) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        "dimsync", dict(arguments.conf)
    )


def _build_namespace(arguments: Arguments, suffix: str = "") -> Namespace:
    location = arguments.location.rstrip("/") + suffix
    return Namespace(_get_session(arguments), arguments.namespace + suffix, location)


def _feed(arguments: Arguments, path: str, schema: str = MESSAGE_SCHEMA) -> ParquetFeed:
    max_bytes = getattr(arguments, "batch_bytes", None)
    options = {"maxBytesPerTrigger": str(max_bytes)} if max_bytes else {}
    return ParquetFeed(_get_session(arguments), path, schema, options)


def _rules(arguments: Arguments) -> DataFrame:
    if not arguments.rules.startswith("jdbc:"):
        return _feed(arguments, arguments.rules, RULE_SCHEMA).history()
    if not arguments.rules_query:
        raise SystemExit("--rules-query is needed to read the rules over JDBC")
    lines = (
        Path(arguments.jdbc_options).read_text().splitlines()
        if arguments.jdbc_options
        else []
    )
    options = dict(
        _parse_key_value(line)
        for line in lines
        if line.strip() and not line.startswith("#")
    )
    return JdbcSource(_get_session(arguments), arguments.rules, options).rules(
        arguments.rules_query
    )


def _build_job_settings(arguments: Arguments) -> JobSettings:
    namespace = _build_namespace(arguments)
    return JobSettings(
        arguments.name, arguments.checkpoints, namespace, arguments.database
    )


def _start_and_await(job: StreamJob, arguments: Arguments) -> None:
    job.start(until_caught_up=arguments.catch_up).awaitTermination()
