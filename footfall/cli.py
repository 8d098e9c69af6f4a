"""The command line: one subcommand per job. A failed check ends with exit status 1."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.dashboard import charts, serving
from footfall.dashboard.filters import Filters
from footfall.errors import CheckFailed
from footfall.layers.feeds import BROWSER, DEVICE, FEEDS, GEO, TOPICS
from footfall.layers.lineage import trace_events
from footfall.layers.queries import event_lookup
from footfall.layers.raw import raw_from_records
from footfall.layers.warehouse import Warehouse
from footfall.plans import delivery, incremental, loads
from footfall.plans.gated_run import RunReport, run_gated
from footfall.quality.inventory import catalog_objects
from footfall.ready_made import QUERIES
from footfall.session import build_session
from footfall.sources.inputs import read_input, stream_input
from footfall.sources.storage import SharedPath
from footfall.sources.topics import FolderTopics, KafkaTopics, Topics
from footfall.streaming import landing, routing
from footfall.streaming.alerts import LiveAlertStates
from footfall.streaming.counts import LiveEventCounts
from footfall.streaming.entities import LiveEnrichedEvents, LiveVisits
from footfall.streaming.repeats import UniqueRecords
from footfall.streaming.sessions import LiveSessions

Options = argparse.Namespace

DEFAULT_SHOW_ROWS = 50

STREAMING_JOBS = {
    "visits": (LiveVisits, (DEVICE, GEO)),
    "events": (LiveEnrichedEvents, FEEDS),
    "counts": (LiveEventCounts, (BROWSER,)),
    "sessions": (LiveSessions, (BROWSER,)),
}

# Times that some queries take. They depend on the data, so they have no default here.
QUERY_TIME_OPTIONS = {
    "first_load": (None, "where a query replays two loads, the time of the first"),
    "earlier_loads": ("+", "where it replays several, the times of all but the last"),
    "landed_before": (
        None,
        "the landing time up to which a replayed run sees messages",
    ),
    "training_start": (None, "the start of the weeks that a forecast learns from"),
    "training_end": (
        None,
        "visits that began before this are learned from, and later ones are scored",
    ),
}

log = logging.getLogger("footfall")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except CheckFailed as failure:
        log.error("%s", failure)
        return 1
    return 0


def init(spark: SparkSession, options: Options) -> None:
    """Create the layers, tables and views that are missing."""
    warehouse = Warehouse(spark, options.warehouse, options.prefix)
    if options.verify_only:
        warehouse.verify()
    else:
        warehouse.initialise()
    log.info("the warehouse in %s is complete", warehouse.root)


def publish(spark: SparkSession, options: Options) -> None:
    """Publish a folder of JSON-lines files to their topics."""
    delivery.publish_files(
        spark, options.files, _open_topics(spark, options), options.limit, options.reset
    )


def load_files(spark: SparkSession, options: Options) -> None:
    """Append a folder of JSON-lines files straight to the raw tables."""
    delivery.load_files(
        _attach_warehouse(spark, options),
        options.files,
        options.load_time,
        options.load_id,
    )


def land(spark: SparkSession, options: Options) -> None:
    """Land the topics in the raw tables."""
    start = landing.resume_landing if options.resume else landing.start_landing
    warehouse = _attach_warehouse(spark, options)
    topics = _open_topics(spark, options)
    if options.resume and options.kafka and options.partitions:
        topics = topics.after(
            landing.resume_points(warehouse).collect(), TOPICS, options.partitions
        )
    start(
        topics.stream(TOPICS), warehouse, interval=options.interval
    ).awaitTermination()


def run(spark: SparkSession, options: Options) -> None:
    """Run the regular batch, which stops at the orphan gate."""
    _handle_run_report(
        spark,
        run_gated(
            _attach_warehouse(spark, options), options.load_time, options.full_refresh
        ),
    )


def rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild all layers from the raw tables, without the orphan gate, and show the quality summary."""
    warehouse = loads.rebuild(
        _attach_warehouse(spark, options).initialise(), options.load_time
    )
    _show_result(catalog_objects(warehouse))
    _show_result(loads.read_ordered_summary(warehouse))


def increment(spark: SparkSession, options: Options) -> None:
    """Bring all layers up to date from only the raw rows that are new, and show the quality summary."""
    _show_result(
        incremental.catch_up(
            _require_complete_warehouse(spark, options), options.load_time
        )
    )


def refresh_traffic(spark: SparkSession, options: Options) -> None:
    """Store the daily traffic mart as a table."""
    loads.refresh_daily_traffic(_require_complete_warehouse(spark, options))


def stream(spark: SparkSession, options: Options) -> None:
    """Keep a live table current from the input tables in a folder, or from the topics."""
    folder = SharedPath(spark, options.folder).qualified()
    make_job, inputs = STREAMING_JOBS[options.job]
    if options.data:
        streams = [stream_input(spark, options.data, feed.raw_name) for feed in inputs]
    else:
        streams = [
            raw_from_records(_open_topics(spark, options).stream([feed.topic]))
            for feed in inputs
        ]
    job = make_job(folder)
    job.start(*streams, interval=options.interval).awaitTermination()
    _show_result(job.read())


def type_messages(spark: SparkSession, options: Options) -> None:
    """Type the raw tables' rows as they land, into the typed and quarantine tables."""
    routing.type_landed(_require_complete_warehouse(spark, options), options.interval)


def compact(spark: SparkSession, options: Options) -> None:
    """Remove superseded versions from the typed tables. Stop type-messages first, and resume it afterwards."""
    loads.compact_typed(_require_complete_warehouse(spark, options))


def deduplicate(spark: SparkSession, options: Options) -> None:
    """Keep a table that holds each record of the topics once."""
    job = UniqueRecords(SharedPath(spark, options.folder).qualified())
    job.start(
        _open_topics(spark, options).stream(TOPICS), options.interval
    ).awaitTermination()
    _show_result(job.read())


def watch(spark: SparkSession, options: Options) -> None:
    """Keep the state of the alert rules current as metric samples arrive."""
    job = LiveAlertStates(
        SharedPath(spark, options.folder).qualified(),
        read_input(spark, options.data, "alert_rules"),
    )
    job.start(
        stream_input(spark, options.data, "metric_samples"), options.interval
    ).awaitTermination()
    _show_result(job.read())


def deliver(spark: SparkSession, options: Options) -> None:
    """Take a folder of files all the way: initialise, publish, land and run the regular batch."""
    warehouse = _attach_warehouse(spark, options)
    topics = _open_topics(spark, options)
    report = delivery.run_delivery(
        warehouse,
        options.files,
        topics,
        options.load_time,
        options.limit,
        options.reset,
    )
    _handle_run_report(spark, report)


def dashboard(spark: SparkSession, options: Options) -> None:
    """Show the dashboard's tiles and charts, optionally filtered."""
    shown = charts.refresh_charts(
        _require_complete_warehouse(spark, options), _build_filters(options)
    )
    _show_result(
        shown, rows=charts.MAX_COUNTRIES + charts.MAX_DEVICES + DEFAULT_SHOW_ROWS
    )


def serve(spark: SparkSession, options: Options) -> None:
    """Show what readers of the six views and of the layer chart get, optionally for some days."""
    overview = serving.dataset_overview(
        _require_complete_warehouse(spark, options),
        (options.first_day, options.last_day),
    )
    _show_result(overview.orderBy("dataset", "label"))


def trace(spark: SparkSession, options: Options) -> None:
    """Show how events and their visits are stored in the typed and entity tables."""
    traced = trace_events(Warehouse(spark, options.warehouse), options.event_ids)
    _show_result(
        traced.orderBy("event_id", "table_name"),
        rows=DEFAULT_SHOW_ROWS * len(options.event_ids),
    )


def lookup(spark: SparkSession, options: Options) -> None:
    """Show one event with the context of its visit."""
    _show_result(event_lookup(spark, options.warehouse, options.event_id))


def sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL statement over the warehouse's tables and views."""
    _require_complete_warehouse(spark, options)
    _show_result(spark.sql(options.statement))


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query over a warehouse or a folder of input tables."""
    function = QUERIES[options.name]
    given = vars(options) | {
        "filters": _build_filters(options),
        "days": _build_filters(options).days,
    }
    arguments = {
        name: given[name] for name in list(inspect.signature(function).parameters)[2:]
    }
    if missing := [
        name
        for name in QUERY_TIME_OPTIONS
        if name in arguments and arguments[name] is None
    ]:
        raise CheckFailed(f"{options.name} needs --{missing[0].replace('_', '-')}")
    result = function(
        spark,
        options.data,
        **{name: value for name, value in arguments.items() if value is not None},
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        _show_result(result)


def _build_parser() -> argparse.ArgumentParser:
    shared = [argparse.ArgumentParser(add_help=False) for _ in range(9)]
    store, clock, files, topics, sending, live, pace, days, choices = shared
    store.add_argument("--warehouse", required=True, help="the warehouse's root folder")
    store.add_argument(
        "--prefix", default="", help="goes before the names of its four databases"
    )
    clock.add_argument(
        "--load-time",
        type=_instant,
        default=datetime.now(UTC),
        help="ISO 8601; by default now",
    )
    files.add_argument(
        "--files", required=True, help="the folder that holds the JSON-lines files"
    )
    _add_broker_arguments(topics)
    live.add_argument(
        "--folder",
        required=True,
        help="where the job keeps its tables and its checkpoint",
    )
    pace.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    sending.add_argument(
        "--limit", type=_count, default=0, help="lines per file; 0 sends all"
    )
    sending.add_argument("--reset", action="store_true", help="empty the topics first")
    for day in ("--first-day", "--last-day"):
        days.add_argument(day, type=date.fromisoformat)
    for values in ("--countries", "--devices", "--browsers"):
        choices.add_argument(values, nargs="+", default=())

    parser = argparse.ArgumentParser(
        prog="footfall", description="A clickstream warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        own = commands.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        return own

    add(init, store).add_argument(
        "--verify-only", action="store_true", help="check, but create nothing"
    )
    add(publish, files, topics, sending)
    add(load_files, store, files, clock).add_argument(
        "--load-id", help="makes the load safe to repeat"
    )

    own = add(land, store, topics, pace)
    own.add_argument(
        "--resume",
        action="store_true",
        help="skip what the raw tables held at the first start",
    )
    own.add_argument(
        "--partitions",
        type=_count,
        help="per Kafka topic; lets --resume start at the landed offsets",
    )

    own = add(run, store, clock)
    own.add_argument(
        "--full-refresh",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="else merge",
    )

    add(rebuild, store, clock)
    add(increment, store, clock)
    add(type_messages, store, pace)
    add(compact, store)
    add(deduplicate, live, topics, pace)
    add(refresh_traffic, store)
    add(deliver, store, files, topics, sending, clock)

    own = add(stream, live, pace)
    own.add_argument("job", choices=STREAMING_JOBS)
    _add_broker_arguments(own).add_argument("--data", help="a folder of input tables")

    add(watch, live, pace).add_argument(
        "--data", required=True, help="a folder with metric_samples and alert_rules"
    )

    add(dashboard, store, days, choices)
    add(serve, store, days)
    add(trace, store).add_argument("event_ids", nargs="+")
    add(lookup, store).add_argument("event_id")
    add(sql, store).add_argument("statement")

    own = add(query, clock, days, choices)
    own.formatter_class = argparse.RawDescriptionHelpFormatter
    own.epilog = "\n".join(
        f"{name:26}{function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    own.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    own.add_argument(
        "--data", required=True, help="a warehouse, or a folder of input tables"
    )
    own.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    for name, (values, meaning) in QUERY_TIME_OPTIONS.items():
        own.add_argument(
            "--" + name.replace("_", "-"), type=_instant, nargs=values, help=meaning
        )
    own.add_argument(
        "--training-weeks", type=_count, help="how many weeks a forecast learns from"
    )
    own.add_argument("--count", type=_count, help="the rows of a ranking")
    own.add_argument(
        "--share",
        type=float,
        help="the share of events from which an address is frequent",
    )
    own.add_argument("--event-id", help="the event to look up")
    own.add_argument("--event-ids", nargs="+", help="the events to trace")
    own.add_argument("--model-dir", help="a new folder for what is learned")
    own.add_argument("--sketch-dir", help="a new folder for the daily sketches")
    return parser


def _add_broker_arguments(parser: argparse.ArgumentParser):
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers")
    source.add_argument("--topics", help="a folder that stands in for the broker")
    return source


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _count(text: str) -> int:
    if int(text) < 0:
        raise argparse.ArgumentTypeError("must not be negative")
    return int(text)


def _attach_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix).attach()


def _require_complete_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    warehouse = _attach_warehouse(spark, options)
    warehouse.verify()
    return warehouse


def _build_filters(options: Options) -> Filters:
    return Filters(
        options.first_day,
        options.last_day,
        options.countries,
        options.devices,
        options.browsers,
    )


def _open_topics(spark: SparkSession, options: Options) -> Topics:
    return (
        KafkaTopics(spark, options.kafka)
        if options.kafka
        else FolderTopics(spark, options.topics)
    )


def _handle_run_report(spark: SparkSession, report: RunReport) -> None:
    _show_result(report.to_frame(spark))
    report.require_success()


def _show_result(result: DataFrame, rows: int = DEFAULT_SHOW_ROWS) -> None:
    result.show(rows, truncate=60)
