"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from faregate.audits.outcomes import format_counters, quality_counters
from faregate.plans import feed_updates, file_loads, publishing
from faregate.plans.cleaning import write_cleaned
from faregate.plans.compaction import compact
from faregate.plans.full_run import list_archived_runs, reset_output, run_both_stages
from faregate.plans.hourly import write_hourly
from faregate.plans.staging import quarantine
from faregate.queries import QUERIES
from faregate.schemas import DEFAULT_YEAR
from faregate.sources.parquet import DEFAULT_PERIOD, PartitionPeriod
from faregate.sources.streams import stream_lines, stream_table
from faregate.sources.tables import read_table
from faregate.sources.text import list_files, read_lines, read_numbered_lines
from faregate.sources.versioned import VersionedTable
from faregate.streaming import feed, lines
from faregate.streaming.updates import StreamSettings, await_streams
from faregate.streaming.weather import start_weather_join

log = logging.getLogger(__name__)

_LINE_STREAMS = {
    "clean": lines.start_cleaning,
    "quality": lines.start_counting,
    "hourly": lines.start_totalling,
}
_FEED_STREAMS = ("on-time", "alerts", "status", "weather")

_ARGUMENTS = {
    "input": {"help": "a text file, a folder of them, or a glob"},
    "output": {"help": "a folder that does not exist yet"},
    "base": {"help": "the folder that holds the output folders"},
    "table": {"help": "the folder of the stored table"},
    "folder": {"help": "the folder of a stored table, or an output base"},
    "name": {"help": "the name under which SQL users find the table"},
    "data_dir": {"help": "the folder of the input tables"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "a name that `list` shows",
    },
    "line_job": {"choices": list(_LINE_STREAMS)},
    "feed_job": {"choices": _FEED_STREAMS},
    "--year": {
        "type": int,
        "default": DEFAULT_YEAR,
        "help": "the year to keep (%(default)s)",
    },
    "--years": {
        "type": int,
        "nargs": "+",
        "default": [DEFAULT_YEAR],
        "help": f"the years to keep ({DEFAULT_YEAR})",
    },
    "--period": {
        "type": PartitionPeriod,
        "choices": list(PartitionPeriod),
        "default": DEFAULT_PERIOD,
        "help": "what one partition of a new table covers (%(default)s)",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "help": "use only the rows that were received before this time",
    },
    "--sorted": {
        "action": "store_true",
        "help": "put the output files into one total order",
    },
    "--reset": {"action": "store_true", "help": "set earlier output aside first"},
    "--interval": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
    "--output": {
        "help": "write the result to this new folder as Parquet instead of showing it"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_query_list())
        return 0
    spark = SparkSession.builder.appName(f"faregate {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except (FileExistsError, FileNotFoundError) as error:
        print(f"faregate {args.command}: {error}", file=sys.stderr)
        return 1
    except Exception as error:
        log.exception("faregate %s: %s", args.command, str(error).partition("\n")[0])
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="faregate", description="Clean and total transit ridership."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command("clean", _clean, "input", "output", "--years", "--sorted")
    add_command("hourly", _hourly, "input", "output", "--sorted")
    add_command("run", _run, "input", "base", "--years", "--sorted", "--reset")
    add_command("reset", _reset, "base")
    add_command("quality", _quality, "input", "--years")
    add_command("quarantine", _quarantine, "input", "output", "--years")
    add_command("compact", _compact, "input", "base", "--year", "--period")
    add_command("publish", _publish, "input", "name", "table", "--years", "--period")
    add_command("backfill", _backfill, "input", "table", "--years")
    add_command("load", _load, "input", "table", "--year", "--period")
    add_command("upsert", _upsert, "data_dir", "table", "--period")
    add_command("refresh", _refresh, "data_dir", "table", "--year", "--before")
    add_command("unused", _unused, "folder")
    stream_args = ("table", "--year", "--interval", "--period")
    add_command("stream", _stream, "line_job", "input", *stream_args)
    add_command("stream-feed", _stream_feed, "feed_job", "data_dir", *stream_args)
    add_command("query", _query, "query", "data_dir", "--output")
    subparsers.add_parser(
        "list", help="Show the ready-made queries and what each is for."
    )
    return parser


def _format_query_list() -> str:
    return "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Validate and deduplicate raw lines, and print the quality counters."""
    counters = write_cleaned(
        read_lines(spark, args.input), args.output, args.years, args.sorted
    )
    print(format_counters(counters))


def _hourly(spark: SparkSession, args: Namespace) -> None:
    """Aggregate cleaned lines by hour, station and payment method."""
    write_hourly(read_lines(spark, args.input), args.output, args.sorted)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Clean and aggregate raw lines, or resume an interrupted run."""
    raw_lines = read_lines(spark, args.input)
    if args.reset:
        _reset(spark, args)
    print(
        format_counters(run_both_stages(raw_lines, args.base, args.years, args.sorted))
    )


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Archive the output of a previous run."""
    archive_path = reset_output(spark, args.base)
    print(
        f"earlier output is now in {archive_path}"
        if archive_path
        else "nothing to reset"
    )


def _quality(spark: SparkSession, args: Namespace) -> None:
    """Print the quality counters for raw lines without writing any output."""
    print(format_counters(quality_counters(read_lines(spark, args.input), args.years)))


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the validation outcome of every raw line and the text of rejected lines."""
    quarantine(read_numbered_lines(spark, args.input), args.output, args.years)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge cleaned lines from overlapping runs into one typed table."""
    compact(read_lines(spark, args.input), args.base, args.year, args.period)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Aggregate raw lines into hourly totals and publish them to the catalog."""
    raw_lines = read_lines(spark, args.input)
    publishing.publish_hourly(raw_lines, args.name, args.table, args.years, args.period)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the given years of the hourly history, leaving other years unchanged."""
    history_table = publishing.open_history_table(spark, args.table)
    publishing.rebuild_years(history_table, read_lines(spark, args.input), args.years)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load records from raw files that have not been ingested yet."""
    # List files before reading, so a file that arrives in between is not marked as loaded unread.
    input_files = list_files(spark, args.input)
    record_table = file_loads.open_record_table(spark, args.table, args.period)
    file_loads.load_deliveries(
        record_table, input_files, read_lines(spark, args.input), args.year
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a feed batch into the current counts table."""
    count_table = feed_updates.open_count_table(spark, args.table, args.period)
    feed_updates.upsert_counts(
        count_table, read_table(spark, args.data_dir, "fare_counts")
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the feed's hourly totals, rewriting only dates with new rows."""
    hourly_table = feed_updates.open_hourly_table(spark, args.table)
    fare_counts = read_table(spark, args.data_dir, "fare_counts")
    changes = feed_updates.refresh_hourly_totals(
        hourly_table, fare_counts, args.before, args.year
    )
    print(f"{changes.count()} totals changed")


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List a table's unused directories, or the archived runs under an output base directory."""
    archived_runs = list_archived_runs(spark, args.folder)
    for path in archived_runs or VersionedTable(spark, args.folder).unused_folders():
        print(path)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as raw files arrive in a directory."""
    start_stream = _LINE_STREAMS[args.line_job]
    await_streams(
        start_stream(stream_lines(spark, args.input), _build_stream_settings(args))
    )


def _stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from the live feed's files."""
    await_streams(
        *_start_feed_job(
            spark, args.feed_job, args.data_dir, _build_stream_settings(args)
        )
    )


def _start_feed_job(
    spark: SparkSession, job_name: str, data_dir: str, settings: StreamSettings
) -> Sequence[StreamingQuery]:
    fare_counts = stream_table(spark, data_dir, "fare_counts")
    if job_name == "on-time":
        return feed.start_on_time_totals(fare_counts, settings)
    if job_name == "alerts":
        return [feed.start_crowding_alerts(fare_counts, settings)]
    if job_name == "status":
        return [feed.start_station_status(fare_counts, settings)]
    observations = stream_table(spark, data_dir, "weather_observations")
    stations = read_table(spark, data_dir, "station_complexes")
    return [start_weather_join(fare_counts, observations, stations, settings)]


def _build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(args.table, args.year, args.interval, args.period)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a directory of input tables."""
    result = QUERIES[args.query](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
