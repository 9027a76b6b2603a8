"""Location analytics for geotagged social events. Each command runs one Spark job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waymark import catalog
from waymark.plans import (
    archive,
    erasure,
    jobs,
    refresh,
    release,
    revisions,
    validation,
)
from waymark.plans.live import LiveTable
from waymark.session import create_session
from waymark.sources.cities import read_cities
from waymark.sources.events import read_events
from waymark.sources.scratch import scratch_scope
from waymark.sources.snapshots import Paths, write_snapshot
from waymark.streaming import runner

MAX_DISPLAY_ROWS = 100


def rezone(
    spark: SparkSession,
    enriched_path: str,
    cities_path: str,
    timezones_path: str | None = None,
) -> DataFrame:
    """Backfill the stored enriched messages with a revised city list."""
    return revisions.rezone_stored_messages(
        spark, enriched_path, read_cities(spark, cities_path, timezones_path)
    )


def _open_live_table(
    spark: SparkSession,
    table: str,
    folder: str,
    cities_path: str | None = None,
    timezones_path: str | None = None,
) -> LiveTable:
    cities = read_cities(spark, cities_path, timezones_path) if cities_path else None
    return catalog.open_live_table(spark, table, folder, cities)


def apply_delivery(
    spark: SparkSession, events_path: Paths, delivery: int, **table
) -> None:
    """Merge one numbered delivery of events into a live table."""
    live_table = _open_live_table(spark, **table)
    if isinstance(live_table, runner.StatefulTable) or runner.is_streamed(live_table):
        raise SystemExit(
            f"{live_table.folder} keeps streaming state and can only be fed by the stream command"
        )
    live_table.apply(read_events(spark, events_path), delivery)


def stream(
    spark: SparkSession,
    landing_path: str,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
    **table,
) -> None:
    """Stream event files from a landing directory into a live table."""
    events = runner.read_event_stream(spark, landing_path, max_files_per_batch)
    runner.start(_open_live_table(spark, **table), events, interval).awaitTermination()


def compact(spark: SparkSession, **table) -> None:
    """Compact a live table's stored changes to keep reads fast."""
    _open_live_table(spark, **table).compact()


def export(spark: SparkSession, output_path: str, **table) -> None:
    """Write the current rows of a live table as a plain Parquet snapshot."""
    write_snapshot(_open_live_table(spark, **table).read(), output_path)


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a named query against a data directory."""
    result = catalog.QUERIES[name](spark, data_dir)
    return write_snapshot(result, output_path) if output_path else result


# Each option maps to the job parameter named by ``dest``. Omitted options fall back to the job's default.
OPTIONS = {
    "--events": dict(
        dest="events_path",
        nargs="+",
        help="Parquet locations that together form the event log",
    ),
    "--cities": dict(
        dest="cities_path",
        help="id;city;lat;lng text file, or a .parquet table of those fields",
    ),
    "--timezones": dict(
        dest="timezones_path",
        help="Parquet table of city and timezone (default: built-in list)",
    ),
    "--enriched": dict(dest="enriched_path", help="the stored enriched messages"),
    "--output": dict(
        dest="output_path", help="folder of the snapshot to write or replace"
    ),
    "--output-dir": dict(help="folder that holds the four tables"),
    "--tables": dict(
        dest="tables_dir", help="folder with the four tables as they are now"
    ),
    "--silent-since": dict(
        type=datetime.fromisoformat,
        help="ISO time; users last seen before it are erased",
    ),
    "--archive": dict(dest="archive_dir", help="folder of the archive of raw events"),
    "--accepted": dict(dest="accepted_path", help="folder for the sound events"),
    "--quarantine": dict(dest="quarantine_path", help="folder for the faulty events"),
    "--run-time": dict(
        type=datetime.fromisoformat,
        help="ISO time of the run, UTC unless it says so (default: now)",
    ),
    "--marts": dict(nargs="+", choices=refresh.MARTS, help="stop after these marts"),
    "--min-days": dict(
        type=int, help="active days in a city that make it a home (default: 27)"
    ),
    "--max-gap-days": dict(
        type=int, help="end a stay at a longer gap; 1 demands calendar days in a row"
    ),
    "--min-users": dict(
        type=int, help="distinct users that a published group must have (default: 5)"
    ),
    "--by-year": dict(action="store_true", help="keep years apart"),
    "--radius-km": dict(
        type=float, help="greatest distance within a pair (default: 1)"
    ),
    "--own-timezone": dict(
        dest="timezone",
        action="store_const",
        const=None,
        help="use the left user's local time",
    ),
    "--table": dict(choices=catalog.LIVE_TABLES, help="the live table"),
    "--folder": dict(help="where the live table keeps its rows, state and checkpoint"),
    "--delivery": dict(
        type=int, help="number of the delivery; repeat it to finish a stopped attempt"
    ),
    "--landing": dict(
        dest="landing_path", help="folder in which Parquet event files appear"
    ),
    "--interval": dict(
        help="keep running with this trigger, such as '5 minutes' (default: catch up and stop)"
    ),
    "--max-files-per-batch": dict(type=int, help="bounds the size of a micro-batch"),
    "--name": dict(
        choices=catalog.QUERIES,
        metavar="NAME",
        help="one of the names that the list command prints",
    ),
    "--data": dict(
        dest="data_dir",
        help="folder with geo_events.parquet, cities.parquet and the other inputs",
    ),
}
# Command name -> (job function, required options, optional options).
COMMANDS: dict[str, tuple[Callable, str, str]] = {
    "refresh": (
        refresh.refresh_marts,
        "--events --cities --output-dir",
        "--timezones --run-time --marts",
    ),
    "enrich": (jobs.build_enriched, "--events --cities --output", "--timezones"),
    "user-mart": (
        jobs.build_user_mart,
        "--enriched --output",
        "--min-days --max-gap-days",
    ),
    "zone-mart": (jobs.build_zone_mart, "--events --enriched --output", "--by-year"),
    "recommend": (
        jobs.build_recommendations,
        "--events --enriched --output",
        "--run-time --radius-km --own-timezone",
    ),
    "validate": (validation.validate_events, "--events --accepted --quarantine", ""),
    "rezone": (rezone, "--enriched --cities", "--timezones"),
    "release": (release.release_locations, "--enriched --output", "--min-users"),
    "archive": (archive.archive_events, "--events --archive", ""),
    "erase": (
        erasure.erase_dormant,
        "--events --tables --cities --output-dir --silent-since --run-time",
        "--timezones",
    ),
    "apply": (
        apply_delivery,
        "--table --folder --events --delivery",
        "--cities --timezones",
    ),
    "stream": (
        stream,
        "--table --folder --landing",
        "--cities --timezones --interval --max-files-per-batch",
    ),
    "compact": (compact, "--table --folder", "--cities --timezones"),
    "export": (export, "--table --folder --output", "--cities --timezones"),
    "query": (query, "--name --data", "--output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waymark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (job, required, optional) in COMMANDS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for option in f"{required} {optional}".split():
            subparser.add_argument(
                option, required=option in required.split(), **OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, unless the result was written to ``--output``."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        print(
            "".join(
                f"{name:32}{function.__doc__}\n"
                for name, function in catalog.QUERIES.items()
            ),
            end="",
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waymark").setLevel(logging.INFO)
    spark = create_session(f"waymark {command}")
    with scratch_scope(spark):
        result = COMMANDS[command][0](spark, **arguments)
        if result is not None and "output_path" not in arguments:
            result.show(MAX_DISPLAY_ROWS)
