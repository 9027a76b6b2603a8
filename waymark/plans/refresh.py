"""Daily full refresh of all four tables from the raw event log and the city list.

Everything is recomputed from the full log, because one new message can reassign all of a user's past activity.
Each finished table gets a completion marker derived from the run time and the input fingerprints. A restarted run skips
tables that have its marker; if the inputs have changed it rebuilds everything, so the tables stay consistent.
"""

import hashlib
import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from waymark.functions.clock import as_utc
from waymark.marts import friends, users, zones
from waymark.plans.jobs import store_enriched
from waymark.session import run_concurrently
from waymark.sources import files, schemas
from waymark.sources.cities import read_cities
from waymark.sources.events import read_events
from waymark.sources.snapshots import Paths, to_path_list, read_snapshot, write_snapshot

log = logging.getLogger(__name__)

ENRICHED = "enriched_messages"
USER_MART, ZONE_MART, RECOMMENDATIONS = MARTS = (
    "user_mart",
    "zone_mart",
    "friend_recommendations",
)
RETRIES = 2
RETRY_DELAY_SECONDS = 30.0


def refresh_marts(
    spark: SparkSession,
    events_path: Paths,
    cities_path: str,
    output_dir: str,
    timezones_path: str | None = None,
    run_time: datetime | None = None,
    marts: Sequence[str] = MARTS,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame | None:
    """Write the enriched messages, then the three downstream marts, and return control totals per zone.

    To resume an interrupted run, call again with the same ``run_time``. ``marts`` limits the run to the given marts;
    the result is ``None`` until all three have been written.
    """
    if unknown := set(marts) - set(MARTS):
        raise ValueError(f"unknown marts: {', '.join(sorted(unknown))}")
    events = read_events(spark, events_path)
    cities = read_cities(spark, cities_path, timezones_path)
    run_time = as_utc(run_time or datetime.now(UTC))
    log.info("run time %s; pass it again to restart this run", run_time.isoformat())
    marker = get_run_marker_name(
        spark, run_time, [*to_path_list(events_path), cities_path, timezones_path]
    )

    def is_complete(table: str) -> bool:
        return files.exists(spark, f"{output_dir}/{table}/{marker}")

    def write_table(table: str, writer: Callable[[str], object]) -> None:
        if is_complete(table):
            log.info("%s is already stored for this run", table)
            return
        _with_retries(
            table, partial(writer, f"{output_dir}/{table}"), retry_delay_seconds
        )
        files.touch(spark, f"{output_dir}/{table}/{marker}")

    write_table(ENRICHED, partial(store_enriched, events, cities))
    messages = read_snapshot(spark, f"{output_dir}/{ENRICHED}", schemas.ENRICHED)
    writers = {
        USER_MART: lambda path: write_snapshot(users.user_mart(messages), path),
        ZONE_MART: lambda path: write_snapshot(zones.zone_mart(messages, events), path),
        RECOMMENDATIONS: lambda path: write_snapshot(
            friends.recommend_friends(messages, events, run_time=run_time), path
        ),
    }
    run_concurrently(
        spark,
        *(
            partial(write_table, mart, writer)
            for mart, writer in writers.items()
            if mart in marts
        ),
    )
    return control_totals(spark, output_dir) if all(map(is_complete, MARTS)) else None


def control_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute totals per zone from the four stored tables. A null ``zone_id`` forms its own group."""
    messages = read_snapshot(spark, f"{output_dir}/{ENRICHED}", schemas.ENRICHED)
    profiles = read_snapshot(spark, f"{output_dir}/{USER_MART}", schemas.USER_MART)
    weekly_activity = read_snapshot(
        spark, f"{output_dir}/{ZONE_MART}", schemas.ZONE_MART
    )
    recommendations = read_snapshot(
        spark, f"{output_dir}/{RECOMMENDATIONS}", schemas.RECOMMENDATIONS
    )
    metric_dfs = [
        messages.selectExpr("city_id AS zone_id", "1 AS messages"),
        profiles.selectExpr(
            "act_city AS zone_id", "1 AS current_users", "travel_count AS visits"
        ),
        profiles.filter("home_city_id IS NOT NULL").selectExpr(
            "home_city_id AS zone_id", "1 AS residents"
        ),
        weekly_activity.selectExpr(
            "zone_id", f"{' + '.join(zones.WEEK_COUNTERS)} AS activity"
        ),
        recommendations.selectExpr("zone_id", "1 AS recommendations"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return combined.groupBy("zone_id").agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in combined.columns
            if name != "zone_id"
        )
    )


def get_run_marker_name(
    spark: SparkSession, run_time: datetime, inputs: Sequence[str | None]
) -> str:
    """Return the run marker's file name. Parquet readers ignore the file, and it is deleted with its snapshot."""
    fingerprints = [files.fingerprint(spark, path) for path in inputs if path]
    return f"_RUN_{run_time:%Y%m%dT%H%M%S%f}_{hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:16]}"


def _with_retries(
    table: str, writer: Callable[[], object], delay_seconds: float
) -> None:
    for retries_left in range(RETRIES, -1, -1):
        try:
            writer()
            return
        except FileExistsError:
            raise
        except Exception:
            if not retries_left:
                raise
            log.warning(
                "storing %s failed; trying again in %.0f s",
                table,
                delay_seconds,
                exc_info=True,
            )
            time.sleep(delay_seconds)
