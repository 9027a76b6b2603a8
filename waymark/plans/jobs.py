"""One entry point per output table. Each reads its inputs, overwrites its snapshot and returns the written rows."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from waymark.functions.clock import DEFAULT_TIMEZONE
from waymark.marts import enrichment, friends, users, zones
from waymark.sources.cities import read_cities
from waymark.sources.events import read_events
from waymark.sources.scratch import scratch_scope, stage
from waymark.sources.snapshots import Paths, read_enriched, write_snapshot

log = logging.getLogger(__name__)


def store_enriched(events: DataFrame, cities: DataFrame, output_path: str) -> DataFrame:
    """Write the enriched messages sorted by event time. Audit counts are collected during the duplicate ID scan."""
    observation = Observation()
    located = enrichment.filter_located_messages(events)
    observed = located.select(*enrichment.MESSAGE_ORDER).observe(
        observation,
        count("*").alias("located"),
        count_if(col("event_time").isNull()).alias("untimed"),
    )
    with scratch_scope(events.sparkSession):
        duplicate_ids = stage(enrichment.find_duplicate_ids(observed))
        snapshot = write_snapshot(
            enrichment.enrich_and_sort(located, cities, duplicate_ids), output_path
        )
    if snapshot.isEmpty():
        # Spark drops observed metrics when it optimises away an empty plan.
        metrics = enrichment.audit_messages(events).first()
    else:
        metrics = observation.get
    log.info(
        "%d located messages, %d of them without a readable time",
        metrics["located"],
        metrics["untimed"],
    )
    return snapshot


def build_enriched(
    spark: SparkSession,
    events_path: Paths,
    cities_path: str,
    output_path: str,
    timezones_path: str | None = None,
    verbatim_cities: bool = False,
) -> DataFrame:
    """Enrich each message that has coordinates and a timestamp with its nearest city and time zone."""
    events = read_events(spark, events_path)
    return store_enriched(
        events,
        read_cities(spark, cities_path, timezones_path, verbatim_cities),
        output_path,
    )


def build_user_mart(
    spark: SparkSession,
    enriched_path: str,
    output_path: str,
    min_days: int = users.MIN_HOME_DAYS,
    max_gap_days: int | None = None,
) -> DataFrame:
    """Compute each user's current city, local time, travel history and home city."""
    messages = read_enriched(spark, enriched_path)
    log.info("read %d enriched messages from %s", messages.count(), enriched_path)
    return write_snapshot(
        users.user_mart(messages, min_days, max_gap_days), output_path
    )


def build_zone_mart(
    spark: SparkSession,
    events_path: Paths,
    enriched_path: str,
    output_path: str,
    by_year: bool = False,
) -> DataFrame:
    """Count messages, reactions, subscriptions and new users per zone, week and month."""
    mart = zones.zone_mart(
        read_enriched(spark, enriched_path), read_events(spark, events_path), by_year
    )
    return write_snapshot(mart, output_path)


def build_recommendations(
    spark: SparkSession,
    events_path: Paths,
    enriched_path: str,
    output_path: str,
    run_time: datetime | None = None,
    radius_km: float = friends.RADIUS_KM,
    timezone: str | None = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Recommend nearby users who share a channel and have never exchanged a message."""
    messages = read_enriched(spark, enriched_path)
    events = read_events(spark, events_path)
    return write_snapshot(
        friends.recommend_friends(messages, events, radius_km, run_time, timezone),
        output_path,
    )
