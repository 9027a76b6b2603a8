"""Named queries that run a job end to end on a data folder and write to the shared scratch folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waymark.dataset import (
    CITIES,
    EVENTS,
    NEW_EVENTS,
    NEXT_RUN_TIME,
    RUN_TIME,
    INACTIVITY_CUTOFF,
    TIMEZONES,
    Dataset,
)
from waymark.marts import enrichment, friends
from waymark.plans import (
    archive,
    erasure,
    incremental,
    jobs,
    refresh,
    release,
    revisions,
    validation,
)
from waymark.plans.live import LiveTable
from waymark.session import run_concurrently
from waymark.sources.cities import write_city_text
from waymark.sources.scratch import new_scratch_path, scratch_scope
from waymark.sources.snapshots import write_snapshot


def _write_enriched_messages(data: Dataset) -> str:
    """Write the enriched messages and return their path. No downstream job needs them sorted."""
    path = new_scratch_path(data.spark, "enriched")
    write_snapshot(enrichment.enrich_messages(data.events, data.cities), path)
    return path


def _build_table_with_next_delivery(
    spark: SparkSession, data_dir: str, kind: type[LiveTable]
):
    """Build a live table by applying the event log as batch 0 and the new events as batch 1."""
    data = Dataset(spark, data_dir)
    live_table = kind(spark, new_scratch_path(spark, "live"), data.cities)
    live_table.apply(data.events, 0)
    live_table.apply(data.new_events, 1)
    return live_table


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job, passing the city list as a text file as in production."""
    data = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "enrich")
    write_city_text(data.raw_cities, f"{folder}/cities")
    return jobs.build_enriched(
        spark,
        data.path(EVENTS),
        f"{folder}/cities",
        f"{folder}/enriched",
        data.path(TIMEZONES),
        verbatim_cities=True,
    )


def user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user mart job: current city, local time, travel history and home city."""
    return jobs.build_user_mart(
        spark,
        _write_enriched_messages(Dataset(spark, data_dir)),
        new_scratch_path(spark, "user-mart"),
    )


def zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the zone mart job: weekly and monthly activity per zone."""
    data = Dataset(spark, data_dir)
    return jobs.build_zone_mart(
        spark,
        data.path(EVENTS),
        _write_enriched_messages(data),
        new_scratch_path(spark, "zone-mart"),
    )


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommendation job: nearby users who share a channel and have never exchanged a message."""
    data = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "recommendations")
    return jobs.build_recommendations(
        spark, data.path(EVENTS), _write_enriched_messages(data), output_path, RUN_TIME
    )


def daily_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh of all four tables and return its control totals."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "marts")
    return refresh.refresh_marts(
        spark,
        data.path(EVENTS),
        data.path(CITIES),
        output_dir,
        data.path(TIMEZONES),
        RUN_TIME,
    )


def mart_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh once, then again with the new events, stopping after the user mart and restarting to finish."""
    data = Dataset(spark, data_dir)
    run_refresh = partial(
        refresh.refresh_marts,
        spark,
        cities_path=data.path(CITIES),
        timezones_path=data.path(TIMEZONES),
        output_dir=new_scratch_path(spark, "marts"),
    )
    all_event_paths = [data.path(EVENTS), data.path(NEW_EVENTS)]
    run_refresh(data.path(EVENTS), run_time=RUN_TIME)
    run_refresh(all_event_paths, run_time=NEXT_RUN_TIME, marts=[refresh.USER_MART])
    return run_refresh(all_event_paths, run_time=NEXT_RUN_TIME)


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into accepted and quarantined events, and count them by load date and status."""
    events_path = Dataset(spark, data_dir).path(EVENTS)
    folder = new_scratch_path(spark, "validation")
    return validation.validate_events(
        spark, events_path, f"{folder}/accepted", f"{folder}/quarantine"
    )


def enriched_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next batch into the enriched messages and report each message's change status."""
    return (
        _build_table_with_next_delivery(spark, data_dir, incremental.EnrichedMessages)
        .table.report(1)
        .drop("distance_km")
    )


def user_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next batch to the user mart and report which profiles changed."""
    return _build_table_with_next_delivery(
        spark, data_dir, incremental.UserMart
    ).table.report(1)


def zone_mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next batch to the zone mart and return the counter deltas."""
    return _build_table_with_next_delivery(
        spark, data_dir, incremental.ZoneMart
    ).restatement(1)


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recommendations before and after the next batch, and compare the two snapshots."""
    data = Dataset(spark, data_dir)

    def build_snapshot(events: DataFrame, run_time) -> DataFrame:
        messages = enrichment.enrich_messages(events, data.cities, with_text=False)
        pairs = friends.recommend_friends(messages, events, run_time=run_time)
        return write_snapshot(pairs, new_scratch_path(spark, "recommendations"))

    all_events = data.events.unionByName(data.new_events, allowMissingColumns=True)
    before, after = run_concurrently(
        spark,
        partial(build_snapshot, data.events, RUN_TIME),
        partial(build_snapshot, all_events, NEXT_RUN_TIME),
    )
    return revisions.compare_recommendations(before, after, data.new_events)


def rezone_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored enriched messages with the revised city list and report zone reassignments."""
    data = Dataset(spark, data_dir)
    return revisions.rezone_stored_messages(
        spark, _write_enriched_messages(data), data.revised_cities
    )


def location_data_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish message counts by location and period, generalised until every group has at least five users."""
    return release.release_locations(
        spark,
        _write_enriched_messages(Dataset(spark, data_dir)),
        new_scratch_path(spark, "release"),
    )


def event_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log by event date and type, append the next daily loads, compact, and report partition counts."""
    data = Dataset(spark, data_dir)
    event_archive = archive.EventArchive(spark, new_scratch_path(spark, "archive"))
    event_archive.add(data.events, feed="history")
    before = event_archive.read()
    event_archive.add(data.new_events)
    event_archive.compact()
    return archive.compute_partition_growth(before, event_archive.read())


def erase_dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase dormant users from a copy of the event log and its four tables, and return change counts for each."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "erased")
    inputs = {
        "cities_path": data.path(CITIES),
        "timezones_path": data.path(TIMEZONES),
        "run_time": RUN_TIME,
    }
    # Create the pre-erasure copy inside the scratch scope so that it is deleted on exit.
    with scratch_scope(spark):
        source_dir = new_scratch_path(spark, "edition")
        log_path = f"{source_dir}/{erasure.LOG}"
        write_snapshot(data.events, log_path)
        refresh.refresh_marts(spark, log_path, output_dir=source_dir, **inputs)
        return erasure.erase_dormant(
            spark,
            log_path,
            source_dir,
            output_dir=output_dir,
            silent_since=INACTIVITY_CUTOFF,
            **inputs,
        )
