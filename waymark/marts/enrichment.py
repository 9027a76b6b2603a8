"""Enrich messages that have coordinates and a timestamp with their nearest city and time zone. Feeds all marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnull, when

from waymark.functions.columns import or_zero
from waymark.functions.geo import is_finite
from waymark.operators.geocoding import with_nearest_city
from waymark.operators.ranking import first_per_key
from waymark.operators.sieve import sieve
from waymark.sources.events import MESSAGE, typed_events
from waymark.sources.schemas import ENRICHED

# Canonical sort order for a user's messages. Ids are strings, so '10' sorts before '9'.
MESSAGE_ORDER = ("event_time", "message_id")


def has_user_and_location() -> Column:
    return expr("user_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL")


def filter_located_messages(events: DataFrame) -> DataFrame:
    """Return messages that have a sender and both coordinates. Id, recipient and timestamp may still be null."""
    return (
        typed_events(events, MESSAGE)
        .filter(has_user_and_location())
        .select(
            "message_id",
            "user_id",
            "event_time",
            "lat",
            "lon",
            "message_to",
            "message_text",
        )
    )


def filter_timestamped_messages(messages: DataFrame) -> DataFrame:
    return messages.filter("event_time IS NOT NULL")


def geocode_messages(messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the nearest city without deduplicating. Return the enriched columns followed by ``distance_km``."""
    geocoded = with_nearest_city(messages, cities).withColumnsRenamed(
        {"lat": "lat_msg", "lon": "lon_msg"}
    )
    return geocoded.select(
        *(name for name in ENRICHED.names if name in geocoded.columns), "distance_km"
    )


def version_order(geocoded: DataFrame) -> list[str]:
    """Return the sort columns that rank versions of a message id: distance to the city, then the tie-breakers."""
    tie_breakers = [
        name
        for name in ENRICHED.names
        if name in geocoded.columns and name not in ("message_id", "city_id")
    ]
    return ["distance_km", "city_id", *tie_breakers]


def deduplicate_messages(geocoded: DataFrame) -> DataFrame:
    """Keep the top-ranked timestamped version of each message id. All null ids are treated as one id.

    Null timestamps rank last and are dropped afterwards: filtering before the shuffle would parse each timestamp twice.
    """
    return filter_timestamped_messages(
        first_per_key(
            geocoded, ["message_id"], [isnull("event_time"), *version_order(geocoded)]
        )
    )


def enrich_located(messages: DataFrame, cities: DataFrame) -> DataFrame:
    return deduplicate_messages(geocode_messages(messages, cities)).drop("distance_km")


def enrich_messages(
    events: DataFrame, cities: DataFrame, with_text: bool = True, dedupe: bool = True
) -> DataFrame:
    """Return one row per message id with the nearest city and its time zone, using a single shuffle.

    The text is the last tie-breaker, so ``with_text=False`` skips reading it without affecting any other column.
    ``dedupe=False`` keeps every version of an id and avoids the shuffle.
    """
    messages = (
        filter_located_messages(events)
        if with_text
        else filter_located_messages(events).drop("message_text")
    )
    if dedupe:
        return enrich_located(messages, cities)
    return geocode_messages(filter_timestamped_messages(messages), cities).drop(
        "distance_km"
    )


def sort_by_event_time(messages: DataFrame) -> DataFrame:
    return messages.orderBy(*MESSAGE_ORDER)


def find_duplicate_ids(messages: DataFrame) -> DataFrame:
    """Return each ``message_id`` that occurs more than once. All null ids are treated as one id."""
    return (
        messages.groupBy("message_id").count().filter("count > 1").select("message_id")
    )


def enrich_and_sort(
    messages: DataFrame, cities: DataFrame, duplicate_ids: DataFrame
) -> DataFrame:
    """Return the result of ``enrich_located`` sorted by event time, for little more than the cost of the sort.

    Only messages in ``duplicate_ids`` (from ``find_duplicate_ids``) are deduplicated. The rest are not geocoded until
    after the sort's shuffle.
    """
    keyed = messages.withColumn("key", col("message_id"))
    duplicate_candidates, unique_messages = sieve(
        keyed, duplicate_ids.selectExpr("message_id AS key")
    )
    deduplicated = enrich_located(duplicate_candidates, cities).withColumnsRenamed(
        {"lat_msg": "lat", "lon_msg": "lon"}
    )
    # The explode blocks predicate pushdown, which would otherwise cause each timestamp to be parsed twice.
    timestamped = filter_timestamped_messages(
        unique_messages.withColumn("event_time", explode(array("event_time")))
    )
    combined = timestamped.select(*messages.columns).unionByName(
        deduplicated.select(*messages.columns)
    )
    return sort_by_event_time(
        geocode_messages(combined.repartitionByRange(*MESSAGE_ORDER), cities).drop(
            "distance_km"
        )
    )


def audit_messages(events: DataFrame) -> DataFrame:
    """Return one row of reconciliation counts: how many raw messages enrichment drops, deduplicates and keeps."""
    is_usable = has_user_and_location() & col("event_time").isNotNull()
    counts_by_id = (
        typed_events(events, MESSAGE)
        .select(
            has_user_and_location().alias("is_located"),
            is_usable.alias("is_usable"),
            "message_id",
        )
        .groupBy(
            "is_located",
            "is_usable",
            when(col("is_usable"), col("message_id")).alias("message_id"),
        )
        .count()
    )
    totals = counts_by_id.selectExpr(
        "sum(count) AS raw_messages",
        "sum(count) FILTER (WHERE is_located) AS located",
        "sum(count) FILTER (WHERE is_located AND NOT is_usable) AS untimed",
        "sum(count) FILTER (WHERE is_usable AND message_id IS NULL) AS without_id",
        "sum(count - 1) FILTER (WHERE is_usable) AS merged",
        "count_if(is_usable) AS enriched",
    )
    return totals.select(*map(or_zero, totals.columns))


def geocode_events(
    flat_events: DataFrame, cities: DataFrame, runner_up: bool = False
) -> DataFrame:
    """Add the nearest city to flattened events of any type that have finite coordinates, without deduplicating."""
    located_events = flat_events.filter(is_finite("lat", "lon")).select(
        "event_type", "user_id", "message_id", "event_time", "lat", "lon"
    )
    return with_nearest_city(located_events, cities, runner_up).drop("city_name")
