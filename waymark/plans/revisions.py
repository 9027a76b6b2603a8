"""Jobs that backfill a stored snapshot or compare consecutive snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from waymark.marts.friends import PAIR_KEYS, contact_pairs
from waymark.operators.geocoding import with_nearest_city
from waymark.sources.schemas import ENRICHED, conform_to_schema
from waymark.sources.scratch import stage
from waymark.sources.snapshots import read_enriched, write_snapshot

_CITY_COLUMNS = ("city_id", "city_name", "timezone")


def rezone(messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Geocode the messages against a new city list, appending ``old_city_id`` and ``old_timezone``.

    Deduplication is not rerun. If the list has no valid city, the new city and time zone are null.
    """
    points = messages.withColumnsRenamed(
        {name: f"old_{name}" for name in _CITY_COLUMNS}
    )
    if cities.isEmpty():
        geocoded = points.withColumns(
            {name: lit(None).cast(ENRICHED[name].dataType) for name in _CITY_COLUMNS}
        )
    else:
        geocoded = with_nearest_city(
            points.withColumns({"lat": col("lat_msg"), "lon": col("lon_msg")}), cities
        )
    return geocoded.select(*ENRICHED.names, "old_city_id", "old_timezone")


def rezone_stored_messages(
    spark: SparkSession, enriched_path: str, cities: DataFrame
) -> DataFrame:
    """Backfill the stored enriched messages with a revised city list and report zone reassignments.

    The existing snapshot stays readable until the new one is complete, so a failed backfill is safe to rerun.
    """
    rezoned = stage(rezone(read_enriched(spark, enriched_path), cities))
    write_snapshot(
        conform_to_schema(rezoned, ENRICHED).orderBy("event_time", "message_id"),
        enriched_path,
    )
    return rezoned.groupBy("old_city_id", col("city_id").alias("new_city_id")).agg(
        count("*").alias("messages"),
        count_distinct("user_id").alias("users"),
        count_if(~col("timezone").eqNullSafe(col("old_timezone"))).alias(
            "timezone_changes"
        ),
    )


def compare_recommendations(
    before: DataFrame, after: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Return every pair in either snapshot with its change ``status``.

    Pairs in ``after`` are 'added' or 'kept'. Removed pairs are 'contacted' if ``delivery``, the batch between the
    snapshots, contains a message between the two users, and 'apart' otherwise.
    """
    old_pairs = before.select(*PAIR_KEYS, struct("zone_id").alias("old"))
    new_pairs = after.select(*PAIR_KEYS, struct("zone_id").alias("new"))
    contacts = contact_pairs(delivery).select(*PAIR_KEYS, lit(True).alias("talked"))
    return (
        old_pairs.join(new_pairs, PAIR_KEYS, "full")
        .join(contacts, PAIR_KEYS, "left")
        .selectExpr(
            *PAIR_KEYS,
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NOT NULL THEN 'kept' WHEN talked THEN 'contacted'
               ELSE 'apart' END AS status""",
            "coalesce(new, old).zone_id AS zone_id",
        )
    )
