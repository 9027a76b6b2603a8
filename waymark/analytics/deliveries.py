"""Data quality checks for event delivery: duplicate message ids and late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, expr, struct, to_date

from waymark.operators.ranking import cumulative_histogram, percentile_of
from waymark.operators.sieve import sieve
from waymark.operators.skew import salted_join
from waymark.sources.events import MESSAGE, typed_events
from waymark.sources.scratch import stage


def message_id_conflicts(events: DataFrame) -> DataFrame:
    """Return message ids delivered more than once, with their copy and version counts.

    A single version indicates a harmless exact duplicate; enrichment drops any additional versions. Ids are counted
    without their payloads, so message text is only compared for duplicate ids.
    """
    messages = (
        typed_events(events, MESSAGE)
        .filter("message_id IS NOT NULL")
        .withColumnRenamed("message_id", "key")
    )
    duplicate_ids = stage(
        messages.groupBy("key").count().filter("count > 1").select("key")
    )
    versions = (
        salted_join(
            sieve(messages, duplicate_ids)[0], duplicate_ids, ["key"], "left_semi"
        )
        .withColumnRenamed("key", "message_id")
        .groupBy(
            "message_id",
            "user_id",
            "event_time",
            "lat",
            "lon",
            "message_to",
            "message_text",
        )
        .agg(
            count("*").alias("copies"),
            F.min("load_date").alias("first"),
            F.max("load_date").alias("last"),
        )
    )
    return versions.groupBy("message_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        count_distinct(struct("lat", "lon")).alias("positions"),
        F.min("first").alias("first_load"),
        F.max("last").alias("last_load"),
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Summarize arrival delay in days and count distinct event dates per load date and event type."""
    group_keys = ["load_date", "event_type"]
    delays = typed_events(events).select(
        *group_keys, datediff("load_date", to_date("event_time")).alias("delay")
    )
    return (
        cumulative_histogram(delays.filter("delay IS NOT NULL"), group_keys, "delay")
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("events"),
            expr("sum(IF(delay >= 1, frequency, 0))").alias("late_events"),
            count("*").alias("days_touched"),
            F.max("delay").alias("max_delay"),
            percentile_of("delay", 95).alias("p95_delay"),
        )
    )
