"""Erase dormant users from the event log and the four tables derived from it.

Filtering the tables is not enough: removing a user's rows can change which version of a message survives
deduplication, and with it other users' zones and recommendations. The job therefore rebuilds the log and its tables in
a new folder that never contains an erased row. It does not delete its input, so the erasure is only complete once the
owner of the previous dataset has deleted it.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from waymark.functions.clock import as_utc, timestamp_or_now
from waymark.functions.parsing import as_id, get_payload_field
from waymark.operators.sieve import bloom_split_by_any
from waymark.operators.skew import salted_join
from waymark.plans import refresh
from waymark.sources import files
from waymark.sources.events import ACTOR_FIELDS, read_events, get_valid_user_events
from waymark.sources.scratch import scratch_scope
from waymark.sources.snapshots import Paths, to_path_list, write_snapshot

LOG = "geo_events"
ERASED_USERS = "erased_users"
REPORT = "erasure_report"
# Maps each table's name in the report to its folder.
TABLES = {"enrich_messages": refresh.ENRICHED} | {mart: mart for mart in refresh.MARTS}
# Keeps the probability of any hash collision below 1e-14 for a trillion distinct rows.
DIGEST_BYTES = 16


def find_dormant_users(events: DataFrame, silent_since: datetime) -> DataFrame:
    """Return the ``user_id`` of each user whose latest timestamped event is before ``silent_since``."""
    last_seen = (
        get_valid_user_events(events)
        .groupBy("user_id")
        .agg(F.max("event_time").alias("last_seen"))
    )
    return last_seen.filter(col("last_seen") < timestamp_or_now(silent_since)).select(
        "user_id"
    )


def remove_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Drop events of any type that have one of ``users`` as an actor, and null out those users as recipients.

    IDs are compared as exact strings. Rows ruled out by the Bloom filter are not shuffled. For the rest, the four ID
    fields are matched separately from the message text, so the text goes through only one join.
    No intermediate result is staged, because an interrupted job would leave the erased users' contacts on disk.
    """
    id_fields = [*ACTOR_FIELDS.values(), "message_to"]
    id_cols = [as_id(get_payload_field(name)) for name in id_fields]
    candidates, unaffected = bloom_split_by_any(
        events, id_cols, users.select(as_id("user_id").alias("key"))
    )
    keyed = candidates.withColumn("_ids", array(*id_cols))
    exploded_ids = (
        keyed.select("_ids")
        .distinct()
        .selectExpr("_ids", "posexplode(_ids) AS (field, user_id)")
    )
    affected = (
        salted_join(
            exploded_ids.filter("user_id IS NOT NULL"),
            users.select("user_id"),
            ["user_id"],
            "left_semi",
        )
        .groupBy("_ids")
        .agg((F.min("field") < len(ACTOR_FIELDS)).alias("_is_actor"))
    )
    recipient = when(isnull("_is_actor"), get_payload_field("message_to"))
    return (
        salted_join(keyed, affected, ["_ids"], "left")
        .filter("_is_actor IS NOT TRUE")
        .withColumn("event", col("event").withField("message_to", recipient))
        .select(*events.columns)
        .unionByName(unaffected)
    )


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count rows before, after and unchanged, matching duplicates one-to-one. Only row hashes are shuffled."""
    row_json = to_json(
        struct(*before.columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    digest = unhex(sha2(row_json, 256)).substr(1, DIGEST_BYTES).alias("digest")
    return (
        before.select(digest, lit(True).alias("is_old"))
        .union(after.select(digest, lit(False)))
        .groupBy("digest")
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
        .selectExpr(
            "coalesce(sum(old), 0) AS rows_before",
            "coalesce(sum(new), 0) AS rows_after",
            "coalesce(sum(least(old, new)), 0) AS rows_unchanged",
        )
    )


def erase_dormant(
    spark: SparkSession,
    events_path: Paths,
    tables_dir: str,
    cities_path: str,
    output_dir: str,
    silent_since: datetime,
    run_time: datetime,
    timezones_path: str | None = None,
) -> DataFrame:
    """Rebuild the event log and its four tables without dormant users, and return change counts for each.

    ``tables_dir`` is the output of the refresh at ``run_time``. The list of erased users and the report are also
    written to ``output_dir``, which must be new or hold an attempt with the same inputs and cutoff to resume.
    """
    log_path = f"{output_dir}/{LOG}"
    users_path = f"{output_dir}/{ERASED_USERS}"
    events = read_events(spark, events_path)
    _claim_output_folder(
        spark,
        output_dir,
        refresh.get_run_marker_name(
            spark, as_utc(silent_since), to_path_list(events_path)
        ),
    )
    with scratch_scope(spark):
        if not files.exists(spark, users_path):
            write_snapshot(find_dormant_users(events, silent_since), users_path)
        if not files.exists(spark, log_path):
            write_snapshot(
                remove_users(events, spark.read.parquet(users_path)), log_path
            )
        refresh.refresh_marts(
            spark, log_path, cities_path, output_dir, timezones_path, run_time
        )

    snapshots = {LOG: (events, read_events(spark, log_path))} | {
        name: [
            spark.read.parquet(f"{folder}/{table}")
            for folder in (tables_dir, output_dir)
        ]
        for name, table in TABLES.items()
    }
    counts = (
        compare_rows(*pair).select(lit(name).alias("table_name"), "*")
        for name, pair in snapshots.items()
    )
    return write_snapshot(reduce(DataFrame.union, counts), f"{output_dir}/{REPORT}")


def _claim_output_folder(spark: SparkSession, folder: str, marker: str) -> None:
    """Write this run's marker to ``folder``. Reject unrelated contents, which could include rows to be erased."""
    if not files.exists(spark, f"{folder}/{marker}"):
        if files.count_glob_matches(spark, f"{folder}/*"):
            raise FileExistsError(
                f"{folder} holds something other than an attempt at this erasure"
            )
        files.touch(spark, f"{folder}/{marker}")
