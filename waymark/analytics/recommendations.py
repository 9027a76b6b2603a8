"""Friend recommendation ranking and reports for tuning the recommendation rules."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, rank, struct

from waymark.analytics.candidates import (
    MIN_DENSE_GROUP_SIZE,
    DIRECTED_PAIR_KEYS,
    generate_top_candidates,
)
from waymark.analytics.network import (
    get_user_channels,
    build_contact_edges,
    build_friend_edges,
)
from waymark.functions.clock import timestamp_or_now, local_time
from waymark.functions.columns import add_side_suffix, ordered_pair
from waymark.marts.friends import PAIR_KEYS, exclude_contacts, find_shared_channel_pairs
from waymark.operators.graphs import symmetrize_edges
from waymark.operators.pair_counts import count_close_pairs, smallest_radius
from waymark.operators.proximity import distance_join, pair_distance_km
from waymark.operators.ranking import top_per_key
from waymark.operators.sets import with_shared_count
from waymark.operators.skew import salted_join
from waymark.operators.walks import with_shortest_path_lengths
from waymark.sources.scratch import stage


def rank_recommendations(
    positions: DataFrame,
    memberships: DataFrame,
    contacts: DataFrame,
    run_time: datetime | None = None,
    top_n: int = 5,
    crowd_size: int = MIN_DENSE_GROUP_SIZE,
) -> DataFrame:
    """Return each user's top recommendations, ranked by shared channels, then common contacts, then proximity.

    ``crowd_size`` is the size at which a group of similar users is searched instead of enumerating its pairs.
    It affects performance only, not the result.
    """
    contact_edges = stage(symmetrize_edges(build_contact_edges(contacts)))
    candidates = generate_top_candidates(
        positions, memberships, contact_edges, top_n, crowd_size
    )
    # Counting common contacts is expensive, so first prune to the top N by shared channels, including ties.
    channel_rank = rank().over(
        Window.partitionBy("user_id").orderBy(desc("shared_channels"))
    )
    shortlist = (
        candidates.withColumn("rank", channel_rank)
        .filter(col("rank") <= top_n)
        .drop("rank")
    )
    scored = with_shared_count(
        shortlist,
        DIRECTED_PAIR_KEYS,
        contact_edges.toDF("owner", "element"),
        "common_contacts",
    )
    order_by = [
        desc("shared_channels"),
        desc("common_contacts"),
        "distance_km",
        "candidate_id",
    ]
    return (
        top_per_key(scored, ["user_id"], order_by, top_n)
        .join(
            positions.select(
                "user_id",
                local_time(timestamp_or_now(run_time), "timezone").alias("local_time"),
            ),
            "user_id",
        )
        .select(
            "user_id",
            "rank",
            "candidate_id",
            "shared_channels",
            "common_contacts",
            "distance_km",
            "local_time",
        )
    )


def recommendation_funnel(
    positions: DataFrame,
    memberships: DataFrame,
    contacts: DataFrame,
    radii_m: Sequence[int] = (250, 500, 1000, 2000),
) -> DataFrame:
    """Count users and the pairs remaining at each funnel step, per zone and radius.

    The steps are cumulative: within the radius, sharing a channel, and not already contacts. Each pair is attributed
    to its left user's zone. Nearby pairs, and those with the same largest channel, are counted in bulk. Only pairs that
    share a channel but differ in their largest one are enumerated. Existing contacts are then subtracted pair by pair.
    """
    memberships = stage(memberships)
    with_channel_size = salted_join(
        memberships, memberships.groupBy("channel_id").count(), ["channel_id"]
    )
    largest_channels = with_channel_size.groupBy("user_id").agg(
        F.max(struct("count", "channel_id"))["channel_id"].alias("largest")
    )
    users = stage(
        positions.select("user_id", "zone_id", "lat", "lon").join(
            largest_channels, "user_id", "left"
        )
    )

    # Emit each user once with a null channel and once with their largest channel, if they have one.
    points = users.selectExpr(
        "user_id AS id",
        "zone_id AS label",
        "lat",
        "lon",
        "explode(array_distinct(array(NULL, largest))) AS channel",
    )
    bulk_counts = count_close_pairs(
        points.withColumn("among", struct("channel")), radii_m, ["among"]
    ).selectExpr(
        "label AS zone_id",
        "from_m",
        "IF(among.channel IS NULL, 'nearby', 'sharing') AS step",
        "pairs",
    )

    def to_funnel_rows(pairs: DataFrame, step: str) -> DataFrame:
        return pairs.select(
            "zone_id_left",
            smallest_radius(col("distance_km"), radii_m),
            lit(step),
            lit(1),
        )

    member_positions = stage(salted_join(memberships, users, ["user_id"]))
    other_channel_pairs = (
        distance_join(
            member_positions.filter("channel_id != largest"),
            member_positions,
            max(radii_m) / 1000,
            ["channel_id"],
        )
        .filter("largest_left != largest_right")
        .withColumn(
            "zone_id_left",
            expr("IF(user_id_left < user_id_right, zone_id_left, zone_id_right)"),
        )
        .select(
            *ordered_pair("user_id_left", "user_id_right"),
            "zone_id_left",
            "distance_km",
        )
        .groupBy(*PAIR_KEYS, "zone_id_left")
        .agg(F.min("distance_km").alias("distance_km"))
    )
    user_positions = users.withColumnRenamed("user_id", "user")
    nearby_contacts = (
        stage(contacts.select(*PAIR_KEYS))
        .join(add_side_suffix(user_positions, "left"), "user_left")
        .join(add_side_suffix(user_positions, "right"), "user_right")
        .select(*PAIR_KEYS, "zone_id_left", pair_distance_km().alias("distance_km"))
        .filter(col("distance_km") <= max(radii_m) / 1000)
    )
    shared_channel_contacts = with_shared_count(
        nearby_contacts, PAIR_KEYS, get_user_channels(memberships), "shared"
    ).filter("shared > 0")

    def sum_step_counts(step: str) -> Column:
        return expr(
            f"coalesce(sum(pairs) FILTER (WHERE step = '{step}' AND from_m <= radius_m), 0)"
        )

    return (
        bulk_counts.union(users.selectExpr("zone_id", "0", "'users'", "1"))
        .union(to_funnel_rows(other_channel_pairs, "sharing"))
        .union(to_funnel_rows(shared_channel_contacts, "acquainted"))
        .groupBy("zone_id", "from_m", "step")
        .agg(F.sum("pairs").alias("pairs"))
        .withColumn("radius_m", explode(lit(list(radii_m))))
        .groupBy("zone_id", "radius_m")
        .agg(
            *(
                sum_step_counts(step).alias(step)
                for step in ("users", "nearby", "sharing")
            ),
            (sum_step_counts("sharing") - sum_step_counts("acquainted")).alias(
                "recommended"
            ),
        )
    )


def compute_recommendation_hops(
    positions: DataFrame, memberships: DataFrame, contacts: DataFrame, max_hops: int = 6
) -> DataFrame:
    """Compute each recommended pair's shortest path length in the friend graph, or null beyond ``max_hops``."""
    pairs = exclude_contacts(
        find_shared_channel_pairs(positions, memberships), contacts
    ).select(*PAIR_KEYS)
    return with_shortest_path_lengths(
        pairs.toDF("one", "other"), build_friend_edges(contacts), max_hops
    ).toDF(*PAIR_KEYS, "hops")
