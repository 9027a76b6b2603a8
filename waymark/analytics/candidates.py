"""Candidate generation for top-N recommendations that avoids all-pairs joins within dense groups.

A user's features are their channels and contacts. A feature is frequent in a grid cell if many users there have it.
A dense group (the ``crowd`` column) is a large set of users in one cell with identical frequent features. For a given
user, members of a dense group differ only by distance, unless they share a rare feature with that user. Each group can
therefore be pruned to those rare-feature matches plus its nearest members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, struct, xxhash64

from waymark.functions.geo import AXES
from waymark.marts.friends import RADIUS_KM
from waymark.operators.nearest import find_nearest_in_groups
from waymark.operators.proximity import (
    distance_join,
    with_grid_cell,
    explode_to_neighbouring_cells,
    with_cartesian_coordinates,
    max_chord_km,
)
from waymark.operators.sets import with_shared_count
from waymark.operators.skew import salted_join
from waymark.sources.scratch import stage, stage_concurrently

MIN_DENSE_GROUP_SIZE = 64
DIRECTED_PAIR_KEYS = ["user_id", "candidate_id"]
_POSITION_COLUMNS = ["user_id", "lat", "lon"]
_FEATURE_KEYS = ["is_channel", "trait"]
_SEARCH_RADIUS_KM = max_chord_km(RADIUS_KM)
_CELL_KM = 2 * _SEARCH_RADIUS_KM


def generate_top_candidates(
    positions: DataFrame,
    members: DataFrame,
    edges: DataFrame,
    top: int,
    min_group_size: int = MIN_DENSE_GROUP_SIZE,
) -> DataFrame:
    """Return candidate pairs of nearby users who share a channel and are not already contacts.

    The output columns are ``user_id``, ``candidate_id``, ``distance_km`` and ``shared_channels``. Each user's ``top``
    candidates, ranked by shared channels, common contacts, distance and id, are included regardless of
    ``min_group_size``. ``edges`` must contain every contact in both directions, as ``src`` and ``dst``.
    """
    user_cells = with_grid_cell(
        with_cartesian_coordinates(positions.select(*_POSITION_COLUMNS)), _CELL_KM
    ).drop(*AXES)
    subscriptions = members.selectExpr(
        "user_id", "true AS is_channel", "channel_id AS trait"
    )
    features = stage(
        salted_join(
            subscriptions.union(edges.selectExpr("src", "false", "dst")),
            user_cells,
            ["user_id"],
        )
    )
    frequent_features = stage(
        features.groupBy("cell", *_FEATURE_KEYS)
        .count()
        .filter(col("count") >= min_group_size)
        .drop("count")
    )
    group_members = stage(
        _find_dense_group_members(
            salted_join(
                features, frequent_features, frequent_features.columns, "left_semi"
            ),
            min_group_size,
        )
    )

    channels = features.filter("is_channel")
    if group_members.isEmpty():
        pairs = _join_on_shared_features(channels, channels)
    else:
        ungrouped_channels = stage(
            salted_join(
                channels, group_members.select("user_id"), ["user_id"], "left_anti"
            )
        )
        channel_sets = channels.selectExpr("user_id AS owner", "trait AS element")
        group_candidates = with_shared_count(
            _generate_dense_group_candidates(
                features, frequent_features, group_members, edges, top
            ),
            DIRECTED_PAIR_KEYS,
            channel_sets,
            "shared",
        )
        pairs = _join_on_shared_features(channels, ungrouped_channels).unionByName(
            group_candidates.filter("shared > 0")
        )
    non_contact_pairs = pairs.filter("user_id != candidate_id").join(
        edges.toDF(*DIRECTED_PAIR_KEYS), DIRECTED_PAIR_KEYS, "left_anti"
    )
    return non_contact_pairs.withColumnRenamed("shared", "shared_channels")


def _find_dense_group_members(
    frequent_user_features: DataFrame, min_group_size: int
) -> DataFrame:
    """Return dense group members with their positions. The group id (``crowd``) is the group's lowest user id."""
    feature_hash = struct(
        *(
            bit_xor(xxhash64(lit(half), *_FEATURE_KEYS)).alias(half)
            for half in ("low", "high")
        )
    )
    profiles = (
        frequent_user_features.groupBy(*_POSITION_COLUMNS, "cell")
        .agg(feature_hash.alias("traits"), F.max("is_channel").alias("has_channel"))
        .filter("has_channel")
    )
    dense_groups = (
        profiles.groupBy("cell", "traits")
        .agg(F.min("user_id").alias("crowd"), count("*").alias("size"))
        .filter(col("size") >= min_group_size)
    )
    return salted_join(profiles, dense_groups, ["cell", "traits"]).select(
        *_POSITION_COLUMNS, "crowd"
    )


def _join_on_shared_features(users: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return nearby pairs with at least one feature in common, with the common feature count as ``shared``."""
    return (
        distance_join(
            users.drop("cell"), candidates.drop("cell"), RADIUS_KM, _FEATURE_KEYS
        )
        .groupBy(
            col("user_id_left").alias("user_id"),
            col("user_id_right").alias("candidate_id"),
        )
        .agg(F.min("distance_km").alias("distance_km"), count("*").alias("shared"))
    )


def _generate_dense_group_candidates(
    features: DataFrame,
    frequent_features: DataFrame,
    group_members: DataFrame,
    edges: DataFrame,
    top: int,
) -> DataFrame:
    """Pair each user with the nearest members of each nearby dense group and any who share a rare feature."""
    member_features = salted_join(
        features, group_members.select("user_id", "crowd"), ["user_id"]
    )
    representative_channels = member_features.filter("is_channel AND user_id = crowd")
    rare_features, group_channels = stage_concurrently(
        salted_join(
            member_features, frequent_features, frequent_features.columns, "left_anti"
        ).drop("crowd"),
        representative_channels.join(
            frequent_features, frequent_features.columns, "left_semi"
        ).select("cell", "trait", "crowd"),
    )
    probes = explode_to_neighbouring_cells(
        with_cartesian_coordinates(features.filter("is_channel").drop("cell")),
        _CELL_KM,
        _SEARCH_RADIUS_KM,
    )
    user_group_pairs = (
        salted_join(probes, group_channels, ["cell", "trait"])
        .select(*_POSITION_COLUMNS, "crowd")
        .distinct()
    )
    contact_counts = (
        salted_join(edges, group_members.selectExpr("user_id AS dst", "crowd"), ["dst"])
        .groupBy(col("src").alias("user_id"), "crowd")
        .count()
    )
    # Over-fetch neighbours so that ``top`` candidates remain after excluding the user and their contacts.
    knn_queries = user_group_pairs.join(
        contact_counts, ["user_id", "crowd"], "left"
    ).selectExpr(
        *_POSITION_COLUMNS, "crowd", f"{top + 1} + coalesce(count, 0) AS wanted"
    )
    return (
        find_nearest_in_groups(knn_queries, group_members, "crowd")
        .filter(col("distance_km") <= RADIUS_KM)
        .selectExpr("user_id", "site.user_id AS candidate_id", "distance_km")
        .union(_join_on_shared_features(features, rare_features).drop("shared"))
        .groupBy(*DIRECTED_PAIR_KEYS)
        .agg(F.min("distance_km").alias("distance_km"))
    )
