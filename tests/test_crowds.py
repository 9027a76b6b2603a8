"""Test that pair analytics on dense synthetic clusters match brute force and that candidate pairs scale linearly."""

import random
from collections import defaultdict
from datetime import timedelta

from tests.builders import (
    START_TIME,
    SYDNEY,
    day,
    make_events_df,
    make_df,
    haversine,
    make_subscription,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from waymark.analytics import rings
from waymark.analytics.candidates import generate_top_candidates
from waymark.analytics.recommendations import rank_recommendations
from waymark.operators.nearest import find_nearest_in_groups

POSITIONS_SCHEMA = "user_id string, lat double, lon double, timezone string"
MEMBERS_SCHEMA = "user_id string, channel_id string"


def generate_clustered_positions(
    rng: random.Random, num_users: int, stddev: float
) -> dict[str, tuple]:
    """Place a third of the users exactly at SYDNEY and distribute the rest normally around it."""
    return {
        str(n): (
            tuple(rng.gauss(degrees, stddev) for degrees in SYDNEY) if n % 3 else SYDNEY
        )
        for n in range(num_users)
    }


def make_positions_df(spark, positions: dict):
    return make_df(
        spark,
        [(user, *position, "UTC") for user, position in positions.items()],
        POSITIONS_SCHEMA,
    )


def test_ranking_in_dense_clusters_matches_brute_force(spark):
    rng = random.Random(1)
    positions = generate_clustered_positions(rng, 300, 0.006)
    channels = {
        user: {*rng.choice(["a", "a", "ab", "b", ""]), str(rng.randrange(150))}
        for user in positions
    }
    edges = [("0", user) for user in positions if rng.random() < 0.5] + [
        rng.sample([*positions], 2) for _ in range(250)
    ]
    edges = {tuple(sorted(edge)) for edge in edges if edge[0] != edge[1]}
    contacts = defaultdict(set)
    for src, dst in edges:
        contacts[src].add(dst)
        contacts[dst].add(src)
    expected = []
    for user, position in positions.items():
        scores = sorted(
            (
                -len(channels[user] & channels[other]),
                -len(contacts[user] & contacts[other]),
                haversine(position, other_position),
                other,
            )
            for other, other_position in positions.items()
            if other != user and other not in contacts[user]
        )
        top_candidates = [
            (other, -shared, -mutual, km)
            for shared, mutual, km, other in scores
            if shared and km <= 1
        ][:5]
        expected += [
            (user, rank, *candidate) for rank, candidate in enumerate(top_candidates, 1)
        ]

    members_df = make_df(
        spark,
        [(user, channel) for user in positions for channel in channels[user]],
        MEMBERS_SCHEMA,
    )
    contacts_df = make_df(spark, edges, "user_left string, user_right string")
    result_df = rank_recommendations(
        make_positions_df(spark, positions), members_df, contacts_df, crowd_size=10
    )
    assert_same_rows(collect_sorted_rows(result_df.drop("local_time")), expected)


def test_candidate_count_is_linear_for_cluster_sharing_channel_and_contact(spark):
    positions = generate_clustered_positions(random.Random(2), 4000, 0.00001)
    members_df = make_df(spark, [(user, "a") for user in positions], MEMBERS_SCHEMA)
    edges_df = make_df(
        spark,
        [edge for user in positions for edge in ((user, "hub"), ("hub", user))],
        "src string, dst string",
    )
    candidates_df = generate_top_candidates(
        make_positions_df(spark, positions), members_df, edges_df, top=5
    )
    assert 5 * len(positions) <= candidates_df.count() <= 12 * len(positions)


def test_finds_nearest_sites_when_group_is_partitioned_into_tiles(spark):
    positions = generate_clustered_positions(random.Random(3), 200, 0.01)
    sites_df = make_positions_df(spark, positions).selectExpr(
        "user_id", "lat", "lon", "int(user_id) % 2 AS team"
    )
    points_df = sites_df.selectExpr("*", "int(user_id) % 9 + 1 AS wanted")
    actual = set(
        collect_sorted_rows(
            find_nearest_in_groups(points_df, sites_df, "team", 30).selectExpr(
                "user_id", "site.user_id AS site"
            )
        )
    )
    for user, position in positions.items():
        ranked_sites = sorted(
            (haversine(position, positions[other]), other)
            for other in positions
            if (int(other) - int(user)) % 2 == 0
        )
        assert {
            (user, other) for _, other in ranked_sites[: int(user) % 9 + 1]
        } <= actual
    assert all((int(user) - int(other)) % 2 == 0 for user, other in actual)


def test_subscription_rings_match_hand_computed_values(spark):
    def make_subscriptions(user, channels, offset_seconds):
        return [
            make_subscription(
                user, channel, str(day(channel) + timedelta(seconds=offset_seconds))
            )
            for channel in channels
        ]

    events = [
        *make_subscriptions(9, [1, 2, 3, 4], 0) * 2,
        *make_subscriptions(10, [1, 2, 3], 60),
        *make_subscriptions(10, [1, 2, 3], -500),
        *make_subscriptions(11, [1, 2, 3], 120),
        # User 12 misses user 11's window by a microsecond; user 13 shares one channel too few with user 9.
        *make_subscriptions(12, [1, 2, 3], 180.000001),
        *make_subscriptions(13, [1, 4], 0),
        *make_subscriptions(13, [1, 4], 1),
    ]
    result_df = rings.detect_subscription_rings(make_events_df(spark, events))
    assert collect_sorted_rows(result_df) == [
        ("10", "10", 3, 2, 3),
        ("11", "10", 3, 1, 3),
        ("9", "10", 3, 1, 3),
    ]


def test_bursts_on_two_popular_channels_add_no_candidate_pairs(spark):
    events = [
        make_subscription(user, channel)
        for user in range(2000)
        for channel in (1, 2, 100 + user // 2)
    ]
    windows_df = rings.aggregate_subscription_windows(
        make_events_df(spark, events), 60_000_000, 3
    )
    assert rings.generate_candidate_pairs(windows_df, 60_000_000).count() == 1000
