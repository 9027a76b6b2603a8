"""Test the reports against hand-computed results on a small synthetic event log, without their reference SQL."""

import math
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from unittest.mock import Mock

import pytest

from tests import builders
from tests.builders import (
    DARWIN,
    PERTH,
    SYDNEY,
    day,
    make_df,
    haversine,
    message,
    make_reaction,
    make_subscription,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from waymark.analytics.recommendations import recommendation_funnel
from waymark.catalog import QUERIES
from waymark.operators import pair_counts, proximity, skew


def date_at(day_offset: int) -> date:
    return day(day_offset).date()


def chord_length_km(arc_km: float) -> float:
    return 2 * 6371 * math.sin(arc_km / 2 / 6371)


HOUR = timedelta(hours=1)
JAN = date_at(0)
FEB = date_at(31)
# User 1 lives in Sydney (1) and takes a trip via Perth (2) and Darwin (3). User 2 moves to Perth. User 3 joins late.
EVENTS = [
    *(message(1, day(day_offset)) for day_offset in (*range(27), 33)),
    message(1, day(31), PERTH, to=2, message_id=5),
    message(1, day(31) + HOUR, DARWIN, message_id=6),
    make_subscription(1, 5, day(33) + HOUR),
    message(2, day(0) + HOUR / 12, to=1),
    make_subscription(2, 5, day(0) + HOUR),
    *[make_reaction(2, day(30))] * 5,
    message(2, day(32), PERTH),
    message(3, day(33) + HOUR, message_id=7, message="hello", loaded=date_at(33)),
    message(3, day(33) + HOUR, message_id=7, message="Hello", loaded=date_at(35)),
    make_subscription(3, 5, day(33) + HOUR),
]
WEST = haversine(SYDNEY, PERTH)
NORTH = haversine(PERTH, DARWIN)
BACK = haversine(DARWIN, SYDNEY)
GYRATION_RADIUS_KM = (
    math.sqrt(
        28 * chord_length_km(WEST) ** 2
        + chord_length_km(NORTH) ** 2
        + 28 * chord_length_km(BACK) ** 2
    )
    / 30
)
EXPECTED = {
    "message_id_conflicts": [("7", 2, 2, 1, date_at(33), date_at(35))],
    "late_arrivals": [
        (date_at(33), "message", 1, 0, 1, 0, 0),
        (date_at(35), "message", 1, 1, 1, 2, 2),
    ],
    "home_city_history": [("1", date_at(26), None, 1)],
    "city_flows": [
        (FEB, 1, 2, 2, 2, 432_000),
        (FEB, 2, 3, 1, 1, 3600),
        (FEB, 3, 1, 1, 1, 169_200),
    ],
    "travel_routes": [
        (("Sydney", "Perth"), 2, 2, 2),
        (("Perth", "Darwin"), 2, 1, 1),
        (("Darwin", "Sydney"), 2, 1, 1),
        (("Sydney", "Perth", "Darwin"), 3, 1, 1),
        (("Perth", "Darwin", "Sydney"), 3, 1, 1),
        (("Sydney", "Perth", "Darwin", "Sydney"), 4, 1, 1),
    ],
    "user_trips": [("1", 1, 1, day(26), day(31), day(31) + HOUR, day(33), 2, 2)],
    "user_mobility": [
        ("1", 30, 3, WEST + NORTH + BACK, WEST, GYRATION_RADIUS_KM),
        ("2", 2, 2, WEST, WEST, chord_length_km(WEST) / 2),
        ("3", 1, 1, 0.0, 0.0, 0.0),
    ],
    "impossible_travel": [("1", "6", "5", day(31) + HOUR, NORTH, 3600)],
    "zone_activity_as_of": [
        (JAN, "reaction", 1, 5, 5),
        (JAN, "subscription", 1, 1, 1),
        (FEB, "subscription", 1, 2, 0),
    ],
    "zone_active_users": [
        *((1, date_at(day_offset), 2, 2, 2) for day_offset in (0, 33)),
        *(
            (1, date_at(day_offset), 1, 2 if day_offset < 7 else 1, 2)
            for day_offset in range(1, 27)
        ),
        *(
            (2, date_at(day_offset), 1, user_count, user_count)
            for day_offset, user_count in ((0, 1), (30, 1), (31, 2), (32, 2))
        ),
        (3, date_at(31), 1, 1, 1),
    ],
    "zone_local_hours": [
        (1, 1, 11, 5, 2, 5 / 30),
        *(
            (1, weekday, 11, message_count, 1, message_count / 30)
            for weekday, message_count in enumerate((4, 4, 4, 4, 5, 3), 2)
        ),
        (1, 6, 12, 1, 1, 1 / 30),
        *((2, weekday, 8, 1, 1, 0.5) for weekday in (4, 5)),
        (3, 4, 10, 1, 1, 1.0),
    ],
    "zone_visitors": [
        (1, JAN, 1, 0, 1, None),
        (1, FEB, 1, 0, 1, None),
        (2, FEB, 0, 1, 1, 1),
        (3, FEB, 0, 1, 0, 1),
    ],
    "zone_daily_population": [
        *((1, date_at(day_offset), 2, 0, 0) for day_offset in range(1, 31)),
        *[
            (1, date_at(0), 2, 2, 0),
            (1, date_at(31), 1, 0, 1),
            (1, date_at(32), 0, 0, 1),
            (1, date_at(33), 2, 2, 0),
        ],
        *[(2, date_at(32), 1, 1, 0), (2, date_at(33), 1, 0, 0)],
        *[
            (3, date_at(31), 1, 1, 0),
            (3, date_at(32), 1, 0, 0),
            (3, date_at(33), 0, 0, 1),
        ],
    ],
    "zone_activity_spikes": [(2, "reaction", date_at(30), 5, 0)],
    "registration_cohorts": [
        (1, JAN, 0, 2, 2, 1.0),
        (1, JAN, 1, 2, 2, 1.0),
        (1, FEB, 0, 1, 1, 1.0),
    ],
    "zone_top_channels": [(1, 1, "5", 2, 2 / 3), (2, 1, "5", 1, 1 / 3)],
    "zone_message_flows": [(1, 1, 1, 1, 1), (2, 1, 1, 1, 1)],
    "user_encounters": [("1", "2", 1, 1, day(0), day(0))],
    "density_tiles": [
        *[(1, -34, 151, 30, 3), (8, -272, 1209, 30, 3), (64, -2170, 9676, 30, 3)],
        *[(1, -32, 115, 2, 2), (8, -256, 927, 2, 2), (64, -2048, 7417, 2, 2)],
        *[(1, -13, 130, 1, 1), (8, -100, 1046, 1, 1), (64, -800, 8371, 1, 1)],
    ],
    "ranked_friend_recommendations": [
        (user, 1, candidate, 1, 0, 0.0, datetime(2025, 1, 6, 14))
        for user, candidate in ("13", "31")
    ],
    "recommendation_funnel": [
        row
        for radius in (250, 500, 1000, 2000)
        for row in ((1, radius, 2, 1, 1, 1), (2, radius, 1, 0, 0, 0))
    ],
    "location_data_release": [(0, None, None, None, 33, 3)],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    folder = builders.write_dataset(tmp_path_factory.mktemp("by-hand"), EVENTS)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: collect_sorted_rows(query(spark, folder)), QUERIES[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(reports, name):
    assert_same_rows(reports[name].result(), EXPECTED[name])


def test_funnel_counts_dense_cluster_without_materializing_pairs(spark, monkeypatch):
    num_users, rng = 20_000, random.Random(0)
    dense_cluster = [
        (str(user), 1, *(degrees + rng.uniform(0, 0.0005) for degrees in SYDNEY))
        for user in range(num_users)
    ]
    positions_df = make_df(
        spark, dense_cluster, "user_id string, zone_id int, lat double, lon double"
    )
    contacts_df = make_df(spark, [("1", "2")], "user_left string, user_right string")
    join_spy = Mock(wraps=skew.block_join)
    for module in (proximity, pair_counts):
        monkeypatch.setattr(module, "block_join", join_spy)
    funnel_df = recommendation_funnel(
        positions_df,
        positions_df.selectExpr("user_id", "'5' AS channel_id"),
        contacts_df,
        [250],
    )
    num_pairs = math.comb(num_users, 2)
    assert collect_sorted_rows(funnel_df) == [
        (1, 250, num_users, num_pairs, num_pairs, num_pairs - 1)
    ]
    assert (
        0
        < sum(skew.block_join(*call.args).count() for call in join_spy.call_args_list)
        < num_users
    )
