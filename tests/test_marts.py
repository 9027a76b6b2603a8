"""Test the business rules of the four data products with handcrafted events."""

import math
from datetime import date, datetime

from tests.builders import (
    DARWIN,
    PERTH,
    START_TIME,
    SYDNEY,
    day,
    make_enriched_messages,
    make_events_df,
    message,
    make_reaction,
    make_subscription,
)
from tests.compare import collect_sorted_rows
from waymark.marts import enrichment, friends, users, zones


def make_daily_messages(user: int, location, days) -> list[dict]:
    return [message(user, day(offset), location) for offset in days]


def test_deduplication_keeps_version_nearest_a_city_and_treats_null_ids_as_equal(spark):
    event_rows = [
        message(1, place=(-33.0, 151.0), message_id=7),
        message(2, place=PERTH, message_id=7),
        *(message(sender, message_id=None) for sender in (9, 10, 11)),
        message(3, "junk", message_id=8),
        message(4, place=(None, 151.0), message_id=9),
        message(None, message_id=10),
        message(5, place=(math.nan, 0.0), message_id=11),
    ]
    assert collect_sorted_rows(
        make_enriched_messages(spark, event_rows),
        "message_id",
        "user_id",
        "city_name",
        "timezone",
    ) == [
        (None, "10", "Sydney", "Australia/Sydney"),
        ("11", "5", "Sydney", "Australia/Sydney"),
        ("7", "2", "Perth", "Australia/Perth"),
    ]
    assert make_enriched_messages(spark, event_rows, dedupe=False).count() == 6
    assert enrichment.audit_messages(
        make_events_df(spark, event_rows)
    ).first().asDict() == {
        "raw_messages": 9,
        "located": 7,
        "untimed": 1,
        "without_id": 3,
        "merged": 3,
        "enriched": 3,
    }


def test_current_city_and_travel_history(spark):
    event_rows = [
        message(1, day(i / 48), location)
        for i, location in enumerate([SYDNEY, SYDNEY, SYDNEY, PERTH, SYDNEY])
    ]
    event_rows += [
        message(2, place=DARWIN, message_id=9),
        message(2, place=PERTH, message_id=10),
    ]
    assert collect_sorted_rows(
        users.user_mart(make_enriched_messages(spark, event_rows))
    ) == [
        (
            "1",
            1,
            "Sydney",
            datetime(2024, 1, 1, 13),
            3,
            ("Sydney", "Perth", "Sydney"),
            None,
            None,
        ),
        (
            "2",
            3,
            "Darwin",
            datetime(2024, 1, 1, 9, 30),
            2,
            ("Perth", "Darwin"),
            None,
            None,
        ),
    ]


def test_home_city_rules(spark):
    (
        below_threshold,
        at_threshold,
        alternate_days,
        interrupted,
        left_on_last_day,
        arrived_on_first_day,
        moved,
    ) = range(1, 8)
    event_rows = [
        *make_daily_messages(below_threshold, SYDNEY, range(26)),
        *make_daily_messages(at_threshold, SYDNEY, range(27)),
        *make_daily_messages(alternate_days, SYDNEY, range(0, 54, 2)),
        *make_daily_messages(interrupted, SYDNEY, [*range(14), *range(15, 29)]),
        *make_daily_messages(interrupted, PERTH, [14]),
        *make_daily_messages(left_on_last_day, SYDNEY, range(27)),
        *make_daily_messages(left_on_last_day, PERTH, [26.5]),
        *make_daily_messages(arrived_on_first_day, SYDNEY, [0]),
        *make_daily_messages(arrived_on_first_day, PERTH, [0.5, *range(1, 27)]),
        *make_daily_messages(moved, SYDNEY, range(40)),
        *make_daily_messages(moved, PERTH, range(40, 67)),
    ]
    messages = make_enriched_messages(spark, event_rows)

    def get_home_cities(**options):
        return {
            int(row.user_id): row.home_city_name
            for row in users.infer_home_city(messages, **options).collect()
        }

    expected_without_gaps = {
        at_threshold: "Sydney",
        arrived_on_first_day: "Perth",
        moved: "Perth",
    }
    assert get_home_cities(max_gap_days=1) == expected_without_gaps
    assert get_home_cities() == expected_without_gaps | {alternate_days: "Sydney"}
    stays = users.city_stays(messages).filter(f"user_id = '{left_on_last_day}'")
    assert collect_sorted_rows(
        stays, "run_no", "city_id", "active_days", "end_day"
    ) == [
        (0, 1, 26, date(2024, 1, 26)),
        (1, 1, 1, date(2024, 1, 27)),
        (1, 2, 1, date(2024, 1, 27)),
    ]


def test_reactions_use_latest_message_zone_and_only_first_messages_count_as_registrations(
    spark,
):
    event_rows = [
        message(1, day(0)),
        make_reaction(1, day(1), place=DARWIN),
        message(1, day(7), PERTH),
    ]
    event_rows += [
        make_subscription(1, None, day(8)),
        make_subscription(1, None, day(8)),
        make_reaction("01"),
        make_reaction(2),
    ]
    assert collect_sorted_rows(
        zones.zone_mart(
            make_enriched_messages(spark, event_rows), make_events_df(spark, event_rows)
        )
    ) == [
        (1, 1, 1, 1, 0, 0, 1, 1, 0, 0, 1),
        (1, 1, 2, 0, 1, 0, 0, 1, 1, 2, 0),
        (1, 2, 2, 1, 0, 2, 0, 1, 1, 2, 0),
    ]


def test_zone_mart_aggregates_across_years_unless_grouped_by_year(spark):
    dates = [(2021, 5, 12), (2022, 5, 11), (2022, 5, 31), (2022, 6, 1), (2022, 1, 1)]
    event_rows = [message(1, datetime(*date_parts)) for date_parts in dates]
    messages = make_enriched_messages(spark, event_rows)
    events = make_events_df(spark, event_rows)
    combined_rows = collect_sorted_rows(
        zones.zone_mart(messages, events),
        "month",
        "week",
        "week_message",
        "month_message",
    )
    assert combined_rows == [(1, 52, 1, 1), (5, 19, 2, 3), (5, 22, 1, 3), (6, 22, 1, 1)]
    by_year_df = zones.zone_mart(messages, events, by_year=True)
    assert collect_sorted_rows(
        by_year_df, "year", "month", "week_year", "week", "month_message"
    ) == [
        (2021, 5, 2021, 19, 1),
        (2022, 1, 2021, 52, 1),
        (2022, 5, 2022, 19, 2),
        (2022, 5, 2022, 22, 2),
        (2022, 6, 2022, 22, 1),
    ]


def test_recommendations_require_shared_channel_proximity_and_no_prior_contact(spark):
    event_rows = [message(user, place=PERTH) for user in (9, 10, 11, 12)] + [
        message(13, place=(-32.01, 115.9))
    ]
    event_rows += [
        make_subscription(user, channel, None)
        for user in (9, 10)
        for channel in (1, 2, 3)
    ]
    event_rows += [
        make_subscription(11, 4),
        make_subscription(12, 4),
        make_subscription(13, 1),
        make_subscription(14, 1),
    ]
    event_rows += [message(12, None, (None, None), to=11)]
    messages = make_enriched_messages(spark, event_rows)
    events = make_events_df(spark, event_rows)

    def get_recommendations(**options):
        return collect_sorted_rows(
            friends.recommend_friends(messages, events, run_time=START_TIME, **options)
        )

    assert get_recommendations() == [
        ("10", "9", START_TIME, 2, datetime(2024, 1, 1, 11))
    ]
    assert get_recommendations(timezone=None) == [
        ("10", "9", START_TIME, 2, datetime(2024, 1, 1, 8))
    ]
    assert [row[:2] for row in get_recommendations(radius_km=2)] == [
        ("10", "13"),
        ("10", "9"),
        ("13", "9"),
    ]
