"""Compare approximate aggregations with exact results."""

import pytest

from tests.compare import collect_sorted_rows, fetch_sql_rows
from waymark.analytics import estimates, queries


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return f"{data_root}/sf0.01" if request.param == "sample" else awkward_dir


def assert_estimates_close(
    actual: list[tuple], exact: list[tuple], rel_tol: float, abs_tol: float
) -> None:
    """Assert that the last column is within tolerance and all other columns match exactly."""
    assert len(actual) == len(exact) > 0
    expected = pytest.approx(
        {row[:-1]: row[-1] for row in exact}, rel=rel_tol, abs=abs_tol
    )
    assert {row[:-1]: row[-1] for row in actual} == expected


def test_zone_users(spark, folder):
    exact = fetch_sql_rows(
        folder,
        """SELECT ['zone_month', 'zone', 'month', 'all'][1 + grouping(zone_id, month)], zone_id, month,
                  count(*), count(DISTINCT user_id)
           FROM (SELECT *, date_trunc('month', event_time)::DATE AS month FROM {activity_log} WHERE zone_id IS NOT NULL)
           GROUP BY CUBE (zone_id, month)""",
    )
    assert_estimates_close(
        collect_sorted_rows(queries.zone_user_estimates(spark, folder)), exact, 0.05, 1
    )


def test_channel_peers(spark, folder):
    exact = fetch_sql_rows(
        folder,
        """SELECT a.user_id, count(DISTINCT channel_id), count(DISTINCT b.user_id) - 1
           FROM {channel_memberships} a JOIN {channel_memberships} b USING (channel_id) GROUP BY ALL""",
    )
    assert_estimates_close(
        collect_sorted_rows(queries.channel_peers(spark, folder)), exact, 0.1, 2
    )


def test_zone_overlap(spark, folder):
    exact = fetch_sql_rows(
        folder,
        """WITH zones AS (SELECT city_id, list(DISTINCT user_id) AS users FROM {enriched_messages} GROUP BY ALL)
           SELECT a.city_id, b.city_id, len(list_intersect(a.users, b.users))
           FROM zones a JOIN zones b ON a.city_id < b.city_id""",
    )
    assert_estimates_close(
        collect_sorted_rows(queries.zone_overlap(spark, folder)), exact, 0.1, 1
    )


def test_city_distance_quantiles(spark, folder):
    sql = "SELECT city_id, list(distance_km) FROM {geocode_events} WHERE city_id IS NOT NULL GROUP BY ALL"
    distances = dict(fetch_sql_rows(folder, sql))
    actual = collect_sorted_rows(queries.city_distance_quantiles(spark, folder))
    assert [row[0] for row in actual] == sorted(distances)
    for city_id, event_count, *quantiles, max_distance in actual:
        assert (event_count, max_distance) == (
            len(distances[city_id]),
            pytest.approx(max(distances[city_id])),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(km < value * (1 - 1e-6) for km in distances[city_id])
                <= (probability + 0.002) * event_count
            )
            assert (
                sum(km <= value * (1 + 1e-6) for km in distances[city_id])
                >= (probability - 0.002) * event_count
            )


def test_sketches_stay_accurate_beyond_their_capacity(spark):
    """Check accuracy with 300,000 users: all in group 1, every third in group 2, every twentieth in group 3."""
    members_df = spark.range(300_000).selectExpr(
        "string(id) AS user_id",
        "explode(array_compact(array(1, IF(id % 3 = 0, 2, NULL), IF(id % 20 = 0, 3, NULL))))",
    )
    overlap_df = estimates.estimate_zone_overlap(members_df.toDF("user_id", "city_id"))
    assert_estimates_close(
        collect_sorted_rows(overlap_df),
        [(1, 2, 100_000), (1, 3, 15_000), (2, 3, 5_000)],
        0.1,
        0,
    )

    daily_df = members_df.toDF("user_id", "zone_id").selectExpr(
        "*", "DATE '2024-01-01' + pmod(hash(*), 9) AS day", "1 AS events"
    )
    totals_df = estimates.roll_up_zone_users(
        estimates.build_zone_day_summaries(daily_df)
    ).filter("month_start IS NULL")
    assert_estimates_close(
        collect_sorted_rows(totals_df, "zone_id", "users"),
        [(None, 3e5), (1, 3e5), (2, 1e5), (3, 15e3)],
        0.05,
        0,
    )
