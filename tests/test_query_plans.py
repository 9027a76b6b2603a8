"""Test the physical plan properties that keep the core jobs efficient at scale."""

import re

import pytest

from waymark.analytics import deliveries, mobility, places
from waymark.dataset import Dataset
from waymark.marts import enrichment, friends, users, zones
from waymark.operators.nearest import find_nearest_sites
from waymark.sources.events import nullify_message_text


@pytest.fixture
def data(large_spark, awkward_dir):
    return Dataset(large_spark, awkward_dir)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_fields(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    ) - {"event", "event_type"}


def test_enrichment_uses_one_scan_one_shuffle_and_no_join(data, plan_of):
    plan = plan_of(data.messages)
    nodes = operators(plan)
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, 1) and not any(
        "Join" in node for node in nodes
    )
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")
    assert "EqualTo(event_type,message)" in plan
    assert get_scanned_fields(plan) == {
        "lat",
        "lon",
        "message_id",
        "message_from",
        "message_to",
        "datetime",
        "message_ts",
    }


def test_geocoding_needs_no_shuffle(data, plan_of):
    assert "Exchange" not in operators(
        plan_of(enrichment.enrich_messages(data.events, data.cities, dedupe=False))
    )


def test_graph_scans_are_pruned_to_two_payload_fields(data, plan_of):
    assert get_scanned_fields(plan_of(data.contacts)) == {"message_from", "message_to"}
    assert get_scanned_fields(plan_of(data.memberships)) == {
        "subscription_user",
        "subscription_channel",
    }


def test_nullified_message_text_is_pruned_from_scan(data, plan_of):
    assert get_scanned_fields(plan_of(data.events)) - get_scanned_fields(
        plan_of(nullify_message_text(data.events))
    ) == {"message"}


def test_marts_avoid_python_udfs_and_cross_joins(data, plan_of):
    messages_df = data.stored_messages
    events_df = data.events
    marts = (
        users.user_mart(messages_df),
        zones.zone_mart(messages_df, events_df),
        friends.recommend_friends(messages_df, events_df),
    )
    for mart_df in marts:
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop",
            " ".join(operators(plan_of(mart_df))),
        )


def test_nearest_neighbour_search_uses_only_equi_joins(data, plan_of):
    assert not re.search(
        "Cartesian|NestedLoop",
        plan_of(places.find_nearest_users(data.stored_positions)),
    )


@pytest.mark.parametrize(
    "build", [users.city_visits, users.travel_history, users.city_stays, mobility.hops]
)
def test_messages_are_not_partitioned_by_user_id_alone(data, plan_of, build):
    first_shuffle_keys = re.search(
        r"hashpartitioning\((.*?), \d+\)", plan_of(build(data.stored_messages))
    )[1]
    assert first_shuffle_keys.startswith("user_id") and "," in first_shuffle_keys


def test_multi_tile_search_uses_only_equi_joins(data, plan_of):
    points_df = data.stored_positions.select("user_id", "lat", "lon")
    plan = plan_of(
        find_nearest_sites(points_df, points_df, ["user_id"], sites_per_tile=4)
    )
    assert not re.search(r"Cartesian|NestedLoop|isnan\(x", plan)


def count_rows_per_shuffle(df) -> list[int]:
    """Run the query and return the row count of each shuffle. Adaptive query execution must be disabled."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for child_index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(child_index))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


def test_city_visits_shuffles_messages_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    messages_df = session.range(5000).selectExpr(
        *(
            "string(id % 10) AS user_id",
            "timestamp_seconds(id * 7200) AS event_time",
            "string(id) AS message_id",
        ),
        *("int(id DIV 500) AS city_id", "string(id DIV 500) AS city_name"),
    )
    *later_shuffle_rows, first_shuffle_rows = count_rows_per_shuffle(
        users.city_visits(messages_df)
    )
    assert first_shuffle_rows == 5000 and sum(later_shuffle_rows) < 500


def test_single_tile_points_are_not_shuffled_after_search(data):
    geocoded_df = places.find_nearest_locality(
        data.stored_messages, data.raw_localities
    )
    downstream_plan, search_node, _ = (
        geocoded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("FlatMapCoGroups")
    )
    assert search_node and "Exchange" not in downstream_plan


def test_message_text_is_prefiltered_before_shuffle(data):
    plan = (
        deliveries.message_id_conflicts(data.events)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    plan_above_text_scan = plan[: re.search(r"FileScan .*load_date", plan).start()]
    assert (
        "BroadcastHashJoin [word"
        in plan_above_text_scan.rpartition("Exchange hashpartitioning")[2]
    )
