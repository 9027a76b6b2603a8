"""Test the ranking, skew join and timeline operators against plain Python reference implementations."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.builders import START_TIME, make_df
from tests.compare import sort_rows, collect_sorted_rows
from waymark.operators import timeline
from waymark.operators.ranking import (
    cumulative_histogram,
    with_global_rank,
    percentile_of,
)
from waymark.operators.sieve import sieve
from waymark.operators.skew import SaltedTable, block_join, salt_join_sides, salted_join
from waymark.operators.timeline import (
    as_of_join,
    number_runs,
    summarise_runs,
    with_previous,
)

TIMELINE_SCHEMA = "key string, time timestamp, id int, value int"


def generate_timeline_rows(seed: int, size: int = 500) -> list[tuple]:
    """Generate sorted rows for one hot key and several sparse keys.

    The rows cover dense, single-row and empty hours, and include tied timestamps.
    """
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "c", "d"]
    hours = [int(rng.expovariate(0.15)) for _ in range(size)]
    times = [
        START_TIME + timedelta(hours=hour, minutes=rng.choice([0, 0, 30, 59]))
        for hour in hours
    ]
    return sorted(
        (rng.choice(keys), time, row_id, rng.choice([1, 1, 1, 2, None]))
        for row_id, time in enumerate(times)
    )


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.fixture(params=["whole hours", "cut bursts"])
def session(request, spark, large_spark, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_CUT", 3)
    return spark if request.param == "whole hours" else large_spark


def test_same_timestamp_burst_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_CUT", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    burst_df = session.range(30_000).selectExpr(
        "'bot' AS key", "TIMESTAMP '2024-01-01 00:00:00' AS time", "id"
    )
    result_df = with_previous(burst_df, "key", ["time", "id"], ["id"]).filter(
        "previous.id = id - 1"
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            result_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 29_999 and max(partition_sizes) < 7_500


@pytest.mark.parametrize("depth", [1, 3])
def test_with_previous_lags_across_slice_boundaries(session, depth):
    rows = generate_timeline_rows(depth)
    expected = [
        (
            *row,
            *(
                history[index - lag][2:] if index >= lag else None
                for lag in range(1, depth + 1)
            ),
        )
        for history in group_by_key(rows)
        for index, row in enumerate(history)
    ]
    result_df = with_previous(
        make_df(session, rows, TIMELINE_SCHEMA),
        "key",
        ["time", "id"],
        ["id", "value"],
        depth,
    )
    assert collect_sorted_rows(result_df) == expected


def test_number_runs_continues_across_slice_boundaries(session):
    rows, expected = generate_timeline_rows(4), []
    for history in group_by_key(rows):
        run_number, previous = 0, None
        for row in history:
            is_run_start = previous is None or previous != row[3:]
            run_number += is_run_start
            expected.append((*row, previous, is_run_start, run_number))
            previous = row[3:]
    history = make_df(session, rows, TIMELINE_SCHEMA)
    result_df = number_runs(
        history,
        "key",
        ["time", "id"],
        ["value"],
        lambda prev, curr: ~prev.eqNullSafe(curr),
    )
    assert collect_sorted_rows(result_df) == expected


def test_summarise_runs_merges_partial_runs(session):
    rows = generate_timeline_rows(7) + [
        ("old", START_TIME + timedelta(days=400 * n), -n, n // 2) for n in range(3)
    ]
    expected = []
    for history in group_by_key(rows):
        runs = [
            [row[1:] for row in run]
            for _, run in groupby(history, key=lambda row: row[3])
        ]
        expected += [
            (history[0][0], run_number, len(run), run[0], run[-1])
            for run_number, run in enumerate(runs, 1)
        ]

    def is_run_start(previous, current):
        return previous.isNull() | ~previous["value"].eqNullSafe(current["value"])

    assert (
        collect_sorted_rows(
            summarise_runs(
                make_df(session, rows, TIMELINE_SCHEMA),
                "key",
                ["time", "id"],
                ["value"],
                is_run_start,
            )
        )
        == expected
    )


def test_as_of_join_matches_latest_fact_at_or_before_probe_time(session):
    facts = generate_timeline_rows(5, size=60)
    probes = [row[:2] for row in generate_timeline_rows(6)] + [
        ("unknown", START_TIME),
        ("hot", START_TIME - timedelta(microseconds=1)),
    ]
    expected = [
        (
            key,
            time,
            max(
                (fact[1:] for fact in facts if fact[0] == key and fact[1] <= time),
                default=None,
            ),
        )
        for key, time in probes
    ]
    result_df = as_of_join(
        make_df(session, probes, "key string, time timestamp"),
        make_df(session, facts, TIMELINE_SCHEMA),
        "key",
        ["time", "id"],
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


@pytest.fixture
def skewed(large_spark):
    rows = [("hot", n % 150) for n in range(300)] + [
        ("cold", 1),
        ("lone", 2),
        (None, 3),
        (None, 3),
    ]
    return make_df(large_spark, rows, "key string, n int")


@pytest.fixture
def lookup(large_spark):
    rows = [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)]
    return make_df(large_spark, rows, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, how):
    result_df = salted_join(skewed, lookup, ["key"], how, rows_per_block=1)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )


def test_block_join_and_salted_table_match_plain_join(skewed, lookup):
    expected = collect_sorted_rows(skewed.join(lookup, "key"))
    assert (
        collect_sorted_rows(
            block_join(skewed, lookup, ["key"], rows_per_block=20), "key", "n", "value"
        )
        == expected
    )
    assert (
        collect_sorted_rows(SaltedTable(skewed, "key", rows_per_block=20).join(lookup))
        == expected
    )


def test_only_hot_keys_are_salted_and_replicated(skewed, lookup):
    salted_df, replicated_df = salt_join_sides(
        skewed, lookup, ["key"], rows_per_block=30
    )
    assert (
        max(
            size
            for *_, size in collect_sorted_rows(
                salted_df.groupBy("key", "_block").count()
            )
        )
        < 60
    )
    assert dict(collect_sorted_rows(replicated_df.groupBy("key").count())) == {
        "hot": 20,
        "cold": 1,
        "unused": 1,
        None: 1,
    }


def test_percentiles_use_nearest_rank_method(spark):
    rows = [("even", value) for value in (4, 1, 3, 2)] + [
        ("many", value // 2) for value in range(100)
    ]
    histogram_df = cumulative_histogram(
        make_df(spark, rows, "key string, value int"), ["key"], "value"
    )
    result_df = histogram_df.groupBy("key").agg(
        percentile_of("value", 50), percentile_of("value", 95)
    )
    assert collect_sorted_rows(result_df) == [("even", 2, 4), ("many", 24, 47)]


def test_global_rank_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_sorted_rows(with_global_rank(session.range(500), [desc("id")])) == [
        (n, 500 - n) for n in range(500)
    ]


def test_sieve_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(30_000).toDF("key")
    candidate_keys, rejected_keys = (
        {key for (key,) in collect_sorted_rows(split_df)}
        for split_df in sieve(df, df.filter("key % 3 = 0"))
    )
    assert (
        candidate_keys >= set(range(0, 30_000, 3))
        and len(candidate_keys) < 10_010
        and candidate_keys ^ rejected_keys == set(range(30_000))
    )
