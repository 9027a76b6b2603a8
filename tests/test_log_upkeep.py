"""Test raw event log archiving and user erasure on synthetic events, including failure recovery and idempotency."""

from datetime import date
from functools import partial
from unittest.mock import patch

import pytest

from tests.builders import (
    day,
    make_event,
    make_events_df,
    message,
    make_reaction,
    make_subscription,
    write_dataset,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.work import work_of
from waymark import cli
from waymark.plans import erasure, queries, refresh
from waymark.plans.archive import EventArchive
from waymark.sources import files
from waymark.sources.schemas import DATED_EVENTS, SchemaError

FIRST_LOAD = date(2024, 1, 2)
SECOND_LOAD = date(2024, 1, 9)
INITIAL_EVENTS = [
    *[message(1, day(0), loaded=FIRST_LOAD)] * 2,
    make_reaction(2, day(1), loaded=FIRST_LOAD),
    {**make_event("ping", day(0), loaded=FIRST_LOAD), "event": None},
]
INCREMENTAL_EVENTS = [
    message(1, day(0), loaded=SECOND_LOAD),
    make_subscription(3, 5, "n/a"),
]


class SimulatedFailure(Exception):
    pass


def test_archive_handles_failures_and_retries_without_rewriting_other_partitions(
    spark, tmp_path
):
    archive = EventArchive(spark, str(tmp_path))
    incremental_df = make_events_df(spark, INCREMENTAL_EVENTS)

    def assert_archive_equals(events):
        assert_same_rows(
            collect_sorted_rows(archive.read(), *DATED_EVENTS.names),
            collect_sorted_rows(make_events_df(spark, events)),
        )

    def run_with_failure(action):
        with patch.object(files, "touch", side_effect=SimulatedFailure), pytest.raises(
            SimulatedFailure
        ):
            action()

    archive.add(make_events_df(spark, INITIAL_EVENTS))
    reaction_files = archive.read("kind = 'reaction'").inputFiles()
    run_with_failure(lambda: archive.add(incremental_df))
    assert_archive_equals(INITIAL_EVENTS)
    archive.add(incremental_df)
    archive.add(incremental_df)
    run_with_failure(archive.compact)
    assert len(archive.read("event_day = '2024-01-01'").inputFiles()) == 2
    archive.compact()
    assert_archive_equals(INITIAL_EVENTS + INCREMENTAL_EVENTS)
    assert len(archive.read("event_day = '2024-01-01'").inputFiles()) == 1
    assert archive.read("kind = 'reaction'").inputFiles() == reaction_files
    with pytest.raises(SchemaError):
        archive.add(incremental_df.selectExpr("*", "1 AS extra"))


def test_erasure_matches_exact_ids_in_any_actor_field_and_is_idempotent(large_spark):
    retained_rows = [
        make_reaction("07", day(9)),
        message(8, day(5)),
        message(9, "n/a"),
        {**make_event(None, None), "event": None},
    ] * 2
    erased_rows = [
        message(7, day(4)),
        make_reaction(8, day(9), message_from=7),
        make_event("ping", day(9), subscription_user="7"),
    ]
    make_direct_message = partial(message, 8, day(1), message_id=1)
    events = make_events_df(
        large_spark, [*retained_rows, *erased_rows, make_direct_message(to=7)]
    )
    dormant_users = erasure.find_dormant_users(events, day(5))
    assert collect_sorted_rows(dormant_users) == [("7",)]
    expected = make_events_df(
        large_spark, [*retained_rows, make_direct_message(to=None)]
    )
    for input_df in (events, expected):
        assert_same_rows(
            collect_sorted_rows(erasure.remove_users(input_df, dormant_users)),
            collect_sorted_rows(expected),
        )


def test_erasure_does_not_shuffle_unaffected_rows(large_spark):
    retained_rows = [message(user, day(9), to=user + 1) for user in range(10, 2010)]
    events = make_events_df(large_spark, [*retained_rows, message(7, day(0))])
    with work_of(large_spark) as metrics:
        actual = collect_sorted_rows(
            erasure.remove_users(events, large_spark.sql("SELECT '7' AS user_id"))
        )
    assert_same_rows(
        actual, collect_sorted_rows(make_events_df(large_spark, retained_rows))
    )
    assert 0 < metrics["shuffleWriteRecords"] < len(retained_rows) / 10


def test_interrupted_erasure_resumes_and_retains_only_new_version(spark, tmp_path):
    events = [
        message(7, day(0)),
        message(8, day(300)),
        make_subscription(7, 1),
        make_subscription(8, 1),
    ]
    scratch_dir = tmp_path / "scratch"
    original_erase = erasure.erase_dormant

    def fail_then_resume(*args, **kwargs):
        with patch.object(
            refresh, "refresh_marts", side_effect=SimulatedFailure
        ), pytest.raises(SimulatedFailure):
            original_erase(*args, **kwargs)
        with pytest.raises(FileExistsError):
            original_erase(*args, **kwargs | {"silent_since": day(400)})
        return original_erase(*args, **kwargs)

    with (
        patch("waymark.sources.scratch.scratch_root", return_value=str(scratch_dir)),
        patch.object(erasure, "erase_dormant", fail_then_resume),
    ):
        report = queries.erase_dormant_users(
            spark, write_dataset(tmp_path / "data", events)
        )
    assert collect_sorted_rows(report) == [
        ("enrich_messages", 2, 1, 1),
        ("friend_recommendations", 1, 0, 0),
        ("geo_events", 4, 2, 2),
        ("user_mart", 2, 1, 1),
        # The January row is retained, but now counts only user 8's subscription.
        ("zone_mart", 2, 2, 1),
    ]
    (log_path,) = scratch_dir.rglob(erasure.LOG)
    assert collect_sorted_rows(
        spark.read.parquet(str(log_path.parent / erasure.ERASED_USERS))
    ) == [("7",)]
    assert all(
        log_path.parent in path.parents for path in scratch_dir.rglob("*.parquet")
    )


def test_cli_erases_users_and_archives_remaining_events(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data", [message(7, day(0)), message(8, day(300), to=7)]
    )
    common_args = f"--events {data_dir}/geo_events.parquet --cities {data_dir}/cities.parquet --run-time 2025-01-06T03:00"
    for command in (
        f"refresh {common_args} --output-dir {tmp_path}/marts",
        f"erase {common_args} --tables {tmp_path}/marts --output-dir {tmp_path}/erased --silent-since 2024-07-06",
        f"archive --events {tmp_path}/erased/geo_events --archive {tmp_path}/archive",
    ):
        cli.main(command.split())
    archived_df = EventArchive(spark, f"{tmp_path}/archive").read()
    assert collect_sorted_rows(
        archived_df, "event_day", "event.message_from", "event.message_to"
    ) == [(day(300).date(), 8, None)]
