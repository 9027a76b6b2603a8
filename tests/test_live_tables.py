"""Test incremental and streaming tables for per-batch correctness, idempotency and crash recovery."""

import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests import builders
from tests.builders import (
    DARWIN,
    PERTH,
    START_TIME,
    SYDNEY,
    day,
    make_events_df,
    message,
    make_reaction,
    make_subscription,
    make_cities_df,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.work import work_of
from waymark import catalog
from waymark.dataset import Dataset
from waymark.definitions import render_reference_sql
from waymark.operators import timeline
from waymark.plans import incremental
from waymark.session import run_concurrently
from waymark.sources.changelog import ChangeLog
from waymark.streaming import ingest, runner, traffic, users


def minute(offset: float) -> datetime:
    return START_TIME + timedelta(minutes=offset)


def collect_snapshots(live_table, batches, *columns) -> list:
    """Apply the batches in order and return the live table's rows after each one."""
    snapshots = []
    for batch_id, events in enumerate(batches):
        live_table.apply(make_events_df(live_table.spark, events), batch_id)
        snapshots.append(collect_sorted_rows(live_table.read(), *columns))
    return snapshots


def test_duplicate_batch_is_noop_and_unaffected_users_are_not_rewritten(
    spark, tmp_path
):
    live_table = incremental.UserMart(spark, str(tmp_path), make_cities_df(spark))
    first_batch = [
        message(1, place=(-33.0, 151.0), message_id=1),
        message(2),
        message(3),
    ]
    second_batch = [message(4, message_id=1), message(2, day(1), PERTH)]
    expected = [("2", 2), ("3", 1), ("4", 1)]
    assert collect_snapshots(
        live_table, [first_batch, second_batch, second_batch], "user_id", "act_city"
    )[1:] == [expected, expected]
    assert collect_sorted_rows(live_table.table.changes(1), "user_id", "sign") == [
        ("1", -1),
        ("2", -1),
        ("2", 1),
        ("4", 1),
    ]
    assert (
        live_table.table.changes(2).isEmpty()
        and live_table.messages.table.changes(2).isEmpty()
    )


def test_large_user_mart_batch_does_not_shuffle_messages_from_other_months(
    large_spark, tmp_path
):
    batch = [message(i % 10, day(100 + i / 100), PERTH) for i in range(2000)]

    def count_shuffled_rows(history_size: int) -> int:
        live_table = incremental.UserMart(
            large_spark, f"{tmp_path}/{history_size}", make_cities_df(large_spark)
        )
        history = [
            message(i % 10, day(90 * i / history_size)) for i in range(history_size)
        ]
        live_table.apply(make_events_df(large_spark, history), 0)
        with work_of(large_spark) as metrics:
            live_table.apply(make_events_df(large_spark, batch), 1)
        assert (
            collect_sorted_rows(
                live_table.read(), "act_city", "travel_count", "home_city_id"
            )
            == [(2, 2, 1)] * 10
        )
        return metrics["shuffleWriteRecords"]

    assert count_shuffled_rows(9000) == pytest.approx(count_shuffled_rows(900), abs=100)


def test_user_mart_is_exact_with_split_months_and_saturated_prefilter(
    large_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(timeline, "ROWS_PER_CUT", 2)
    monkeypatch.setattr("waymark.operators.sieve.SIEVE_WORDS", 2)
    event_rows = builders.generate_edge_case_events(
        random.Random(3), 3000, datetime(2024, 8, 20), 100, range(1, 2500), range(7, 20)
    )
    folder = builders.write_dataset(
        tmp_path / "data", event_rows, cities=builders.EDGE_CASE_CITIES
    )
    live_table = incremental.UserMart(
        large_spark, f"{tmp_path}/live", Dataset(large_spark, folder).cities
    )
    for batch_id, batch in enumerate(
        [event_rows[100::2], event_rows[101::2], event_rows[:100]]
    ):
        live_table.apply(make_events_df(large_spark, batch), batch_id)
    assert (
        not live_table.legs.read()
        .groupBy("user_id", "month")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    assert_matches_sql(live_table.read(), folder, render_reference_sql("user_mart"))


def test_user_mart_rejects_folder_with_daily_state(spark, tmp_path):
    (tmp_path / "user_days").mkdir()
    with pytest.raises(ValueError, match="new folder"):
        incremental.UserMart(spark, str(tmp_path), make_cities_df(spark)).apply(
            make_events_df(spark, [message(1)]), 0
        )


def test_rejects_skipping_incomplete_batch_and_mixing_batch_with_streaming(
    spark, tmp_path
):
    live_table = incremental.UserMart(spark, f"{tmp_path}/live", make_cities_df(spark))
    events = make_events_df(spark, [message(1)])
    live_table.messages.apply(events, 0)
    with pytest.raises(ValueError, match="delivery 0 .* unfinished"):
        live_table.apply(events, 1)
    live_table.apply(events, 0)
    assert collect_sorted_rows(live_table.read(), "user_id") == [("1",)]
    with pytest.raises(ValueError, match="no checkpoint"):
        runner.start(
            live_table, runner.read_event_stream(spark, f"{tmp_path}/landing*")
        )


def test_historical_counts_move_with_user_zone_and_empty_rows_are_deleted(
    spark, tmp_path
):
    batches = [
        [make_reaction(1)],
        [message(1, day(1))],
        [message(1, day(2), (-31.0, 116.0), message_id=1)],
        [message(2, day(2), DARWIN, message_id=1)],
    ]
    live_table = incremental.ZoneMart(spark, str(tmp_path), make_cities_df(spark))
    assert collect_snapshots(
        live_table, batches, "zone_id", "week_message", "week_reaction", "month_user"
    ) == [
        [],
        [(1, 1, 1, 1)],
        [(1, 1, 0, 1), (2, 1, 1, 0)],
        [(1, 1, 1, 1), (3, 1, 0, 1)],
    ]


def test_recommended_pairs_are_inserted_and_retracted(spark, tmp_path):
    batches = [
        [
            message(1),
            message(2),
            message(3),
            make_subscription(1, 5),
            make_subscription(2, 5),
        ],
        [make_subscription(3, 5)],
        [message(2, None, to=1), message(3, day(1), PERTH)],
        [message(3, day(2), SYDNEY)],
    ]
    live_table = incremental.FriendRecommendations(
        spark, str(tmp_path), make_cities_df(spark)
    )
    pairs = [
        ["".join(pair) for pair in snapshot]
        for snapshot in collect_snapshots(
            live_table, batches, "user_left", "user_right"
        )
    ]
    assert pairs == [["12"], ["12", "13", "23"], [], ["13", "23"]]


def test_late_event_merges_two_sessions(spark, tmp_path):
    batches = [
        [message(1, minute(0)), message(1, minute(60)), message(1, minute(90.1))],
        [make_reaction(1, minute(30))],
    ]
    before, after = collect_snapshots(
        users.UserSessions(spark, str(tmp_path)), batches, "messages", "reactions"
    )
    assert (before, after) == ([(1, 0)] * 3, [(1, 0), (2, 1)])


def test_messages_match_earliest_reply_when_events_arrive_out_of_order(spark, tmp_path):
    batches = [
        [message(2, minute(110), to=1)],
        [message(1, minute(offset), to=2) for offset in (49, 50, 110)],
        [message(2, minute(70), to=1)],
    ]
    snapshots = collect_snapshots(
        traffic.MessageReplies(spark, str(tmp_path)),
        batches,
        "sender",
        "sent_at",
        "reply_seconds",
    )
    reply_latencies = [
        [seconds for sender, _, seconds in snapshot if sender == "1"]
        for snapshot in snapshots
    ]
    assert reply_latencies == [[], [None, 3600, None], [1260, 1200, None]]


@pytest.mark.parametrize(
    ("layout", "size", "batches"),
    [([], 2**30, 3), (["load_date"], 2**30, 3), ([], 200, 6)],
)
def test_replay_stops_and_resumes_regardless_of_file_layout(
    spark, tmp_path, monkeypatch, layout, size, batches
):
    event_rows = [message(1, minute(20 * i), loaded=day(i).date()) for i in range(6)]
    make_events_df(spark, event_rows).coalesce(1).write.partitionBy(layout).parquet(
        f"{tmp_path}/log"
    )
    live_table = users.UserSessions(spark, f"{tmp_path}/live")
    monkeypatch.setattr(runner, "start", Mock(wraps=runner.start))
    runner.replay(spark, f"{tmp_path}/log", [live_table], bytes_per_delivery=size)
    assert (
        live_table.table.versions() == list(range(batches))
        and runner.start.call_count == batches
    )
    assert collect_sorted_rows(live_table.read()) == [
        ("1", minute(0), minute(100), 6, 0, 0)
    ]


def test_deduplicates_events_arriving_months_late_without_state_store(spark, tmp_path):
    tables = ingest.AcceptedEvents(spark, f"{tmp_path}/events"), traffic.ChannelTrends(
        spark, f"{tmp_path}/trends"
    )
    for batch_id, day_offset in enumerate([0, 100, 0]):
        builders.write_events(
            tmp_path / "landing" / f"{batch_id}.parquet",
            [make_subscription(1, 5, day(day_offset))],
        )
    runner.process_available_events(
        tables,
        runner.read_event_stream(spark, f"{tmp_path}/landing", max_files_per_batch=1),
    )
    assert collect_sorted_rows(tables[0].read(), "event_time") == [
        (day(0),),
        (day(100),),
    ]
    assert collect_sorted_rows(tables[1].read(), "subscribers") == [(1,)] * 14
    assert not list(tmp_path.glob("*/checkpoint/state"))


def count_scanned_rows(spark, action) -> int:
    """Run the action and return the number of rows read by its file scans."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    # A busy session quickly evicts skipped stages from the status store. They read no rows, so ignore them.
    stages = {
        stage
        for job in jobs
        if job
        for stage in job.stageIds
        if tracker.getStageInfo(stage)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def test_new_or_late_message_from_most_active_user_scans_few_rows(
    spark, data_root, tmp_path, record_property
):
    dataset = Dataset(spark, f"{data_root}/sf0.1")
    names = (
        "enriched_messages",
        "user_mart",
        "zone_mart",
        "friend_recommendations",
        "city_changes",
        "user_sessions",
    )
    tables = {
        name: catalog.open_live_table(spark, name, f"{tmp_path}/{name}", dataset.cities)
        for name in names
    }
    run_concurrently(
        spark,
        *(
            partial(live_table.apply, dataset.events, 0)
            for live_table in tables.values()
        ),
    )
    message_count = tables["enriched_messages"].read().count()
    for batch_id, sent_at in enumerate(
        [datetime(2025, 1, 7), datetime(2024, 6, 1, 12)], 1
    ):
        batch = make_events_df(
            spark, [message(417, sent_at, PERTH, to=1, message_id=-batch_id)]
        )
        rows_read = {
            name: count_scanned_rows(spark, partial(live_table.apply, batch, batch_id))
            for name, live_table in tables.items()
        }
        record_property(f"rows_read_{batch_id}", rows_read)
        assert 0 < max(rows_read.values()) < message_count / 10, rows_read


def test_all_streams_recover_from_mid_batch_crash(spark, tmp_path, monkeypatch):
    event_rows = builders.generate_edge_case_events(
        random.Random(2), 900, datetime(2024, 10, 20), 25, range(1, 900), range(7, 30)
    )
    folder = builders.write_dataset(
        tmp_path / "data", event_rows, cities=builders.EDGE_CASE_CITIES
    )
    cities = Dataset(spark, folder).cities
    tables = {
        name: catalog.open_live_table(spark, name, f"{tmp_path}/{name}", cities)
        for name in catalog.LIVE_TABLES
    }

    builders.write_events(tmp_path / "landing" / "0.parquet", event_rows[::2])
    stream = runner.read_event_stream(spark, f"{tmp_path}/landing")
    with monkeypatch.context() as patch:
        patch.setattr(runner, "COMPACT_EVERY_BATCHES", 1)
        runner.process_available_events(list(tables.values()), stream)

    def crash_after_commit(table, version, change, commit=ChangeLog.commit):
        commit(table, version, change)
        raise OSError("the process is gone")

    builders.write_events(tmp_path / "landing" / "1.parquet", event_rows[1::4])
    with monkeypatch.context() as patch:
        patch.setattr(ChangeLog, "commit", crash_after_commit)
        for query in [
            runner.start(live_table, stream) for live_table in tables.values()
        ]:
            with pytest.raises(StreamingQueryException, match="the process is gone"):
                query.awaitTermination()

    builders.write_events(tmp_path / "landing" / "2.parquet", event_rows[3::4])
    runner.process_available_events(list(tables.values()), stream)

    valid_count_sql = f"SELECT count(*) FROM ({render_reference_sql('typed_events')}) WHERE user_id IS NOT NULL AND event_time IS NOT NULL"
    quarantine_count_df = tables.pop("quarantined_events").read().groupBy().count()
    assert_matches_sql(
        quarantine_count_df,
        folder,
        f"SELECT {len(event_rows)} - ({valid_count_sql}) AS count",
    )
    for name, live_table in tables.items():
        assert (
            live_table.table.versions() == [0, 1, 2]
            and Path(live_table.folder, "checkpoint").exists()
        )
        assert_matches_sql(
            live_table.read(),
            folder,
            render_reference_sql(
                name.replace("friend_recommendations", "recommended_pairs")
            ),
        )
