"""Test batch job outputs and how the jobs handle interruptions, restarts and invalid input."""

import logging
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DARWIN,
    PERTH,
    RAW_CITY_ROWS,
    START_TIME,
    day,
    make_event,
    message,
    make_reaction,
    make_subscription,
    write_events,
)
from tests.compare import collect_sorted_rows
from tests.work import work_of
from waymark import cli
from waymark.marts import enrichment, zones
from waymark.plans import jobs, refresh, revisions, validation
from waymark.sources import schemas, snapshots
from waymark.sources.cities import read_cities

EVENTS = [
    message(1, day(2), message_id=9),
    message(2, day(2), message_id=10),
    message(3, day(1), PERTH, message_id=11),
    message(3, "n/a", message_id=12),
    make_subscription(1, 5),
    make_subscription(2, 5),
    make_reaction(3),
    make_event("ping", START_TIME),
]
EXPECTED_TOTALS = [(1, 2, 2, 2, 0, 6, 1), (2, 1, 1, 1, 0, 3, 0)]


@pytest.fixture
def events(tmp_path):
    write_events(tmp_path / "log" / "first.parquet", EVENTS)
    return f"{tmp_path}/log"


@pytest.fixture
def cities(tmp_path):
    (tmp_path / "cities.csv").write_text(
        "\n".join(["id;city;lat;lng", *map(";".join, RAW_CITY_ROWS)])
    )
    return f"{tmp_path}/cities.csv"


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def run(spark, events, cities, output):
    def run_refresh(run_time=START_TIME, **options):
        return refresh.refresh_marts(
            spark,
            events,
            cities,
            output,
            run_time=run_time,
            retry_delay_seconds=0,
            **options,
        )

    return run_refresh


def list_part_files(folder: str) -> list[Path]:
    return sorted(Path(folder).rglob("part-*.parquet"))


def test_enrichment_writes_in_time_order_and_logs_counts(
    spark, events, cities, output, caplog
):
    caplog.set_level(logging.INFO, "waymark")
    jobs.build_enriched(spark, events, cities, output)
    written_rows = [
        row
        for path in list_part_files(output)
        for row in pq.read_table(path).to_pylist()
    ]
    assert [row["message_id"] for row in written_rows] == ["11", "10", "9"]
    assert [row["timezone"] for row in written_rows] == [
        "Australia/Perth",
        "Australia/Sydney",
        "Australia/Sydney",
    ]
    assert "4 located messages, 1 of them without a readable time" in caplog.text


def test_enrichment_shuffles_message_text_once_and_deduplicates_ids(
    spark, cities, output, tmp_path
):
    # Use random hex digits as message text so compression does not mask the shuffle size.
    rng = random.Random(0)
    ids = [*range(1000), 3, 3, 4, None, None]
    event_rows = [
        message(
            1,
            day(rng.random()),
            (-33 - rng.random(), 151.0),
            message_id=message_id,
            message=rng.randbytes(1000).hex(),
        )
        for message_id in ids
    ]
    events = write_events(
        tmp_path / "texts.parquet", [*event_rows, message(1, "n/a", message_id=5)]
    )
    with work_of(spark) as metrics:
        actual = jobs.build_enriched(spark, events, cities, output)
    expected = enrichment.enrich_messages(
        spark.read.parquet(events), read_cities(spark, cities)
    )
    assert (
        collect_sorted_rows(actual) == collect_sorted_rows(expected)
        and actual.count() == 1001
    )
    assert 0 < metrics["shuffleWriteBytes"] < 1.5 * 2000 * len(event_rows)


def test_all_tables_are_empty_without_valid_cities(spark, run, cities, output, caplog):
    caplog.set_level(logging.INFO, "waymark")
    Path(cities).write_text("id;city;lat;lng\n")
    assert collect_sorted_rows(run()) == []
    expected_schemas = (
        schemas.ENRICHED,
        schemas.USER_MART,
        schemas.ZONE_MART,
        schemas.RECOMMENDATIONS,
    )
    for table, schema in zip((refresh.ENRICHED, *refresh.MARTS), expected_schemas):
        assert (
            spark.read.parquet(f"{output}/{table}").schema.simpleString()
            == schema.simpleString()
        )
    assert "4 located messages" in caplog.text


def test_restart_skips_completed_tables_and_new_run_overwrites_them(run, output):
    assert run(marts=[refresh.USER_MART]) is None
    initial_files = set(list_part_files(output))
    assert {path.parent.name for path in initial_files} == {
        refresh.ENRICHED,
        refresh.USER_MART,
    }
    assert collect_sorted_rows(run()) == EXPECTED_TOTALS
    assert initial_files < set(list_part_files(output))
    assert collect_sorted_rows(run(run_time=day(1))) == EXPECTED_TOTALS
    assert not initial_files & set(list_part_files(output))


def test_restart_rebuilds_tables_when_new_events_arrive(run, events):
    run(marts=[refresh.USER_MART])
    write_events(Path(events) / "second.parquet", [message(1, day(9), DARWIN)])
    assert collect_sorted_rows(
        run(), "zone_id", "current_users", "recommendations"
    ) == [(1, 1, 0), (2, 1, 0), (3, 1, 0)]


def test_failed_table_is_retried_at_most_twice(run, monkeypatch):
    outcomes = ["fail"] * 5 + ["succeed"]
    original_zone_mart = zones.zone_mart

    def flaky_zone_mart(*args):
        if outcomes.pop(0) == "fail":
            raise OSError("storage is away")
        return original_zone_mart(*args)

    monkeypatch.setattr(zones, "zone_mart", flaky_zone_mart)
    with pytest.raises(OSError, match="storage is away"):
        run()
    assert len(outcomes) == 3
    assert collect_sorted_rows(run()) == EXPECTED_TOTALS


def test_invalid_input_schema_fails_before_writing_output(spark, run, output, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/zones")
    with pytest.raises(schemas.SchemaError, match="timezone is missing"):
        run(timezones_path=f"{tmp_path}/zones")
    assert not Path(output).exists()


def test_validation_splits_events_without_modifying_rows(spark, events, output):
    for _ in range(2):
        counts = validation.validate_events(
            spark, events, f"{output}/ok", f"{output}/faulty"
        )
    assert collect_sorted_rows(counts, "status", "events") == [
        ("no_time", 1),
        ("ok", 6),
        ("unknown_type", 1),
    ]
    combined_df = spark.read.parquet(f"{output}/ok").unionByName(
        spark.read.parquet(f"{output}/faulty").drop("status")
    )
    assert spark.read.parquet(events).exceptAll(combined_df).isEmpty()


def test_rezoning_changes_only_the_city_columns(spark, events, cities, output):
    city_columns = ("city_id", "city_name", "timezone")
    before = collect_sorted_rows(
        jobs.build_enriched(spark, events, cities, output).drop(*city_columns)
    )
    revised_cities = read_cities(spark, cities).filter("city_id != 2")
    assert collect_sorted_rows(
        revisions.rezone_stored_messages(spark, output, revised_cities)
    ) == [(1, 1, 2, 2, 0), (2, 3, 1, 1, 1)]
    assert collect_sorted_rows(spark.read.parquet(output), *city_columns)[-1] == (
        3,
        "Darwin",
        "Australia/Darwin",
    )
    no_cities_report = revisions.rezone_stored_messages(
        spark, output, revised_cities.limit(0)
    )
    assert collect_sorted_rows(no_cities_report) == [
        (1, None, 2, 2, 2),
        (3, None, 1, 1, 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(output).drop(*city_columns)) == before


def test_failed_write_preserves_snapshot_and_rezoning_can_be_retried(
    spark, events, cities, output, monkeypatch
):
    before = collect_sorted_rows(jobs.build_enriched(spark, events, cities, output))
    revised_cities = read_cities(spark, cities).filter("city_id != 2")

    def fail_during_write(df, path):
        failing_df = df.selectExpr(
            "*",
            "assert_true(monotonically_increasing_id() < 1, 'disk is full') IS NULL AS ok",
        )
        return snapshots.write_snapshot(failing_df, path)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk is full"):
        patch.setattr(revisions, "write_snapshot", fail_during_write)
        revisions.rezone_stored_messages(spark, output, revised_cities)
    assert collect_sorted_rows(spark.read.parquet(output)) == before
    assert collect_sorted_rows(
        revisions.rezone_stored_messages(spark, output, revised_cities)
    ) == [(1, 1, 2, 2, 0), (2, 3, 1, 1, 1)]

    # Simulate a crash between the job's last two directory renames.
    Path(output).rename(Path(output).with_name("_output.next"))
    assert collect_sorted_rows(snapshots.read_enriched(spark, output), "city_id") == [
        (1,),
        (1,),
        (3,),
    ]


def test_cli_runs_jobs(spark, events, cities, output, awkward_dir, capsys):
    stream_args = f"--table user_sessions --folder {output}/live"
    upsert_args = (
        f"--table enriched_messages --folder {output}/upserts --cities {cities}"
    )
    for command in (
        f"enrich --events {events} --cities {cities} --output {output}/enriched",
        f"user-mart --enriched {output}/enriched --output {output}/users --min-days 1",
        f"zone-mart --events {events} --enriched {output}/enriched --output {output}/zones --by-year",
        f"recommend --events {events} --enriched {output}/enriched --output {output}/pairs --run-time 2024-01-01",
        f"stream {stream_args} --landing {events}",
        f"export {stream_args} --output {output}/sessions",
        f"apply {upsert_args} --events {events} --delivery 1",
        f"compact {upsert_args}",
        f"export {upsert_args} --output {output}/upserted",
        f"rezone --enriched {output}/upserted --cities {cities}",
        f"release --enriched {output}/enriched --output {output}/release --min-users 2",
        f"validate --events {events} --accepted {output}/accepted --quarantine {output}/quarantine",
        f"query --name message_audit --data {awkward_dir} --output {output}/audit",
        "list",
    ):
        cli.main(command.split())
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/users"), "home_city_id"
    ) == [(1,), (1,), (2,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/zones"), "year", "zone_id"
    ) == [(2024, 1), (2024, 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/pairs"), "user_left", "processed_dttm"
    ) == [("1", START_TIME)]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/release")) == [
        (1, day(2).date(), -2170, 9676, 2, 2)
    ]
    assert spark.read.parquet(f"{output}/sessions").count() == 6
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/upserted")
    ) == collect_sorted_rows(spark.read.parquet(f"{output}/enriched"))
    assert [
        spark.read.parquet(f"{output}/{name}").count()
        for name in ("accepted", "quarantine", "audit")
    ] == [6, 2, 1]
    assert "zone_mart_by_year" in capsys.readouterr().out
