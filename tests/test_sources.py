from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, lit

from tests.builders import (
    EDGE_CASE_CITIES,
    day,
    make_events_df,
    make_df,
    message,
    write_events,
)
from tests.compare import sort_rows, collect_sorted_rows
from waymark.sources import files
from waymark.sources.changelog import (
    ADDED,
    ChangeLog,
    compute_signed_diff,
    on_days_of,
    with_sign,
)
from waymark.sources.cities import read_cities, read_city_text, write_city_text
from waymark.sources.events import read_events, typed_events
from waymark.sources.schemas import INT, RAW_PLACES, STRING, SchemaError, build_schema
from waymark.sources.scratch import (
    scratch_root,
    scratch_scope,
    stage,
    stage_concurrently,
)
from waymark.sources.snapshots import write_snapshot


def test_read_events_rejects_missing_or_mistyped_fields(spark, tmp_path):
    valid_path = write_events(tmp_path / "sound.parquet", [message(1)])
    invalid_df = read_events(spark, valid_path).withColumns(
        {"event": col("event").dropFields("datetime"), "lat": lit("x")}
    )
    invalid_df.write.parquet(f"{tmp_path}/faulty")
    with pytest.raises(
        SchemaError, match="lat is string, not double; event.datetime is missing"
    ):
        read_events(spark, [valid_path, f"{tmp_path}/faulty"])


def test_read_events_accepts_partitioned_log_with_string_ids_extra_fields_and_no_load_date(
    spark, tmp_path
):
    payload = (
        col("event")
        .withField("message_from", lit("anna"))
        .withField("tags", array(lit("x")))
    )
    events_df = (
        make_events_df(spark, [message(1)])
        .withColumn("event", payload)
        .drop("load_date")
    )
    events_df.write.partitionBy("event_type").parquet(f"{tmp_path}/log")
    flattened_df = typed_events(read_events(spark, f"{tmp_path}/log"))
    assert collect_sorted_rows(flattened_df, "event_type", "user_id") == [
        ("message", "anna")
    ]
    assert "load_date" not in flattened_df.columns


def test_read_cities_keeps_usable_rows_from_malformed_csv(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "id;city;lat;lng",
        "",
        '1;"Perth";-32,0;115,9;extra',
        'x;" A; B ";1.5;2',
        "1.5;;3;4",
    ]
    lines += ["4;Short;1", '5;"Open;1']
    (tmp_path / "cities.csv").write_text("\r\n".join(lines))
    assert collect_sorted_rows(read_cities(spark, f"{tmp_path}/cities.csv")) == [
        (None, None, 3.0, 4.0, "Australia/Sydney"),
        (None, " A; B ", 1.5, 2.0, "Australia/Sydney"),
        (1, "Perth", -32.0, 115.9, "Australia/Perth"),
    ]


def test_city_rows_round_trip_through_text_file(spark, tmp_path):
    rows = [
        *EDGE_CASE_CITIES,
        ("#8", "back\\slash\r", " 1 ", "2"),
        ("", '""', "\t", '"'),
        ("9", "a\r\nb", "1", "2"),
    ]
    write_city_text(make_df(spark, rows, RAW_PLACES), f"{tmp_path}/cities")
    assert collect_sorted_rows(
        read_city_text(spark, f"{tmp_path}/cities", verbatim=True)
    ) == sort_rows(rows)


def test_write_snapshot_overwrites_only_existing_snapshots(spark, tmp_path):
    write_snapshot(spark.range(5), f"{tmp_path}/table")
    assert collect_sorted_rows(write_snapshot(spark.range(1), f"{tmp_path}/table")) == [
        (0,)
    ]
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_snapshot(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_stage_writes_to_configured_checkpoint_dir(spark):
    staged_df = stage(spark.range(3))
    assert collect_sorted_rows(staged_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_paths = [
            path
            for df in stage_concurrently(spark.range(1), spark.range(2))
            for path in df.inputFiles()
        ]
    assert scoped_paths and not any(files.exists(spark, path) for path in scoped_paths)
    assert unscoped_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(cluster_session)


def test_large_table_is_filtered_to_batch_dates(large_spark):
    stored_df = make_df(
        large_spark,
        [(day(quarter_day / 4),) for quarter_day in range(40)],
        "time timestamp",
    )
    batch_df = make_df(
        large_spark,
        [(day(day_offset),) for day_offset in (2.1, 3.9, 7.5)],
        "time timestamp",
    )
    expected = [
        (day(quarter_day / 4),) for quarter_day in (*range(7, 17), *range(27, 33))
    ]
    assert (
        collect_sorted_rows(
            on_days_of(stored_df, batch_df, "time", margin_seconds=6 * 3600)
        )
        == expected
    )
    assert on_days_of(stored_df, batch_df.limit(0), "time").isEmpty()


class TestChangeLog:
    SCHEMA = build_schema(key=STRING, value=INT)

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = ChangeLog(spark, str(tmp_path), self.SCHEMA, ["key"])
        self.set_rows(table, 0, [(None, 0), ("a", 1), ("b", 2)])
        self.set_rows(table, 1, [(None, 9), ("a", 1), ("c", None)])
        return table

    def set_rows(self, table, version, rows):
        return table.commit(
            version,
            lambda stored_df: compute_signed_diff(
                stored_df, make_df(table.spark, rows, self.SCHEMA)
            ),
        )

    def test_stores_only_changes_and_reads_any_version(self, table):
        assert collect_sorted_rows(table.changes(1)) == [
            (None, 0, -1),
            (None, 9, 1),
            ("b", 2, -1),
            ("c", None, 1),
        ]
        assert collect_sorted_rows(table.read(before=0)) == []
        assert collect_sorted_rows(table.read(before=1)) == [
            (None, 0),
            ("a", 1),
            ("b", 2),
        ]
        assert collect_sorted_rows(table.report(1)) == [
            (None, 9, "updated"),
            ("a", 1, "unchanged"),
            ("b", 2, "deleted"),
            ("c", None, "inserted"),
        ]

    def test_commit_is_idempotent_and_rejects_out_of_order_versions(self, table):
        self.set_rows(table, 1, [])
        assert table.read().count() == 3
        self.set_rows(table, 5, [("b", 2)])
        with pytest.raises(ValueError, match="too late"):
            self.set_rows(table, 4, [])
        assert collect_sorted_rows(table.read()) == [("b", 2)]

    def test_partial_write_is_ignored_and_can_be_retried(self, table, spark):
        make_df(spark, [("half", 0)], self.SCHEMA).write.parquet(
            f"{table.path}/version=2/sign=1"
        )
        assert table.read().count() == 3
        table.commit(
            2, lambda _: with_sign(make_df(spark, [("d", 4)], self.SCHEMA), ADDED)
        )
        assert collect_sorted_rows(table.read(), "key") == [
            (None,),
            ("a",),
            ("c",),
            ("d",),
        ]

    def test_reads_start_from_compacted_snapshot(self, table):
        table.compact()
        self.set_rows(table, 2, [("a", 1), ("b", 3)])
        assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]
        assert not any("version=0" in path for path in table.read().inputFiles())
        assert table.read(before=1).count() == 3
