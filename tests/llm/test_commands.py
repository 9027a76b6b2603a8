"""Tests for each CLI command on a small on-disk corpus. The texts, pages and embedded credential are synthetic."""

from collections import Counter

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_corpus, prose
from waymark.llm.commands import main
from waymark.llm.queries import VOCABULARY_FILE
from waymark.llm.sharding import load_slot_map
from waymark.llm.tokens import get_tokenizer_path

ROWS = [
    (1, prose(1), "web"),
    (2, prose(1).replace(" ", "  "), "web"),
    (3, prose(1).replace(" b", " B"), "web"),
    (4, "too short", "web"),
    (5, f"{prose(5)} password=q8Zr2LmX0vTk4 end", "code"),
    (6, f"{prose(6)}\nReleased under the MIT License.", "code"),
]


@pytest.fixture
def run(spark, tmp_path):
    make_corpus(spark, ROWS, 1).write.parquet(f"{tmp_path}/docs")

    def run_command(
        command: str, *options: str, source: str = f"{tmp_path}/docs"
    ) -> str:
        main(
            [command, "--input", source, "--output", f"{tmp_path}/{command}", *options]
        )
        return f"{tmp_path}/{command}"

    return run_command


@pytest.mark.parametrize(
    ("command", "dropped"),
    [("drop-low-quality", {4}), ("drop-copies", {2}), ("drop-near-copies", {2, 3})],
)
def test_filter_commands_write_remaining_rows_unchanged(spark, run, command, dropped):
    assert collect_sorted_rows(spark.read.parquet(run(command))) == [
        row for row in ROWS if row[0] not in dropped
    ]


def test_scan_licenses_and_redact_secrets(spark, run):
    licensed_df = spark.read.parquet(run("scan-licenses")).filter("terms IS NOT NULL")
    assert collect_sorted_rows(licensed_df, "doc_id", "licenses") == [(6, ("MIT",))]
    assert set(collect_sorted_rows(spark.read.parquet(run("redact-secrets")))) - set(
        ROWS
    ) == {(5, f"{prose(5)} [SECRET] end", "code")}


def test_commands_with_labels_or_weights_table(spark, run, tmp_path):
    table_path = f"{tmp_path}/more"
    spark.sql(
        "SELECT 1 AS doc_id, 0 AS toxic, 'code' AS source, 1 AS weight"
    ).write.parquet(table_path)
    assert (
        collect_sorted_rows(
            spark.read.parquet(run("drop-toxic", "--labels", table_path))
        )
        == ROWS
    )
    mixed_df = spark.read.parquet(
        run("mix", "--weights", table_path, "--budget", "9", "--max-epochs", "3")
    )
    assert Counter(collect_sorted_rows(mixed_df, "doc_id")) == {(5,): 3, (6,): 3}


def test_packing_and_sharding(spark, run, tmp_path):
    packed_df = spark.read.parquet(
        run(
            "pack",
            "--vocabulary",
            get_tokenizer_path(VOCABULARY_FILE),
            "--length",
            "64",
        )
    )
    sequences = collect_sorted_rows(packed_df, "length", "token_ids", "doc_ids")
    assert all(
        4 * length == len(token_bytes) <= 4 * 64 for length, token_bytes, _ in sequences
    )
    assert {doc_id for *_, doc_ids in sequences for doc_id in doc_ids} == {
        row[0] for row in ROWS
    }
    shards_df = spark.read.parquet(
        run("shard", "--shards", "2", "--slot-map", f"{tmp_path}/map")
    )
    assert collect_sorted_rows(shards_df, "doc_id", "text", "source") == ROWS and set(
        collect_sorted_rows(shards_df, "shard")
    ) == {(0,), (1,)}
    assert load_slot_map(spark, f"{tmp_path}/map").version == 1


def test_warc_round_trips_and_existing_output_is_not_overwritten(spark, run, tmp_path):
    pages = [
        (1, "<p>same</p>", "https://a.example"),
        (2, "<p>same</p>", "https://b.example"),
    ]
    make_corpus(spark, pages).toDF("page_id", "html", "url").write.parquet(
        f"{tmp_path}/pages"
    )
    warc_dir = run(
        "write-warc", "--captured-at", "2024-05-01T12:00", source=f"{tmp_path}/pages"
    )
    records_df = spark.read.parquet(run("read-warc", source=warc_dir))
    assert collect_sorted_rows(records_df, "target_uri", "payload") == [
        (url, html.encode()) for _, html, url in pages
    ]
    with pytest.raises(Exception, match="already exists"):
        run("read-warc", source=warc_dir)
