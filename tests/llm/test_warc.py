"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, assert_matches_reference_sql
from waymark.llm import queries
from waymark.llm.warc import archived_pages, read_warc, resolve_revisits, write_warc
from waymark.llm.warc_files import GZIP_MAGIC, WarcReader, CorruptArchiveError

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def member(
    block: bytes, level: int = 6, fields: bytes = b"WARC-Type: resource"
) -> bytes:
    return gzip.compress(
        b"WARC/1.0\r\n%b\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (fields, len(block), block),
        level,
    )


def read_blocks_by_range(data: bytes, range_bytes: int, **options) -> list[bytes]:
    reader = WarcReader(pa.BufferReader(data), "test")
    return [
        record.block
        for start in range(0, len(data), range_bytes)
        for record in reader.records(start, start + range_bytes, **options)
    ]


@pytest.mark.parametrize("size", [97, 1000, 16_384, 65_536, 10**7])
def test_range_reads_return_each_record_once_and_ignore_false_boundaries(size):
    rng = random.Random(0)
    nested_archive = b"".join(member(rng.randbytes(2000)) for _ in range(50))
    blocks = [
        b"",
        GZIP_MAGIC * 50,
        gzip.compress(b"no archive"),
        nested_archive,
        rng.randbytes(70_000),
        member(b"inner"),
    ]
    blocks = [
        block
        for edge_case_block in blocks
        for block in (rng.randbytes(300), edge_case_block)
    ]
    assert (
        read_blocks_by_range(b"".join(member(block, level=0) for block in blocks), size)
        == blocks
    )


def test_range_can_start_at_any_byte_offset():
    blocks = [b"one", b"", b"three"]
    assert read_blocks_by_range(b"".join(map(member, blocks)), 1) == blocks


@pytest.mark.parametrize("size", [5000, 30_050, 10**7])
def test_corrupt_archive_raises_unless_skip_damaged_is_set(size):
    blocks = [random.Random(seed).randbytes(30_000) for seed in range(12)]
    intact = b"".join(map(member, blocks))
    overwritten = intact[:200_000] + b"??" + intact[200_002:]
    for corrupt_archive in (
        overwritten,
        intact[:-5],
        b"junk" + intact,
        gzip.compress(gzip.decompress(intact)),
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(corrupt_archive, size)
    recovered = read_blocks_by_range(overwritten, size, skip_damaged=True)
    assert (
        recovered[:4] == blocks[:4]
        and recovered[-5:] == blocks[7:]
        and len(set(recovered)) == len(recovered) < 12
    )


def test_parses_records_from_other_warc_writers(spark, tmp_path):
    fields = b"warc-type:response\r\nWARC-Date: 2024-05-01T12:00:00Z\r\nContent-Type: application/http;msgtype=response"
    (tmp_path / "a b.warc.gz").write_bytes(
        member(b"x\r\n\r\ny") + member(b"HTTP/2 404 No\r\n\r\n\xff\x00", 6, fields)
    )
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path), 40),
        "record_type",
        "date",
        "http_status",
        "payload",
        "refers_to",
    )
    assert actual == [
        ("resource", None, None, b"x\r\n\r\ny", None),
        ("response", NOON.replace(tzinfo=None), 404, b"\xff\x00", None),
    ]


def test_archived_pages_query_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        queries.archived_pages(spark, sample_dir), sample_dir, "archived_pages"
    )


def test_edge_case_pages_round_trip(odd_docs, tmp_path):
    crawl_dir = tmp_path / "crawl"
    pages_df = odd_docs.selectExpr(
        "*",
        "doc_id AS page_id",
        "text AS html",
        r"source || ' x\r\nWARC-Type: a' AS url",
    )
    write_warc(pages_df, str(crawl_dir), NOON, min_revisit_bytes=1, max_file_bytes=1500)
    (crawl_dir / ".part-000000-0000.warc.gz.lost.open").write_bytes(
        member(b"from a failed attempt")
    )
    records_df = read_warc(pages_df.sparkSession, str(crawl_dir), range_bytes=30_000)

    expected, first_id_by_payload = [], {}
    for page_id, html, _ in sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0])
    ):
        payload = (html or "").encode()
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        is_revisit = payload and payload in first_id_by_payload
        expected.append(
            (*metadata, "revisit", first_id_by_payload[payload], None)
            if is_revisit
            else (*metadata, "response", None, html or "")
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert collect_sorted_rows(archived_pages(records_df).drop("url")) == sort_rows(
        expected
    )

    headers = collect_sorted_rows(
        records_df, "record_id", "refers_to", "payload_digest", "target_uri"
    )
    digests = {record_id: digest for record_id, _, digest, _ in headers}
    assert len(digests) == len(EDGE_CASE_ROWS) and all(
        digests[refers_to] == digest for _, refers_to, digest, _ in headers if refers_to
    )
    assert {"about:blank", "web%20x%0D%0AWARC-Type:%20a"} < {row[3] for row in headers}
    archives = [
        gzip.decompress(path.read_bytes()) for path in crawl_dir.glob("part-*.warc.gz")
    ]
    assert len(archives) > 2 and sum(
        archive.count(b"WARC/1.1\r\n") for archive in archives
    ) == len(EDGE_CASE_ROWS)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(crawl_dir), NOON)


def test_revisit_payloads_resolve_across_files_and_are_null_when_unmatched(
    large_spark, tmp_path
):
    def make_record(
        record_type: bytes,
        record_id: bytes,
        block: bytes = b"",
        extra_fields: bytes = b"",
    ) -> bytes:
        return member(
            block,
            fields=b"WARC-Type: %b\r\nWARC-Record-ID: %b%b"
            % (record_type, record_id, extra_fields),
        )

    revisit_headers = {
        b"b": b"\r\nWARC-Refers-To: a",
        b"c": b"\r\nWARC-Refers-To: lost",
        b"d": b"",
    }
    (tmp_path / "1.warc.gz").write_bytes(
        make_record(b"resource", b"a", b"\xfffirst") + member(b"bare", fields=b"X: y")
    )
    (tmp_path / "2.warc.gz").write_bytes(make_record(b"resource", b"a", b"second"))
    (tmp_path / "3.warc.gz").write_bytes(
        b"".join(
            make_record(b"revisit", record_id, extra_fields=header)
            for record_id, header in revisit_headers.items()
        )
    )
    resolved_df = resolve_revisits(
        read_warc(large_spark, str(tmp_path)).selectExpr("*", "1 AS key", "2 AS record")
    )
    expected = [
        (None, b"bare"),
        ("a", b"second"),
        ("a", b"\xfffirst"),
        ("b", b"\xfffirst"),
        ("c", None),
        ("d", None),
    ]
    assert collect_sorted_rows(
        resolved_df, "record_id", "payload", "key", "record"
    ) == [(*row, 1, 2) for row in expected]


def test_duplicate_rows_are_written_as_revisits_with_unique_ids(spark, tmp_path):
    pages_df = spark.range(0, 3000, 1, 3).selectExpr(
        "7 AS page_id", "'https://a.example' AS url", "'<p>' AS html"
    )
    write_warc(pages_df, f"{tmp_path}/crawl", NOON)
    records = collect_sorted_rows(
        read_warc(spark, f"{tmp_path}/crawl"), "record_type", "record_id"
    )
    assert [record_type for record_type, _ in records] == ["response"] + [
        "revisit"
    ] * 2999
    assert len({record_id for _, record_id in records}) == 3000


def test_handles_empty_input(no_docs, tmp_path):
    write_warc(no_docs.toDF("page_id", "html", "url"), f"{tmp_path}/crawl", NOON)
    records_df = read_warc(no_docs.sparkSession, f"{tmp_path}/crawl")
    assert (
        archived_pages(records_df).isEmpty() and resolve_revisits(records_df).isEmpty()
    )
