"""Splittable reader and deduplicating writer for web archives (WARC 1.1, one gzip member per record).

A gzip stream can't be split at arbitrary offsets, but concatenated members can. Each task scans its byte range for the
gzip magic bytes, validates candidates by decompressing them, and reads the records that start within the range. One
large archive is therefore read with the same parallelism as many small ones.

Headers are built and parsed in Spark. Tasks open files through Arrow, which supports local and mounted directories, S3,
GCS and Azure, as well as HDFS if ``libhdfs`` is installed.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    get,
    length,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
)

from waymark.llm.batches import BYTES_PER_CHUNK, use_small_batches
from waymark.llm.rows import row_key, replicate_rows
from waymark.llm.text import let, text_or_empty
from waymark.llm.warc_files import (
    BLANK_LINE,
    WarcReader,
    gzip_member,
    resolve_filesystem,
)
from waymark.operators.ranking import first_per_key
from waymark.operators.sieve import sieve
from waymark.operators.skew import salted_join
from waymark.session import get_max_partition_bytes
from waymark.sources import files
from waymark.sources.scratch import stage

MAX_FILE_BYTES = 1 << 30
COMPRESSION_LEVEL = 6
REVISITS_PER_BLOCK = 2000
# Standard profile URI for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_FIELD = "WARC-Refers-To-Page-ID"

_RAW_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | {"warc_header": pa.string(), "http_header": pa.string(), "payload": pa.binary()}
)


def header_field(header: str, name: str) -> Column:
    """Extract a field's first value from the ``warc_header`` or ``http_header`` column, or null if it is missing."""
    return get(regexp_extract_all(header, lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)"), 1), 0)


def payload_digest(payload: Column) -> Column:
    """Compute the Base32-encoded SHA-1 digest used in web archives. Every 10 hex digits map to 8 Base32 characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
            for pos in (1, 11, 21, 31)
        )
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(sha1(payload), hex_to_base32)


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int | None = None,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the ``*.gz`` archives at ``path`` (a file, directory or glob) into one row per record.

    The columns are ``file``, the gzip member's ``offset`` and ``length``, ``record_type``, ``record_id``,
    ``target_uri``, ``date``, ``refers_to``, the declared ``payload_digest``, ``http_status``, ``warc_header``,
    ``http_header`` and ``payload``. Missing fields are null. The payload is the undecoded block after any HTTP header.

    ``range_bytes`` defaults to the session's split size and does not affect the result. A corrupt or truncated file
    fails the job. With ``skip_damaged``, reading resumes after the corrupt bytes; records up to 64 KiB before them may
    also be lost. A directory with no archives returns an empty DataFrame.
    """
    range_bytes = range_bytes or get_max_partition_bytes(spark)
    archives = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.gz")
        .filter("length > 0")
    )
    ranges = archives.select(
        "path", expr(f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start")
    )
    total_bytes, file_count = archives.selectExpr(
        "coalesce(sum(length), 0)", "count(*)"
    ).first()
    num_partitions = max(
        -(-total_bytes // range_bytes),
        min(file_count, spark.sparkContext.defaultParallelism),
        1,
    )
    records = ranges.repartitionByRange(num_partitions, "path", "start").mapInArrow(
        partial(_read_ranges, range_bytes=range_bytes, skip_damaged=skip_damaged),
        "file string, `offset` long, length long, warc_header string, http_header string, payload binary",
    )
    warc_field = partial(header_field, "warc_header")
    return records.select(
        *("file", "offset", "length"),
        warc_field("WARC-Type").alias("record_type"),
        warc_field("WARC-Record-ID").alias("record_id"),
        warc_field("WARC-Target-URI").alias("target_uri"),
        warc_field("WARC-Date").try_cast("timestamp").alias("date"),
        warc_field("WARC-Refers-To").alias("refers_to"),
        warc_field("WARC-Payload-Digest").alias("payload_digest"),
        regexp_extract("http_header", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        *("warc_header", "http_header", "payload"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the ``payload`` of each revisit in the ``read_warc`` output from the record it references.

    The payload is null if the reference is missing or has no match in ``records``. For duplicate record ids, the first
    by file and offset is used. ``records`` is scanned three times; only potentially referenced payloads are shuffled.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit)
    revisits = stage(
        records.filter(is_revisit).selectExpr("struct(*) AS record", "refers_to AS key")
    )
    referenced = sieve(
        non_revisits.selectExpr("record_id AS key", "file", "`offset`", "payload"),
        revisits,
    )[0]
    payloads = stage(
        first_per_key(referenced, ["key"], ["file", "offset"]).select("key", "payload")
    )
    joined = salted_join(revisits, payloads, ["key"], "left", REVISITS_PER_BLOCK)
    resolved = joined.select(
        col("record").withField("payload", col("payload")).alias("record")
    )
    return non_revisits.union(resolved.select("record.*"))


def archived_pages(records: DataFrame) -> DataFrame:
    """Extract pages from records written by ``write_warc``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the page that
    holds a revisit's payload), ``url`` and ``html``. For responses, size and digest are recomputed from the payload.
    For revisits, they are taken from the headers and ``html`` is null.
    """
    is_response = col("record_type") == "response"
    declared_bytes = header_field("http_header", "Content-Length").try_cast("long")
    declared_digest = substring_index("payload_digest", ":", -1)
    return records.filter(col("record_type").isin("response", "revisit")).select(
        header_field("warc_header", PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, payload_digest(col("payload")))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        header_field("warc_header", ORIGINAL_PAGE_FIELD)
        .try_cast("long")
        .alias("refers_to"),
        col("target_uri").alias("url"),
        when(is_response, col("payload").cast("string")).alias("html"),
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = MAX_FILE_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response and the rest, including duplicate rows, as revisits. A null id sorts last and is omitted from the header.
    Null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``. Other columns are
    ignored. Empty input produces a directory with no archives.

    Tasks write hidden temporary files, and only files from attempts that Spark accepted are committed by renaming, so
    retries and speculative execution never duplicate records. The ``_SUCCESS`` marker is written last.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    use_small_batches(spark)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = _build_records(pages, date, min_revisit_bytes)
    output_dir = files.ensure_directory(spark, folder)
    write_partition = partial(
        _write_files, folder=output_dir, max_file_bytes=max_file_bytes, level=level
    )
    manifest = stage(records.mapInArrow(write_partition, "draft string, name string"))
    manifest.mapInArrow(
        partial(_commit_files, folder=output_dir), manifest.schema
    ).write.format("noop").mode("append").save()
    files.touch(spark, f"{folder}/_SUCCESS")


def _build_records(pages: DataFrame, date: str, min_revisit_bytes: int) -> DataFrame:
    """Build each page's uncompressed ``record``. Deduplication and revisit records use digests instead of payloads."""
    pages = pages.select(
        col("page_id").cast("long"),
        _escaped_uri().alias("uri"),
        text_or_empty("html").alias("html"),
    )
    key = row_key("page_id", ("uri", "html"))
    payload_metadata = {
        "digest": payload_digest(col("html")),
        "bytes": octet_length("html"),
    }
    # SHA-1 collisions can be crafted, so require a second hash to match as well.
    fingerprint = struct("digest", "bytes", xxhash64("html").alias("check"))
    hashed_pages = pages.withColumns(payload_metadata).withColumns(
        {"key": key, "content": fingerprint}
    )
    index = stage(
        hashed_pages.select(
            "page_id",
            "uri",
            "key",
            "content",
            monotonically_increasing_id().alias("row"),
        )
    )
    originals = (
        index.filter(col("content.bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            expr(
                "min(struct(page_id IS NULL AS no_id, page_id, uri, row)) AS original"
            ),
            F.count("*").alias("rows"),
        )
        .filter("rows > 1")
    )
    with_originals = salted_join(
        index, stage(originals.drop("rows")), ["content"], "left"
    ).select("*", "content.*")
    is_revisit = expr("coalesce(row != original.row, false)")

    responses = replicate_rows(
        pages, key, with_originals.select("key", (~is_revisit).alias("copies"))
    ).withColumns(payload_metadata)
    response = _serialize_record(
        "response", _record_id(date, "page_id", "uri"), date, {}, col("html")
    )
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(date, "original.page_id", "original.uri"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": lit(date),
        ORIGINAL_PAGE_FIELD: col("original.page_id"),
    }
    # The row id gives duplicate rows distinct record ids without a shuffle to number them.
    revisit = _serialize_record(
        "revisit",
        _record_id(date, "page_id", "uri", "row"),
        date,
        revisit_fields,
        lit(""),
    )
    return responses.select(response).union(
        with_originals.filter(is_revisit).select(revisit)
    )


def _escaped_uri() -> Column:
    """Percent-encode whitespace in the URL that would break a header line."""
    uri = coalesce(nullif(col("url"), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _record_id(date: str, *key_columns: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without joining to that record."""
    name_hash = md5(concat_ws(" ", lit(date), "digest", *key_columns))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(
    record_type: str,
    record_id: Column,
    date: str,
    extra_fields: dict[str, Column],
    payload: Column,
) -> Column:
    http_header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        "bytes",
    )
    fields = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": record_id,
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        PAGE_ID_FIELD: col("page_id"),
        **extra_fields,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(payload),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    separator = lit("\r\n\r\n")
    return (
        concat(warc_header, separator, http_header, payload, separator)
        .cast("binary")
        .alias("record")
    )


def _write_files(
    batches, folder: str, max_file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    members = (
        gzip_member(record.as_buffer(), level)
        for batch in batches
        for record in batch["record"]
    )
    for file_index, first_member in zip(count(), members):
        final_name = (
            f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        temp_name = f".{final_name}.{uuid.uuid4().hex}.open"
        with filesystem.open_output_stream(
            f"{root}/{temp_name}", compression=None, buffer_size=1 << 20
        ) as file:
            for member in chain([first_member], members):
                file.write(member)
                if file.tell() >= max_file_bytes:
                    break
        yield pa.record_batch({"draft": [temp_name], "name": [final_name]})


def _commit_files(batches, folder: str) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    for batch in batches:
        for file in batch.to_pylist():
            if not filesystem.get_file_info(f"{root}/{file['name']}").is_file:
                filesystem.move(f"{root}/{file['draft']}", f"{root}/{file['name']}")
        yield batch


def _read_ranges(
    batches, range_bytes: int, skip_damaged: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path, start = split["path"], split["start"]
        filesystem, fs_path = resolve_filesystem(path)
        with filesystem.open_input_file(fs_path) as file:
            for offset, end, header, block in WarcReader(file, path).records(
                start, start + range_bytes, skip_damaged
            ):
                rows.append(
                    (
                        path,
                        offset,
                        end - offset,
                        header.decode(errors="replace"),
                        *_split_http(header, block),
                    )
                )
                buffered_bytes += len(header) + len(block)
                if buffered_bytes >= BYTES_PER_CHUNK:
                    yield pa.record_batch([*zip(*rows)], _RAW_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch([*zip(*rows)], _RAW_RECORD_SCHEMA)


def _split_http(header: bytes, block: bytes) -> tuple[str | None, bytes]:
    if b"\ncontent-type:application/http" not in header.lower().replace(b" ", b""):
        return None, block
    http_header, _, payload = block.partition(BLANK_LINE)
    return http_header.decode("latin-1"), payload
