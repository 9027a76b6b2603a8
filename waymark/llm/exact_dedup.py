"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into a run. In every round, ``fan_in`` adjacent tree nodes shuffle and merge their
runs, keeping one entry per text. A plain tree merge would end in a single task, so each round also splits the digest
space into ``fan_in`` times as many range partitions (lanes). All levels therefore have the same parallelism, and no
task holds more than about one run. Even a text with a billion duplicates takes only one entry per run.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    when,
    xxhash64,
)

from waymark.llm.batches import from_bytes, to_bytes
from waymark.llm.rows import row_key, replicate_rows
from waymark.llm.text import collapse_whitespace, text_or_empty
from waymark.operators.sieve import sieve
from waymark.operators.skew import hint_hash_join, salted_join
from waymark.sources.scratch import stage

FAN_IN = 16
ENTRIES_PER_RUN = 500_000

# A signature is a text's SHA-256 followed by its length and an independent 64-bit hash, which verify merge matches.
_DIGEST_BYTES, _SIGNATURE_BYTES = 32, 44
# Big-endian fields and a flipped id sign bit let entries sort bytewise: by signature, then by ascending id.
_ENTRY_DTYPE = np.dtype(
    [
        ("signature", f"S{_SIGNATURE_BYTES}"),
        ("no_id", "?"),
        ("id", ">i8"),
        ("row", ">i8"),
        ("count", ">i8"),
    ]
)
_SIGN_BIT = np.int64(-(2**63))
_RUNS_SCHEMA = "node long, lane long, entries binary"
_SURVIVORS_SCHEMA = "signature binary, keep_id long, keep_row long, group_size long"


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same signature."""


def exact_duplicates(
    docs: DataFrame,
    fan_in: int = FAN_IN,
    entries_per_run: int = ENTRIES_PER_RUN,
    compare_texts: bool = True,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they match after collapsing consecutive whitespace to one space; ``text_sha256`` is the
    digest of the normalized text. Null text is treated as empty. Exactly one row per group is kept: the one with the
    smallest id (nulls last), with ties broken by input order. Other columns are ignored; empty input gives no rows.

    With ``compare_texts``, the texts in each group are then compared byte for byte, and ``DigestCollisionError``
    is raised if they differ. This costs a second scan; without it no text is ever shuffled.
    """
    return _mark_duplicates(docs, fan_in, entries_per_run, compare_texts).drop("key")


def drop_exact_duplicates(
    docs: DataFrame,
    fan_in: int = FAN_IN,
    entries_per_run: int = ENTRIES_PER_RUN,
    compare_texts: bool = True,
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` marks as kept, with all columns unchanged."""
    marked_df = _mark_duplicates(docs, fan_in, entries_per_run, compare_texts)
    return replicate_rows(
        docs, row_key(), marked_df.select("key", col("kept").alias("copies"))
    )


def _mark_duplicates(
    docs: DataFrame, fan_in: int, entries_per_run: int, compare_texts: bool
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    signatures = stage(
        _with_signature(texts).select(
            "key", "signature", monotonically_increasing_id().alias("row")
        )
    )
    survivors = stage(
        _tree_merge(
            signatures.select("signature", "key.id", "row"), fan_in, entries_per_run
        )
    )
    if compare_texts:
        _check_digest_collisions(
            texts, salted_join(signatures, survivors, ["signature"], "left_semi")
        )
    is_unique = col("group_size").isNull()
    return salted_join(signatures, survivors, ["signature"], "left").select(
        col("key.id").alias("doc_id"),
        when(is_unique, col("key.id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("keep_row"))).alias("kept"),
        lower(F.hex(substring("signature", 1, _DIGEST_BYTES))).alias("text_sha256"),
        "key",
    )


def _signature(text: Column) -> Column:
    return unhex(
        format_string(
            "%s%08x%016x", sha2(text, 256), octet_length(text), xxhash64(text)
        )
    )


def _with_signature(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", collapse_whitespace(col("text"))).withColumn(
        "signature", _signature(col("text"))
    )


def _check_digest_collisions(texts: DataFrame, group_members: DataFrame) -> None:
    """Raise if distinct texts share a signature. Map-side deduplication keeps the shuffle small for huge groups."""
    keys = stage(group_members.select("key").distinct())
    duplicates = sieve(texts, keys)[0].join(hint_hash_join(keys), "key", "left_semi")
    distinct_counts = (
        _with_signature(duplicates)
        .select("signature", "text")
        .distinct()
        .groupBy("signature")
        .count()
    )
    if collision := distinct_counts.filter("count > 1").first():
        raise DigestCollisionError(
            f"{collision['count']} different texts have the signature {collision['signature'].hex()}"
        )


def plan_merge_rounds(runs: int, fan_in: int) -> list[int]:
    """Return the fan-in of each round. A ``fan_in`` of 2 gives a binomial tree; larger values merge several levels."""
    rounds = []
    while runs > fan_in:
        rounds.append(fan_in)
        runs = -(-runs // fan_in)
    return [*rounds, runs]


def _tree_merge(entries: DataFrame, fan_in: int, entries_per_run: int) -> DataFrame:
    """Return the surviving row and the group size for each signature that occurs more than once."""
    entries = entries.withColumn("node", spark_partition_id())
    max_node_id, max_node_size = (
        entries.groupBy("node").count().agg(F.max("node"), F.max("count")).first()
    )
    num_nodes = (max_node_id or 0) + 1
    first_fan_in, *remaining_fan_ins = plan_merge_rounds(num_nodes, fan_in)
    lanes = first_fan_in * -(-(max_node_size or 1) // entries_per_run)
    # The modulo keeps node ids in range if this scan has more partitions than the one above.
    runs = entries.withColumn("node", col("node") % num_nodes).mapInArrow(
        partial(
            _build_initial_runs,
            ways=first_fan_in,
            lanes=lanes,
            entries_per_run=entries_per_run,
        ),
        _RUNS_SCHEMA,
    )
    for ways in remaining_fan_ins:
        lanes *= ways
        runs = runs.groupBy("node", "lane").applyInArrow(
            _make_merge_round(ways, lanes), _RUNS_SCHEMA
        )
    return runs.groupBy("lane").applyInArrow(_merge_final_round, _SURVIVORS_SCHEMA)


def _merge_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge into one sorted run, keeping the first entry per signature. NumPy's stable sort exploits presorted runs."""
    entries = np.concatenate([run.view(f"S{_ENTRY_DTYPE.itemsize}") for run in runs])
    entries.sort(kind="stable")
    entries = entries.view(_ENTRY_DTYPE)
    group_starts = np.flatnonzero(
        np.append(True, entries["signature"][1:] != entries["signature"][:-1])
    )
    merged = entries[group_starts]
    merged["count"] = np.add.reduceat(entries["count"], group_starts)
    return merged


def _partition_run(run: np.ndarray, parent: int, lanes: int) -> pa.RecordBatch:
    """Partition a run into its parent node's lanes, which are equal-width ranges of the digest space."""
    leading_bits = run["signature"].astype("S4").view(">u4").astype(np.int64)
    lane_ids, starts = np.unique(leading_bits * lanes >> 32, return_index=True)
    partitions = from_bytes(
        run.view(np.uint8), np.append(starts, len(run)) * _ENTRY_DTYPE.itemsize
    )
    return pa.record_batch(
        {
            "node": np.full(len(lane_ids), parent),
            "lane": lane_ids,
            "entries": partitions,
        }
    )


def _build_initial_runs(
    batches, ways: int, lanes: int, entries_per_run: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        parent = batch["node"][0].as_py() // ways
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        entries["signature"] = to_bytes(batch["signature"])[0].view(
            _ENTRY_DTYPE["signature"]
        )
        entries["no_id"] = batch["id"].is_null().to_numpy(zero_copy_only=False)
        entries["id"] = batch["id"].fill_null(0).to_numpy() ^ _SIGN_BIT
        entries["row"] = batch["row"].to_numpy()
        buffer.append(entries)
        if sum(map(len, buffer)) >= entries_per_run:
            yield _partition_run(_merge_sorted_runs(buffer), parent, lanes)
            buffer = []
    if buffer:
        yield _partition_run(_merge_sorted_runs(buffer), parent, lanes)


def _merge_received(runs: pa.Table) -> np.ndarray:
    return _merge_sorted_runs(
        [np.frombuffer(run.as_buffer(), _ENTRY_DTYPE) for run in runs["entries"]]
    )


def _make_merge_round(ways: int, lanes: int):
    def merge_round(runs: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _partition_run(
                    _merge_received(runs), runs["node"][0].as_py() // ways, lanes
                )
            ]
        )

    return merge_round


def _merge_final_round(runs: pa.Table) -> pa.Table:
    merged = _merge_received(runs)
    duplicate_groups = merged[merged["count"] > 1]
    signatures = np.frombuffer(duplicate_groups["signature"].tobytes(), np.uint8)
    return pa.table(
        {
            "signature": from_bytes(
                signatures, np.arange(len(duplicate_groups) + 1) * _SIGNATURE_BYTES
            ),
            "keep_id": pa.array(
                duplicate_groups["id"] ^ _SIGN_BIT,
                mask=duplicate_groups["no_id"].copy(),
            ),
            "keep_row": duplicate_groups["row"].astype(np.int64),
            "group_size": duplicate_groups["count"].astype(np.int64),
        }
    )
