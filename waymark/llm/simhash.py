"""SimHash near-duplicate detection: documents match if their 64-bit fingerprints are within a small Hamming distance.

Fingerprints are deduplicated, then self-joined on their Golay keys (see ``golay``). Every matching pair shares a key,
and each candidate pair is verified by Hamming distance. The join runs over sorted buckets and emits only a spanning
forest of the matches, so the row count grows linearly with the size of a near-duplicate cluster.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from waymark.llm.batches import use_small_batches
from waymark.llm.golay import MAX_DISTANCE, generate_fuzzy_keys
from waymark.llm.rows import row_key, replicate_rows
from waymark.llm.text import text_or_empty
from waymark.operators.forest import merge_trees
from waymark.operators.graphs import connected_components
from waymark.operators.skew import MAX_SKEWED_KEYS, salted_join
from waymark.sources.scratch import stage

SHINGLE_WORDS = 3
HASH_SEED = 42
FINGERPRINTS_PER_BLOCK = 1024
_SAMPLES_PER_BLOCK = 16
_SHINGLES_PER_PASS = 65_536
_EDGES_PER_MERGE = 500_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Components are the connected components of fingerprints at most ``max_distance`` bits apart (0 to 3); no matching
    pair is missed. ``component_id`` is the smallest document id in the component, and is null only if all ids are.
    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate rows are kept and other
    columns are ignored. Empty input returns an empty DataFrame.
    ``block_size`` only controls how skewed buckets are split across tasks.
    """
    members_df = _find_duplicate_components(
        docs, shingle_words, max_distance, block_size
    )
    return members_df.selectExpr(
        "key.id AS doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicates`` component, choosing one with the smallest id."""
    members_df = _find_duplicate_components(
        docs, shingle_words, max_distance, block_size
    )
    return replicate_rows(
        docs, row_key(), members_df.selectExpr("key", "kept AS copies")
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined by spaces and hashed with XXH64.
    A shorter text is a single shingle. Each bit is set by strict majority of the hashes, counting repeated shingles.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLES_PER_PASS
    ):
        bits = np.unpackbits(
            np.array(hashes, "<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
    )


def _with_fingerprints(batches, shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            [simhash(text.as_py(), shingle_words) for text in batch["text"]], pa.int64()
        )
        yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})


def _find_duplicate_components(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    if not 0 <= max_distance <= MAX_DISTANCE or shingle_words < 1:
        raise ValueError(
            f"the distance must be 0 to {MAX_DISTANCE} bits, and a shingle at least one word"
        )
    use_small_batches(docs.sparkSession)
    hashed_df = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    ).mapInArrow(
        partial(_with_fingerprints, shingle_words=shingle_words),
        "key struct<id: long, content: long>, fingerprint long",
    )
    fingerprints_df = stage(hashed_df.withColumn("row", monotonically_increasing_id()))
    first_row = expr(
        "min(struct(key.id IS NULL AS no_id, key.id, key.content, row)) AS first"
    )
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(first_row, count("*").alias("rows"))
    )
    groups_df = connected_components(
        build_spanning_edges(
            distinct_df.select("fingerprint"), max_distance, block_size
        )
    )
    dupes_df = stage(
        distinct_df.join(
            groups_df.selectExpr("node AS fingerprint", "group_id"),
            "fingerprint",
            "left",
        )
        .filter("rows > 1 OR group_id IS NOT NULL")
        .withColumn("group_id", coalesce("group_id", "fingerprint"))
    )
    canonical_df = dupes_df.groupBy("group_id").agg(
        F.min("first").alias("keeper"), F.sum("rows").alias("size")
    )
    lookup_df = stage(
        salted_join(
            dupes_df.select("fingerprint", "group_id"), canonical_df, ["group_id"]
        ).drop("group_id")
    )
    return salted_join(fingerprints_df, lookup_df, ["fingerprint"], "left").selectExpr(
        *(
            "key",
            "fingerprint",
            "IF(keeper IS NULL, key.id, keeper.id) AS component_id",
        ),
        *(
            "coalesce(size, 1) AS component_size",
            "coalesce(row = keeper.row, true) AS kept",
        ),
    )


def build_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Return ``src``, ``dst`` edges over distinct fingerprints that form the same components as all matching pairs."""

    def assign_buckets(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_with_bucket_keys, max_distance=max_distance),
            "bucket long, fingerprint long",
        )

    # Detect skewed buckets from a sample. Any that the sample misses or the limit excludes are joined unsplit.
    sample_interval = max(block_size // _SAMPLES_PER_BLOCK, 1)
    skewed_buckets_df = (
        assign_buckets(
            fingerprints_df.filter(xxhash64("fingerprint") % sample_interval == 0)
        )
        .groupBy("bucket")
        .agg(ceil(count("*") * sample_interval / block_size).alias("blocks"))
        .filter("blocks > 2")
        .orderBy(desc("blocks"), "bucket")
        .limit(MAX_SKEWED_KEYS)
    )
    # Hash the rows of a skewed bucket into blocks, and give each pair of blocks its own bucket.
    block_pairs_sql = """
        IF(blocks IS NULL, array(bucket), transform(
            array_remove(sequence(0, blocks - 1), block),
            other -> xxhash64(bucket, least(block, other), greatest(block, other))))
    """
    return (
        assign_buckets(fingerprints_df)
        .join(broadcast(skewed_buckets_df), "bucket", "left")
        .withColumn("block", pmod(xxhash64("bucket", "fingerprint"), "blocks"))
        .select(explode(expr(block_pairs_sql)).alias("bucket"), "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(_self_join_buckets, max_distance=max_distance), "src long, dst long"
        )
        .distinct()
    )


def _with_bucket_keys(batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = generate_fuzzy_keys(fingerprints, max_distance)
        yield pa.record_batch(
            {"bucket": keys, "fingerprint": fingerprints[row_indices]}
        )


def _self_join_buckets(batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Self-join a stream sorted by bucket. Each batch's last bucket is buffered, as it may continue in the next."""
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in filter(len, batches):
        buckets = np.append(buckets, batch["bucket"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _build_spanning_forest(
            buckets[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        buckets = buckets[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _build_spanning_forest(buckets, fingerprints, max_distance)


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket, and return edges from each component's first row to its other rows."""
    roots = rows = np.arange(len(buckets))
    remaining_in_bucket = np.searchsorted(buckets, buckets, side="right") - rows - 1
    edges = []
    num_pending = 0
    max_step = remaining_in_bucket.max(initial=0)
    for step in range(1, max_step + 1):
        rows = rows[remaining_in_bucket[rows] >= step]
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + step]).view(np.uint64)
            )
            <= max_distance
        ]
        unmerged = matches[roots[matches] != roots[matches + step]]
        edges.append(np.stack([unmerged, unmerged + step]))
        num_pending += len(unmerged)
        if num_pending >= _EDGES_PER_MERGE or step == max_step:
            roots = merge_trees(roots, *np.hstack(edges))
            edges = []
            num_pending = 0
    is_child = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"src": fingerprints[roots[is_child]], "dst": fingerprints[is_child]}
    )
