import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, prose, split_words
from waymark.llm import queries
from waymark.llm.golay import generate_fuzzy_keys, find_nearby_codeword_indices
from waymark.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_spanning_edges,
)


def reference_simhash(text: str | None, shingle_words: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[i : i + shingle_words]
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_close_pairs(fingerprints, max_distance: int):
    return (
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )


def brute_force(rows, shingle_words: int = 3) -> list[tuple]:
    doc_fingerprints = [
        (row[0], reference_simhash(row[1], shingle_words)) for row in rows
    ]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        distinct_fingerprints, find_close_pairs(distinct_fingerprints, 3)
    )
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                fingerprint,
                min(ids, key=lambda other_id: (other_id is None, other_id)),
                len(ids),
            )
        )
    return sort_rows(expected)


def collect_unsigned_rows(df) -> list[tuple]:
    return sort_rows(
        (doc_id, fingerprint % 2**64, *rest)
        for doc_id, fingerprint, *rest in collect_sorted_rows(df)
    )


def test_golay_code_is_perfect():
    indices = find_nearby_codeword_indices(np.arange(1 << 11))
    assert np.bincount((indices >= 0).sum(axis=1)).tolist() == [
        0,
        1 + 23 + 253,
        0,
        0,
        0,
        0,
        1771,
    ]


@pytest.mark.parametrize("distance", [2, 3])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(distance + 1)
        for bits in combinations(range(64), n)
    ]
    for centre in (
        0,
        2**64 - 1,
        *(random.Random(seed).getrandbits(64) for seed in range(4)),
    ):
        keys, row_indices = generate_fuzzy_keys(
            (np.array(flip_masks, np.uint64) ^ np.uint64(centre)).view(np.int64),
            distance,
        )
        assert len(
            np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])
        ) == len(flip_masks)


def test_unrelated_fingerprints_have_low_key_collision_rate():
    num_fingerprints = 30_000
    keys, _ = generate_fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, num_fingerprints)
    )
    bucket_sizes = np.unique(keys, return_counts=True)[1]
    assert (
        len(keys) < 50 * num_fingerprints
        and (bucket_sizes * (bucket_sizes - 1)).sum() < 2e-7 * num_fingerprints**2
    )


@pytest.mark.parametrize(("distance", "block_size"), [(3, 1024), (3, 16), (1, 16)])
def test_spanning_edges_preserve_connected_components_with_skewed_buckets(
    spark, distance, block_size
):
    rng = random.Random(distance)
    fingerprints = set()
    for cluster_size, num_variable_bits in ((500, 16), (200, 40), *[(4, 64)] * 50):
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), num_variable_bits
        )
        for _ in range(cluster_size):
            fingerprints.add(
                (
                    centre
                    ^ sum(
                        1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 5))
                    )
                )
                - 2**63
            )
    edges = collect_sorted_rows(
        build_spanning_edges(
            spark.createDataFrame(pa.table({"fingerprint": [*fingerprints]})),
            distance,
            block_size,
        )
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_near_duplicates_query_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in brute_force(sample_rows)
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == expected


def test_incremental_edits_cluster_transitively_with_custom_shingle_size(spark):
    words, rows = prose(0, 1500).split(), []
    for doc_id in range(120):
        words[doc_id * 12] = f"edit{doc_id}"
        rows.append((500 - doc_id, " ".join(words)))
    expected = brute_force(rows, 2)
    assert (
        collect_unsigned_rows(
            find_near_duplicates(make_corpus(spark, rows), shingle_words=2)
        )
        == expected
    )
    assert (
        max(row[3] for row in expected) > 50
        and (expected[0][1] ^ expected[-1][1]).bit_count() > 3
    )


def test_handles_edge_case_rows(odd_docs):
    expected = brute_force(EDGE_CASE_ROWS)
    assert collect_unsigned_rows(find_near_duplicates(odd_docs)) == expected
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (canonical_id,) for _, canonical_id in {row[1:3] for row in expected}
    )


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_rejects_unsupported_max_distance(no_docs):
    with pytest.raises(ValueError):
        find_near_duplicates(no_docs, max_distance=4)
