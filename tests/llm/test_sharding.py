import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, prose
from waymark.llm import queries, sharding
from waymark.llm.sharding import assign_shards, balance_shards, load_slot_map


def bytes_per_shard(docs_df, slot_map) -> list[int]:
    totals_df = (
        assign_shards(docs_df, slot_map)
        .groupBy("shard")
        .agg(F.sum(sharding.record_size()))
    )
    return [size for _, size in collect_sorted_rows(totals_df)]


def test_document_shards_query_balances_bytes_and_assigns_positions(
    spark, sample_dir, sample_rows
):
    actual = collect_sorted_rows(queries.document_shards(spark, sample_dir))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in sample_rows]
    expected = sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in encoded
    )
    assert [row[:4] for row in actual] == expected
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for _, size, checksum, _, shard, position, *_ in actual:
        sizes[shard] += size
        positions_by_shard[shard].append(position)
        shards_by_checksum[checksum].add(shard)
    assert sorted(sizes) == [*range(8)] and max(sizes.values()) < 1.005 * min(
        sizes.values()
    )
    assert all(
        sorted(positions) == [*range(len(positions))]
        for positions in positions_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())


def test_rebalancing_limits_data_movement_and_retains_slot_map_versions(
    spark, tmp_path
):
    docs_df = make_corpus(spark, [(i, prose(i, 5 + i % 9)) for i in range(4000)])
    map_dir = str(tmp_path)
    map_8, map_8_rerun, map_9, map_5 = (
        balance_shards(docs_df, num_shards, map_dir) for num_shards in (8, 8, 9, 5)
    )
    assert [load_slot_map(spark, map_dir, 1), load_slot_map(spark, map_dir)] == [
        map_8,
        map_5,
    ]
    assert (map_8_rerun.version, map_8_rerun.shard_of) == (2, map_8.shard_of)
    moved_rows = collect_sorted_rows(
        sharding.find_moved_records(docs_df, map_8, map_9), "shard"
    )
    assert set(moved_rows) == {(8,)} and len(moved_rows) < 1.15 * 4000 / 9
    assert all(
        old == new or old >= 5 for old, new in zip(map_9.shard_of, map_5.shard_of)
    )
    for slot_map in (map_9, map_5):
        sizes = bytes_per_shard(docs_df, slot_map)
        assert len(sizes) == slot_map.shards and max(sizes) < 1.011 * min(sizes)
    with pytest.raises(FileExistsError):
        map_9.save(spark, map_dir)


def test_heavily_duplicated_text_is_spread_across_shards(spark, tmp_path):
    docs_df = make_corpus(
        spark, [(i, prose(i if i % 3 else 0, 8)) for i in range(3000)]
    )
    slot_map = balance_shards(docs_df, 8, str(tmp_path))
    sizes = bytes_per_shard(docs_df, slot_map)
    assert len(slot_map.scattered) == 1 and max(sizes) < 1.01 * min(sizes)
    assert load_slot_map(spark, str(tmp_path)) == slot_map


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 50)), min_size=1),
    st.integers(1, 7),
)
def test_shard_imbalance_is_bounded_by_largest_slot(slots, num_shards):
    initial_assignments, sizes = zip(*slots)
    loads = [0] * num_shards
    for shard, size in zip(
        sharding.rebalance_slots(initial_assignments, sizes, num_shards, 0),
        sizes,
        strict=True,
    ):
        loads[shard] += size
    assert max(loads) - min(loads) <= max(sizes)


def test_edge_case_rows_are_written_and_assigned_positions(odd_docs, tmp_path):
    slot_map = balance_shards(odd_docs, 3, f"{tmp_path}/map", slots=64)
    sharding.write_shards(odd_docs, slot_map, f"{tmp_path}/shards")
    written_df = odd_docs.sparkSession.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "source", "`a.b`"
    ) == sort_rows((*row, "a.b") for row in EDGE_CASE_ROWS)
    shard_positions = collect_sorted_rows(
        sharding.add_shard_positions(written_df, ["doc_id"]), "shard", "position"
    )
    row_counts = Counter(shard for shard, _ in shard_positions)
    assert shard_positions == [
        (shard, position) for shard in range(3) for position in range(row_counts[shard])
    ]


def test_empty_input_produces_uniform_slot_map(no_docs, tmp_path):
    slot_map = balance_shards(no_docs, 8, str(tmp_path))
    assert set(Counter(slot_map.shard_of).values()) == {512}
    assert sharding.add_shard_positions(
        assign_shards(no_docs, slot_map), ["doc_id"]
    ).isEmpty()
