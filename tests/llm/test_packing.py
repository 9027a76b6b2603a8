import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from waymark.llm import queries, tokens
from waymark.llm.packing import assemble_sequences, pack_pieces, plan_best_fit
from waymark.llm.tokens import Encoder, tokenize_into_chunks, get_tokenizer_path


@cache
def tokenizer_and_encoder(
    name: str = queries.VOCABULARY_FILE,
) -> tuple[Tokenizer, Encoder]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer, Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )


def expected_pieces(rows, capacity: int) -> list[tuple]:
    chunks = []
    encodings = tokenizer_and_encoder()[0].encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    for (doc_id, *_), encoding in zip(rows, encodings):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return sort_rows(chunks)


def best_fit_decreasing(lengths, capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def assert_best_fit(placements: list[tuple], capacity: int) -> None:
    """Assert that the ``(sequence_id, offset, length)`` placements are contiguous and match best-fit decreasing."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert [*sequence_lengths] == [*range(len(sequence_lengths))]
    assert sorted(sequence_lengths.values()) == best_fit_decreasing(
        [row[2] for row in placements], capacity
    )


FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85   　aB7.'é€😀\x00\x7f",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
@pytest.mark.parametrize("name", [queries.VOCABULARY_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    token_ids, offsets = encoder.encode(pa.array(["ignored", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_encoder_is_correct_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 1000)
    tokenizer, encoder = tokenizer_and_encoder()
    for text in map(prose, [1, 2, 1, 3, 4, 1]):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)))
def test_histogram_plan_matches_per_chunk_best_fit(histogram):
    placements, ranks = [], defaultdict(list)
    for (
        length,
        first_rank,
        first_sequence,
        num_sequences,
        chunks_per_sequence,
        offset,
    ) in plan_best_fit(histogram, 24):
        for i in range(num_sequences * chunks_per_sequence):
            placements.append(
                (
                    first_sequence + i // chunks_per_sequence,
                    offset + i % chunks_per_sequence * length,
                    length,
                )
            )
            ranks[length].append(first_rank + i)
    assert ranks == {length: [*range(count)] for length, count in histogram.items()}
    assert_best_fit(placements, 24)


def test_plan_size_does_not_grow_with_corpus_size():
    plan = plan_best_fit(
        {length: 10**12 // (length + 50) for length in range(1, 2049)}, 2048
    )
    num_sequences = max(row.first_sequence + row.sequences for row in plan)
    assert (
        len(plan) < 10_000
        and sum(row.length * row.sequences * row.each for row in plan)
        > 0.999 * 2048 * num_sequences
    )


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    actual = collect_sorted_rows(queries.packed_pieces(spark, sample_dir))
    assert [row[:5] for row in actual] == [
        (*row[:4], zlib.crc32(row[4])) for row in expected_pieces(sample_rows, 2048)
    ]
    assert_best_fit([(row[5], row[6], row[3]) for row in actual], 2048)


def test_edge_case_rows_round_trip_through_sequences(odd_docs):
    packed_df = pack_pieces(
        tokenize_into_chunks(
            odd_docs, get_tokenizer_path(queries.VOCABULARY_FILE), 512
        ),
        512,
    )
    actual = collect_sorted_rows(packed_df)
    expected = expected_pieces(EDGE_CASE_ROWS, 512)
    assert [row[:5] for row in actual] == expected
    assert_best_fit([(row[5], row[6], row[3]) for row in actual], 512)
    unpacked = Counter()
    for _, token_bytes, length, doc_ids, offsets in collect_sorted_rows(
        assemble_sequences(packed_df)
    ):
        unpacked.update(
            zip(
                doc_ids,
                (
                    token_bytes[4 * start : 4 * end]
                    for start, end in zip(offsets, [*offsets[1:], length])
                ),
            )
        )
    assert unpacked == Counter((row[0], row[4]) for row in expected)


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    def pack_and_collect(num_partitions: int):
        docs = with_conflicting_columns(
            make_corpus(spark, [(i, "") for i in range(300)], num_partitions)
        )
        chunks_df = docs.selectExpr(
            "*", "IF(doc_id % 3 = 0, 7, doc_id % 20 + 1) AS length", "'old' AS `offset`"
        )
        return collect_sorted_rows(
            pack_pieces(chunks_df, 20),
            "sequence_id",
            "offset",
            "length",
            "doc_id",
            "hash",
            "`a.b`",
        )

    assert (actual := pack_and_collect(1)) == pack_and_collect(5) and actual[0][4:] == (
        "hash",
        "a.b",
    )
    assert_best_fit([row[:3] for row in actual], 20)


def test_empty_input(no_docs):
    assert queries.build_packing_manifest(no_docs).isEmpty()


@pytest.mark.parametrize("length", [0, 21, None])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError):
        plan_best_fit({length: 1}, 20)
