from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from math import floor

import pytest
from pyspark.sql.functions import lit

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, prose, split_words
from waymark.llm import queries
from waymark.llm.mixing import plan_mix

ROWS = [(i, prose(i, 3 + i % 40), "ABCAAA"[i % 6]) for i in range(600)]
INTERNAL_COLUMNS = ("draw", "row")


def make_weights_df(spark, **source_weights):
    return spark.createDataFrame(
        [*source_weights.items()], "source string, weight double"
    )


def compute_exact_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            source: budget_per_weight * weights[source]
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in shares
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def assert_reaches_targets(usage: list[tuple], rows) -> None:
    sizes, sampled_by_source = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_exact_targets(sizes)
    expected = sort_rows(
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in rows
    )
    assert [row[:3] for row in usage] == expected
    for _, size, _, target, sampled_words, source in usage:
        assert target == pytest.approx(float(targets[source]), rel=1e-12)
        epochs = targets[source] / max(sizes[source], 1)
        assert floor(epochs) * size <= sampled_words <= min(floor(epochs) + 1, 2) * size
        sampled_by_source[source] += sampled_words
    assert sampled_by_source == {
        source: floor(target) for source, target in targets.items()
    }


def test_query_reaches_all_source_targets(spark, sample_dir, sample_rows):
    assert_reaches_targets(
        collect_sorted_rows(queries.source_mix(spark, sample_dir)), sample_rows
    )


def test_edge_case_rows(odd_docs):
    mix = queries.plan_training_mix(odd_docs)
    assert_reaches_targets(usage := collect_sorted_rows(mix.usage()), EDGE_CASE_ROWS)
    mixed_df = mix.apply(odd_docs)
    assert mixed_df.dtypes == odd_docs.dtypes
    expected_copies = [
        [(row[0], row[5])] * floor(row[4] / row[1] + 0.5) for row in usage if row[1]
    ]
    assert collect_sorted_rows(mixed_df, "doc_id", "source") == sort_rows(
        sum(expected_copies, [])
    )


def test_empty_input(no_docs):
    mix = queries.plan_training_mix(no_docs)
    assert mix.usage().isEmpty() and mix.apply(no_docs).isEmpty()


@pytest.fixture(scope="module")
def spans(spark):
    mix = plan_mix(
        make_corpus(spark, ROWS),
        make_weights_df(spark, A=0.5, B=0.3, C=0.2),
        block_size=32,
    )
    return collect_sorted_rows(mix.spans.drop(*INTERNAL_COLUMNS))


def test_slots_follow_van_der_corput_sequence(spans):
    slot_sources = [*{slot: source for slot, *_, source, _ in spans}.items()]
    assert [slot for slot, _ in slot_sources] == [*range(len(slot_sources))]
    bits = len(slot_sources).bit_length()
    points = [
        point
        for i in range(1 << bits)
        if (point := int(f"{i:0{bits}b}"[::-1], 2)) < len(slot_sources)
    ]
    sources_by_point = [source for _, (_, source) in sorted(zip(points, slot_sources))]
    assert (
        sum(prev != curr for prev, curr in zip(sources_by_point, sources_by_point[1:]))
        == 2
    )
    slot_counts = Counter()
    for slot, source in slot_sources:
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - weight * (slot + 1)) < 4
            for name, weight in zip("ABC", (0.5, 0.3, 0.2))
        )


def test_blocks_are_full_and_documents_continue_in_next_slot_of_same_source(spans):
    slot_sizes = Counter()
    resume_positions = {}
    doc_order = defaultdict(list)
    for slot, offset, doc_id, start, length, epoch, source, size in spans:
        assert offset == slot_sizes[slot]
        slot_sizes[slot] += length
        assert resume_positions.get(source) == ((doc_id, start) if start else None)
        resume_positions[source] = (
            (doc_id, start + length) if start + length < size else None
        )
        doc_order[source, epoch] += [doc_id] * (start == 0)
    assert (
        sum(num_words != 32 for num_words in slot_sizes.values()) <= 3
        and max(slot_sizes.values()) == 32
    )
    assert (
        doc_order["B", 0] != sorted(doc_order["B", 0])
        and doc_order["B", 1][:10] != doc_order["B", 0][:10]
    )


def test_mix_depends_on_seed_but_not_partitioning(large_spark, spans):
    docs = make_corpus(large_spark, ROWS[::-1], 7)
    weights_df = make_weights_df(large_spark, A=0.5, B=0.3, C=0.2)
    assert (
        collect_sorted_rows(
            plan_mix(docs, weights_df, block_size=32).spans.drop(*INTERNAL_COLUMNS)
        )
        == spans
    )
    assert (
        collect_sorted_rows(
            plan_mix(docs, weights_df, block_size=32, seed=1).spans.drop(
                *INTERNAL_COLUMNS
            )
        )
        != spans
    )


def test_excess_budget_caps_weighted_sources_at_max_epochs(spark):
    mix = plan_mix(
        make_corpus(spark, ROWS),
        make_weights_df(spark, B=1.0, C=0.0, unknown=9.0),
        5,
        2.5,
        size=lit(10),
    )
    assert collect_sorted_rows(mix.usage().groupBy("source").sum("taken")) == [
        ("A", 0),
        ("B", 2500),
        ("C", 0),
    ]
