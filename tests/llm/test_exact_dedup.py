import hashlib
import re
from collections import defaultdict
from math import prod

import pytest
from pyspark.sql.functions import lit

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    make_corpus,
    prose,
)
from waymark.llm import exact_dedup, queries
from waymark.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    exact_duplicates,
    plan_merge_rounds,
)


def brute_force(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return sort_rows(expected)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        queries.exact_duplicates(spark, sample_dir), sample_dir, "exact_duplicates"
    )


def test_edge_case_rows(odd_docs):
    assert collect_sorted_rows(exact_duplicates(odd_docs)) == brute_force(
        EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_unchanged_row_per_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == sort_rows(
        (row[0], "kept") for row in brute_force(EDGE_CASE_ROWS) if row[3]
    )


def test_empty_input(no_docs):
    assert (
        exact_duplicates(no_docs).isEmpty() and drop_exact_duplicates(no_docs).isEmpty()
    )


@pytest.mark.parametrize("fan_in", [2, 3])
def test_deep_merge_tree_with_short_runs_and_hot_key(spark, fan_in):
    rows = [
        ((i * 37) % 2001 - 900, prose(0 if i % 3 == 0 else i % 700, 5))
        for i in range(2001)
    ]
    assert collect_sorted_rows(
        exact_duplicates(make_corpus(spark, rows, 7), fan_in, entries_per_run=100)
    ) == brute_force(rows)


@pytest.mark.parametrize(
    ("runs", "fan_in", "rounds"), [(1, 2, 1), (8, 2, 3), (9, 2, 4), (15_000, 16, 4)]
)
def test_merge_schedule_covers_all_runs_in_logarithmic_rounds(runs, fan_in, rounds):
    schedule = plan_merge_rounds(runs, fan_in)
    assert (
        len(schedule) == rounds
        and max(schedule) <= fan_in
        and runs <= prod(schedule) < 2 * runs
    )


def test_sha256_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda text, bits: lit("00" * 32))
    result_df = exact_duplicates(
        make_corpus(spark, [(1, "ab"), (2, "cd"), (3, "ab"), (4, "cd"), (5, "e")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
        (5, 5),
    ]


def test_full_signature_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_signature", lambda text: lit(bytes(44)))
    with pytest.raises(DigestCollisionError):
        exact_duplicates(make_corpus(spark, [(1, "ab"), (2, "cd")]))
