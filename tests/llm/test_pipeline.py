"""Tests for the pipeline stages on a synthetic corpus seeded with toxic text, exact duplicates and near duplicates."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_best_fit, expected_pieces
from tests.llm.test_toxicity import make_toxic_text
from waymark.llm import queries
from waymark.sources.scratch import stage

CLEAN_ROWS = [(i, prose(i, 80), "web" if i % 5 else "books") for i in range(100, 400)]
TOXIC_ROWS = [(i, make_toxic_text(i), "web") for i in range(400, 480)]
EXACT_DUPLICATE_ROWS = [
    (i, CLEAN_ROWS[i % 3][1].replace(" ", "  "), "mirror") for i in range(500, 650)
]
NEAR_DUPLICATE_ROWS = [
    (i, CLEAN_ROWS[i % 20][1].replace("ba", "BA"), "mirror") for i in range(700, 720)
]


def write_dataset(spark, folder, rows) -> str:
    docs = with_conflicting_columns(make_corpus(spark, rows))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels_df = docs.filter("doc_id % 4 > 0").selectExpr(
        "doc_id", "int(doc_id BETWEEN 400 AND 479) AS toxic"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_removes_exactly_the_expected_rows(large_spark, tmp_path):
    data_dir = write_dataset(
        large_spark,
        tmp_path,
        [
            *CLEAN_ROWS,
            *TOXIC_ROWS,
            *EXACT_DUPLICATE_ROWS,
            *NEAR_DUPLICATE_ROWS,
            *EDGE_CASE_ROWS,
        ],
    )
    stage_dfs = [queries.read_table(large_spark, data_dir)]
    for _, stage_fn in corpus_pipeline.STAGES:
        stage_dfs.append(stage(stage_fn(large_spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))
        for df in stage_dfs[:-1]
    )
    assert raw - non_toxic == Counter(row[0] for row in TOXIC_ROWS)
    assert non_toxic - exact_deduped == Counter(
        [*(row[0] for row in EXACT_DUPLICATE_ROWS), 1, 3, 8, None, None, 2**63 - 1]
    )
    assert exact_deduped - near_deduped == Counter(
        [*(row[0] for row in NEAR_DUPLICATE_ROWS), 4]
    )
    assert mixed.keys() <= near_deduped.keys() and all(
        mixed[doc_id] <= 2 * near_deduped[doc_id] for doc_id in mixed
    )
    assert {mixed[doc_id] for doc_id, _, source in CLEAN_ROWS if source == "books"} == {
        2
    } and 2 not in mixed

    expected = expected_pieces(
        collect_sorted_rows(stage_dfs[-2], "doc_id", "text"), 2048
    )
    assert collect_sorted_rows(stage_dfs[-1], "doc_id", "piece", "start", "length") == [
        row[:4] for row in expected
    ]
    assert_best_fit(
        collect_sorted_rows(stage_dfs[-1], "sequence_id", "offset", "length"), 2048
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.document_licenses,
        queries.quality_verdicts,
        queries.source_mix,
        queries.document_shards,
    ],
)
def test_expression_only_operators_avoid_python_workers_and_cross_joins(
    large_spark, data_root, monkeypatch, query
):
    monkeypatch.setattr(large_spark.sparkContext, "pythonExec", "no-such-interpreter")
    result_df = query(large_spark, f"{data_root}/sf0.001")
    assert (
        result_df.toArrow().num_rows
        == queries.read_table(large_spark, f"{data_root}/sf0.001").count()
    )
    assert not re.search(
        "Cartesian|NestedLoop",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
