from itertools import accumulate, groupby

from pyspark.sql.functions import col, xxhash64

from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_corpus
from waymark.llm.rows import row_key, with_running_total, replicate_rows


def test_running_totals_match_single_window_and_split_hot_key_across_tasks(large_spark):
    input_df = large_spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN id % 7 END AS key", "id % 5 AS amount"
    )
    totals_df = with_running_total(
        input_df, ["key"], col("amount"), xxhash64("id"), "before"
    )
    actual = collect_sorted_rows(
        totals_df.select("key", xxhash64("id"), "amount", "before")
    )
    assert len(actual) == 3000
    for _, group_rows in groupby(actual, lambda row: row[0]):
        amounts, preceding_totals = zip(*(row[2:] for row in group_rows))
        assert list(preceding_totals) == [0, *accumulate(amounts)][:-1]
    assert "Window [sum(amount" in (
        plan := totals_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert "windowspecdefinition(slice#" in plan


def test_replicate_rows_handles_duplicate_and_null_ids(large_spark):
    copy_counts = [
        (1, "a", 1),
        (1, "a", 2),
        (1, "b", 0),
        (None, "a", 2),
        (None, None, 1),
        (2, "c", 0),
        (2, "c", 1),
    ]
    copy_counts_df = large_spark.createDataFrame(
        copy_counts, "doc_id long, text string, copies int"
    )
    docs_df = make_corpus(large_spark, [row[:2] for row in copy_counts])
    replicated_df = replicate_rows(
        docs_df, row_key(), copy_counts_df.select(row_key().alias("key"), "copies")
    )
    assert collect_sorted_rows(replicated_df, "doc_id", "text") == [
        (None, None),
        *[(None, "a")] * 2,
        *[(1, "a")] * 3,
        (2, "c"),
    ]
