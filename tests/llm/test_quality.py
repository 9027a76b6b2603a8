import random
from collections import Counter

from pyspark.sql.functions import assert_true, expr, repeat, sha2

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    make_corpus,
    prose,
    split_words,
)
from waymark.llm import queries
from waymark.llm.quality import (
    RULES,
    Rule,
    drop_low_quality,
    estimate_rules,
    evaluate_quality,
    order_rules,
    plan_cascade,
)

WORDS = prose(0).split()
# Each text is built to fail the named rule and pass all earlier rules.
TEXT_BY_FAILED_RULE = {
    None: prose(0),
    "too_short": prose(0, 9),
    "repeated_passages": f"{prose(0)} {prose(0, 10)}",
    "symbols": " | ".join(WORDS),
    "repeated_lines": f"{prose(0)}\nRead more\n{prose(1)}\nRead more\nRead more",
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": " ".join(word * 4 for word in WORDS),
    "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(WORDS)),
    "shouting": prose(0).upper(),
    "bullet_list": "\n".join(f"- {prose(i, 6)}" for i in range(8)),
    "teasers": "\n".join(f"{prose(i, 6)}..." for i in range(8)),
    "garbled": prose(0).replace("ä", "�"),
    "placeholder": f"{prose(0)} Lorem Ipsum",
}


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_verdicts_query_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        queries.quality_verdicts(spark, sample_dir), sample_dir, "quality_verdicts"
    )


def test_rules_agree_with_quality_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labelled_df = verdicts_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    (_, poor_keep_rate), (_, good_keep_rate) = collect_sorted_rows(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))"))
    )
    assert poor_keep_rate < 0.1 and good_keep_rate > 0.97


def test_metrics_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", "#", " \r\n", "😀 "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 60)))
        for doc_id in range(400)
    ]
    result_df = evaluate_quality(make_corpus(spark, rows), [], queries.QUALITY_METRICS)
    assert collect_sorted_rows(result_df) == [
        (doc_id, *compute_expected_metrics(text), True, None) for doc_id, text in rows
    ]


def test_each_rule_rejects_its_example_and_verdicts_are_order_independent(spark):
    docs_df = make_corpus(spark, enumerate(TEXT_BY_FAILED_RULE.values()))
    assert [
        name for *_, name in collect_sorted_rows(evaluate_quality(docs_df, RULES))
    ] == [None, *(rule.name for rule in RULES)]
    assert collect_sorted_rows(drop_low_quality(docs_df, RULES[::-1]), "doc_id") == [
        (0,)
    ]


def test_evaluation_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "explosive", lambda text: assert_true(text["n_words"] >= 10).isNotNull()
    )
    result_df = evaluate_quality(
        make_corpus(spark, [(1, "short"), (2, prose(0))]), [RULES[0], raising_rule]
    )
    assert collect_sorted_rows(result_df) == [(1, False, "too_short"), (2, True, None)]


def test_rules_are_ordered_by_conditional_rejection_rate_per_cost():
    costly, cheap, redundant, no_op = (
        Rule(name, None) for name in ("costly", "cheap", "shadowed", "idle")
    )
    outcome_counts = {
        (True, False, False, False): 40,
        (False, True, True, False): 20,
        (False, False, False, False): 40,
    }
    ordered = order_rules(
        [costly, cheap, redundant, no_op], [100, 2, 3, 1], outcome_counts
    )
    assert [(step.rule, step.rejected) for step in ordered] == [
        (cheap, 0.2),
        (costly, 0.5),
        (no_op, 0),
        (redundant, 0),
    ]


def test_sampling_ranks_cheaper_of_two_equivalent_rules_first(spark):
    slow_rule = Rule(
        "slow",
        lambda text: sha2(repeat(text.body, 5000), 512).isNotNull()
        & (text["n_words"] < 10),
    )
    docs_df = make_corpus(
        spark, [(i, prose(i, 5 if i % 4 == 0 else 20)) for i in range(800)], 1
    )
    first, second = estimate_rules(docs_df, [slow_rule, RULES[0]], sample_rows=300)
    assert (first.rule, second.rejected) == (
        RULES[0],
        0,
    ) and 0.15 < first.rejected < 0.35


def test_handles_edge_case_rows(odd_docs):
    cascade = plan_cascade(odd_docs)
    expected = sort_rows(
        (doc_id, *compute_expected_metrics(text), len(split_words(text)) >= 10)
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        collect_sorted_rows(
            evaluate_quality(odd_docs, cascade, queries.QUALITY_METRICS).drop(
                "rejected_by"
            )
        )
        == expected
    )
    filtered_df = drop_low_quality(odd_docs, cascade)
    assert filtered_df.dtypes == odd_docs.dtypes and filtered_df.count() == sum(
        row[-1] for row in expected
    )


def test_handles_empty_input(no_docs):
    assert (
        plan_cascade(no_docs) == [*RULES] and evaluate_quality(no_docs, RULES).isEmpty()
    )
