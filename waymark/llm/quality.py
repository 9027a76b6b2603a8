"""Quality filtering with a short-circuiting rule cascade.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Rules are profiled on a sample
and ordered by rejections per unit of time. The order affects the cost and the reported rejection reason, but never
whether a document passes.

Uses only row-level DataFrame expressions, so there is no shuffle. The rules apply to any language with
space-delimited words.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    expr,
    get,
    least,
    length,
    lit,
    reflect,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from waymark.llm.text import let, text_or_empty, word_ngrams, split_words

SAMPLE_ROWS = 2000
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class TextMetrics:
    """The input to a rule. ``metrics[name]`` is one of ``METRICS``, computed on demand unless already in ``known``."""

    body: Column
    words: Column
    known: Mapping[str, Column]

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name] if name in self.known else METRICS[name](self).cast("long")
        )

    def count(self, pattern: str) -> Column:
        return size(regexp_extract_all(self.body, lit(pattern), 0))

    def lines(self) -> Column:
        """Return the non-blank lines."""
        return F.filter(split(self.body, "\n"), lambda line: line.rlike(r"\S"))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by any n-gram window that occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        let(
            let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
        )
    )


METRICS: Mapping[str, Callable[[TextMetrics], Column]] = {
    "n_words": lambda metrics: size(metrics.words),
    "word_chars": lambda metrics: length(array_join(metrics.words, "")),
    "n_symbols": lambda metrics: metrics.count("[#*$%&|<>]"),
    "n_lines": lambda metrics: size(metrics.lines()),
    "n_dup_lines": lambda metrics: let(metrics.lines(), _count_duplicates),
    "n_repeat_words": lambda metrics: let(
        word_ngrams(metrics.words, REPEAT_WINDOW), _count_words_in_repeated_windows
    ),
    "n_letterless_words": lambda metrics: metrics.count(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
    "n_capital_runs": lambda metrics: metrics.count(r"\p{Lu}{2,}"),
    "n_bullet_lines": lambda metrics: size(
        F.filter(metrics.lines(), lambda line: line.rlike(r"^\s*[-*•‣◦▪]\s"))
    ),
    "n_cut_lines": lambda metrics: metrics.count(r"(?m)(?:\.\.\.|…)\h*$"),
    "n_garbled": lambda metrics: metrics.count(r"[\x00-\x08\x0E-\x1F�]"),
}


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMetrics], Column]


BASE_RULES = (
    Rule("too_short", lambda metrics: metrics["n_words"] < 10),
    Rule(
        "repeated_passages",
        lambda metrics: 100 * metrics["n_repeat_words"] > 20 * metrics["n_words"],
    ),
)
# Most thresholds follow the Gopher filters (Rae et al., 2021) and C4 (Raffel et al., 2020).
RULES = (
    *BASE_RULES,
    Rule(
        "symbols", lambda metrics: 100 * metrics["n_symbols"] > 10 * metrics["n_words"]
    ),
    Rule(
        "repeated_lines",
        lambda metrics: 100 * metrics["n_dup_lines"] > 30 * metrics["n_lines"],
    ),
    Rule("short_words", lambda metrics: metrics["word_chars"] < 2 * metrics["n_words"]),
    Rule("long_words", lambda metrics: metrics["word_chars"] > 15 * metrics["n_words"]),
    Rule(
        "few_letters",
        lambda metrics: 100 * metrics["n_letterless_words"] > 30 * metrics["n_words"],
    ),
    Rule(
        "shouting",
        lambda metrics: 100 * metrics["n_capital_runs"] > 60 * metrics["n_words"],
    ),
    Rule(
        "bullet_list",
        lambda metrics: 100 * metrics["n_bullet_lines"] > 90 * metrics["n_lines"],
    ),
    Rule(
        "teasers",
        lambda metrics: 100 * metrics["n_cut_lines"] > 30 * metrics["n_lines"],
    ),
    Rule(
        "garbled", lambda metrics: 100 * metrics["n_garbled"] > 5 * metrics["n_words"]
    ),
    Rule("placeholder", lambda metrics: metrics.body.rlike("(?i)lorem ipsum")),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean runtime per document and its rejection rate among the documents that reach it in the cascade."""

    rule: Rule
    nanoseconds: float
    rejected: float


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile every rule on about ``sample_rows`` documents and return the estimates in optimized cascade order.

    The metrics in ``report`` are computed for all documents anyway, so they are excluded from rule costs. Empty input
    leaves the rule order unchanged.
    """

    def profile_rule(rule: Rule, metrics: TextMetrics) -> Column:
        start_ns, end_ns = (
            reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
            for _ in range(2)
        )
        return struct(
            start_ns.alias("began"),
            rule.rejects(metrics).eqNullSafe(True).alias("broken"),
            end_ns.alias("ended"),
        )

    sample = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    profiles = sample.select(
        _evaluate_with_metrics(
            report,
            lambda metrics: array(*(profile_rule(rule, metrics) for rule in rules)),
        ).alias("each")
    )
    durations = array(
        *(expr(f"sum(each[{i}].ended - each[{i}].began)") for i in range(len(rules)))
    )
    outcomes = (
        profiles.groupBy("each.broken")
        .agg(F.count("*").alias("rows"), durations.alias("times"))
        .collect()
    )
    sample_size = max(sum(outcome.rows for outcome in outcomes), 1)
    costs = [
        max(sum(outcome.times[i] for outcome in outcomes) / sample_size, 1.0)
        for i in range(len(rules))
    ]
    return order_rules(
        rules, costs, {tuple(outcome.broken): outcome.rows for outcome in outcomes}
    )


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[RuleEstimate]:
    """Greedily order rules by rejections per unit cost on the remaining documents, breaking ties by lowest cost.

    ``outcome_counts`` holds the document count for each combination of failed rules, so a rule is not credited with
    documents that an earlier rule already rejected.
    """
    estimates, remaining = [], [*range(len(rules))]
    while remaining:
        rejections = {
            i: sum(count for failed, count in outcome_counts.items() if failed[i])
            for i in remaining
        }
        best = min(remaining, key=lambda i: (-rejections[i] / costs[i], costs[i]))
        estimates.append(
            RuleEstimate(
                rules[best],
                costs[best],
                rejections[best] / max(sum(outcome_counts.values()), 1),
            )
        )
        outcome_counts = {
            failed: count
            for failed, count in outcome_counts.items()
            if not failed[best]
        }
        remaining.remove(best)
    return estimates


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Return the rules as ordered by ``estimate_rules``. The order depends on timings and may vary between runs."""
    return [
        estimate.rule for estimate in estimate_rules(docs, rules, report, sample_rows)
    ]


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Return each document's ``doc_id``, ``report`` metrics, ``kept`` flag and first failed rule (``rejected_by``).

    Null and empty texts score 0 on every metric and are too short. A rule that evaluates to null does not reject.
    Duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
    """

    def build_result(metrics: TextMetrics) -> Column:
        return struct(
            *(metrics[name].alias(name) for name in report),
            _first_failed_rule(cascade, metrics).alias("rejected_by"),
        )

    results = docs.select(
        "doc_id", _evaluate_with_metrics(report, build_result).alias("found")
    ).select("doc_id", "found.*")
    return results.select(
        "doc_id", *report, col("rejected_by").isNull().alias("kept"), "rejected_by"
    )


def drop_low_quality(docs: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    return docs.filter(
        _evaluate_with_metrics(
            (), lambda metrics: _first_failed_rule(cascade, metrics)
        ).isNull()
    )


def _first_failed_rule(cascade: Sequence[Rule], metrics: TextMetrics) -> Column:
    """Return the name of the first failed rule, or null. ``coalesce`` short-circuits from left to right."""
    return coalesce(
        *(when(rule.rejects(metrics), rule.name) for rule in cascade),
        lit(None).cast("string"),
    )


def _evaluate_with_metrics(
    report: Sequence[str], func: Callable[[TextMetrics], Column]
) -> Column:
    """Apply ``func`` to the row's ``TextMetrics``, computing the words and the ``report`` metrics only once."""

    def evaluate_with_words(words: Column) -> Column:
        metrics = TextMetrics(text_or_empty(), words, {})
        if not report:
            return func(metrics)
        report_metrics = struct(*(metrics[name].alias(name) for name in report))
        return let(
            report_metrics,
            lambda precomputed: func(
                TextMetrics(
                    metrics.body, words, {name: precomputed[name] for name in report}
                )
            ),
        )

    return let(split_words(text_or_empty()), evaluate_with_words)
