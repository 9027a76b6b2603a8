"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, prose
from waymark.llm import queries
from waymark.llm.guessing import (
    SEGMENT_BITS,
    character_class,
    find_min_cost_segmentation,
    estimate_guess_bits,
    match_patterns,
)
from waymark.llm.secret_scan import (
    build_corpus_vocabulary,
    find_secrets,
    redact_secrets,
)

WORD_RANKS = {"password": 1, "dragon": 20, "summer": 300, "as": 5}
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def fixed_form_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_passwords(spark, texts, **options) -> list[list[str]]:
    rows = collect_sorted_rows(
        find_secrets(make_corpus(spark, enumerate(texts)), **options),
        "doc_id",
        "text",
        "secrets",
    )
    return [
        [text[start:end] for kind, start, end, _ in spans if kind == "password"]
        for _, text, spans in rows
    ]


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("Summer1987!", ["word", "date", "brute_force"]),
        ("dragon24.12.1999", ["word", "date"]),
        ("1qazxsw2xxxxxxxx", ["keyboard_walk", "repeat"]),
        ("dragondragondragonlmnopq", ["repeat", "sequence"]),
        ("kq7", ["brute_force", "brute_force"]),
        ("", []),
    ],
)
def test_segments_values_into_expected_patterns(value, kinds):
    assert [
        segment.kind for segment in find_min_cost_segmentation(value, WORD_RANKS)
    ] == kinds


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"asdQ19!-é", "2001", "dragon", "qwer", "abab"]), max_size=7
    ).map("".join)
)
def test_guess_bits_equal_minimum_segmentation_cost(value):
    candidates = [
        (segment.start, segment.end, segment.bits)
        for segment in match_patterns(value, WORD_RANKS)
    ]
    for start in range(len(value)):
        for end in range(start + 1, len(value) + 1):
            if len(classes := set(map(character_class, value[start:end]))) == 1:
                candidates.append((start, end, classes.pop()[1] * (end - start)))

    @cache
    def min_cost_from(offset: int) -> float:
        return min(
            (
                SEGMENT_BITS + bits + min_cost_from(end)
                for start, end, bits in candidates
                if start == offset
            ),
            default=0,
        )

    assert estimate_guess_bits(value, WORD_RANKS) == pytest.approx(min_cost_from(0))


def test_long_values_are_scored_without_truncation():
    assert (
        estimate_guess_bits("xy" * 3000, WORD_RANKS) < 25
        and estimate_guess_bits("xy" * 3000 + "Zq8#vL2m!T", WORD_RANKS) > 70
    )


def test_detects_strong_passwords_in_all_credential_contexts(spark):
    texts = [
        "😀 DB_PWD=kT9#vq2!Lm;",
        "postgres://app:kT9#vq2!Lm@db.example/x",
        "My password is kT9#vq2!Lm.",
        "run --token kT9#vq2!Lm now",
        "Authorization: Bearer kT9#vq2!Lm",
        f"{prose(0, 50_000)} {{'passphrase': 'kT9#vq2!Lm'}}",
    ]
    assert detect_passwords(spark, texts) == [["kT9#vq2!Lm"]] * len(texts)


def test_ignores_placeholders_references_and_values_outside_credential_contexts(spark):
    values = [
        "changeme",
        "your_password_here",
        "x" * 40,
        "********",
        "qwertyuiop",
        "${DB_PASS}",
        "<token>",
        "get_it()",
    ]
    texts = [
        *(f"password = {value}" for value in values),
        "kT9#vq2!Lm",
        "bypass: kT9#vq2!Lm",
    ]
    assert not any(detect_passwords(spark, texts))
    assert detect_passwords(spark, texts[:1], min_bits=0) == [["changeme"]]


def test_corpus_vocabulary_words_are_not_flagged(spark):
    texts = ["Secret: Pflichtangabe", "pflichtangabe, und und " * 10, "a1b2c3 " * 20]
    vocabulary = build_corpus_vocabulary(make_corpus(spark, enumerate(texts)))
    assert vocabulary == ["und", "pflichtangabe"]
    assert detect_passwords(spark, texts[:1]) == [["Pflichtangabe"]]
    assert detect_passwords(spark, texts[:1], vocabulary=vocabulary) == [[]]


def test_fixed_form_secrets_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        "toKen",
        "ſecret",
        "api_key",
        "=",
        ": ",
        '"',
        "AKIA",
        "Q7ZZ41B",
        "0af3c9d2",
        "0af3c9d",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    rows = collect_sorted_rows(
        find_secrets(make_corpus(spark, enumerate(texts))), "doc_id", "secrets"
    )
    actual_spans = [
        [span[:3] for span in spans if span[0] != "password"] for _, spans in rows
    ]
    assert actual_spans == [*map(fixed_form_spans, texts)]


def test_document_secrets_query_matches_regex_reference(spark, sample_dir, sample_rows):
    actual = collect_sorted_rows(queries.document_secrets(spark, sample_dir))
    for (doc_id, text, _), row in zip(sorted(sample_rows), actual, strict=True):
        spans = fixed_form_spans(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[:5] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in row[5].split(",") if not span.startswith("password")
            )
            == serialized_spans
        )
    assert any("password" in row[5] for row in actual)


def test_redacts_secrets_and_preserves_edge_case_rows(odd_docs):
    secret_df = odd_docs.sparkSession.sql(
        "SELECT 99L AS doc_id, 'é token=0af3c9d20af3c9d2x, AKIAQ7ZZ41BQ7ZZ41B!' AS text"
    )
    docs_df = odd_docs.unionByName(secret_df, allowMissingColumns=True)
    redacted_df = redact_secrets(
        find_secrets(docs_df, build_corpus_vocabulary(docs_df))
    )
    assert redacted_df.columns == [
        name for name in odd_docs.columns if name != "secrets"
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "source") == sort_rows(
        [*EDGE_CASE_ROWS, (99, "é [SECRET], [SECRET]!", None)]
    )


def test_handles_empty_input(no_docs):
    assert find_secrets(no_docs, build_corpus_vocabulary(no_docs)).isEmpty()
