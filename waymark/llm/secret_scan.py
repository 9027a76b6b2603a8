"""Secret detection and redaction in text.

Three kinds of secret are matched by fixed patterns. In addition, any value in a credential context is scored by how
hard it is to guess (see ``guessing``): ``password: required`` and ``token=xxxxxxxx`` score low, while real secrets
score high. The vocabulary of easily guessed words is learned from the corpus, so this works in any of its languages.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from waymark.llm.batches import use_small_batches
from waymark.llm.guessing import MAX_PATTERN_LENGTH, estimate_guess_bits
from waymark.llm.text import text_or_empty
from waymark.operators.ranking import cumulative_histogram
from waymark.sources.scratch import stage

MIN_GUESS_BITS = 28.0
VOCABULARY_SIZE = 30_000
REDACTION_MASK = "[SECRET]"

# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
SECRET_KINDS = (*SECRET_PATTERNS, "password")
# Credential placeholders used in documentation, and the most common passwords.
COMMON_WORDS = """
    password your here secret token key api my example test change me changeme default dummy sample placeholder
    redacted hidden none null true false empty string value required optional invalid incorrect expired missing
    admin root user guest login pass welcome letmein master hello iloveyou dragon monkey football sunshine princess
""".split()

_CONTEXT_PATTERNS = (
    r"""(?:pass(?:word|wd|phrase|code)|(?:\b|_)pass|pwd|secret|token|credentials?"""
    r"""|(?:api|access|private|secret)[_-]?key)["']?[ \t]*(?::=|=>|[:=])[ \t]*""",
    r"pass(?:word|phrase) is:? +",
    r"--(?:password|token|secret) +",
    r"authorization: *(?:bearer|basic) +",
)
_CREDENTIAL = rf"""(?i)(?:{"|".join(_CONTEXT_PATTERNS)})(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))|://[^\s/:@]*:([^\s/@]+)@"""
# Variables, template fields and function calls reference a credential without containing it.
_INDIRECT_REFERENCE = r"\$[A-Z_][A-Z0-9_]*|\$[{(].*|\{\{.*|\{\w+\}|<[\w -]+>?|%\w+%|[a-z_][a-zA-Z_.]*(?:[(\[]|\([\w.]*\))"
_PREFILTER_PATTERN = "|".join(
    f"(?:{pattern})"
    for pattern in (*(spec[0] for spec in SECRET_PATTERNS.values()), _CREDENTIAL)
)
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, guess_bits: double>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_bits": pa.float64(),
    }
)


def build_corpus_vocabulary(
    docs: DataFrame, size: int = VOCABULARY_SIZE, min_count: int = 10
) -> list[str]:
    """Return the ``size`` most frequent words in the corpus, lowercased, in descending order of frequency.

    To keep secrets out of the vocabulary, only alphabetic words with at least ``min_count`` occurrences are included.
    """
    word_pattern = (
        rf"(?<![\p{{L}}\p{{N}}])\p{{L}}{{2,{MAX_PATTERN_LENGTH}}}+(?![\p{{L}}\p{{N}}])"
    )
    words = docs.select(
        explode_outer(regexp_extract_all(lower("text"), lit(word_pattern), 0)).alias(
            "word"
        )
    )
    counts = stage(
        words.groupBy("word")
        .agg(count("word").alias("uses"))
        .filter(col("uses") >= max(min_count, 1))
    )
    # Filter by the cutoff frequency first; otherwise every task would return its own top ``size`` words.
    histogram = cumulative_histogram(counts, [], "uses")
    cutoff = (
        histogram.filter(col("total") - col("up_to") < size)
        .agg(F.min("uses"))
        .first()[0]
    )
    top_words = (
        counts.filter(col("uses") >= lit(cutoff))
        .orderBy(desc("uses"), "word")
        .limit(size)
    )
    return [row.word for row in top_words.collect()]


def find_secrets(
    docs: DataFrame, vocabulary: Sequence[str] = (), min_bits: float = MIN_GUESS_BITS
) -> DataFrame:
    """Add ``secrets``, an array of spans with a ``kind`` and ``start`` and ``end`` offsets in code points.

    Spans are sorted by start, then in ``SECRET_KINDS`` order, and different kinds may overlap. Kinds in
    ``SECRET_PATTERNS`` cover the full match. A ``password`` span covers a value in a credential context whose
    estimated strength, ``guess_bits``, is at least ``min_bits``; 0 also reports weak passwords and placeholders. The
    strength estimator's dictionary is ``COMMON_WORDS`` followed by ``vocabulary``.

    Null and empty texts have no spans. Duplicate rows and other columns are preserved, but an existing ``secrets``
    column is replaced. Empty input produces empty output. No shuffle is required.
    """
    use_small_batches(docs.sparkSession)
    word_ranks = {
        word: rank
        for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *vocabulary]), 1)
    }
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(word_ranks)

    @arrow_udf(_SPANS_SCHEMA)
    def scan_batch(texts: pa.Array) -> pa.Array:
        # Prefilter with Arrow's regex engine to skip the many texts with no candidate secrets.
        candidate_flags = pc.match_substring_regex(
            texts, _PREFILTER_PATTERN
        ).to_pylist()
        spans = [
            (
                _find_secret_spans(text.as_py(), broadcast_ranks.value, min_bits)
                if is_candidate
                else []
            )
            for text, is_candidate in zip(texts, candidate_flags)
        ]
        return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))

    return docs.withColumn("secrets", scan_batch(text_or_empty()))


def redact_secrets(scanned_docs: DataFrame, mask: str = REDACTION_MASK) -> DataFrame:
    """Replace the ``find_secrets`` spans in ``text`` with ``mask``, merging overlaps, and drop ``secrets``.

    Texts without spans, including nulls, are unchanged.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text and mask.join(_iter_text_between_spans(text, text_spans))
                for text, text_spans in rows
            ],
            pa.string(),
        )

    text_to_redact = when(F.size("secrets") > 0, col("text"))
    return scanned_docs.withColumn(
        "text", coalesce(redact_batch(text_to_redact, "secrets"), "text")
    ).drop("secrets")


def _find_secret_spans(
    text: str, word_ranks: Mapping[str, int], min_bits: float
) -> list[tuple]:
    spans = [
        (kind, *match.span(), None)
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    for match in re.finditer(_CREDENTIAL, text, re.ASCII):
        start = match.start(match.lastindex)
        value = match[match.lastindex]
        if match.end(match.lastindex) == match.end():
            value = value.rstrip(".")
        if (
            value
            and not re.fullmatch(_INDIRECT_REFERENCE, value)
            and (bits := estimate_guess_bits(value, word_ranks)) >= min_bits
        ):
            spans.append(("password", start, start + len(value), bits))
    return sorted(spans, key=lambda span: span[1])


def _iter_text_between_spans(text: str, spans: list[dict]) -> Iterator[str]:
    position = 0
    for span in spans:
        if span["start"] >= position:
            yield text[position : span["start"]]
        position = max(position, span["end"])
    yield text[position:]
