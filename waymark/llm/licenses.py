"""License detection by matching digests of canonicalized text.

Copies of a license can differ in case, punctuation, line breaks, list markers, copyright lines and spelling, all of
which the SPDX matching guidelines ignore. Once these differences are normalized, license detection is a hash join on
a digest. Matching is exact: a text that differs by a single word is treated as a different license.

Uses only DataFrame expressions, and shuffles digests rather than text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    flatten,
    inline_outer,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from waymark.llm.license_catalog import ALL_RIGHTS_RESERVED, build_license_catalog
from waymark.llm.text import let, text_or_empty
from waymark.operators.skew import salted_join
from waymark.sources.scratch import stage

# Substrings with spelling variants. Both sides of the join are normalized, so the result need not be a real word.
SPELLING_REPLACEMENTS = {
    "&": "and",
    "https": "http",
    "ence": "ense",
    "isation": "ization",
    "ise": "ize",
    "yse": "yze",
    "our": "or",
    "tre": "ter",
    "ogue": "og",
    "gement": "gment",
    "ll": "l",
    "programme": "program",
    "whilst": "while",
    "owner": "holder",
}
# License ID patterns for each category of reuse terms, strictest first.
LICENSE_TERMS_PATTERNS = {
    "reserved": f"^{ALL_RIGHTS_RESERVED}$",
    "restricted": "^CC-.*-N[CD]-",
    "copyleft": "^([AL]?GPL|GFDL|MPL|EPL|CC-BY-SA)-",
    "permissive": r"^(MIT|ISC|Zlib|Unlicense|0BSD|BSD-.-Clause|Apache-.*|CC0-.*|CC-BY-\d.*)$",
}

# Matches copyright notices, but not wrapped lines of license text that happen to start with "copyright" or "(c)".
_COPYRIGHT_PATTERN = (
    r"(?:©|c\)\h*\d{4}|copyright(?:\h*[©(<\[{:\d]|\h+(?!notice|holder|owner|law|licen|statement|interest|protect"
    r"|permission|disclaimer|(?:and|or|in|on|of|to|for|the software)\b)\p{L}))"
    r".*?(?:(?=(?:licen[sc]ed|released|distributed) under)|$(?:\n\W*+all rights reserved)?)"
)
_LIST_MARKER_PATTERN = r"(?:\d{1,2}[.)]|[a-z]\))\h"
_IGNORED_LINE_PREFIX_PATTERN = (
    rf"(?m)^[^\p{{L}}\p{{N}}©\n]*+(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})"
)


def canonicalize_lines(text: Column) -> Column:
    """Normalize case and spelling, strip copyright notices and list markers, and keep alphanumerics and newlines."""
    text = regexp_replace(lower(text), r"\r\n?", "\n")
    text = regexp_replace(text, _IGNORED_LINE_PREFIX_PATTERN, "")
    for variant, replacement in SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(replacement))
    return regexp_replace(text, r"[^a-z\n\p{L}\p{N}]+", "")


def compute_license_digests(catalog: DataFrame) -> DataFrame:
    """Return the ``digest`` and ``license_ids`` of each distinct canonical text in ``catalog``.

    A row without ``text`` may instead supply the ``canonical_sha256`` reported by ``scan_licenses``.
    """
    digest = _digest(
        nullif(_remove_line_breaks(canonicalize_lines(text_or_empty())), lit(""))
    )
    if "canonical_sha256" in catalog.columns:
        digest = coalesce(digest, unhex("canonical_sha256"))
    digests = catalog.select("license_id", digest.alias("digest")).dropna()
    return digests.groupBy("digest").agg(collect_set("license_id").alias("license_ids"))


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``is_license``, ``terms`` and ``canonical_sha256`` for each document.

    The full text is looked up in ``catalog`` (``license_id``, ``text``; defaults to ``build_license_catalog``). Each
    paragraph and line is also looked up, since a notice usually occupies its own. ``licenses`` is the sorted list of
    matches. ``is_license`` is true if the entire text is a license or notice. ``terms`` is the strictest matching
    category in ``LICENSE_TERMS_PATTERNS``, ``other`` for an unclassified license, or null if nothing matched.

    Null and empty texts never match. Rows are deduplicated by ID and canonical text. Other columns are ignored, and
    empty input produces empty output.
    """
    catalog_digests = stage(
        compute_license_digests(
            build_license_catalog(docs.sparkSession) if catalog is None else catalog
        )
    )
    passages = docs.select(
        "doc_id",
        inline_outer(let(canonicalize_lines(text_or_empty()), _passage_digests)),
    )
    is_full_text = col("digest") == col("whole")
    is_match = col("license_ids").isNotNull()
    doc_licenses = (
        salted_join(passages, catalog_digests, ["digest"], "left")
        .filter(is_full_text | is_match)
        .groupBy("doc_id", "whole")
        .agg(
            sort_array(array_distinct(flatten(collect_set("license_ids")))).alias(
                "licenses"
            ),
            bool_or(is_full_text & is_match).alias("is_license"),
        )
    )
    terms = _strictest_terms(col("licenses"))
    digest = lower(F.hex("whole"))
    return doc_licenses.select(
        "doc_id",
        "licenses",
        "is_license",
        terms.alias("terms"),
        digest.alias("canonical_sha256"),
    )


def _remove_line_breaks(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _passage_digests(lines: Column) -> Column:
    """Hash the text and each distinct paragraph and line, pairing each ``digest`` with the full-text hash ``whole``."""
    paragraphs = transform(split(lines, "\n\n"), _remove_line_breaks)
    passages = array_except(
        concat(paragraphs, split(lines, "\n")),
        array(lit(""), _remove_line_breaks(lines)),
    )

    def build_digest_pairs(full_digest: Column) -> Column:
        digests = concat(array(full_digest), transform(passages, _digest))
        return transform(
            digests,
            lambda digest: struct(full_digest.alias("whole"), digest.alias("digest")),
        )

    return let(_digest(_remove_line_breaks(lines)), build_digest_pairs)


def _strictest_terms(licenses: Column) -> Column:
    def match_category(category: str) -> Column:
        return when(
            exists(
                licenses,
                lambda license_id: license_id.rlike(LICENSE_TERMS_PATTERNS[category]),
            ),
            category,
        )

    *non_permissive, permissive = LICENSE_TERMS_PATTERNS
    has_unclassified = exists(
        licenses,
        lambda license_id: ~license_id.rlike("|".join(LICENSE_TERMS_PATTERNS.values())),
    )
    return coalesce(
        *map(match_category, non_permissive),
        when(has_unclassified, "other"),
        match_category(permissive),
    )
