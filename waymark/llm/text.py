"""Column expressions for text processing. Words are delimited by ASCII whitespace (Java's ``\\s``)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
)


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S+"), 0)


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. Single spaces are skipped, avoiding nearly all replacements."""
    return regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " ")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    A named column would not work here, as the optimizer would inline it into every lambda call.
    """
    return transform(array(value), lambda x: func(x))[0]


def word_ngrams(words: Column, n: int) -> Column:
    """Return the space-joined n-grams, or an empty array for fewer than ``n`` words. Bind ``words`` with ``let``."""
    first_words = F.slice(words, 1, greatest(size(words) - (n - 1), lit(0)))
    return transform(
        first_words,
        lambda word, i: concat_ws(" ", word, *(words[i + k] for k in range(1, n))),
    )
