"""Bloom filters that prefilter wide rows before a selective join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnotnull, lit

# Maximum Bloom filter size in words, which bounds the broadcast. False positives stay rare up to about 20 million keys.
SIEVE_WORDS = 1 << 21


def sieve(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys`` and definite non-matches.

    Uses a fixed-size blocked Bloom filter, so the false positive rate grows with the number of keys.
    """
    probed, might_match = _probe_bloom_filter(df, keys)
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def bloom_split_by_any(
    df: DataFrame, values: Sequence[Column], keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` like ``sieve``, by whether any of ``values`` may be in ``keys``. Nulls never match."""
    # Temporarily rename the columns by position to avoid collisions with the filter's columns.
    input_cols = [f"_own_{i}" for i in range(len(df.columns))]
    probe_cols = [f"_value_{i}" for i in range(len(values))]
    flagged = df.select("*", *values, lit(False)).toDF(
        *input_cols, *probe_cols, "is_hit"
    )
    for name in probe_cols:
        probed, might_match = _probe_bloom_filter(
            flagged.withColumn("key", col(name)), keys
        )
        flagged = probed.select(
            *input_cols,
            *probe_cols,
            (col("is_hit") | isnotnull("key") & might_match).alias("is_hit"),
        )
    candidates, unmatched = (
        flagged.filter(condition).select(*input_cols).toDF(*df.columns)
        for condition in ("is_hit", "NOT is_hit")
    )
    return candidates, unmatched


def _probe_bloom_filter(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    word_index = expr(f"pmod(xxhash64(key), {SIEVE_WORDS}) AS word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int((xxhash64(key) >> {shift}) & 63))"
            for shift in (32, 38, 44, 50)
        )
    )
    bloom_filter = keys.groupBy(word_index).agg(bit_or(mask).alias("bits"))
    probed = df.select("*", word_index).join(broadcast(bloom_filter), "word", "left")
    return probed, col("bits").bitwiseAND(mask).eqNullSafe(mask)
