"""Row utilities shared by the corpus operators, which plan on narrow DataFrames and shuffle the text at most once."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from waymark.operators.ranking import first_per_key
from waymark.operators.sieve import sieve
from waymark.operators.skew import hint_hash_join
from waymark.session import get_shuffle_partitions
from waymark.sources.scratch import stage


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps([*rows])), f"array<struct<{schema}>>"))
    )


def row_key(id_col: str = "doc_id", content: Sequence[str] = ("text",)) -> Column:
    """Build a key that identifies a row across scans, even if its ID is null or reused for different content."""
    return struct(
        col(id_col).cast("long").alias("id"), xxhash64(*content).alias("content")
    )


def replicate_rows(df: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Replicate the rows of ``df`` according to ``copy_counts``, which has every row's ``key`` and ``copies``.

    Rows that share a key are interchangeable, and their copy counts are summed. Only rows whose count may change are
    joined; the rest pass through without a shuffle.
    """
    totals = copy_counts.groupBy("key").agg(
        F.sum(col("copies").cast("int")).alias("copies"), count("*").alias("found")
    )
    changes = stage(totals.filter("copies != found"))
    candidates, unchanged = sieve(
        df.select(struct("*").alias("row"), key.alias("key")), changes
    )
    joined = candidates.join(hint_hash_join(changes), "key", "left")
    needs_dedup = expr("coalesce(found > 1 AND copies > 0, false)")
    if not changes.filter(needs_dedup).isEmpty():
        deduplicated = first_per_key(
            joined.filter(needs_dedup), ["key"], [col("row").cast("string")]
        )
        joined = joined.filter(~needs_dedup).unionByName(deduplicated)
    replicated = joined.select(
        "row", expr("explode(array_repeat(0, int(coalesce(copies, 1))))")
    )
    return unchanged.select("row.*").union(replicated.select("row.*"))


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    amount: Column,
    shuffle_hash: Column,
    output_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of ``amount`` per ``keys``, ordered by the 64-bit ``shuffle_hash``.

    Each key's rows are bucketed by the leading bits of the hash. Only the bucket totals are combined per key, so this
    tolerates arbitrary key skew. Null is a valid key. ``df`` is scanned twice.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    bucket_key = struct(
        struct(*keys).alias("key"),
        shiftright(shuffle_hash, 64 - bucket_bits).alias("number"),
    )
    bucketed = df.drop(output_col).select(
        struct("*").alias("row"),
        bucket_key.alias("slice"),
        shuffle_hash.alias("hash"),
        amount.alias("amount"),
    )

    def sum_preceding(window) -> Column:
        return F.sum("amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("amount")

    bucket_offsets = (
        bucketed.groupBy("slice")
        .agg(F.sum("amount").alias("amount"))
        .select(
            "slice",
            sum_preceding(
                Window.partitionBy("slice.key").orderBy("slice.number")
            ).alias("start"),
        )
    )
    offset_in_bucket = sum_preceding(
        Window.partitionBy("slice").orderBy(
            "hash", *(col("row")[name] for name in tiebreakers)
        )
    )
    totals = bucketed.join(bucket_offsets, "slice").select(
        "row", (col("start") + offset_in_bucket).alias("total")
    )
    return totals.select("row.*", col("total").alias(output_col))
