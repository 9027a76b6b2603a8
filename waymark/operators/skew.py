"""Salted equi-joins that keep tasks balanced when join keys are skewed.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, and it measures
skew in input bytes. That misses joins against a per-key aggregate and joins whose output is far larger than the input.
These joins salt each skewed key into blocks and replicate only that key's rows on the other side, once per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from waymark.session import (
    estimate_size_in_bytes,
    is_broadcastable,
    get_shuffle_partitions,
)
from waymark.sources.scratch import stage

ROWS_PER_BLOCK = 20_000
ROWS_PER_PAIRING_BLOCK = 128
MAX_BLOCKS = 16_384
# Bounds the broadcast list of skewed keys. A key beyond the limit holds under 1/MAX_SKEWED_KEYS of the rows,
# and is joined unsalted in a single block.
MAX_SKEWED_KEYS = 50_000
MAX_HASHED_BYTES_PER_TASK = 16 << 20


def _find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_block: int
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(f"_rows > {rows_per_block}")
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_SKEWED_KEYS)
        .selectExpr(
            *keys, f"least(ceil(_rows / {rows_per_block}), {MAX_BLOCKS}) AS _blocks"
        )
    )


def _assign_salt(
    rows: DataFrame, skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # The salt must be stable across task retries, which rules out rand(). The partition id spreads exact duplicates.
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salt = coalesce(
        pmod(xxhash64(spark_partition_id(), *hashable_cols), "_blocks"), lit(0)
    )
    return rows.join(broadcast(skewed_keys), list(keys), "left").select(
        *rows.columns, salt.alias("_block")
    )


def _replicate_across_salts(
    rows: DataFrame, skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    salts = expr("explode(sequence(0, coalesce(_blocks, 1) - 1)) AS _block")
    return rows.join(broadcast(skewed_keys), list(keys), "left").select(
        *rows.columns, salts
    )


def _join_with_salt(
    rows: DataFrame,
    lookup: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    rows = _assign_salt(rows, skewed_keys, keys)
    lookup = _replicate_across_salts(lookup, skewed_keys, keys)
    return rows.join(lookup, [*keys, "_block"], how).drop("_block")


def salt_skewed_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_block: int
) -> DataFrame:
    """Add a ``_block`` salt column that splits each skewed key into blocks of about ``rows_per_block`` rows."""
    return _assign_salt(rows, _find_skewed_keys(rows, keys, rows_per_block), keys)


def salt_join_sides(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], rows_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_block`` salt column to both sides so that each matching pair of rows joins in exactly one block."""
    skewed_keys = _find_skewed_keys(rows, keys, rows_per_block)
    return _assign_salt(rows, skewed_keys, keys), _replicate_across_salts(
        partners, skewed_keys, keys
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` with few rows per key.

    A small lookup is broadcast, which avoids shuffling ``rows``. Otherwise ``rows`` is read twice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return unmatched lookup rows once per block"
        )
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return _join_with_salt(
        rows, lookup, _find_skewed_keys(rows, keys, rows_per_block), keys, how
    )


def salted_join_lookups(rows: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Join materialized ``rows`` to one lookup per key column, as in ``salted_join``.

    Skewed keys are detected on the original ``rows`` to avoid recomputing earlier joins for each later one.
    """
    joined = rows
    for key, lookup in lookups.items():
        if is_broadcastable(lookup):
            joined = joined.join(broadcast(lookup), key)
        else:
            joined = _join_with_salt(
                joined, lookup, _find_skewed_keys(rows, [key], ROWS_PER_BLOCK), [key]
            )
    return joined


def allow_skew_split(lookup: DataFrame) -> DataFrame:
    """Rebalance an aggregate that is too large to broadcast, so that AQE can split a skewed join against it.

    Use this when the skewed side is too expensive to read twice.
    """
    return lookup if is_broadcastable(lookup) else lookup.hint("rebalance")


def hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Hint a narrow, materialized table with unique keys as the build side of a hash join, to avoid sorting wide rows.

    The table is broadcast if the session allows it. If it is too large per task, Spark falls back to a sort-merge join.
    """
    if is_broadcastable(lookup):
        return broadcast(lookup)
    fits_in_memory = estimate_size_in_bytes(
        lookup
    ) <= MAX_HASHED_BYTES_PER_TASK * get_shuffle_partitions(lookup.sparkSession)
    return lookup.hint("shuffle_hash") if fits_in_memory else lookup


def block_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    rows_per_block: int = ROWS_PER_PAIRING_BLOCK,
) -> DataFrame:
    """Perform a many-to-many inner join that distributes each skewed key across tasks.

    The partition count is fixed because AQE would coalesce partitions that are small but expensive to process.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    rows, partners = (
        side.repartition(num_partitions, *keys, "_block")
        for side in salt_join_sides(rows, partners, keys, rows_per_block)
    )
    return partners.join(rows.hint("merge"), [*keys, "_block"]).drop("_block")


class SaltedTable:
    """A skewed table for repeated joins. Its rows are materialized and its skewed keys detected only once."""

    def __init__(self, rows: DataFrame, key: str, rows_per_block: int = ROWS_PER_BLOCK):
        self.rows, self.key = stage(rows), key
        skewed_keys = _find_skewed_keys(self.rows, [key], rows_per_block)
        self._heavy = None if skewed_keys.isEmpty() else stage(skewed_keys)

    def join(self, lookup: DataFrame) -> DataFrame:
        if self._heavy is None:
            return self.rows.join(lookup, self.key)
        return _join_with_salt(self.rows, lookup, self._heavy, [self.key])
