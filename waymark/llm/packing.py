"""Best-fit bin packing of token chunks into training sequences, planned from a histogram of chunk lengths.

Chunks of equal length are interchangeable, so best-fit decreasing can operate on counts. It fills whole runs of
identical sequences at once, and its cost depends only on the sequence length. The plan maps rank ranges for each
length to sequence positions. Spark ranks the chunks within each length and joins them to the plan.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from waymark.llm.rows import create_literal_df, with_running_total
from waymark.llm.tokens import SEQUENCE_LENGTH
from waymark.sources.scratch import stage


class Placement(NamedTuple):
    """Assigns chunks of ``length``, from ``first_rank``, to consecutive sequences: ``each`` apiece, at ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute best-fit decreasing placements for ``histogram``, which maps chunk length to chunk count.

    Each length adds at most two runs, and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths. The
    plan therefore has under ``(2 * capacity) ** 1.5`` rows regardless of chunk count, and usually a few thousand.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    plan = []
    # Runs of equally full sequences as (free space, first sequence, count). The last run holds the empty sequences.
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, num_chunks in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < num_chunks:
            free_space, first_sequence, num_available = runs.pop(
                bisect_left(runs, (length,))
            )
            # The best-fit sequence remains the best fit after adding a chunk, so add as many as it can hold.
            chunks_per_sequence = min(free_space // length, num_chunks - num_placed)
            num_used = min(
                num_available, (num_chunks - num_placed) // chunks_per_sequence
            )
            plan.append(
                Placement(
                    length,
                    num_placed,
                    first_sequence,
                    num_used,
                    chunks_per_sequence,
                    capacity - free_space,
                )
            )
            num_placed += num_used * chunks_per_sequence
            insort(
                runs,
                (free_space - chunks_per_sequence * length, first_sequence, num_used),
            )
            if num_used < num_available:
                insort(
                    runs,
                    (free_space, first_sequence + num_used, num_available - num_used),
                )
    return plan


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks of ``length`` 1 to ``capacity``, e.g. from ``tokenize_into_chunks``.

    Sequence IDs and offsets start at 0 and leave no gaps. Chunks of equal length are ranked by a hash of their values,
    so the result is deterministic and adjacent chunks are unrelated. Duplicate rows are packed separately. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and others are preserved. Empty input produces empty output.
    """
    chunks = chunks.drop("sequence_id", "offset")
    atomic_cols = [
        col("piece")[field.name]
        for field in chunks.schema
        if isinstance(field.dataType, AtomicType)
    ]
    staged_chunks = stage(
        chunks.select(struct("*").alias("piece"), "length").withColumn(
            "hash", xxhash64(*atomic_cols)
        )
    )
    # Bound the collect: capacity + 1 distinct lengths are enough for the planner to reject invalid input.
    histogram = dict(
        staged_chunks.groupBy("length").count().limit(capacity + 1).collect()
    )
    placements = create_literal_df(
        chunks.sparkSession,
        (placement._asdict() for placement in plan_best_fit(histogram, capacity)),
        ", ".join(f"{name} long" for name in Placement._fields),
    )
    return (
        with_running_total(staged_chunks, ["length"], lit(1), col("hash"), "rank")
        .join(broadcast(stage(placements)), "length")
        .withColumn("place", col("rank") - col("first_rank"))
        .filter("place >= 0 AND place < sequences * each")
        .selectExpr(
            "piece.*",
            "first_sequence + place DIV each AS sequence_id",
            "`offset` + place % each * length AS `offset`",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids`` and ``length``, with the ``doc_ids`` and ``offsets`` of its chunks."""
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
            "parts"
        ),
        F.sum("length").alias("length"),
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
