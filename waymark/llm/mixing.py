"""Weighted source mixing that keeps source proportions nearly constant across any contiguous range of the output.

Each source's documents are reshuffled every epoch, concatenated into a stream and split into fixed-size blocks. The
mix is a sequence of slots: slot ``k`` is assigned to the source whose cumulative weight interval contains the
``k``-th van der Corput point. A source's ``n``-th slot holds its ``n``-th block.

Uses only DataFrame expressions, and keeps the list of sources in a DataFrame as well.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from waymark.llm.rows import row_key, with_running_total
from waymark.llm.text import text_or_empty, word_count
from waymark.operators.ranking import with_global_rank
from waymark.operators.skew import salted_join
from waymark.session import get_shuffle_partitions
from waymark.sources.scratch import stage

BLOCK_SIZE = 2048


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan that references documents without storing their text.

    ``spans`` defines the mix. Each row places ``length`` tokens of ``doc_id``, beginning at token ``start``, at
    ``offset`` in ``slot``, and records the ``source`` and ``epoch`` they were sampled from.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame
    size: Column
    seed: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each document."""
        token_counts = self.spans.groupBy("row").agg(F.sum("length").alias("taken"))
        return (
            salted_join(
                self.documents,
                self.sources.select("origin", "source_size", "target"),
                ["origin"],
            )
            .join(token_counts, "row", "left")
            .selectExpr(
                "key.id AS doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "origin.source",
            )
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs``, whole and unchanged, once for each epoch that includes them.

        The document at which a source reaches its target is included, along with its duplicates, if at least half
        of it is sampled. Its sampling position is the cutoff for all other documents, which avoids moving the text.
        """
        cutoffs = stage(
            self.spans.groupBy("source", "epoch", "draw", "row", "size")
            .agg(F.sum("length").alias("taken"))
            .filter("2 * taken >= size")
            .groupBy(_null_safe_source_key())
            .agg(F.max(struct("epoch", "draw")).alias("last"))
        )
        keyed_docs = docs.filter(self.size > 0).select(
            struct("*").alias("row"),
            _document_key().alias("key"),
            _null_safe_source_key(),
        )
        num_copies = col("last.epoch") + (
            _shuffle_hash(self.seed, "last.epoch") <= col("last.draw")
        ).cast("int")
        return salted_join(keyed_docs, cutoffs, ["origin"]).select(
            inline(array_repeat("row", num_copies))
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    size: Column | None = None,
) -> MixPlan:
    """Plan a mix of ``docs`` by ``source``. Sources missing from ``weights`` (``source``, ``weight``) are excluded.

    The total token budget is ``budget`` times the corpus size. Each source's target is capped at ``max_epochs`` times
    its size, and the excess is redistributed by weight to any sources still below their cap. Each source contributes
    its target, rounded down to a whole token. ``size`` is a document's token count and defaults to its word count.

    Null is a valid source. Null and empty texts have size 0 and are never sampled. Duplicate rows count as separate
    documents. Other columns are ignored, and empty input produces empty output. The mix is deterministic for the
    same rows and ``seed``, regardless of partitioning.
    """
    if budget < 0 or max_epochs < 0 or block_size < 1:
        raise ValueError(
            "the budget and the epochs can't be negative, and a block holds at least one token"
        )
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size, lit(0)).cast("long")
    )
    documents = stage(
        docs.select(
            _document_key().alias("key"), _null_safe_source_key(), size.alias("size")
        ).withColumn("row", monotonically_increasing_id())
    )
    weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum(col("weight").cast("decimal(28, 12)")).alias("weight")
    )
    sources = stage(
        documents.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weight", greatest("weight", lit(0)))
    )
    # Add an epsilon so that floating-point division error doesn't round an integer target down.
    quotas = _with_targets(sources, budget, max_epochs).withColumn(
        "quota", floor(col("target") + 1e-6)
    )
    quotas = quotas.withColumn(
        "blocks", expr(f"(quota + {block_size - 1}) DIV {block_size}")
    )
    sources = stage(
        with_running_total(
            quotas, [], col("blocks"), xxhash64("origin"), "first_point", ["origin"]
        )
    )
    spans = _split_into_blocks(documents, sources, block_size, seed).join(
        build_source_schedule(sources), ["origin", "block"]
    )
    spans = spans.select(
        "slot",
        "offset",
        "doc_id",
        "start",
        "length",
        "epoch",
        "origin.source",
        "size",
        "draw",
        "row",
    )
    return MixPlan(documents, sources, spans, size, seed)


def assign_cyclic_weights(docs: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    ranked = with_global_rank(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    return ranked.select(
        "source",
        lit([*pattern])[((col("rank") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def _document_key() -> Column:
    return row_key(content=("text", "source"))


def _shuffle_hash(seed: int, epoch_col: str) -> Column:
    """Return the pseudorandom sort key for a source's documents within an epoch."""
    return xxhash64(lit(seed), epoch_col, "key")


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct("source").alias("origin")


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the tokens per unit weight until uncapped sources absorb the excess."""
    token_cap = col("source_size") * float(max_epochs)
    weight = col("weight").cast("double")
    tokens_per_weight = 0.0
    while True:
        is_capped = (token_cap <= weight * tokens_per_weight) & (weight > 0)
        total_size, capped_size, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (budget * total_size - max_epochs * capped_size) / float(uncapped_weight)
            if uncapped_weight
            else tokens_per_weight
        )
        if next_estimate <= tokens_per_weight:
            return sources.withColumn(
                "target", least(token_cap, weight * tokens_per_weight)
            )
        tokens_per_weight = next_estimate


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Split sampled documents into spans at the ``block`` boundaries of their source's stream."""
    active_sources = sources.filter("quota > 0").select(
        "origin", "source_size", "quota"
    )
    doc_epochs = salted_join(
        documents.filter("size > 0"), active_sources, ["origin"]
    ).withColumn(
        "epoch", expr("explode(sequence(0, int((quota - 1) DIV source_size)))")
    )
    hashed_docs = doc_epochs.withColumn("draw", _shuffle_hash(seed, "epoch"))
    return (
        with_running_total(
            hashed_docs,
            ["origin", "epoch"],
            col("size"),
            col("draw"),
            "earlier",
            ["key", "row"],
        )
        .withColumn("begin", expr("epoch * source_size + earlier"))
        .filter("begin < quota")
        .withColumn("stop", expr("least(begin + size, quota)"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(begin DIV {block_size}, (stop - 1) DIV {block_size}))"
            ),
        )
        .withColumn("cut", expr(f"greatest(begin, block * {block_size})"))
        .selectExpr(
            *(
                "origin",
                "block",
                "row",
                "key.id AS doc_id",
                "size",
                "epoch",
                "draw",
                "cut - begin AS start",
            ),
            f"least(stop, (block + 1) * {block_size}) - cut AS length",
            f"cut % {block_size} AS `offset`",
        )
    )


def build_source_schedule(sources: DataFrame) -> DataFrame:
    """Map each ``slot``, numbered consecutively from 0, to its ``origin`` and ``block`` index within that source.

    Each source covers ``blocks`` points starting at ``first_point``. Scaled to integers, the first ``2**bits`` van der
    Corput points are the bit-reversed step numbers. Every point occurs once, so each source gets exactly its number
    of slots. Steps whose point falls beyond the last source's interval are skipped.
    """
    spark = sources.sparkSession
    intervals = sources.filter("blocks > 0").selectExpr(
        "origin", "first_point", "first_point + blocks AS end_point"
    )
    num_sources, num_points = intervals.selectExpr(
        "count(*)", "coalesce(max(end_point), 0)"
    ).first()
    bits = max(num_points - 1, 1).bit_length()
    # Use about one bin per source to turn the range join into an equi-join.
    bin_bits = max(bits - num_sources.bit_length(), 0)
    binned_intervals = intervals.withColumn(
        "cell",
        expr(
            f"explode(sequence(first_point >> {bin_bits}, (end_point - 1) >> {bin_bits}))"
        ),
    )
    bit_reversal_sql = " + ".join(
        f"(((step >> {bit}) & 1) << {bits - 1 - bit})" for bit in range(bits)
    )
    steps = (
        spark.range(1 << bits, numPartitions=get_shuffle_partitions(spark))
        .toDF("step")
        .withColumn("point", expr(bit_reversal_sql))
        .withColumn("cell", shiftright("point", bin_bits))
    )
    return (
        salted_join(steps, binned_intervals, ["cell"])
        .filter("point >= first_point AND point < end_point")
        .selectExpr(
            f"{_count_earlier_points_sql(f'{num_points}L', bits)} AS slot",
            "origin",
            f"{_count_earlier_points_sql('end_point', bits)} - {_count_earlier_points_sql('first_point', bits)} AS block",
        )
    )


def _count_earlier_points_sql(bound: str, bits: int) -> str:
    """Build SQL that counts the steps before ``step`` with a point below ``bound``, to rank slots without a sort.

    Each set bit of ``step`` represents a power-of-two-sized group of earlier steps whose points are evenly spaced.
    """
    terms = []
    for bit in range(bits):
        spacing = 1 << bits - bit
        terms.append(
            f"((step >> {bit}) & 1) * (({bound} - point % {spacing // 2}L + {spacing - 1}L) DIV {spacing}L)"
        )
    return f"({' + '.join(terms)})"
