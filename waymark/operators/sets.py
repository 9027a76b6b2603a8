"""Exact set-similarity joins, with sets represented as distinct ``owner``, ``element`` rows.

A self-join on an element is quadratic in its frequency. These joins sort the elements in one global order, rarest
first, and generate candidate pairs only from the prefix of each set in which a qualifying pair must overlap. This is
prefix filtering (Chaudhuri, Ganti and Kaushik, 2006; Xiao, Wang, Lin and Yu, 2008).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    row_number,
    struct,
)

from waymark.functions.columns import add_side_suffix, ordered_pair
from waymark.operators.skew import block_join, allow_skew_split, salted_join
from waymark.sources.scratch import stage

PAIR_KEYS = ["owner_left", "owner_right"]
# Prevents floating-point rounding from excluding a pair that lies exactly on a bound.
_EPSILON = 1e-9


def _filter_shared_elements(sets: DataFrame) -> DataFrame:
    """Keep rows whose element has more than one owner, and add the owner count as ``popularity``."""
    counts = (
        sets.groupBy("element")
        .agg(count("*").alias("popularity"))
        .filter("popularity > 1")
    )
    return salted_join(sets, counts, ["element"])


def find_overlapping_pairs(sets: DataFrame) -> DataFrame:
    """Return owner pairs with at least two common elements, with the smaller id on the left and a ``shared`` count.

    Such a pair must share an element that is not the most frequent in either set. Each set's most frequent element
    is therefore excluded from the self-join and looked up afterwards, so a near-universal element generates no pairs.
    """
    shared_elements = stage(_filter_shared_elements(sets))
    top_elements = shared_elements.groupBy("owner").agg(
        F.max(struct("popularity", "element")).alias("top")
    )
    prefixes = stage(
        salted_join(shared_elements, top_elements, ["owner"])
        .filter("element != top.element")
        .drop("popularity")
    )
    candidates = (
        block_join(
            add_side_suffix(prefixes, "right", ["element"]),
            add_side_suffix(prefixes, "left", ["element"]),
            ["element"],
        )
        .filter("owner_left < owner_right")
        # Of the two top elements, only the less frequent one can be in both sets.
        .groupBy(
            *PAIR_KEYS,
            expr("top_left = top_right AS same_top"),
            expr("least(top_left, top_right).element AS element"),
            expr("IF(top_left < top_right, owner_right, owner_left) AS owner"),
        )
        .count()
    )
    return (
        candidates.join(prefixes, ["owner", "element"], "left")
        .selectExpr(*PAIR_KEYS, "count + int(same_top OR top IS NOT NULL) AS shared")
        .filter("shared >= 2")
    )


def with_shared_count(
    pairs: DataFrame, owner_cols: list[str], sets: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` to distinct ``pairs``: the intersection size for the two owners in ``owner_cols``.

    Only the smaller set of each pair is expanded, so a very large set costs no more than the sets it is paired with.
    """
    sets = stage(sets)
    sizes = allow_skew_split(sets.groupBy("owner").count())
    pairs_with_sizes = pairs
    for owner_col in owner_cols:
        pairs_with_sizes = pairs_with_sizes.join(
            sizes.toDF(owner_col, f"_size_{owner_col}"), owner_col, "left"
        )
    size_structs = [
        struct(col(f"_size_{owner_col}").alias("size"), col(owner_col).alias("owner"))
        for owner_col in owner_cols
    ]
    smaller = least(*size_structs)["owner"]
    larger = greatest(*size_structs)["owner"]
    return (
        pairs_with_sizes.select(
            *pairs.columns, smaller.alias("owner"), larger.alias("_other")
        )
        .join(sets, "owner", "left")
        .join(
            sets.selectExpr("owner AS _other", "element", "true AS _is_shared"),
            ["_other", "element"],
            "left",
        )
        .groupBy(*pairs.columns)
        .agg(count("_is_shared").alias(output_col))
    )


def find_similar_pairs(
    sets: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with at least ``min_size`` elements whose ``jaccard`` similarity meets ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    lower_bound = threshold - _EPSILON
    sets_with_sizes = stage(
        salted_join(
            sets, _get_candidate_set_sizes(sets, lower_bound, min_size), ["owner"]
        )
    )
    # ``left_over`` counts this element and all later ones in the global order: an upper bound on the remaining overlap.
    frequency_window = Window.partitionBy("owner").orderBy(
        desc("popularity"), desc("element")
    )
    prefixes = stage(
        _filter_shared_elements(sets_with_sizes)
        .withColumn("left_over", row_number().over(frequency_window))
        .filter(col("left_over") >= col("size") * lower_bound)
    )
    min_overlap_ratio = lower_bound / (1 + lower_bound)
    short_prefixes = prefixes.filter(
        col("left_over") >= col("size") * 2 * min_overlap_ratio
    )
    candidates = (
        block_join(
            add_side_suffix(prefixes, "right", ["element"]),
            add_side_suffix(short_prefixes, "left", ["element"]),
            ["element"],
        )
        .filter(
            "size_left < size_right OR size_left = size_right AND owner_left < owner_right"
        )
        .withColumn("sizes", col("size_left") + col("size_right"))
        .filter(
            least("left_over_left", "left_over_right")
            >= col("sizes") * min_overlap_ratio
        )
        .select(*ordered_pair(*PAIR_KEYS, "owner"), "sizes")
        .distinct()
    )
    return (
        with_shared_count(
            candidates, PAIR_KEYS, sets_with_sizes.select("owner", "element"), "shared"
        )
        .selectExpr(*PAIR_KEYS, "shared", "shared / (sizes - shared) AS jaccard")
        .filter(col("jaccard") >= threshold)
    )


def _get_candidate_set_sizes(
    sets: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return ``owner`` and ``size`` for sets of at least ``min_size``, dropping the largest if it is too big to match."""
    sizes = (
        sets.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    second_largest = sizes.orderBy(desc("size")).limit(2).agg(F.min("size")).scalar()
    return sizes.filter(col("size") * threshold <= second_largest)
