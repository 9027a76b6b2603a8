"""Iterative graph algorithms over ``src``, ``dst`` edges: PageRank, shortest paths and label propagation."""

import math
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    desc,
    explode,
    expr,
    lit,
)

from waymark.functions.columns import sum_of
from waymark.operators.graphs import symmetrize_edges
from waymark.operators.ranking import first_per_key
from waymark.operators.skew import SaltedTable, allow_skew_split, salted_join
from waymark.sources.scratch import stage, stage_concurrently

STEPS_PER_JOB = 6
# If extrapolation has not converged after this many jobs, fall back to plain iteration, which always converges.
MAX_EXTRAPOLATIONS = 10
HUB_DEGREE = 100
# Each hub uses one bit of a 64-bit word, and a word is added each time a large graph's edge count doubles. Any
# remaining hubs stay in the graph and are searched like other nodes.
HUBS_PER_WORD = 63
EDGES_FOR_ONE_WORD = 65_536


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return ``node``, ``in_degree`` and PageRank ``score``, with each score accurate to a relative ``tolerance``.

    ``edges`` must be distinct directed edges without self-loops. Dangling nodes distribute their score to all nodes.
    This is equivalent to solving ``x = 1 + damping * inflow(x)`` and normalizing the sum to 1, which avoids a global
    aggregation per iteration. Each job runs several iterations, and the next job starts from the linear combination
    of them with the smallest residual (reduced-rank extrapolation).
    """
    edges = stage(edges.select("src", "dst"))
    nodes = stage(
        edges.selectExpr("stack(2, src, 1, dst, 0) AS (src, is_out)")
        .groupBy("src")
        .agg(
            F.sum("is_out").alias("out_degree"),
            F.sum(1 - col("is_out")).alias("in_degree"),
        )
    )
    weighted_edges = salted_join(edges, nodes, ["src"]).select(
        "src", "dst", (damping / col("out_degree")).alias("share")
    )
    # Zero-weight self-loops keep every node and its earlier iterates in the table.
    transitions = SaltedTable(
        weighted_edges.unionByName(
            nodes.selectExpr("src", "src AS dst", "0D AS share")
        ),
        "src",
    )
    # A residual of at most r * (1 + x / walk_length_bound) at every node gives a relative error of at most 2r in x, and
    # 4r after normalization. ``walk_length_bound`` bounds the mean length of the walks that contribute to any score.
    walk_length_bound = math.log((nodes.count() + 1) / (1 - damping)) / -math.log(
        damping
    ) + 1 / (1 - damping)
    iterate_cols = [f"x{step}" for step in range(STEPS_PER_JOB + 1)]
    scale = 1 + F.abs(iterate_cols[-1]) / walk_length_bound
    residuals = [
        (col(after) - col(before)) / scale
        for before, after in zip(iterate_cols, iterate_cols[1:])
    ]
    index_pairs = list(combinations_with_replacement(range(STEPS_PER_JOB), 2))

    state = nodes.selectExpr("src", "1D AS x0")
    for job in count():
        for step in range(STEPS_PER_JOB):
            prior_iterates = [
                expr(f"sum(IF(src = dst, {name}, 0)) AS {name}")
                for name in iterate_cols[: step + 1]
            ]
            next_iterate = expr(
                f"1 + sum(share * {iterate_cols[step]}) AS {iterate_cols[step + 1]}"
            )
            state = (
                transitions.join(state)
                .groupBy("dst")
                .agg(*prior_iterates, next_iterate)
                .withColumnRenamed("dst", "src")
            )
        state = stage(state)
        total, max_residual, *inner_products = state.agg(
            F.sum(iterate_cols[-1]),
            F.max(F.abs(residuals[-1])),
            *(F.sum(residuals[i] * residuals[j]) for i, j in index_pairs),
        ).first()
        if total is None or max_residual <= tolerance / 4:
            score = col(iterate_cols[-1]) / (total or 1.0)
            return state.join(nodes, "src").select(
                col("src").alias("node"), "in_degree", score.alias("score")
            )
        weights = (
            _solve_extrapolation_weights(index_pairs, inner_products)
            if job < MAX_EXTRAPOLATIONS
            else np.eye(STEPS_PER_JOB)[-1]
        )
        state = state.select(
            "src",
            sum_of(col(x) * float(w) for x, w in zip(iterate_cols[1:], weights)).alias(
                "x0"
            ),
        )


def _solve_extrapolation_weights(
    index_pairs: list[tuple[int, int]], inner_products: list[float]
) -> np.ndarray:
    """Return weights that sum to 1 and minimize the combined residual, given the residuals' inner products."""
    gram = np.zeros((STEPS_PER_JOB, STEPS_PER_JOB))
    for (i, j), value in zip(index_pairs, inner_products):
        gram[i, j] = gram[j, i] = value
    weights = np.linalg.solve(
        gram + np.eye(STEPS_PER_JOB) * gram.trace() * 1e-12, np.ones(STEPS_PER_JOB)
    )
    return weights / weights.sum()


def with_shortest_path_lengths(
    pairs: DataFrame, edges: DataFrame, max_hops: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Add ``hops`` to distinct ``one``, ``other`` pairs: the shortest undirected path length, or null above ``max_hops``.

    Expanding a hub makes the frontier very large, so distances to the largest hubs are computed once for all nodes.
    A bidirectional breadth-first search then runs without those hubs, one path length at a time, while a shorter path
    is possible and neither frontier is empty. The smaller frontier is expanded first. The outermost expansion, which
    is by far the largest, only feeds a semi-join and is never materialized.
    """
    pairs, edges = stage_concurrently(pairs, edges.select("src", "dst"))
    num_words = 1 + (edges.count() // EDGES_FOR_ONE_WORD).bit_length()
    hub_candidates = (
        symmetrize_edges(edges)
        .groupBy("src")
        .count()
        .filter(col("count") >= hub_degree)
    )
    hubs = [
        row.src
        for row in hub_candidates.orderBy(desc("count"), "src")
        .limit(num_words * HUBS_PER_WORD)
        .collect()
    ]
    adjacent_pairs = pairs.join(
        symmetrize_edges(edges).toDF("one", "other"), ["one", "other"], "left_semi"
    )
    upper_bounds = pairs.withColumn("hops", lit(max_hops + 1)).unionByName(
        adjacent_pairs.withColumn("hops", lit(1))
    )
    if hubs:
        upper_bounds = upper_bounds.unionByName(
            _compute_hub_path_lengths(hubs, pairs, edges, max_hops)
        )
    adjacency = SaltedTable(
        symmetrize_edges(edges.filter(~col("src").isin(hubs) & ~col("dst").isin(hubs))),
        "src",
    )

    def expand_frontier(frontier: DataFrame, origins: DataFrame) -> DataFrame:
        return (
            adjacency.join(frontier.join(origins, "origin", "left_semi"))
            .selectExpr("origin", "dst AS src")
            .distinct()
        )

    active = _keep_shortest_paths(upper_bounds).selectExpr(
        "*", "one AS near", "other AS far"
    )
    frontier = _get_distinct_endpoints(active, "near", "far").selectExpr(
        "origin", "origin AS src"
    )
    visited = frontier.withColumn("steps", lit(0))
    resolved = active.limit(0)
    for length in range(2, max_hops + 1):
        can_improve = (col("hops") > length) & col("near").isNotNull()
        resolved = resolved.unionByName(active.filter(~can_improve))
        active = active.filter(can_improve)
        if length % 2:
            origins = _get_distinct_endpoints(active, "near", "far")
            expanded = expand_frontier(frontier, origins).withColumn(
                "steps", lit(length // 2)
            )
            visited = visited.join(origins, "origin", "left_semi").unionByName(expanded)
            visited = stage(
                visited.groupBy("origin", "src").agg(F.min("steps").alias("steps"))
            )
            far_frontier = frontier = visited.filter(col("steps") == length // 2).drop(
                "steps"
            )
            active = stage(_orient_by_frontier_size(active, frontier))
        else:
            far_frontier = expand_frontier(
                frontier, _get_distinct_endpoints(active, "far")
            )
        near_frontier = active.join(
            expand_frontier(frontier, _get_distinct_endpoints(active, "near")).toDF(
                "near", "src"
            ),
            "near",
        )
        connected = near_frontier.join(
            far_frontier.toDF("far", "src"), ["far", "src"], "left_semi"
        )
        active = _keep_shortest_paths(
            active.unionByName(connected.drop("src").withColumn("hops", lit(length)))
        )
    return resolved.unionByName(active).selectExpr(
        "one", "other", f"IF(hops <= {max_hops}, hops, NULL) AS hops"
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return stage(
        paths.groupBy(*paths.drop("hops").columns).agg(F.min("hops").alias("hops"))
    )


def _get_distinct_endpoints(pairs: DataFrame, *endpoint_cols: str) -> DataFrame:
    return pairs.select(explode(array(*endpoint_cols)).alias("origin")).distinct()


def _orient_by_frontier_size(pairs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Label the endpoint with the smaller frontier ``near`` and the other ``far``; both null if a frontier is empty."""
    sizes = allow_skew_split(frontier.groupBy("origin").count())
    return (
        pairs.join(sizes.toDF("one", "a"), "one", "left")
        .join(sizes.toDF("other", "b"), "other", "left")
        .selectExpr(
            *("one", "other", "hops"),
            "CASE WHEN a <= b THEN one WHEN a > b THEN other END AS near",
            "CASE WHEN a <= b THEN other WHEN a > b THEN one END AS far",
        )
    )


def _compute_hub_path_lengths(
    hubs: list, pairs: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Return each pair's shortest path length through a hub, up to ``max_hops``, with one row per bitmask word."""
    self_loops = symmetrize_edges(edges).selectExpr("src", "src AS dst").distinct()
    adjacency = SaltedTable(symmetrize_edges(edges).union(self_loops), "src")
    # Bit i of ``within[d]`` is set if hub i of the word is at most d hops away.
    hub_masks = (
        adjacency.rows.filter((col("src") == col("dst")) & col("src").isin(hubs))
        .withColumn("hub", array_position(lit(hubs), col("src")).cast("int") - 1)
        .selectExpr(
            "src",
            f"hub DIV {HUBS_PER_WORD} AS word",
            f"array(shiftleft(1L, hub % {HUBS_PER_WORD})) AS within",
        )
    )
    own_bit = expr("bit_or(IF(src = dst, within[0], 0))")
    for depth in range(1, max_hops + 1):
        propagated = array(
            own_bit, *(bit_or(col("within")[hops]) for hops in range(depth))
        )
        hub_masks = (
            adjacency.join(hub_masks)
            .groupBy("dst", "word")
            .agg(propagated.alias("within"))
            .withColumnRenamed("dst", "src")
        )
    hub_masks = stage(hub_masks)
    cases = " ".join(
        f"WHEN ({' | '.join(f'(a[{i}] & b[{hops - i}])' for i in range(hops + 1))}) != 0 THEN {hops}"
        for hops in range(1, max_hops + 1)
    )
    return (
        pairs.join(hub_masks.toDF("one", "word", "a"), "one")
        .join(hub_masks.toDF("other", "word", "b"), ["other", "word"])
        .selectExpr("one", "other", f"CASE {cases} END AS hops")
    )


def propagate_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate labels breadth-first from the ``node``, ``label`` seeds until no more nodes can be reached.

    In each iteration, every unlabelled neighbour of a labelled node takes the most common label among its labelled
    neighbours, with ties broken by the lowest label. Returns ``node``, ``label``, ``wave`` (the iteration number) and
    ``votes`` for non-seed nodes; the last three are null for unreachable nodes.
    """
    frontier = stage(seeds)
    adjacency = SaltedTable(
        symmetrize_edges(edges).join(
            frontier.selectExpr("node AS dst"), "dst", "left_anti"
        ),
        "src",
    )
    labelled = frontier.selectExpr("node", "label", "0 AS wave", "0L AS votes").limit(0)
    for iteration in count(1):
        votes = (
            adjacency.join(frontier.selectExpr("node AS src", "label"))
            .groupBy(col("dst").alias("node"), "label")
            .agg(lit(iteration).alias("wave"), F.count("*").alias("votes"))
            .join(labelled, "node", "left_anti")
        )
        labelled = stage(
            labelled.unionByName(
                first_per_key(votes, ["node"], [desc("votes"), "label"])
            )
        )
        frontier = labelled.filter(col("wave") == iteration)
        if frontier.isEmpty():
            return (
                adjacency.rows.selectExpr("dst AS node")
                .distinct()
                .join(labelled, "node", "left")
            )
