"""Connected components, triangle counts and communities of an undirected graph of distinct ``src``, ``dst`` edges.

Each iteration is staged in the shared scratch directory to truncate lineage, so losing an executor recomputes at most
one step. Joins on nodes are salted to handle skew from high-degree nodes, regardless of adaptive execution settings.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from waymark.operators.forest import merge_trees
from waymark.operators.skew import salted_join, salted_join_lookups
from waymark.sources.scratch import stage

ARCS_PER_MERGE = 500_000
MIN_MODULARITY_GAIN = 0.01


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed arcs, one per direction, preserving other columns."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def with_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add ``src_value`` and ``dst_value`` to staged ``edges`` from a (node, value) lookup table."""
    return salted_join_lookups(
        edges, {end: node_values.toDF(end, f"{end}_value") for end in ("src", "dst")}
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``parent``."""
    parents = with_endpoint_values(edges, mapping).drop("src", "dst")
    return parents.withColumnsRenamed({"src_value": "src", "dst_value": "dst"})


def _resolve_groups(mappings: list[DataFrame]) -> DataFrame:
    """Compose successive ``node``, ``parent`` mappings and use each group's smallest node as its id."""
    resolved = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = salted_join(
            mapping, resolved.toDF("parent", "root"), ["parent"], "left"
        )
        resolved = stage(
            joined.select("node", coalesce("root", "parent").alias("parent"))
        )
    groups = resolved.groupBy("parent").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(resolved, groups, ["parent"]).drop("parent")


def connected_components(
    edges: DataFrame, arcs_per_merge: int = ARCS_PER_MERGE
) -> DataFrame:
    """Return ``node``, ``group_id`` and ``group_size`` for every node. Isolated nodes need a self-loop to appear.

    The graph is contracted until no edges remain. In each iteration, tasks run union-find on local batches of arcs,
    and every node joins the group with the lowest hash. Rehashing each time keeps the number of iterations
    logarithmic, even for a long path (Bögeholz, Brand and Todor, 2020).
    """

    def find_local_components(arcs: pd.DataFrame) -> pd.DataFrame:
        hash_order = np.argsort(np.concatenate([arcs["src_hash"], arcs["dst_hash"]]))
        codes, nodes = pd.factorize(
            pd.concat([arcs["src"], arcs["dst"]]).iloc[hash_order]
        )
        roots = merge_trees(
            np.arange(len(nodes)), *np.split(codes[np.argsort(hash_order)], 2)
        )
        return pd.DataFrame({"node": nodes, "parent": nodes[roots]})

    def merge_within_batches(chunks):
        batch = []
        for chunk in chunks:
            batch.append(chunk)
            if sum(map(len, batch)) >= arcs_per_merge:
                yield find_local_components(pd.concat(batch))
                batch = []
        if batch:
            yield find_local_components(pd.concat(batch))

    node_type = edges.schema["src"].dataType.simpleString()
    edges = stage(edges.select("src", "dst"))
    mappings = []
    for iteration in count():
        hashes = {
            name: xxhash64(name, lit(iteration)) for name in ("src", "dst", "parent")
        }
        arcs = symmetrize_edges(edges).hint("rebalance", "src")
        merged = arcs.withColumns(
            {"src_hash": hashes["src"], "dst_hash": hashes["dst"]}
        ).mapInPandas(merge_within_batches, f"node {node_type}, parent {node_type}")
        mappings.append(
            stage(
                merged.groupBy("node").agg(
                    min_by("parent", hashes["parent"]).alias("parent")
                )
            )
        )
        edges = stage(
            _relabel_edges(edges, mappings[-1]).where("src != dst").distinct()
        )
        if edges.isEmpty():
            return _resolve_groups(mappings)


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``degree`` and the exact ``triangles`` count for every node.

    Edges are oriented from lower to higher degree. This bounds each adjacency list by sqrt(2 * edge count) and leaves
    hubs with almost no outgoing edges, which avoids enumerating all pairs of their neighbours.
    """
    edges = stage(edges.select("src", "dst"))
    degrees = stage(
        symmetrize_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(F.count("*").alias("degree"))
    )
    adjacency = stage(
        with_endpoint_values(edges, degrees)
        .withColumn(
            "rises",
            expr("src_value < dst_value OR src_value = dst_value AND src < dst"),
        )
        .groupBy(expr("IF(rises, src, dst) AS low"))
        .agg(expr("collect_list(IF(rises, dst, src)) AS above_low"))
    )
    oriented_edges = adjacency.withColumn("middle", explode("above_low"))
    triangle_nodes = (
        salted_join(
            oriented_edges, adjacency.toDF("middle", "above_middle"), ["middle"]
        )
        .withColumn("high", explode(array_intersect("above_low", "above_middle")))
        .select(explode(array("low", "middle", "high")).alias("node"))
    )
    triangle_counts = triangle_nodes.groupBy("node").agg(
        F.count("*").alias("triangles")
    )
    return degrees.join(triangle_counts, "node", "left").fillna({"triangles": 0})


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``group_id`` and ``group_size`` using deterministic greedy modularity optimization.

    In parallel, each community selects the neighbour with the highest modularity gain as its merge target. The merged
    community graph is the input to the next level, until the gain falls below ``MIN_MODULARITY_GAIN``.
    """
    arcs = stage(
        symmetrize_edges(edges.select("src", "dst")).withColumn(
            "weight", lit(1).cast("long")
        )
    )
    total_weight = float(arcs.count())
    mappings, modularity = [], -1.0
    while total_weight:
        mapping = stage(_merge_selected_communities(arcs, total_weight))
        merged = stage(
            _relabel_edges(arcs, mapping)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )
        gain = _modularity(merged, total_weight) - modularity
        if gain > 0:
            mappings.append(mapping)
        if gain < MIN_MODULARITY_GAIN:
            break
        arcs, modularity = merged, modularity + gain
    return _resolve_groups(
        mappings or [arcs.selectExpr("src AS node", "dst AS parent")]
    )


def _merge_selected_communities(arcs: DataFrame, total_weight: float) -> DataFrame:
    volumes = arcs.groupBy("src").agg(F.sum("weight").cast("double"))
    loss = col("src_value") * col("dst_value") - col("weight") * total_weight
    best = F.min(when((loss < 0) & (col("src") != col("dst")), struct(loss, "dst")))[
        "dst"
    ]
    targets = stage(
        with_endpoint_values(arcs, volumes)
        .groupBy("src")
        .agg(coalesce(best, "src"))
        .toDF("node", "pick")
    )
    # Mutual targets resolve to the smaller id. Follow targets for only two hops rather than to the root,
    # so that a long chain can't collapse several communities at once.
    joined = salted_join(targets, targets.toDF("pick", "their_pick"), ["pick"])
    leaders = stage(
        joined.selectExpr(
            "node", "IF(their_pick = node, least(node, pick), pick) AS leader"
        )
    )
    return salted_join(leaders, leaders.toDF("leader", "parent"), ["leader"]).select(
        "node", "parent"
    )


def _modularity(arcs: DataFrame, total_weight: float) -> float:
    """Compute modularity with exact sums. Each node is a community whose self-loop holds its internal weight."""
    per_node = arcs.groupBy("src").agg(
        expr("sum(IF(src = dst, weight, 0)) AS inside"),
        F.sum("weight").cast("decimal(18, 0)").alias("volume"),
    )
    internal_weight, squared_volume_sum = per_node.selectExpr(
        "sum(inside)", "sum(volume * volume)"
    ).first()
    return internal_weight / total_weight - float(squared_volume_sum) / total_weight**2
