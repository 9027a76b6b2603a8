"""A balanced k-d tree in NumPy for batched nearest-neighbour queries within a single task."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_SIZE = 8
QUERIES_PER_PASS = 4096


class KdTree:
    """Index for ``k``-nearest-neighbour search. Level ``i`` has ``2**i`` balanced nodes of at least ``k`` points."""

    def __init__(self, points: np.ndarray, k: int):
        size = len(points)
        self.k = min(k, size)
        self.splits, self.boxes = [], []
        order = np.arange(size)
        depth = max((size // max(LEAF_SIZE, k)).bit_length() - 1, 0)
        for level in range(depth + 1):
            nodes = np.arange(2**level)
            starts = (nodes * size) >> level
            ends = ((nodes + 1) * size) >> level
            low = np.minimum.reduceat(points[order], starts)
            high = np.maximum.reduceat(points[order], starts)
            self.boxes.append((low, high))
            if level < depth:
                axis = np.argmax(high - low, axis=1)
                node = np.repeat(nodes, ends - starts)
                order = order[np.lexsort((points[order, axis[node]], node))]
                self.splits.append(
                    (axis, points[order[((2 * nodes + 1) * size) >> (level + 1)], axis])
                )
        slots = starts[:, None] + np.arange((ends - starts).max())
        self.members = order[np.minimum(slots, size - 1)]
        self.leaves = np.where(
            (slots < ends[:, None])[..., None], points[self.members], np.inf
        )

    def node_of(self, queries: np.ndarray, level: int | None = None) -> np.ndarray:
        """Return the node whose region contains each query at ``level`` (the leaf level by default)."""
        return self._descend(queries, level)[0]

    def nearest(
        self, queries: np.ndarray, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, point) index pairs within the k-th distance plus ``tolerance``, and that radius per query."""
        results = []
        for start in range(0, len(queries), QUERIES_PER_PASS):
            batch = queries[start : start + QUERIES_PER_PASS]
            query, point, distance = self._candidates(batch, tolerance)
            order = np.lexsort((distance, query))
            radii = (
                distance[
                    order[
                        np.searchsorted(query[order], np.arange(len(batch)))
                        + self.k
                        - 1
                    ]
                ]
                + tolerance
            )
            in_range = distance <= radii[query]
            results.append((query[in_range] + start, point[in_range], radii))
        return tuple(np.concatenate(part) for part in zip(*results))

    def _descend(
        self, queries: np.ndarray, level: int | None = None
    ) -> tuple[np.ndarray, list]:
        """Return each query's node and, per level, the unvisited sibling and the distance to the splitting plane."""
        rows = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=np.int64)
        siblings = []
        for axis, split_value in self.splits[:level]:
            offset = queries[rows, axis[node]] - split_value[node]
            node = 2 * node + (offset >= 0)
            siblings.append((node ^ 1, np.abs(offset)))
        return node, siblings

    def _candidates(self, queries: np.ndarray, tolerance: float) -> list[np.ndarray]:
        """Return query indexes, point indexes and distances for a superset of the nearest neighbours.

        A query's own leaf gives the initial distance bound, and branches beyond it are pruned. Every node holds at
        least ``k`` points, so the distance to its farthest corner tightens the bound during traversal.
        """
        bound = np.full(len(queries), np.inf)

        def scan_leaves(query: np.ndarray, leaf: np.ndarray):
            distance = _vector_norms(self.leaves[leaf] - queries[query, None])
            np.minimum.at(
                bound,
                query,
                np.partition(distance, self.k - 1)[:, self.k - 1] + tolerance,
            )
            row, slot = np.nonzero(distance <= bound[query, None])
            return query[row], self.members[leaf[row], slot], distance[row, slot]

        leaf, siblings = self._descend(queries)
        initial_candidates = scan_leaves(np.arange(len(queries)), leaf)
        query = node = np.empty(0, dtype=np.int64)
        for (sibling, split_distance), (low, high) in zip(siblings, self.boxes[1:]):
            crossing_queries = np.flatnonzero(split_distance <= bound)
            query = np.concatenate([np.repeat(query, 2), crossing_queries])
            node = np.concatenate([_children(node), sibling[crossing_queries]])
            min_distance, max_distance = _box_distances(
                low[node], high[node], queries[query]
            )
            np.minimum.at(bound, query, max_distance + tolerance)
            in_range = min_distance <= bound[query]
            query, node = query[in_range], node[in_range]
        return [
            np.concatenate(parts)
            for parts in zip(initial_candidates, scan_leaves(query, node))
        ]


def find_boxes_within_radius(
    levels: list, queries: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, box) index pairs for the leaf boxes that intersect each query's search radius."""
    query = np.arange(len(queries))
    node = np.zeros(len(queries), dtype=np.int64)
    for low, high in levels[1:]:
        query, node = np.repeat(query, 2), _children(node)
        in_range = (
            _box_distances(low[node], high[node], queries[query])[0] <= radii[query]
        )
        query, node = query[in_range], node[in_range]
    return query, node


def build_bounding_box_levels(low: np.ndarray, high: np.ndarray) -> list:
    """Build a bounding box hierarchy from ``2**n`` leaf boxes and return its levels, root first."""
    levels = [(low, high)]
    while len(low) > 1:
        low = np.minimum(low[::2], low[1::2])
        high = np.maximum(high[::2], high[1::2])
        levels.insert(0, (low, high))
    return levels


def coordinates(table) -> np.ndarray:
    """Return the ``x``, ``y`` and ``z`` columns of an Arrow table or batch as one array."""
    return np.column_stack([table[axis].to_numpy() for axis in "xyz"])


def _children(nodes: np.ndarray) -> np.ndarray:
    return (2 * nodes[:, None] + (0, 1)).ravel()


def _box_distances(
    low: np.ndarray, high: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    below, above = low - points, points - high
    return _vector_norms(np.maximum(np.maximum(below, above), 0)), _vector_norms(
        np.minimum(below, above)
    )


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i", vectors, vectors))
