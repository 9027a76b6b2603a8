"""Exact nearest-neighbour join between two tables of any size.

Sites are partitioned into tiles with roughly equal row counts, regardless of spatial skew. A bounded sample of the
sites gives each point a maximum search radius, and the point is shuffled to the tiles within that radius, usually
one. Each tile is searched locally, once per distinct position. Only points routed to multiple tiles are shuffled
again, to rank the combined results.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnan,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from waymark.functions.geo import AXES, haversine_km
from waymark.operators.kdtree import (
    KdTree,
    find_boxes_within_radius,
    coordinates,
    build_bounding_box_levels,
)
from waymark.operators.proximity import bounding_box, with_cartesian_coordinates
from waymark.operators.ranking import top_per_key
from waymark.operators.skew import ROWS_PER_BLOCK, salt_join_sides
from waymark.sources.scratch import stage, stage_concurrently

SITES_PER_TILE = 32_768
MAX_TILE_LEVEL = 15
SAMPLES_PER_TILE = 256
MAX_SAMPLES = 2_000_000
MAX_POINTS_PER_BLOCK = 2_000_000
# Tile searches use chord distance and also return sites within this tolerance of the k-th, for ranking by haversine.
TIE_TOLERANCE_KM = 1e-9
_TILE_FIELD = StructField("tile", LongType())


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    k: int = 1,
    sites_per_tile: int = SITES_PER_TILE,
) -> DataFrame:
    """Join each point to its ``k`` nearest sites at any distance, adding ``site``, ``distance_km`` and ``rank``.

    Both tables need ``lat`` and ``lon``; rows with non-finite coordinates are excluded. ``keys`` identify a point.
    ``site`` is a struct of the site's other columns, which also break ties in column order.
    """
    site_cols = [name for name in sites.columns if name not in ("lat", "lon")]
    # Among sites that share a position, only the first k can appear in the result.
    sites = stage(
        with_cartesian_coordinates(
            top_per_key(sites, ["lat", "lon"], site_cols, k).withColumnRenamed(
                "rank", "_seat"
            )
        )
    )
    num_sites = sites.count()
    level = min((max(num_sites - 1, 0) // sites_per_tile).bit_length(), MAX_TILE_LEVEL)
    interior, boundary, tiled_sites = _assign_tiles(
        with_cartesian_coordinates(points).withColumn("_wanted", lit(k)),
        sites,
        num_sites,
        level,
        k,
    )
    points_per_block = min(
        max(ROWS_PER_BLOCK, 2 * (num_sites >> level)), MAX_POINTS_PER_BLOCK
    )

    def search(routed_points: DataFrame) -> DataFrame:
        return _search_tiles(
            routed_points,
            tiled_sites,
            ["tile"],
            points.columns,
            site_cols,
            points_per_block,
        )

    if boundary is None:
        return search(interior)
    return search(interior).unionByName(
        top_per_key(search(boundary), keys, ["distance_km", "site"], k)
    )


def find_nearest_in_groups(
    points: DataFrame,
    sites: DataFrame,
    group_col: str,
    sites_per_tile: int = SITES_PER_TILE,
) -> DataFrame:
    """Join each point to at least its ``wanted`` nearest sites in the same group, adding ``site`` and ``distance_km``.

    ``wanted`` is a column of ``points``; other inputs are as in ``find_nearest_sites``. A group with more than
    ``sites_per_tile`` sites is salted across several tiles, each of which returns its own nearest sites.
    """
    site_cols = [
        name for name in sites.columns if name not in (group_col, "lat", "lon")
    ]
    salted = salt_join_sides(
        with_cartesian_coordinates(sites),
        with_cartesian_coordinates(points),
        [group_col],
        sites_per_tile,
    )
    tiled_sites, routed_points = (
        side.withColumnRenamed("_block", "tile") for side in salted
    )
    tie_rank = row_number().over(
        Window.partitionBy(group_col, "tile", "lat", "lon").orderBy(*site_cols)
    )
    routed_points, tiled_sites = stage_concurrently(
        routed_points.withColumn("_wanted", expr("int(wanted)")),
        tiled_sites.withColumn("_seat", tie_rank),
    )
    return _search_tiles(
        routed_points,
        tiled_sites,
        [group_col, "tile"],
        points.columns,
        site_cols,
        ROWS_PER_BLOCK,
    ).drop("rank")


def _search_tiles(
    points: DataFrame,
    sites: DataFrame,
    keys: list[str],
    point_cols: list[str],
    site_cols: list[str],
    points_per_block: int,
) -> DataFrame:
    """Return each point's ``point_cols`` with the ``_wanted`` nearest sites in its tile and their per-tile ``rank``.

    ``_seat`` is the tie-break rank among sites that share a position.
    """
    sites = sites.select(
        *keys, *AXES, "_seat", struct(*site_cols, "lat", "lon").alias("_site")
    )
    passthrough_cols = [*point_cols, "_wanted"]

    def with_candidate_sites(block: pa.Table, tile: pa.Table) -> pa.Table:
        k = int(block["_wanted"].to_numpy().max())
        tile = tile.filter(tile["_seat"].to_numpy() <= k)
        queries, inverse_idx = np.unique(
            coordinates(block), axis=0, return_inverse=True
        )
        query_idx, site_idx, _ = KdTree(coordinates(tile), k).nearest(
            queries, TIE_TOLERANCE_KM
        )
        offsets = np.append(0, np.bincount(query_idx).cumsum()).astype(np.int32)
        candidates = pa.ListArray.from_arrays(
            offsets,
            tile["_site"].take(site_idx[np.argsort(query_idx)]).combine_chunks(),
        )
        return block.select(passthrough_cols).append_column(
            "_sites", candidates.take(inverse_idx.ravel())
        )

    def search_tile(block: pa.Table, tile: pa.Table) -> pa.Table:
        if not (block.num_rows and tile.num_rows):
            return block.select(passthrough_cols)[:0].append_column(
                "_sites", pa.array([], pa.list_(tile["_site"].type))
            )
        # Bucket the requested neighbour counts by power of two, so that points with a similar k share a tree.
        buckets = np.frexp(block["_wanted"].to_numpy())[1]
        return pa.concat_tables(
            with_candidate_sites(block.filter(buckets == bucket), tile)
            for bucket in np.unique(buckets)
        )

    def with_distance(site: Column) -> Column:
        distance = haversine_km("lat", "lon", site["lat"], site["lon"])
        return struct(
            distance.alias("distance_km"), site.dropFields("lat", "lon").alias("site")
        )

    schema = StructType(
        [StructField(name, points.schema[name].dataType) for name in passthrough_cols]
        + [StructField("_sites", ArrayType(sites.schema["_site"].dataType))]
    )
    points, sites = salt_join_sides(points, sites, keys, points_per_block)
    top_k = F.slice(sort_array(transform("_sites", with_distance)), 1, col("_wanted"))
    return (
        points.groupBy(*keys, "_block")
        .cogroup(sites.groupBy(*keys, "_block"))
        .applyInArrow(search_tile, schema)
        .select(*point_cols, posexplode(top_k).alias("_place", "_found"))
        .select(
            *point_cols,
            "_found.site",
            "_found.distance_km",
            (col("_place") + 1).alias("rank"),
        )
    )


def _assign_tiles(
    points: DataFrame, sites: DataFrame, num_sites: int, level: int, k: int
) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Assign each site to one of ``2**level`` tiles, and each point to every tile that may hold its nearest sites.

    Returns the single-tile points, the multi-tile points (None if there is only one tile) and the sites, each with
    a ``tile`` column.
    """
    if level == 0:
        # Always 0. A constant key would turn the equi-join on the tile into a nested-loop join.
        single_tile = isnan("x").cast("long")
        return (
            points.withColumn("tile", single_tile),
            None,
            sites.withColumn("tile", single_tile),
        )

    # The sample only sets the tile boundaries and bounds the search; results don't depend on it.
    sample_size = min(k * SAMPLES_PER_TILE << level, num_sites // 4 + 1, MAX_SAMPLES)
    sample = (
        sites.select(*AXES)
        .sample(fraction=sample_size / num_sites, seed=0)
        .limit(2 * sample_size)
        .toArrow()
    )
    if sample.num_rows < k:
        return _assign_tiles(points, sites, num_sites, 0, k)
    sample_tree = KdTree(coordinates(sample), k)

    def assign_site_tiles(batches):
        for batch in batches:
            yield batch.append_column(
                "tile", pa.array(sample_tree.node_of(coordinates(batch), level))
            )

    tiled_sites = stage(
        sites.mapInArrow(assign_site_tiles, StructType([*sites.schema, _TILE_FIELD]))
    )
    low = np.full((2**level, 3), np.inf)
    high = np.full((2**level, 3), -np.inf)
    for tile, *box in tiled_sites.groupBy("tile").agg(*bounding_box()).collect():
        low[tile], high[tile] = box[:3], box[3:]
    boxes = build_bounding_box_levels(low, high)

    def route_points(batches):
        for batch in filter(len, batches):
            queries = coordinates(batch)
            point_idx, tile = find_boxes_within_radius(
                boxes, queries, sample_tree.nearest(queries, TIE_TOLERANCE_KM)[2]
            )
            replicated = batch.take(point_idx).append_column("tile", pa.array(tile))
            yield replicated.append_column(
                "_on_border", pa.array(np.bincount(point_idx)[point_idx] > 1)
            )

    schema = StructType(
        [*points.schema, _TILE_FIELD, StructField("_on_border", BooleanType())]
    )
    routed_points = stage(points.mapInArrow(route_points, schema))
    return (
        routed_points.filter("NOT _on_border"),
        routed_points.filter("_on_border"),
        tiled_sites,
    )
