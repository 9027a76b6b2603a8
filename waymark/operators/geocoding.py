"""Reverse geocoding: find the nearest city for each point.

A city list within the size limit is inlined in the query as a literal, along with a grid index of the candidate
cities for each cell. Points are then geocoded during the scan, with no join or shuffle. A larger list falls back to
the distributed nearest-neighbour join, which gives the same result.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from waymark.functions.geo import haversine_km
from waymark.operators.nearest import find_nearest_sites
from waymark.operators.ranking import first_per_key
from waymark.operators.skew import salted_join

MAX_INLINE_CITIES = 1000
# Cells per side of the fine grid around the cities and of the coarse global grid.
FINE_GRID_SIDE, COARSE_GRID_SIDE = 56, 20
FINE_GRID_BORDER_DEGREES = 2.0
# Well above the floating-point error of a dot product. Scores within this margin are resolved by haversine distance.
SCORE_MARGIN = 1e-12
_CITY_COLUMNS = ("city_id", "city_name", "timezone")
_CITY_LIST_SCHEMA = "array<struct<city_id: int, city_name: string, timezone: string, lat: double, lng: double>>"
_CANDIDATE_LIST_SCHEMA = "array<struct<contenders: array<int>, normal: array<double>>>"


def with_nearest_city(
    points: DataFrame,
    cities: DataFrame,
    runner_up: bool = False,
    max_inline: int = MAX_INLINE_CITIES,
) -> DataFrame:
    """Add ``city_id``, ``city_name``, ``timezone`` and ``distance_km`` of the city nearest to ``lat``, ``lon``.

    Ties are broken by lowest id, then name, nulls first. Distances involving a non-finite position are NaN; they
    sort last and tie with each other. ``runner_up`` adds ``second_city_id`` and ``second_km`` for the nearest city
    with a different id. The result is empty if ``cities`` is empty.
    """
    cities = cities.select(*_CITY_COLUMNS, "lat", "lng")
    city_rows = cities.limit(max_inline + 1).collect()
    if len(city_rows) > max_inline:
        result = _search_nearest_city(points, cities, runner_up)
    else:
        result = _look_up(
            points if city_rows else points.filter("false"), city_rows, runner_up
        )
    columns = [
        *(f"_first.{name}" for name in _CITY_COLUMNS),
        _distance_to(col("_first")).alias("distance_km"),
    ]
    if runner_up:
        result = result.withColumn(
            "_second",
            expr("get(filter(_ranked, c -> !(c.city_id <=> _first.city_id)), 0)"),
        )
        columns += [
            col("_second.city_id").alias("second_city_id"),
            _distance_to(col("_second")).alias("second_km"),
        ]
    return result.select(*points.columns, *columns)


def _distance_to(city: Column) -> Column:
    return haversine_km("lat", "lon", city["lat"], city["lng"])


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _look_up(points: DataFrame, cities: list[Row], runner_up: bool) -> DataFrame:
    """Add ``_ranked``, the candidate cities sorted by distance, and ``_first``, the nearest one.

    Array functions are interpreted, so ``_ranked`` is evaluated only where needed. Nearly every cell has one or two
    candidates, and choosing between two only requires checking which side of their bisecting plane the point is on.
    """
    cities = sorted(
        cities,
        key=lambda city: [
            (value is not None, value) for value in (city.city_id, city.city_name)
        ],
    )
    city_array = _json_literal([city.asDict() for city in cities], _CITY_LIST_SCHEMA)
    candidates = transform("_choice.contenders", lambda index: get(city_array, index))
    city_distances = transform(
        candidates, lambda city: struct(_distance_to(city), city.alias("city"))
    )
    ranked = sort_array(city_distances)["city"]
    plane_side = expr(
        """(_choice.normal[0] * cos(radians(lon)) + _choice.normal[1] * sin(radians(lon))) * cos(radians(lat))
           + _choice.normal[2] * sin(radians(lat))"""
    )
    fast_path_index = expr(
        f"""CASE WHEN size(_choice.contenders) = 1 OR _side > {SCORE_MARGIN}D THEN _choice.contenders[0]
                 WHEN _side < -{SCORE_MARGIN}D THEN _choice.contenders[1] END"""
    )
    # Spark evaluates projections of in-memory rows before constant folding, which would re-parse the literals for
    # every row. Sorting by a constant prevents that, and the sort itself is optimized away.
    return (
        points.sortWithinPartitions(lit(""))
        .withColumn("_choice", _get_cell_candidates(cities, runner_up))
        .withColumn("_side", plane_side)
        .withColumns(
            {
                "_first": coalesce(get(city_array, fast_path_index), get(ranked, 0)),
                "_ranked": ranked,
            }
        )
    )


def _get_cell_candidates(cities: list[Row], runner_up: bool) -> Column:
    """Build an expression that looks up the candidate city indexes (``contenders``) for a point's grid cell.

    For cells with exactly two candidates, ``normal`` is the normal vector of their bisecting plane. For points
    outside both grids, including non-finite positions, every city is a candidate.
    """
    unique_cities = {}
    for index, city in enumerate(cities):
        if math.isfinite(city.lat) and math.isfinite(city.lng):
            unique_cities.setdefault(
                (city.lat, city.lng, str(city.city_id) if runner_up else ""), index
            )
    ids = np.array([key[2] for key in unique_cities])
    fallback = {"contenders": list(range(len(cities)))}
    if len(set(ids)) < 1 + runner_up:
        return get(_json_literal([fallback], _CANDIDATE_LIST_SCHEMA), 0)

    indexes = np.array(list(unique_cities.values()))
    positions = np.array([key[:2] for key in unique_cities])
    city_vectors = _unit_vectors(positions)
    clipped = positions.clip(-180, 180)
    grids = [
        (
            clipped.min(axis=0) - FINE_GRID_BORDER_DEGREES,
            clipped.max(axis=0) + FINE_GRID_BORDER_DEGREES,
            FINE_GRID_SIDE,
        ),
        (np.full(2, -180.0), np.full(2, 180.0), COARSE_GRID_SIDE),
    ]
    mask_ids, cell_mask_ids, cases = {}, [], []
    for low, high, grid_size in grids:
        step = (high - low) / grid_size
        row, column = (
            f"(({name} - {start}D) / {size}D)"
            for name, start, size in zip(("lat", "lon"), low, step)
        )
        is_inside = " AND ".join(
            f"{coord} >= 0 AND {coord} < {grid_size}" for coord in (row, column)
        )
        cases.append(
            f"WHEN {is_inside} THEN {len(cell_mask_ids)} + int({row}) * {grid_size} + int({column})"
        )
        centres = _unit_vectors(
            low + step * (np.indices((grid_size, grid_size)).reshape(2, -1).T + 0.5)
        )
        masks = _compute_candidate_mask(
            centres,
            np.radians(np.hypot(*step) / 2),
            city_vectors,
            ids if runner_up else None,
        )
        cell_mask_ids += [
            mask_ids.setdefault(mask.tobytes(), len(mask_ids)) for mask in masks
        ]

    def build_entry(mask: np.ndarray) -> dict:
        normal = np.subtract(*city_vectors[mask]).tolist() if mask.sum() == 2 else None
        return {"contenders": indexes[mask].tolist(), "normal": normal}

    lookup = _json_literal(
        [*(build_entry(np.frombuffer(mask, bool)) for mask in mask_ids), fallback],
        _CANDIDATE_LIST_SCHEMA,
    )
    cell_index = expr(f"CASE {' '.join(cases)} ELSE {len(cell_mask_ids)} END")
    return get(
        lookup,
        get(_json_literal([*cell_mask_ids, len(mask_ids)], "array<int>"), cell_index),
    )


def _compute_candidate_mask(
    centres: np.ndarray, radius: float, city_vectors: np.ndarray, ids: np.ndarray | None
) -> np.ndarray:
    """Return a cell-by-city mask of the cities that may be nearest (or runner-up, given ``ids``) within each cell.

    The nearest city has the largest dot product with a point. Within a cell, the score difference between two cities
    changes by at most the cell's radius times the distance between them.
    """
    scores = np.einsum("ci,ki->ck", centres, city_vectors)
    max_score_gap = (
        radius * np.linalg.norm(city_vectors[:, None] - city_vectors, axis=2)
        + SCORE_MARGIN
    )

    def is_within_bound(best_city: np.ndarray) -> np.ndarray:
        return (
            np.take_along_axis(scores, best_city[:, None], axis=1) - scores
            <= max_score_gap[best_city]
        )

    nearest = scores.argmax(axis=1)
    if ids is None:
        return is_within_bound(nearest)
    return is_within_bound(nearest) | is_within_bound(
        np.where(ids == ids[nearest, None], -np.inf, scores).argmax(axis=1)
    )


def _unit_vectors(positions: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(positions).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _search_nearest_city(
    points: DataFrame, cities: DataFrame, runner_up: bool
) -> DataFrame:
    """Add ``_ranked`` and ``_first`` as in ``_look_up``, using a distributed join for city lists of any size."""
    sites = cities.distinct().select(
        struct("*").alias("city"), "lat", col("lng").alias("lon")
    )
    # For the runner-up, fetch enough neighbours to guarantee two distinct city ids.
    k = (
        sites.groupBy("city.city_id").count().agg(F.max("count")).first()[0] + 1
        if runner_up
        else 1
    )
    nearest_cities = (
        find_nearest_sites(
            points.select("lat", "lon").distinct(), sites, ["lat", "lon"], k
        )
        .groupBy("lat", "lon")
        .agg(
            sort_array(collect_list(struct("rank", "site.city")))["city"].alias(
                "_found"
            )
        )
    )
    # Fall back to the lowest city ids when the distances are NaN.
    fallback = (
        first_per_key(cities, ["city_id"], ["city_name"])
        .orderBy("city_id")
        .limit(2)
        .collect()
    )
    ranked = concat(
        coalesce("_found", array()),
        _json_literal([city.asDict() for city in fallback], _CITY_LIST_SCHEMA),
    )
    joined = salted_join(points, nearest_cities, ["lat", "lon"], "left").withColumn(
        "_ranked", ranked
    )
    return joined.withColumn("_first", get("_ranked", 0))
