"""Test spatial joins against brute force, covering dense clusters, ties, the pole, the date line and invalid values."""

import math
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, haversine, generate_positions
from tests.compare import assert_same_rows, plain, collect_sorted_rows
from waymark.operators.density import density_clusters
from waymark.operators.geocoding import MAX_INLINE_CITIES, with_nearest_city
from waymark.operators.kdtree import KdTree
from waymark.operators.nearest import find_nearest_sites
from waymark.operators.proximity import distance_join

POINTS_SCHEMA = "id int, lat double, lon double"
CITIES_SCHEMA = "city_id int, city_name string, lat double, lng double, timezone string"
NON_FINITE_POSITIONS = [(math.nan, 0.0), (0.0, math.inf)]


def with_ids(positions) -> list[tuple]:
    return [(point_id, *position) for point_id, position in enumerate(positions)]


def generate_uniform_positions(
    rng: random.Random, size: int, lat_range=(-90, 90), lon_range=(-180, 180)
) -> list[tuple]:
    return [(rng.uniform(*lat_range), rng.uniform(*lon_range)) for _ in range(size)]


@pytest.mark.parametrize("radius_km", [0.0, 1.0, 3000.0])
def test_distance_join_finds_each_pair_within_radius_once(spark, radius_km):
    rows = with_ids(generate_positions(random.Random(1), 250) + NON_FINITE_POSITIONS)
    points = make_df(spark, rows, POINTS_SCHEMA)
    distances = [(a[0], b[0], haversine(a[1:], b[1:])) for a, b in product(rows, rows)]
    actual = collect_sorted_rows(
        distance_join(points, points, radius_km), "id_left", "id_right", "distance_km"
    )
    assert_same_rows(actual, [pair for pair in distances if pair[2] <= radius_km])


def test_distance_join_is_exact_at_radius_boundary_in_dense_cluster(spark):
    dense_points = make_df(spark, with_ids([(0.0, 0.0)] * 600), POINTS_SCHEMA)
    actual = distance_join(
        make_df(spark, with_ids([(0.00899, 0.0), (0.009, 0.0)]), POINTS_SCHEMA),
        dense_points,
        1.0,
    )
    assert collect_sorted_rows(actual, "id_left", "id_right") == [
        (0, point_id) for point_id in range(600)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 400),
    st.integers(1, 20),
    st.sampled_from([2, 6, 1000]),
    st.integers(0, 99),
)
def test_kd_tree_returns_k_nearest_including_ties(size, k, grid_size, seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(grid_size, size=(size, 3)) * 1.0
    queries = rng.integers(-grid_size, 2 * grid_size, size=(30, 3)) * 1.0
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    expected = np.argwhere(
        distances <= np.sort(distances)[:, [min(k, size) - 1]] + 1e-9
    )
    query_indices, point_indices, _ = KdTree(points, k).nearest(queries, 1e-9)
    assert sorted(zip(query_indices, point_indices)) == list(map(tuple, expected))


@pytest.mark.parametrize(("k", "sites_per_tile"), [(1, 60), (4, 200), (3, 5000)])
def test_nearest_sites_match_brute_force(spark, k, sites_per_tile):
    rng = random.Random(k)
    sites = with_ids(
        generate_positions(rng, 1500, spread=0.3)
        + [(5.0, 5.0)] * 700
        + NON_FINITE_POSITIONS
    )
    points = with_ids(
        generate_positions(rng, 150, spread=0.3)
        + generate_uniform_positions(rng, 50)
        + [(5.0, 5.0)]
    )
    expected = []
    for point in points:
        ranked = sorted(
            (haversine(point[1:], site[1:]), site[0])
            for site in sites[: -len(NON_FINITE_POSITIONS)]
        )
        expected += [
            (point[0], rank, site_id, km)
            for rank, (km, site_id) in enumerate(ranked[:k], 1)
        ]
    points = make_df(spark, [*points, (-1, *NON_FINITE_POSITIONS[0])], POINTS_SCHEMA)
    actual = find_nearest_sites(
        points, make_df(spark, sites, POINTS_SCHEMA), ["id"], k, sites_per_tile
    )
    assert_same_rows(
        collect_sorted_rows(
            actual.selectExpr("id", "rank", "site.id AS site", "distance_km")
        ),
        expected,
    )


def make_city_test_cases() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    positions = generate_uniform_positions(rng, 60, (-40, -10), (115, 155))
    cities = [
        (rng.choice([None, *range(45)]), f"city {n:02}", *rng.choice(positions), "UTC")
        for n in range(80)
    ]
    invalid_cities = [
        (-1, "lost", math.nan, 0.0, "UTC"),
        (-2, "gone", 0.0, math.inf, "UTC"),
    ]
    return {
        "many": cities + invalid_cities,
        "one id": [(7, *city[1:]) for city in cities[:3]],
        "broken": [cities[0], *invalid_cities],
    }


@pytest.mark.parametrize("max_inline", [MAX_INLINE_CITIES, 0])
@pytest.mark.parametrize("kind", make_city_test_cases())
def test_nearest_city_matches_brute_force_with_and_without_inlining(
    spark, kind, max_inline
):
    rng, cities = random.Random(4), make_city_test_cases()[kind]
    points = with_ids(
        generate_uniform_positions(rng, 3000, (-45, -5), (110, 160))
        + generate_uniform_positions(rng, 100, (-180, 180))
        + NON_FINITE_POSITIONS
    )
    expected = []
    for point_id, *position in points:
        distances = [
            (haversine(position, city[2:4]), city[0], city[1]) for city in cities
        ]
        ranked = sorted(
            distances,
            key=lambda x: (
                math.inf if math.isnan(x[0]) else x[0],
                x[1] is not None,
                x[1:],
            ),
        )
        km, city_id, name = ranked[0]
        second_km, second_id, _ = next(
            (other for other in ranked if other[1] != city_id), (None, None, None)
        )
        expected.append(
            (point_id, city_id, name, plain(km), second_id, plain(second_km))
        )
    points, cities = make_df(spark, points, POINTS_SCHEMA), make_df(
        spark, cities, CITIES_SCHEMA
    )
    for runner_up, num_columns in ((False, 4), (True, 6)):
        actual = with_nearest_city(points, cities, runner_up, max_inline).drop(
            "lat", "lon", "timezone"
        )
        assert_same_rows(
            collect_sorted_rows(actual), [row[:num_columns] for row in expected]
        )


@pytest.mark.parametrize("max_inline", [MAX_INLINE_CITIES, 0])
def test_nearest_city_breaks_ties_by_lowest_city_id(spark, max_inline):
    points = make_df(spark, [(0, 20.0, 10.0), (1, 20.0, 12.0)], POINTS_SCHEMA)
    cities = make_df(
        spark,
        [(n, "a", 20.0, lng, "UTC") for n, lng in ((9, 9.0), (10, 11.0), (2, 13.0))],
        CITIES_SCHEMA,
    )
    assert collect_sorted_rows(
        with_nearest_city(points, cities, max_inline=max_inline), "id", "city_id"
    ) == [(0, 9), (1, 2)]
    assert with_nearest_city(points, cities.limit(0), max_inline=max_inline).isEmpty()


def test_density_clusters_match_brute_force(spark):
    rng = random.Random(5)
    chain = [(10.0, 0.004 * step) for step in range(80)]
    rows = with_ids(
        generate_positions(rng, 300, spread=0.025)
        + generate_positions(rng, 400, spread=0.002)
        + chain
    )
    neighbours = {
        a[0]: [b[0] for b in rows if b is not a and haversine(a[1:], b[1:]) <= 1]
        for a in rows
    }
    cluster_ids = {}
    for core_point in sorted(
        point for point in neighbours if len(neighbours[point]) >= 4
    ):
        stack = [core_point]
        while stack:
            point = stack.pop()
            if point not in cluster_ids:
                cluster_ids[point] = core_point
                stack += neighbours[point] if len(neighbours[point]) >= 4 else []
    roles = {
        point: "core" if len(neighbours[point]) >= 4 else "border"
        for point in cluster_ids
    }
    expected = [
        (point, roles.get(point, "noise"), cluster_ids.get(point), len(ids))
        for point, ids in neighbours.items()
    ]
    assert {role for _, role, *_ in expected} == {"core", "border", "noise"}
    assert (
        collect_sorted_rows(
            density_clusters(
                make_df(spark, [*rows, (-1, *NON_FINITE_POSITIONS[0])], POINTS_SCHEMA),
                "id",
                1.0,
                4,
            )
        )
        == expected
    )
