import math
import random

import pytest

from mashtun.operators.neighbours import EARTH_RADIUS_M, nearest_neighbours
from tests.support import to_multiset, executed_plan, listing, settings, table


def listings(spark, points: dict):
    rows = (
        listing(key, longitude=f"{lon:.7f}", latitude=f"{lat:.7f}")
        for key, (lon, lat) in points.items()
    )
    return table(spark, "silver_stored", rows)


def haversine_metres(point1: tuple, point2: tuple) -> int:
    (lon1, lat1), (lon2, lat2) = (
        map(math.radians, point) for point in (point1, point2)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return round(
        2
        * EARTH_RADIUS_M
        * math.asin(min(1, math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)))
    )


def brute_force_neighbours(points: dict, k: int) -> list[tuple]:
    neighbours = []
    for key, point in points.items():
        candidates = sorted(
            (haversine_metres(point, other_point), other_key)
            for other_key, other_point in points.items()
            if other_key != key
        )
        neighbours += [
            (key, rank, other_key, distance)
            for rank, (distance, other_key) in enumerate(candidates[:k], 1)
        ]
    return neighbours


def generate_random_coordinates(
    rng: random.Random, count: int, lon: float, lat: float, spread: float
) -> list[tuple]:
    points = (
        (lon + rng.uniform(-spread, spread), lat + rng.uniform(-spread, spread))
        for _ in range(count)
    )
    return [
        (round((x + 180) % 360 - 180, 7), round(max(-90, min(90, y)), 7))
        for x, y in points
    ]


@pytest.mark.parametrize("neighbours", [1, 3, 7])
def test_nearest_neighbours_match_brute_force(spark, neighbours):
    rng = random.Random(neighbours)
    clusters = [
        (10, 50, 0.00002),
        (10, 50, 0.01),
        (180, 5, 0.001),
        (0, 90, 0.0001),
        (30, -89, 3),
        (90, 0, 90),
    ]
    points = [
        point
        for cluster in clusters
        for point in generate_random_coordinates(rng, 80, *cluster)
    ]
    points += [(10.0, 50.0)] * 40 + [(180.0, 5.0), (-180.0, 5.0), (-100.0, -30.0)]
    points_by_id = dict(zip(map(str, rng.sample(range(10_000), len(points))), points))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert to_multiset(
            nearest_neighbours(listings(spark, points_by_id), neighbours)
        ) == to_multiset(brute_force_neighbours(points_by_id, neighbours))


@pytest.mark.parametrize("count", [0, 1, 2, 3])
def test_finds_neighbours_at_any_distance_in_sparse_data(spark, count):
    points = dict(
        list({"a": (20.0, 0.0), "b": (-160.0, 0.0), "c": (20.0, -90.0)}.items())[:count]
    )
    assert to_multiset(nearest_neighbours(listings(spark, points))) == to_multiset(
        brute_force_neighbours(points, 3)
    )


def test_invalid_coordinates_are_excluded(spark):
    raw_coordinates = [
        (" +1.5 ", "2"),
        ("1.5", "2.0"),
        ("1,5", "2"),
        ("0", "-0.0"),
        ("181", "2"),
        (None, "2"),
        ("1e0", "2"),
    ]
    rows = (
        listing(str(key), longitude=lon, latitude=lat)
        for key, (lon, lat) in enumerate(raw_coordinates)
    )
    assert to_multiset(
        nearest_neighbours(table(spark, "silver_stored", rows))
    ) == to_multiset([("0", 1, "1", 0), ("1", 1, "0", 0)])


def test_duplicate_coordinates_are_searched_once_without_cross_join(spark):
    neighbours_df = nearest_neighbours(
        listings(spark, {f"{key:05}": (10.0, 50.0) for key in range(30_000)})
    )
    plan = executed_plan(neighbours_df)
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert neighbours_df.count() == 90_000
    assert {
        row.neighbour_id for row in neighbours_df.filter("id = '00001'").collect()
    } == {"00000", "00002", "00003"}
