"""Nearest places against comparing all pairs, on made-up positions."""

import math
import random

import pytest

from placeworks.operators.nearby import EARTH_RADIUS, nearest_places

SCHEMA = "code string, name string, lat double, lon double"


def metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = [tuple(map(math.radians, p)) for p in (a, b)]
    share = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return math.floor(2 * EARTH_RADIUS * math.asin(math.sqrt(min(1, share))) + 0.5)


def all_pairs(places):
    found = []
    for code, _, *at in places:
        near = sorted((d, other, name) for other, name, *there in places
                      if other != code and (d := metres(at, there)) <= 10_000)
        found += [(code, rank, other, name, d) for rank, (d, other, name) in enumerate(near[:5], 1)]
    return sorted(found)


def scattered(seed):
    """A crowded town, a shared address, lone farms, the 180th meridian and a pole."""
    rng = random.Random(seed)
    at = [(48 + rng.gauss(0, 0.002), 11 + rng.gauss(0, 0.002)) for _ in range(150)]
    at += [(48.01, 11.01)] * 30 + [(48 + rng.uniform(-1, 1), 11 + rng.uniform(-1, 1)) for _ in range(150)]
    at += [(rng.uniform(-0.1, 0.1), rng.choice([-180.0, 180 - 1e-9])) for _ in range(20)]
    at += [(0.0, 180.0), (0.0, -180.0), (0.01, 179.99), (0.01, -179.99)]
    at += [(90 - rng.uniform(0, 0.05), rng.uniform(-180, 180)) for _ in range(20)] + [(-90.0, 5.0), (-90.0, -120.0)]
    codes = rng.sample(range(10_000), len(at))
    return [(f"c{code:04}", f"name {code}", *p) for code, p in zip(codes, at)]


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_places_are_those_of_all_pairs(spark, seed):
    places = scattered(seed)
    assert sorted(map(tuple, nearest_places(spark.createDataFrame(places, SCHEMA)).collect())) == all_pairs(places)


def test_places_without_a_position_take_no_part(spark):
    rows = [("a", "A", 1.0, 1.0), ("b", "B", 1.0, 1.0), ("c", "C", None, 1.0), ("d", "D", 1.0, None), ("e", "E", 91.0, 1.0),
            ("f", "F", 1.0, 181.0), (None, "G", 1.0, 1.0), ("h", None, 1.0, 1.0), ("i", "I", float("nan"), 1.0)]
    found = nearest_places(spark.createDataFrame(rows, SCHEMA)).orderBy("code", "rank").collect()
    assert [tuple(r) for r in found] == [
        ("a", 1, "b", "B", 0), ("a", 2, "h", None, 0), ("b", 1, "a", "A", 0), ("b", 2, "h", None, 0),
        ("h", 1, "a", "A", 0), ("h", 2, "b", "B", 0)]
    assert nearest_places(spark.createDataFrame([], SCHEMA)).collect() == []
