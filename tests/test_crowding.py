"""Groups of crowded points equal those found by comparing every pair."""

import random

import duckdb
import pytest
from table_folders import tables

from surgeplane.operators import crowding
from surgeplane.operators.components import connected

SCHEMA = "id long, x double, y double"


def by_pairs(points, least, least_share):
    """Each group's smallest id, size and means, from all pairs of points."""
    near = {i: [j for j, a, b in points if (x - a) * (x - a) + (y - b) * (y - b) <= 1.0] for i, x, y in points}
    crowded = {i for i, others in near.items() if len(others) >= least and len(others) * least_share >= len(points)}
    place, groups = {i: (x, y) for i, x, y in points}, {}
    while crowded:
        first = min(crowded)
        crowded.remove(first)
        group, open_points = [first], [first]
        while open_points:
            reached = crowded.intersection(near[open_points.pop()])
            crowded -= reached
            group += reached
            open_points += reached
        groups[first] = (len(group), *[pytest.approx(sum(place[i][c] for i in group) / len(group)) for c in (0, 1)])
    return groups


def found(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("cell_points, least", [(16, 5), (1, 40)])
def test_groups_equal_comparing_every_pair(spark, monkeypatch, cell_points, least):
    monkeypatch.setattr(crowding, "CELL_POINTS", cell_points)
    draw = random.Random(5)
    places = [(draw.gauss(0, 0.4), draw.gauss(0, 0.4)) for _ in range(500)]  # one dense spot
    places += [(draw.uniform(-9, 9), draw.uniform(-9, 9)) for _ in range(500)]  # thin around it
    places += [(20 + i * 1.0, 0.0) for i in range(30) for _ in range(least)]  # a chain, each link exactly 1 long
    places += [(60.0, 1.5 * i) for i in range(4) for _ in range(least)]  # copies that are too far apart
    places += [(2.0 ** 52 + i, -0.0) for i in range(3) for _ in range(least)] + [(1e300, -1e300)] * least + [(1e18, 0.0)]
    draw.shuffle(places)
    points = [(i, x, y) for i, (x, y) in enumerate(places)]
    groups = found(crowding.crowded_groups(spark.createDataFrame(points, SCHEMA), least, 1000))
    assert groups == by_pairs(points, least, 1000) and len(groups) > 7


def test_a_crowd_is_a_share_of_all_points(spark):
    points = [(i, 0.0, 0.0) for i in range(6)] + [(10 + i, 5.0 * i, 9.0) for i in range(14)]
    table = spark.createDataFrame(points, SCHEMA)
    assert found(crowding.crowded_groups(table, 5, 3)) == {}
    assert found(crowding.crowded_groups(table, 5, 4)) == {0: (6, 0.0, 0.0)}
    assert found(crowding.crowded_groups(table.limit(0), 5, 4)) == {}


def test_a_long_chain_is_one_component(spark):
    names = random.Random(6).sample(range(1000), 200)
    links = [(min(p), max(p)) for p in zip(names, names[1:])]
    nodes = spark.createDataFrame([(n,) for n in [*names, 5000]], "node long")
    parts = {r["node"]: r["component"] for r in connected(nodes, spark.createDataFrame(links, "a long, b long")).collect()}
    assert parts == {**{n: min(names) for n in names}, 5000: 5000}
