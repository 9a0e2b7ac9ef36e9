"""Nearest points equal those found by comparing every pair."""

import math
import random

import pytest

from surgeplane.operators import nearest

SCHEMA = "{} string, x double, y double"


@pytest.mark.parametrize("cell_points", [16, 1])
def test_nearest_equals_comparing_every_pair(spark, monkeypatch, cell_points):
    monkeypatch.setattr(nearest, "CELL_POINTS", cell_points)
    draw = random.Random(3)
    points = [(f"p{i}", draw.gauss(0, 1e-3), draw.gauss(0, 1e-3)) for i in range(300)]  # one dense spot
    points += [(f"q{i}", float(draw.randrange(20)), float(draw.randrange(20))) for i in range(200)]  # many ties
    points += [("far", -1e7, 3.0)]
    asks = [(f"a{i}", float(draw.randrange(-5, 25)), draw.uniform(-5, 25)) for i in range(200)] + [("b", 1e9, -1e9), ("c", 0.0, 0.0)]
    found = nearest.nearest_points(
        spark.createDataFrame(asks, SCHEMA.format("ask")), spark.createDataFrame(points, SCHEMA.format("name"))
    ).collect()
    assert len(found) == len(asks)
    expected = {a: min((math.sqrt((px - x) * (px - x) + (py - y) * (py - y)), n) for n, px, py in points) for a, x, y in asks}
    assert {r["ask"]: (r["distance"], r["name"]) for r in found} == expected


def test_without_points_there_is_no_answer(spark):
    asks = spark.createDataFrame([("a", 1.0, 1.0)], SCHEMA.format("ask"))
    assert [tuple(r) for r in nearest.nearest_points(asks, spark.createDataFrame([], SCHEMA.format("name"))).collect()] == [("a", None, None)]
    one = nearest.nearest_points(asks, spark.createDataFrame([("p", 4.0, 5.0)], SCHEMA.format("name"))).collect()
    assert [tuple(r) for r in one] == [("a", "p", 5.0)]


def test_a_far_point_does_not_keep_the_others_together(spark, monkeypatch):
    draw = random.Random(4)
    points = [(f"p{i}", draw.uniform(0, 200), draw.choice([7.0, draw.uniform(0, 200)])) for i in range(3_000)] + [("far", 1e13, -1e13)]
    cells = []

    def kept(df, job, store=nearest.stored):
        out = store(df, job)
        cells.extend([out] if "whole" in out.columns and "points" in out.columns else [])
        return out

    monkeypatch.setattr(nearest, "stored", kept)
    asks = [(f"a{i}", *p[1:]) for i, p in enumerate(points[:200])]
    found = nearest.nearest_points(spark.createDataFrame(asks, SCHEMA.format("ask")), spark.createDataFrame(points, SCHEMA.format("name")))
    assert all(r["distance"] == 0 for r in found.collect())
    assert sum(c.where("whole").agg({"points": "sum"}).head()[0] or 0 for c in cells) == len(points)
    assert max(c.where("whole").agg({"points": "max"}).head()[0] or 0 for c in cells) <= nearest.CELL_POINTS and len(cells) <= 5


def test_what_is_stored_does_not_grow_with_the_asks(spark, monkeypatch):
    draw = random.Random(5)
    points = [(f"p{i}", draw.uniform(0, 9), draw.uniform(0, 9)) for i in range(100)]
    asks = [(f"a{i}", draw.uniform(-9, 18), draw.uniform(-9, 18)) for i in range(2_000)]
    rows = []

    def counted(df, job, store=nearest.stored):
        out = store(df, job)
        rows.append(out.count())
        return out

    monkeypatch.setattr(nearest, "stored", counted)
    found = nearest.nearest_points(spark.createDataFrame(asks, SCHEMA.format("ask")), spark.createDataFrame(points, SCHEMA.format("name")))
    assert max(rows) <= len(points)
    assert {r["ask"]: r["distance"] for r in found.collect()} == {
        a: min(math.sqrt((px - x) * (px - x) + (py - y) * (py - y)) for _, px, py in points) for a, x, y in asks
    }
