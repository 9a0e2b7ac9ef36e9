"""Places where points crowd together, exactly, by cells and not by pairs of points.

Two points are near when they are at most 1 apart.  The plane is cut into cells so small
that all points of one are near each other; a point's other near points lie in the 36
cells around.  Most cells are settled by their counts and outer bounds alone.  Only where
these leave a question open is a cell cut further, until it is answered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeplane.operators.components import connected
from surgeplane.operators.nearest import CELL_POINTS, cut_cells
from surgeplane.sources.tables import stored

# Half the distance, a power of two, so that cell borders are exact numbers.
SIDE = 0.5
# Cells that can hold a near point, by their steps from the point's own cell.
AROUND = [
    (i, j) for i in range(-3, 4) for j in range(-3, 4)
    if max(abs(i) - 1, 0) ** 2 + max(abs(j) - 1, 0) ** 2 <= 1 / SIDE ** 2
]


def _corner(c: Column) -> Column:
    """Where the cell of a coordinate starts.  Doubles this large are whole steps apart."""
    return F.when(F.abs(c) < 2.0 ** 51, F.floor(c / SIDE) * SIDE).otherwise(c)


def _cell(i: int = 0, j: int = 0) -> Column:
    return F.concat_ws(",", _corner(F.col("x")) + i * SIDE, _corner(F.col("y")) + j * SIDE)


def _around() -> Column:
    return F.array_distinct(F.array(*[_cell(i, j) for i, j in AROUND]))


def _is_near(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy <= 1.0


def _within_reach(asks: DataFrame, points: DataFrame, needed: int) -> DataFrame:
    """The ``ask`` of those ``asks`` that have at least ``needed`` reports near them.

    An ask is a struct with its ``x`` and ``y`` and comes with each ``cell`` to search;
    ``points`` have ``cell``, ``x``, ``y`` and their number of ``reports``.  Rounding
    keeps order, so that bounds never contradict the points within them.
    """
    asks = asks.withColumn("sure", F.lit(0).cast("long")).withColumnRenamed("cell", "parent")
    points = points.select("cell", F.col("cell").alias("parent"), "x", "y", "reports")
    bounds = [f(c).alias(f"{f.__name__}_{c}") for c in ("x", "y") for f in (F.min, F.max)]
    found = []
    while True:
        boxes = stored(
            points.groupBy("parent", "cell").agg(F.sum("reports").alias("reports"), F.count(F.lit(1)).alias("places"), *bounds), "crowding"
        )
        gaps = {c: (F.col(f"min_{c}") - F.col(f"ask.{c}"), F.col(f"ask.{c}") - F.col(f"max_{c}")) for c in ("x", "y")}
        some_near = _is_near(*[F.greatest(*gap, F.lit(0.0)) for gap in gaps.values()])
        all_near = _is_near(*[F.greatest(*map(F.abs, gap)) for gap in gaps.values()])
        seen = asks.join(boxes, "parent").where(some_near).withColumn("all_near", all_near)
        counted = stored(seen.groupBy("ask", "sure").agg(
            F.sum("reports").alias("possible"),
            F.sum(F.when(F.col("all_near"), F.col("reports")).otherwise(0)).alias("inside"),
            F.collect_list(F.when(~F.col("all_near"), F.col("cell"))).alias("cells"),
        ), "crowding")
        sure = F.col("sure") + F.col("inside")
        found.append(counted.where(sure >= needed).select("ask"))
        asks = stored(
            counted.where((sure < needed) & (F.col("sure") + F.col("possible") >= needed))
            .select("ask", sure.alias("sure"), F.explode("cells").alias("parent")), "crowding",
        )
        if asks.isEmpty():
            return reduce(DataFrame.unionByName, found)
        # Cut the cells still asked for; the few places of a small one part at once.
        wanted = asks.select(F.col("parent").alias("cell")).distinct().join(boxes.select("cell", "places"), "cell")
        left = stored(points.drop("parent").join(wanted, "cell"), "crowding")
        single = left.where(F.col("places") <= CELL_POINTS).withColumnRenamed("cell", "parent")
        single = single.withColumn("cell", F.concat_ws(",", "parent", "x", "y"))
        points = cut_cells(left.where(F.col("places") > CELL_POINTS)).unionByName(single).drop("places")


def _crowded(places: DataFrame, needed: int) -> DataFrame:
    """The places with at least ``needed`` reports near them."""
    inside = [F.min(c).alias(c) for c in ("x", "y")]
    cells = stored(places.groupBy("cell").agg(F.sum("reports").alias("there"), *inside), "crowding")
    others = cells.select("cell", F.explode(_around()).alias("other")).join(cells.select(F.col("cell").alias("other"), "there"), "other")
    totals = stored(others.groupBy("cell").agg(
        F.sum("there").alias("total"), F.max(F.when(F.col("other") == F.col("cell"), F.col("there"))).alias("own"),
        F.collect_list("other").alias("others"),
    ).where(F.col("total") >= needed), "crowding")
    full = places.join(totals.where(F.col("own") >= needed).select("cell"), "cell")
    unsure = places.join(totals.where(F.col("own") < needed).select("cell", "others"), "cell")
    asks = unsure.select(F.struct("x", "y").alias("ask"), F.explode("others").alias("cell"))
    reached = _within_reach(asks, places, needed).select("ask.x", "ask.y")
    return full.unionByName(places.join(reached, ["x", "y"]).select(full.columns))


def _linked_cells(places: DataFrame) -> DataFrame:
    """Pairs of cells, ``a`` before ``b``, that hold places near each other."""
    # Outermost places in eight directions: where cells are dense, two of them are near.
    ways = [F.col("x"), F.col("y"), F.col("x") + F.col("y"), F.col("x") - F.col("y")]
    outer = F.array(*[f(F.struct("x", "y"), way) for way in ways for f in (F.min_by, F.max_by)])
    inside = [F.min(c).alias(c) for c in ("x", "y")]
    cells = stored(places.groupBy("cell").agg(outer.alias("outer"), *inside), "crowding")
    pairs = cells.select(F.col("cell").alias("a"), F.col("outer").alias("outer_a"), F.explode(_around()).alias("b")).where("a < b")
    pairs = pairs.join(cells.select(F.col("cell").alias("b"), F.col("outer").alias("outer_b")), "b")
    meet = F.exists("outer_a", lambda p: F.exists("outer_b", lambda q: _is_near(p["x"] - q["x"], p["y"] - q["y"])))
    pairs = stored(pairs.select("a", "b", meet.alias("meet")), "crowding")
    asks = places.join(pairs.where("not meet").select(F.col("a").alias("cell"), "b"), "cell")
    asks = asks.select(F.struct("x", "y", F.col("cell").alias("a"), "b").alias("ask"), F.col("b").alias("cell"))
    return pairs.where("meet").select("a", "b").union(_within_reach(asks, places, 1).select("ask.a", "ask.b").distinct())


def crowded_groups(points: DataFrame, least: int, least_share: int) -> DataFrame:
    """One row per group of crowded points: ``group`` (its smallest ``id``), ``reports``,
    and the means of ``x`` and ``y``.

    A point is crowded when at least ``least`` points, and one in ``least_share`` of all,
    are at most 1 away, itself included.  Crowded points that are near each other, or
    linked by a chain of such points, are one group.  ``points`` have a unique ``id`` and
    finite ``x`` and ``y``; without any there is no group.
    """
    places = stored(
        points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("reports"), F.min("id").alias("id"))
        .withColumn("cell", _cell()), "crowding",
    )
    total = places.agg(F.sum("reports")).first()[0] or 0
    crowded = stored(_crowded(places, max(least, -(-total // least_share))), "crowding")
    groups = connected(crowded.select(F.col("cell").alias("node")).distinct(), _linked_cells(crowded))
    return crowded.join(groups, crowded["cell"] == groups["node"]).groupBy("component").agg(
        F.min("id").alias("group"), F.sum("reports").alias("reports"),
        *[(F.sum(F.col(c) * F.col("reports")) / F.sum("reports")).alias(c) for c in ("x", "y")],
    ).drop("component")
