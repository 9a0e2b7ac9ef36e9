"""The nearest of many points on a plane, exactly, by a pyramid of cells.

Cells of one level are cut into up to eight by eight smaller ones until they hold few
points.  The cuts are quantiles of the points in the cell, so that dense spots are cut
finely however far away other points lie.  Each asking point goes down twice: first to two
cells close by, whose nearest point limits the search, then to every cell within that limit.
So it takes few rows on its way, and no level compares points with each other, however
dense or far apart they lie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeplane.sources.tables import stored

# Points that a cell holds at most before it is cut, and strips per direction.
CELL_POINTS = 16
STRIPS = 8


def cut_cells(points: DataFrame) -> DataFrame:
    """Adds ``parent``, the ``cell`` of every point until now, and its new, smaller
    ``cell``.  Of distinct points some always get apart."""
    shares = F.array(*[F.lit(i / STRIPS) for i in range(1, STRIPS)])
    quantiles = [F.percentile_approx(c, shares).alias(f"cuts_{c}") for c in ("x", "y")]
    cuts = stored(points.groupBy(F.col("cell").alias("parent")).agg(*quantiles), "nearest")

    def strip(column: str) -> Column:
        return F.size(F.filter(f"cuts_{column}", lambda cut: cut < F.col(column)))

    return points.withColumnRenamed("cell", "parent").join(cuts, "parent").select(
        *[c for c in points.columns if c != "cell"], "parent", F.concat_ws(",", "parent", strip("x"), strip("y")).alias("cell")
    )


def _distance(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _pyramid(places: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """For each level the boxes that every ``cell`` is cut into (``inner``), and the places
    of the cells that are not cut further.  Cells go by a number; should two share one,
    the search only looks into both."""
    left, levels, settled = stored(places.withColumn("cell", F.lit("0")), "nearest"), [], []
    while not left.isEmpty():
        inner = stored(cut_cells(left), "nearest")
        boxes = stored(
            inner.groupBy("parent", "cell")
            .agg(F.count(F.lit(1)).alias("points"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("x", "y") for f in (F.min, F.max)])
            .withColumn("whole", F.col("points") <= CELL_POINTS),
            "nearest",
        )
        bounds = [f"{f}_{c}" for c in ("x", "y") for f in ("min", "max")]
        levels.append(boxes.select(F.xxhash64("parent").alias("cell"), F.xxhash64("cell").alias("inner"), *bounds))
        settled.append(inner.join(boxes.where("whole").select("cell"), "cell", "left_semi").select(F.xxhash64("cell").alias("cell"), "x", "y", "name"))
        left = inner.drop("parent").join(boxes.where("not whole").select("cell"), "cell", "left_semi")
    return levels, stored(reduce(DataFrame.unionByName, settled), "nearest") if settled else places


def nearest_points(asks: DataFrame, points: DataFrame) -> DataFrame:
    """``ask``, ``name`` and ``distance``: for every row of ``asks`` (``ask``, ``x``,
    ``y``) the nearest of ``points`` (``name``, ``x``, ``y``), the first by name among
    equally near ones; null without any point.  Coordinates must be finite and
    ``ask`` unique."""
    # Of points in the same place only the first by name can be an answer.
    levels, settled = _pyramid(points.groupBy("x", "y").agg(F.min("name").alias("name")))
    if not levels:
        return asks.select("ask", F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("distance"))
    # How far away the nearest and the farthest point of a box can be.
    gaps = {c: (F.col(f"min_{c}") - F.col(f"a{c}"), F.col(f"a{c}") - F.col(f"max_{c}")) for c in ("x", "y")}
    near = _distance(*[F.greatest(*gap, F.lit(0.0)) for gap in gaps.values()])
    far = _distance(*[F.greatest(*map(F.abs, gap)) for gap in gaps.values()])
    distance = _distance(F.col("x") - F.col("ax"), F.col("y") - F.col("ay"))
    # A cell that is not cut further has no boxes, and its rows stay as they are.
    inner, top = F.coalesce("inner", "cell").alias("cell"), F.xxhash64(F.lit("0")).alias("cell")
    # One way leads to the closest cell, which may be wide and nearly empty; the other prefers
    # small cells.
    ways = asks.select("ask", F.col("x").alias("ax"), F.col("y").alias("ay"), top, F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("weight"))
    for boxes in levels:
        ways = ways.join(boxes, "cell", "left").select("ask", "ax", "ay", "weight", inner, F.coalesce(near + F.col("weight") * far, F.lit(0.0)).alias("away"))
        ways = ways.groupBy("ask", "ax", "ay", "weight").agg(F.min_by("cell", "away").alias("cell"))
    # A little slack, so that rounding never drops an equally near point.
    reach = F.min(distance) * (1 + 1e-9) + 1e-12
    ways = ways.join(settled, "cell").groupBy("ask", "ax", "ay").agg(reach.alias("reach")).withColumn("cell", top)
    for boxes in levels:
        ways = ways.join(boxes, "cell", "left").where(F.col("inner").isNull() | (near <= F.col("reach"))).select("ask", "ax", "ay", "reach", inner)
    found = ways.join(settled, "cell").where(distance <= F.col("reach")).select("ask", F.struct(distance.alias("distance"), "name").alias("best"))
    return found.groupBy("ask").agg(F.min("best").alias("best")).select("ask", "best.name", "best.distance")
