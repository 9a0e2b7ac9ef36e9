"""Which service area a reported point belongs to.

The service plane is a toy coordinate system: a point lies in the first box
that holds it, and every other point (negative values, NaN, infinities, the
gaps between boxes) falls to the fallback area.  All of this is a plain
Column expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surgeplane.config import DEFAULT_AREAS, AreaRule, Box


def _inside(box: Box, lon: Column, lat: Column) -> Column:
    # Spark orders NaN above every number, so NaN fails each upper bound and
    # never lands in a box; -0.0 compares equal to 0.0.
    if box.closed_low:
        low = (lon >= F.lit(box.lon_low)) & (lat >= F.lit(box.lat_low))
    else:
        low = (lon > F.lit(box.lon_low)) & (lat > F.lit(box.lat_low))
    return low & (lon <= F.lit(box.lon_high)) & (lat <= F.lit(box.lat_high))


def area_index(lon: Column, lat: Column, rule: AreaRule = DEFAULT_AREAS) -> Column:
    """0-based index of the area in ``rule.areas``; a one-byte value to shuffle."""
    expr = None
    for i, box in enumerate(rule.boxes):
        cond = _inside(box, lon, lat)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    fallback = F.lit(len(rule.boxes))
    return (fallback if expr is None else expr.otherwise(fallback)).cast("tinyint")


def area_name(index: Column, rule: AreaRule = DEFAULT_AREAS) -> Column:
    """Turns an ``area_index`` back into the area's name."""
    names = F.array(*[F.lit(a) for a in rule.areas])
    return F.element_at(names, index.cast("int") + F.lit(1))


def classify_area(lon: Column, lat: Column, rule: AreaRule = DEFAULT_AREAS) -> Column:
    """Area name of a point."""
    expr = None
    for box in rule.boxes:
        cond = _inside(box, lon, lat)
        expr = F.when(cond, F.lit(box.name)) if expr is None else expr.when(cond, F.lit(box.name))
    return F.lit(rule.fallback) if expr is None else expr.otherwise(F.lit(rule.fallback))
