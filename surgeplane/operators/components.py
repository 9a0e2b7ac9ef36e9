"""Connected components of a graph, by turning it into stars step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeplane.sources.tables import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Ties every node's larger neighbours to the least node next to it or itself."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("least").alias("a"), F.col("other").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Ties every node, and its smaller neighbours, to the least of these."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    smaller = links.join(least, "b").where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return smaller.union(least.select("least", "b"))


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that its links lead to, itself included.

    ``links`` are pairs ``a`` < ``b`` of nodes.  The number of steps grows with the
    logarithm of the graph, long chains included, and no task holds a whole component.
    """
    def mark(of: DataFrame):
        return of.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = stored(links.distinct(), "components")
    before = mark(links)
    while True:
        links = stored(_smaller_to_least(_to_least(links).distinct()).distinct(), "components")
        after = mark(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("component"))
