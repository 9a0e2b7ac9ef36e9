"""A Merkle manifest of a document table.

Every document is a leaf.  Documents of one group form a tree in which up to eight
neighbours share a parent; the tops of the groups' trees are the leaves of one more
tree, whose top, the root, stands for the whole table.  A document is proved to
belong to the root by the digests beside its path.

Only every few levels are stored.  A subtree between two stored levels is small, so
one task regenerates its missing nodes whenever proofs are read, and drops them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgeplane.llm.tables import numbered, stored

#: Children of a node, and levels from one stored level to the next.
FAN = 8
STORED_EVERY = 4
SUBTREE = FAN**STORED_EVERY

_PATH = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))
_PATH_ARROW = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over fields that are each ``-`` if null, else their length in bytes, a
    colon and the value, so that no two rows have the same input."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + FAN]).encode()).hexdigest() for i in range(0, len(nodes), FAN)]


def _subtree(table: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    """The stored nodes of one subtree in order, and all its levels, from these up
    to its top."""
    table = table.sort_by("position")
    levels = [table["digest"].to_pylist()]
    in_tree = table["nodes"][0].as_py()
    for _ in range(STORED_EVERY):
        if in_tree > 1:
            levels.append(_parents(levels[-1]))
            in_tree = -(-in_tree // FAN)
    return table, levels


_NODE = "tree string, position bigint, nodes bigint, digest string"


def _top(table: pa.Table) -> pa.Table:
    table, levels = _subtree(table)
    first = {c: table[c][0].as_py() for c in ("tree", "position", "nodes")}
    return pa.Table.from_pylist(
        [{"tree": first["tree"], "position": first["position"] // SUBTREE, "nodes": -(-first["nodes"] // SUBTREE), "digest": levels[-1][0]}],
        pa.schema([("tree", pa.string()), ("position", pa.int64()), ("nodes", pa.int64()), ("digest", pa.string())]),
    )


def _block() -> Column:
    return F.floor(F.col("position") / SUBTREE).cast("bigint").alias("block")


@dataclass
class Forest:
    """Trees over stored nodes: ``levels`` from the leaves up, each with ``tree``,
    ``position``, ``nodes`` (how many the tree has at that level) and ``digest``."""

    levels: list[DataFrame]

    def tops(self) -> DataFrame:
        """``tree`` and ``digest`` of every tree's top."""
        return reduce(DataFrame.unionByName, [level.where("nodes = 1").select("tree", "digest") for level in self.levels])

    def with_paths(self, above: DataFrame) -> DataFrame:
        """The leaves with ``path``: the digests to the left and right of the way up,
        level by level, followed by the path in ``above`` (``tree``, ``path``)."""
        upper = None
        for level in reversed(self.levels):
            found = level.where("nodes = 1").join(above, "tree")
            if upper is not None:
                inner = level.where("nodes > 1").withColumn("block", _block())
                parents = upper.select("tree", F.col("position").alias("block"), "path")
                schema = T.StructType([*level.schema, T.StructField("path", _PATH)])
                beside = inner.groupBy("tree", "block").cogroup(parents.groupBy("tree", "block")).applyInArrow(_add_paths, schema)
                found = found.unionByName(beside)
            upper = found
        return upper


def _add_paths(nodes: pa.Table, upper: pa.Table) -> pa.Table:
    nodes, levels = _subtree(nodes)
    tail = upper["path"][0].as_py()
    paths = []
    for place in range(nodes.num_rows):
        path = []
        for level in levels[:-1]:
            first = place - place % FAN
            path.append({"left": "".join(level[first:place]), "right": "".join(level[place + 1 : first + FAN])})
            place //= FAN
        paths.append(path + tail)
    return nodes.drop_columns("block").append_column("path", pa.array(paths, _PATH_ARROW))


def build_forest(leaves: DataFrame, order: Sequence[str]) -> Forest:
    """Builds a tree over the rows of each ``tree`` in the given order.  ``leaves``
    has ``tree`` (never null), ``digest`` and any other columns.

    Subtrees are built in separate tasks, so neither a tree nor a level has to fit in
    one of them."""
    sorted_rows = stored(leaves.repartitionByRange("tree", *order).withColumn("__run", F.spark_partition_id()), "manifest-order")
    placed = numbered(sorted_rows, ["tree"], "__run", order, "position", "nodes").drop("__run")
    levels = [stored(placed, "manifest-leaves")]
    while not (open_trees := levels[-1].where("nodes > 1")).isEmpty():
        blocks = open_trees.select("tree", "position", "nodes", "digest").groupBy("tree", _block())
        levels.append(stored(blocks.applyInArrow(_top, _NODE), "manifest-level"))
    return Forest(levels)


@dataclass
class Manifest:
    """``root`` stands for all rows (None for an empty table); ``forest`` has a tree
    per group, and ``groups`` its ``subroot`` and the ``path`` from there to the root."""

    root: str | None
    forest: Forest
    groups: DataFrame

    def proofs(self) -> DataFrame:
        """Every row with the ``subroot`` of its group and its ``path`` to the root."""
        leaves, *upper = self.forest.levels
        # Joined while the rows are narrow.
        named = leaves.join(self.groups.select("tree", "subroot"), "tree")
        return Forest([named, *upper]).with_paths(self.groups.select("tree", "path")).drop("tree", "position", "nodes")


def build_manifest(rows: DataFrame, group: str, order: Sequence[str]) -> Manifest:
    """Builds the trees over ``rows``, which have a ``digest`` and any other columns.

    Each value of ``group`` has its own tree, in the given order; groups are ordered
    by value, null first.  Rows that are equal in ``order`` should be equal in all,
    since either may come first."""
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("+"), F.col(group).cast("string")))
    forest = build_forest(rows.withColumn("tree", tree), order)
    tops = forest.tops().select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    above = build_forest(tops, ["of"])
    root = above.tops().head()
    start = rows.sparkSession.createDataFrame([("", [])], T.StructType([T.StructField("tree", T.StringType()), T.StructField("path", _PATH)]))
    groups = above.with_paths(start).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "path")
    return Manifest(root and root["digest"], forest, stored(groups, "manifest-groups"))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its path give."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 over the digests of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def verify_received(docs: DataFrame) -> DataFrame:
    """Checks the texts that a reader received against the manifest of ``docs``.

    ``docs`` is a table of documents with one more column, ``received_text``.  Per
    document: its ``leaf``, the ``subroot`` of its language, the ``root``, a digest of
    its proof, the root that the received text folds to with that proof, and whether
    they agree.  Nulls are values like others: a null text differs from an empty one,
    documents without a language form a group, those without an id come first.
    Repeated rows are leaves of their own.
    """
    def leaf(text: str) -> Column:
        return leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])

    same = F.col("received_text").eqNullSafe(F.col("text"))
    leaves = docs.select("doc_id", "lang", leaf("text").alias("digest"), F.when(~same, leaf("received_text")).alias("received"))
    manifest = build_manifest(leaves, "lang", ["doc_id", "digest", "received"])
    received = F.coalesce("received", "digest")
    checked = manifest.proofs().select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
        path_digest(F.col("path")).alias("proof_sha256"), folded_root(received, F.col("path")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
