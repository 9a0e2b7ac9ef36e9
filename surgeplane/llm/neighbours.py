"""Near-duplicate vectors from a forest of random-projection trees.

The trees find the groups.  A group that is larger than a leaf is split by every
tree, so its vectors are compared once more, each with every other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.llm.chunks import arrow_columns, arrow_rows
from surgeplane.llm.graph import components
from surgeplane.llm.tables import read_corpus, stored

COSINE = 0.93
TREES = 6
#: Distinct vectors that a leaf holds at most; larger ones are split again.
LEAF = 1_000
#: Vectors of one node, on average, that its splits are fitted on.
SPLIT_SAMPLE = 2_000
#: Share of a node's vectors nearest to a split that go to both sides.
SPILL = 0.15
#: Distinct vectors of a large component that are compared in one block, about.
BLOCK = 5_000

_DEPTH = 5
_SPLIT = np.dtype([("node", np.int64), ("low", np.float64), ("high", np.float64)])
_VECTOR_SCHEMA = "vec_id bigint, label string, vector binary"
_SPLIT_SCHEMA = "node bigint, splits binary"
_PLACE_SCHEMA = "node bigint, unit_id bigint, weight bigint, vector binary"
_FOUND_SCHEMA = "a bigint, b bigint, links bigint"
_LINKS_SCHEMA = "unit_id bigint, all_links bigint"


def _usable(vectors: DataFrame) -> DataFrame:
    """The vectors as bytes, null where there is no direction or no label."""
    single = dict(vectors.dtypes)["embedding"] == "array<float>"

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The values of all vectors in a row; nulls among them become NaN.
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float32 if single else np.float64) + 0
            lengths = pc.fill_null(pc.list_value_length(batch["embedding"]), 0).to_numpy()
            ends, kept = np.cumsum(lengths), []
            for start, end, has_label in zip(ends - lengths, ends, batch["label"].is_valid().to_pylist(), strict=True):
                vector = values[start:end]
                good = has_label and np.isfinite(vector).all() and vector.any()
                kept.append(vector.tobytes() if good else None)
            yield arrow_columns(_VECTOR_SCHEMA, [batch["vec_id"], batch["label"], kept])

    return vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding"
    ).mapInArrow(check, _VECTOR_SCHEMA)


def _unit_rows(vectors: pa.ChunkedArray | pa.Array, single: bool) -> np.ndarray:
    """Vectors of length 1, in double precision."""
    rows = np.stack([np.frombuffer(v.as_py(), np.float32 if single else np.float64) for v in vectors]).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _child(node: int, side: int) -> int:
    """The key of a node's child: well-spread, so that keys of nodes differ."""
    value = (node * 2 + side + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
    value = ((value ^ (value >> 30)) * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF
    value = ((value ^ (value >> 27)) * 0x94D049BB133111EB) & 0xFFFFFFFFFFFFFFFF
    value ^= value >> 31
    return value - (1 << 64) if value >= 1 << 63 else value


def _direction(node: int, size: int) -> np.ndarray:
    return np.random.default_rng(node & 0xFFFFFFFFFFFFFFFF).normal(size=size)


def _splits(node: int, units: np.ndarray, full: float, depth: int = 0) -> list[tuple[int, float, float]]:
    """Random splits below a node, fitted on a sample: node, and the projections
    between which a vector goes to both sides.  ``full`` is the number of
    vectors that the sample stands for."""
    if full <= LEAF or depth == _DEPTH or len(units) < 20:
        return []
    at = units @ _direction(node, units.shape[1])
    low, high = np.quantile(at, [0.5 - SPILL / 2, 0.5 + SPILL / 2])
    sides = at <= high, at >= low
    if min(s.sum() for s in sides) == 0 or max(s.sum() for s in sides) == len(units):
        return []
    share = full / len(units)
    return [(node, float(low), float(high))] + [
        split for side, part in enumerate(sides)
        for split in _splits(_child(node, side), units[part], share * part.sum(), depth + 1)
    ]


def _descend(node: int, rows: np.ndarray, units: np.ndarray, splits: dict) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves below a node, each with the rows that it gets."""
    if node not in splits:
        yield node, rows
        return
    at, (low, high) = units[rows] @ _direction(node, units.shape[1]), splits[node]
    yield from _descend(_child(node, 0), rows[at <= high], units, splits)
    yield from _descend(_child(node, 1), rows[at >= low], units, splits)


def _forest(units: DataFrame, single: bool, trees: int) -> DataFrame:
    """Every distinct vector in every leaf that it falls into.  Nodes with too
    many vectors are split, several levels at a time, until none is left."""

    def fit(table: pa.Table) -> pa.Table:
        node = table["node"][0].as_py()
        found = _splits(node, _unit_rows(table["vector"], single), table["vectors"][0].as_py())
        return pa.Table.from_batches([arrow_rows(_SPLIT_SCHEMA, [(node, np.array(found, dtype=_SPLIT).tobytes())] if found else [])])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, nodes = _unit_rows(batch["vector"], single), batch["node"].to_numpy()
            for node in np.unique(nodes):
                rows = np.flatnonzero(nodes == node)
                splits = {int(n): (low, high) for n, low, high in np.frombuffer(batch["splits"][int(rows[0])].as_py(), _SPLIT)}
                for leaf, own in _descend(int(node), rows, vectors, splits):
                    part = batch.take(pa.array(own))
                    yield arrow_columns(_PLACE_SCHEMA, [[leaf] * len(own), part["unit_id"], part["weight"], part["vector"]])

    roots = F.explode(F.array(*[F.xxhash64("label", F.lit(tree)) for tree in range(trees)]))
    open_rows, done = units.select(roots.alias("node"), "unit_id", "weight", "vector"), []
    while True:
        sizes = open_rows.groupBy("node").agg(F.count(F.lit(1)).alias("vectors"))
        sized = open_rows.join(sizes, "node")
        chance = F.pmod(F.xxhash64("unit_id", "node"), F.lit(1_000_000)) / 1e6
        sample = sized.filter((F.col("vectors") > LEAF) & (chance < F.lit(float(SPLIT_SAMPLE)) / F.col("vectors")))
        splits = stored(sample.groupBy("node").applyInArrow(fit, _SPLIT_SCHEMA), "forest-splits")
        done.append(open_rows.join(splits, "node", "left_anti"))
        if splits.isEmpty():
            return reduce(DataFrame.unionByName, done)
        open_rows = stored(open_rows.join(splits, "node").mapInArrow(place, _PLACE_SCHEMA), "forest-level")


def _compare(leaves: DataFrame, single: bool, cosine: float) -> DataFrame:
    """Links inside every leaf: for each vector the rows it links to, and one
    edge to the component that it has in the leaf.

    Two vectors can share several leaves.  Their link is counted in the one with
    the smallest key, which each side can tell from the leaves of the other, so
    no list of pairs is ever made."""

    def compare(table: pa.Table) -> pa.Table:
        leaf, ids = table["node"][0].as_py(), table["unit_id"].to_numpy()
        units, weight = _unit_rows(table["vector"], single), table["weight"].to_numpy()
        linked = units @ units.T >= cosine
        np.fill_diagonal(linked, False)
        busy = np.flatnonzero(linked.any(1))
        if not len(busy):
            return pa.Table.from_batches([arrow_rows(_FOUND_SCHEMA, [])])
        linked, ids, weight = linked[np.ix_(busy, busy)], ids[busy], weight[busy]
        earlier = [[n for n in table["leaves"][int(i)].as_py() if n < leaf] for i in busy]
        names, where = np.unique([n for own in earlier for n in own], return_inverse=True)
        member = np.zeros((len(busy), len(names)), np.float32)
        member[np.repeat(np.arange(len(busy)), [len(own) for own in earlier]), where] = 1
        links = (linked & (member @ member.T == 0)) @ weight
        roots = np.arange(len(busy))
        while True:
            lower = np.array([min(roots[i], roots[row].min()) for i, row in enumerate(linked)])
            lower = lower[lower]
            if (lower == roots).all():
                break
            roots = lower
        return pa.Table.from_batches([arrow_columns(_FOUND_SCHEMA, [ids, ids[roots], links])])

    return leaves.groupBy("node").applyInArrow(compare, _FOUND_SCHEMA)


def _large_component_links(units: DataFrame, single: bool, cosine: float) -> DataFrame:
    """``unit_id`` and ``all_links`` of the vectors whose component is larger than
    a leaf.  Such a component is cut into blocks and every pair of its blocks is
    compared by itself, so that no pair of vectors is missed and no task grows
    with the component."""

    def compare(table: pa.Table) -> pa.Table:
        vectors, weight = _unit_rows(table["vector"], single), table["weight"].to_numpy().astype(np.float64)
        block, first, second = table["block"].to_numpy(), table["first"][0].as_py(), table["second"][0].as_py()
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        others, links = vectors[right].T, np.zeros(len(block))
        for rows in np.array_split(left, len(left) // 500 + 1):
            linked = (vectors[rows] @ others >= cosine) & (rows[:, None] != right)
            links[rows] += linked @ weight[right]
            if first != second:
                links[right] += weight[rows] @ linked
        return pa.Table.from_batches([arrow_columns(_LINKS_SCHEMA, [table["unit_id"].to_pylist(), links.astype(np.int64)])])

    sizes = units.groupBy("component").agg(F.count(F.lit(1)).alias("vectors")).filter(F.col("vectors") > LEAF)
    sizes = sizes.select("component", F.ceil(F.col("vectors") / BLOCK).cast("int").alias("blocks"))
    blocks = units.join(F.broadcast(sizes), "component").select(
        "component", "unit_id", "weight", "vector", F.pmod(F.xxhash64("unit_id"), F.col("blocks")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    pairs = blocks.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other")
    found = pairs.groupBy("component", "first", "second").applyInArrow(compare, _LINKS_SCHEMA)
    return found.groupBy("unit_id").agg(F.sum("all_links").alias("all_links"))


def near_vectors(vectors: DataFrame, cosine: float = COSINE, trees: int = TREES) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of
    ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors link when their labels are equal and their cosine, in double
    precision, is at least ``cosine``.  Every link returned is verified; a link is
    missed only if all trees separate its vectors and no component larger than a
    leaf holds both.  ``n_links`` counts the other
    rows that a row links to, ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the row that stands for its component.

    Equal vectors are compared once and counted with their number.  Vectors that
    are null, empty, zero or hold null or non-finite values link with nothing, as
    do vectors without a label.
    """
    single = dict(vectors.dtypes)["embedding"] == "array<float>"
    rows = stored(_usable(vectors).withColumn("unit", F.md5(F.concat(F.encode(F.concat("label", F.lit("\n")), "utf-8"), "vector"))), "vectors")
    units = stored(rows.filter("unit is not null").groupBy("unit").agg(
        F.min("vec_id").alias("unit_id"), F.count(F.lit(1)).alias("weight"), F.min("label").alias("label"), F.min("vector").alias("vector")
    ), "vector-units")
    leaves = stored(_forest(units.drop("unit"), single, trees), "forest-leaves")
    member = leaves.groupBy("unit_id").agg(F.collect_list("node").alias("leaves"))
    found = stored(_compare(leaves.join(member, "unit_id"), single, cosine), "vector-links")

    links = found.groupBy(F.col("a").alias("unit_id")).agg(F.sum("links").alias("links"))
    joined = components(found.select("a", "b")).withColumnRenamed("node", "unit_id")
    all_links = stored(_large_component_links(units.join(joined, "unit_id"), single, cosine), "large-component-links")
    result = units.select("unit", "unit_id", "weight").join(links, "unit_id", "left").join(joined, "unit_id", "left")
    result = result.join(all_links, "unit_id", "left")
    linked = rows.filter("unit is not null").join(result, "unit").select(
        "vec_id", (F.col("weight") - 1 + F.coalesce("all_links", "links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "unit_id").alias("component_id"),
    )
    alone = rows.filter("unit is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of every embedding."""
    return near_vectors(read_corpus(spark, tables_dir, "embeddings"))
