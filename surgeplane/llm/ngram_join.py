"""Near-duplicate documents: a Jaccard join on word n-grams by vertical
partitioning.

All n-grams of the corpus have one global order.  It is cut into fragments:
ranges of n-grams whose document counts one task works out, and ranges over
which the overlaps of a pair of documents are counted one after the other and
summed.  The order puts rare n-grams first, so that two documents can only be
similar if they share one of their first few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.llm.chunks import (
    arrow_columns, arrow_rows, bucket_bits, by_bucket, corpus_chunks, each_chunk, mixed, packed, row_keys, unpacked,
)
from surgeplane.llm.graph import components
from surgeplane.llm.tables import read_corpus, stored

NGRAM = 5
#: Two documents link when 100 * common >= SIMILARITY * united n-grams.
SIMILARITY = 80
#: N-grams of the documents that one comparing task holds, about.
PACK_NGRAMS = 3_000_000
#: Documents of one family that are compared in one block.
BLOCK_DOCUMENTS = 1_500
#: N-grams per fragment and document block when overlaps are counted.
_FRAGMENT_CELLS = 24_000_000

_NODE_SCHEMA = "node bigint, chunk bigint, doc_id bigint, n_shingles bigint, first bigint, second bigint"
_REQUEST_SCHEMA = "bucket bigint, chunk bigint, keys binary, counts binary"
_ANSWER_SCHEMA = "chunk bigint, bucket bigint, levels binary"
_SET_SCHEMA = "pack bigint, family bigint, node bigint, shingles binary"


def chunk_shingles(row: dict, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of every document of a chunk.  A
    document of fewer words has one: its whole sequence."""
    words = mixed(unpacked(row["words"], np.uint64))[unpacked(row["codes"], np.uint32)]
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        grams = mixed(grams + words[i : i + len(grams)] + np.uint64(i + 1))
    sets, start = [], 0
    for size in row["n_words"]:
        if size >= n:
            sets.append(np.unique(grams[start : start + size - n + 1]))
        else:
            whole = np.zeros(min(size, 1), np.uint64)
            for i in range(size):
                whole = mixed(whole + words[start + i] + np.uint64(n + i + 1))
            sets.append(whole)
        start += size
    return sets


def _nodes(chunks: DataFrame, n: int) -> DataFrame:
    """A row per document: set size and a 128-bit digest of the set."""

    def rows(row: dict) -> Iterator[pa.RecordBatch]:
        sets = chunk_shingles(row, n)
        first = [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
        second = [int(mixed(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
        count = len(sets)
        yield arrow_columns(_NODE_SCHEMA, [
            row_keys(row["chunk"], count), [row["chunk"]] * count, row["ids"], [len(s) for s in sets], first, second,
        ])

    return each_chunk(chunks, rows, _NODE_SCHEMA)


def _levels(counts: np.ndarray) -> np.ndarray:
    """Document counts as one byte, in the same order: exact up to 16, in steps
    of a twelfth of a doubling above."""
    coarse = 16 + 6 * np.log2(np.maximum(counts, 16) / 16)
    return np.where(counts < 16, counts, np.minimum(coarse, 255)).astype(np.uint8)


def _document_counts(chunks: DataFrame, n: int, bits: int) -> DataFrame:
    """For every chunk and range of n-grams, how common the chunk's n-grams are
    in the corpus.  Chunks ask once per distinct n-gram, so a very common one
    costs each chunk one key.  Within a range, 32 more bits tell n-grams apart; a
    rare clash makes both look more common, which changes the order, not the
    result."""

    def requests(row: dict) -> Iterator[pa.RecordBatch]:
        grams, counts = np.unique(np.concatenate(chunk_shingles(row, n) or [np.empty(0, np.uint64)]), return_counts=True)
        buckets, bounds = by_bucket(grams, bits)
        out = []
        for i, bucket in enumerate(buckets):
            part = slice(bounds[i], bounds[i + 1])
            keys = ((grams[part] << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
            out.append((int(bucket), row["chunk"], keys.tobytes(), packed(counts[part].astype(np.uint32))))
        yield arrow_rows(_REQUEST_SCHEMA, out)

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_py(), np.uint32) for k in table["keys"]]
        counts = np.concatenate([unpacked(c.as_py(), np.uint32) for c in table["counts"]])
        _, where = np.unique(np.concatenate(keys), return_inverse=True)
        levels = _levels(np.bincount(where, counts))[where]
        ends = np.cumsum([len(k) for k in keys])
        parts = [packed(levels[e - len(k) : e]) for k, e in zip(keys, ends, strict=True)]
        return pa.Table.from_batches([arrow_columns(_ANSWER_SCHEMA, [table["chunk"].to_pylist(), table["bucket"].to_pylist(), parts])])

    return each_chunk(chunks, requests, _REQUEST_SCHEMA).groupBy("bucket").applyInArrow(answer, _ANSWER_SCHEMA)


def _first_shared(chunks: DataFrame, levels: DataFrame, nodes: DataFrame, n: int, similarity: int) -> DataFrame:
    """``gram``, ``node``: of each document its first n-grams in the global order
    that other documents have too.  Similar documents share one of them: with
    ``s`` n-grams, more than the last ``similarity`` percent of ``s`` cannot all
    be missing."""
    answers = levels.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "levels"))).alias("levels"))
    chosen = nodes.groupBy("chunk").agg(F.collect_list("node").alias("nodes"))
    schema = "gram bigint, node bigint"

    def rows(row: dict) -> Iterator[pa.RecordBatch]:
        sets = chunk_shingles(row, n)
        grams = np.unique(np.concatenate(sets))
        level = np.concatenate([unpacked(a["levels"], np.uint8) for a in row["levels"]])
        out_grams, out_nodes = [], []
        for node in row["nodes"]:
            own = sets[node - row_keys(row["chunk"], 1)[0]]
            common = level[np.searchsorted(grams, own)]
            first = len(own) - -(-len(own) * similarity // 100) + 1
            alone = np.count_nonzero(common < 2)
            if alone < first:
                shared = np.flatnonzero(common >= 2)
                shared = shared[np.argsort(common[shared], kind="stable")][: first - alone]
                out_grams.append(own[shared].view(np.int64))
                out_nodes.append(np.full(len(shared), node))
        if out_grams:
            yield arrow_columns(schema, [np.concatenate(out_grams), np.concatenate(out_nodes)])

    return each_chunk(chunks.join(answers, "chunk").join(chosen, "chunk"), rows, schema)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every pair of documents, summed over fragments of the
    n-gram order that are small enough to count as a matrix."""
    total = np.zeros((len(sets), len(sets)), np.float32)
    grams, counts = np.unique(np.concatenate(sets), return_counts=True)
    grams = grams[counts > 1]
    step = max(256, _FRAGMENT_CELLS // max(1, len(sets)))
    for first in range(0, len(grams), step):
        fragment = grams[first : first + step]
        has = np.zeros((len(sets), len(fragment)), np.float32)
        for i, own in enumerate(sets):
            part = own[np.searchsorted(own, fragment[0]) : np.searchsorted(own, fragment[-1], "right")]
            at = np.searchsorted(fragment, part)
            has[i, at[fragment[at] == part]] = 1
        total += has @ has.T
    return total


def linked_roots(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """For each document the first one that it is linked to, directly or not."""
    common, sizes = overlaps(sets), np.array([len(s) for s in sets], np.float32)
    linked = 100 * common >= similarity * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    roots = np.arange(len(sets))
    while True:
        lower = np.array([roots[row].min() for row in linked])
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _links(sets: DataFrame, similarity: int) -> DataFrame:
    """Compares the documents of every family within a pack and returns edges
    that connect what is linked."""
    schema = "a bigint, b bigint"

    def compare(table: pa.Table) -> pa.Table:
        family, node = table["family"].to_numpy(), table["node"].to_numpy()
        order = np.argsort(family, kind="stable")
        starts = np.flatnonzero(np.diff(family[order], prepend=family[order][0] - 1))
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for members in np.split(order, starts[1:]):
            grams = [np.frombuffer(table["shingles"][int(i)].as_py(), np.uint64) for i in members]
            roots = linked_roots(grams, similarity)
            a.append(node[members])
            b.append(node[members][roots])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.Table.from_batches([arrow_columns(schema, [a[a != b], b[a != b]])])

    return sets.groupBy("pack").applyInArrow(compare, schema)


def _family_packs(families: DataFrame) -> DataFrame:
    """``chunk``, ``node``, ``family``, ``packs``: where each document is
    compared.  Small families share a pack.  A large one is cut into blocks and
    every pair of its blocks is a pack, so that no pair of documents is missed
    and no task grows with the family."""
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("grams"))
    half = F.lit(2.0)
    blocks = F.greatest(F.ceil(half * F.col("grams") / PACK_NGRAMS), F.ceil(half * F.col("docs") / BLOCK_DOCUMENTS))
    sizes = stored(sizes.filter("docs > 1").withColumn("blocks", F.when(
        (F.col("grams") <= PACK_NGRAMS) & (F.col("docs") <= BLOCK_DOCUMENTS), 1).otherwise(blocks).cast("int")), "ngram-families")
    packs = bucket_bits(4 * (sizes.filter("blocks = 1").agg(F.sum("grams")).head()[0] or 0))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.xxhash64("family", F.least(block, other), F.greatest(block, other)),
    )
    shared = F.array(F.shiftright(F.xxhash64("family"), 64 - packs))
    return families.join(sizes, "family").select(
        "chunk", "node", "family", F.when(F.col("blocks") == 1, shared).otherwise(pairs).alias("packs")
    )


def _sets_of(chunks: DataFrame, packs: DataFrame, n: int) -> DataFrame:
    wanted = packs.groupBy("chunk").agg(F.collect_list(F.struct("node", "family", "packs")).alias("wanted"))

    def rows(row: dict) -> Iterator[pa.RecordBatch]:
        sets, first = chunk_shingles(row, n), row_keys(row["chunk"], 1)[0]
        yield arrow_rows(_SET_SCHEMA, [
            (pack, w["family"], w["node"], sets[w["node"] - first].tobytes()) for w in row["wanted"] for pack in w["packs"]
        ])

    return each_chunk(chunks.join(wanted, "chunk"), rows, _SET_SCHEMA)


def ngram_components(docs: DataFrame, n: int = NGRAM, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``
    (``doc_id``, ``text``).

    A document's set holds its distinct n-grams of lower-cased words.  Two
    documents link when ``100 * common >= similarity * united``; a component is
    all that links join, named by its smallest ``doc_id``.

    Documents with equal sets are joined by a digest and one of them stands for
    all.  The others are put into families that share a rare n-gram; inside a
    family every pair is decided by its exact overlap.

    Documents without words (null, empty or blank) have an empty set and link
    with nothing.  Repeated rows are documents of their own; a row without an id
    takes part and gets its component's id.  An empty table gives an empty result.
    """
    chunks = corpus_chunks(docs)
    nodes = stored(_nodes(chunks, n), "ngram-nodes")
    sets = nodes.filter("n_shingles > 0").groupBy("n_shingles", "first", "second").agg(
        F.min(F.struct("node", "chunk")).alias("one")
    )
    sets = stored(sets.select("n_shingles", "first", "second", "one.*"), "ngram-sets")
    total = nodes.agg(F.sum("n_shingles")).head()[0] or 0

    shared = stored(
        _first_shared(chunks, _document_counts(chunks, n, bucket_bits(total)), sets, n, similarity), "ngram-shared"
    )
    lowest = shared.groupBy("gram").agg(F.min("node").alias("b"))
    near = components(shared.join(lowest, "gram").select(F.col("node").alias("a"), "b").filter("a <> b").distinct())
    families = sets.join(near, "node").select("chunk", "node", "n_shingles", F.col("component").alias("family"))
    links = stored(_links(_sets_of(chunks, _family_packs(families), n), similarity), "ngram-links")

    joined = sets.join(components(links), "node", "left").select(
        "n_shingles", "first", "second", F.coalesce("component", "node").alias("root")
    )
    rooted = nodes.join(joined, ["n_shingles", "first", "second"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(names, "root").select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every component, with the columns of ``docs``: the one
    with the smallest id.  Rows that repeat an id share its fate, and rows
    without an id stay."""
    others = ngram_components(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return ngram_components(read_corpus(spark, tables_dir, "documents"))
