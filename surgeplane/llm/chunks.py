"""The corpus as compact chunks of word codes, and counts of hashed keys over
all chunks.

Jobs that look at every word several times read the text once.  A chunk holds
some hundred documents: their ids and word counts, the hashes of the chunk's
distinct words, and the text as positions in that list.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeplane.llm.tables import stored

#: Text that one chunk is made of, unless a single document is longer.
CHUNK_BYTES = 8_000_000
#: Most documents of one chunk; also the step between the row keys of chunks.
CHUNK_DOCUMENTS = 1 << 14
#: Distinct keys that one counting task receives, about.
BUCKET_KEYS = 2_000_000

_ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "string": pa.string(),
    "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
}
#: Words are told apart by 48 hash bits; the empty bytes cost no space.
HASH_BITS = ~np.uint64((1 << 16) - 1)
CHUNK_SCHEMA = "chunk bigint, ids array<bigint>, n_words array<int>, words binary, codes binary"


def packed(values: np.ndarray) -> bytes:
    """An integer array as compressed bytes, equal byte places side by side."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, codec="zstd", asbytes=True) if raw else b"")


def unpacked(data: bytes, dtype) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.empty(0, dtype)
    raw = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, distinct word hashes, and the codes of all words.  Words
    are runs of other than ASCII white space, with A-Z in lower case."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten()
    filled = pc.not_equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    owner = pc.list_parent_indices(lists).to_numpy()[filled]
    coded = words.filter(pa.array(filled)).dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    hashes, codes = hashes.astype(np.uint64) & HASH_BITS, coded.indices.to_numpy()
    # Frequent words get small codes and equally frequent ones are sorted, so both
    # lists compress well.
    order = np.lexsort((hashes, -np.bincount(codes, minlength=len(hashes))))
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    return np.bincount(owner, minlength=len(texts)), hashes[order], place[codes]


def text_slices(table: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into parts of about equal text, none much above ``chunk_bytes``."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy(zero_copy_only=False))
    step, first = sizes[-1] / max(1, -(-sizes[-1] // chunk_bytes)) if len(sizes) else 0, 0
    while first < len(sizes):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, min(int(np.searchsorted(sizes, done + step, "right")), first + CHUNK_DOCUMENTS))
        yield table.slice(first, last - first)
        first = last


def corpus_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Writes ``docs`` (``doc_id``, ``text``) as chunks and reads them back.
    Every row is kept; null texts have no words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 24
        for batch in batches:
            for part in text_slices(batch, chunk_bytes):
                n_words, hashes, codes = _split(part["text"])
                yield arrow_rows(CHUNK_SCHEMA, [(number, part["doc_id"].to_pylist(), n_words, packed(hashes), packed(codes))])
                number += 1

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return stored(narrow.mapInArrow(encode, CHUNK_SCHEMA), "corpus-chunks")


def row_keys(chunk: int, count: int) -> np.ndarray:
    """A key for each row of a chunk, unique in the corpus even where ids repeat."""
    return chunk * CHUNK_DOCUMENTS + np.arange(count, dtype=np.int64)


def arrow_rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    """Rows as a record batch of a Spark schema."""
    arrow = _arrow_schema(schema)
    columns = zip(*rows, strict=True) if rows else [[] for _ in arrow]
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)


def arrow_columns(schema: str, columns: list) -> pa.RecordBatch:
    """Columns as a record batch of a Spark schema."""
    arrow = _arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)


def _arrow_schema(schema: str) -> pa.Schema:
    """Tasks cannot ask Spark to parse a schema; the ones used here are plain."""
    columns = (column.split(" ") for column in schema.split(", "))
    return pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in columns])


def each_chunk(chunks: DataFrame, rows_of: Callable[..., Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Runs ``rows_of(row)`` for every chunk, given as a dict of its columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from rows_of({n: batch.column(n)[i].as_py() for n in batch.schema.names})

    return chunks.mapInArrow(run, schema)


def bucket_bits(keys: int) -> int:
    """Leading hash bits that deal ``keys`` keys to counting tasks."""
    return max(3, math.ceil(math.log2(max(1, keys) / BUCKET_KEYS)) if keys > BUCKET_KEYS else 0)


def by_bucket(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted distinct hashes: the buckets that occur, and their bounds."""
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    found, first = np.unique(buckets, return_index=True)
    return found, np.append(first, len(hashes))


_KEY_REQUESTS = "bucket bigint, chunk bigint, keys binary, counts binary"
KEY_ANSWERS = "chunk bigint, bucket bigint, totals binary"


def key_totals(table: pa.Table) -> pa.Table:
    """For the chunks that ask in one bucket, the corpus total of each key."""
    keys = [unpacked(k.as_py(), np.uint64) for k in table["keys"]]
    counts = np.concatenate([unpacked(c.as_py(), np.uint32) for c in table["counts"]])
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.minimum(np.bincount(at, counts), 2**32 - 1).astype(np.uint32)[at]
    ends = np.cumsum([len(k) for k in keys])
    parts = [packed(totals[e - len(k) : e]) for k, e in zip(keys, ends, strict=True)]
    return pa.Table.from_batches([arrow_columns(KEY_ANSWERS, [table["chunk"].to_pylist(), table["bucket"].to_pylist(), parts])])


def corpus_totals(chunks: DataFrame, keys_of: Callable[[dict], np.ndarray], bits: int) -> DataFrame:
    """How often the hashes that ``keys_of`` gives for each chunk occur in all
    chunks, in the order of the chunk's distinct hashes."""

    def requests(row: dict) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(keys_of(row), return_counts=True)
        buckets, bounds = by_bucket(keys, bits)
        yield arrow_rows(_KEY_REQUESTS, [
            (int(b), row["chunk"], packed(keys[bounds[i] : bounds[i + 1]]), packed(counts[bounds[i] : bounds[i + 1]].astype(np.uint32)))
            for i, b in enumerate(buckets)
        ])

    return each_chunk(chunks, requests, _KEY_REQUESTS).groupBy("bucket").applyInArrow(key_totals, KEY_ANSWERS)
