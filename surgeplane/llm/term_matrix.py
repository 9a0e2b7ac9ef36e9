"""A corpus as a sparse document-term matrix.

Rows are documents, columns are words.  The matrix is cut into shards of some
hundred rows, each in compressed sparse rows: where every row starts, and the term
and count of every entry.  Terms are numbered alike in all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgeplane.llm.chunks import CHUNK_BYTES, bucket_bits, packed, text_slices, unpacked
from surgeplane.llm.tables import stored

_TEXT, _BINARY, _LONG = T.StringType(), T.BinaryType(), T.LongType()
#: Terms of one part of the dictionary are numbered from this multiple of its number.
_PART_STEP = 1 << 40
_WORDS = "shard bigint, part bigint, words string"
#: One row per shard and dictionary part, and one without a shard that holds the part.
_NUMBERED = "shard bigint, part bigint, words string, terms binary"


def sparse_rows(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts; where each text's entries start; and the
    word, as a position in that list, and count of every entry.  Words are runs of
    other than ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.not_equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    owner = pc.list_parent_indices(lists).to_numpy()[filled]
    coded = words.filter(pa.array(filled)).dictionary_encode()
    cells, counts = np.unique(owner * len(coded.dictionary) + coded.indices.to_numpy(), return_counts=True)
    rows, columns = np.divmod(cells, max(1, len(coded.dictionary)))
    starts = np.searchsorted(rows, np.arange(len(texts) + 1))
    return coded.dictionary.to_pylist(), starts, columns.astype(np.uint32), counts.astype(np.uint32)


def _local_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Shards whose columns are still positions in their own list of words."""
    kept = [f for f in docs.schema if f.name != "text"]
    schema = T.StructType([
        T.StructField("shard", _LONG), *[T.StructField(f.name, T.ArrayType(f.dataType)) for f in kept],
        T.StructField("words", _TEXT), *[T.StructField(c, _BINARY) for c in ("starts", "columns", "counts")],
    ])
    names = [f.name for f in kept]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 24
        for batch in batches:
            for part in text_slices(batch, shard_bytes):
                words, *entries = sparse_rows(part["text"])
                ends = pa.array([0, part.num_rows], pa.int32())
                arrays = [pa.ListArray.from_arrays(ends, part[name]) for name in names]
                # Words hold no spaces, so a space can part them.
                rest = [pa.array([" ".join(words)]), *[pa.array([packed(e)], pa.binary()) for e in entries]]
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *arrays, *rest], schema.names)
                number += 1

    return stored(docs.select(*names, "text").mapInArrow(encode, schema), "matrix-shards")


def _word_list(joined: str) -> list[str]:
    return joined.split(" ") if joined else []


def _number_terms(table: pa.Table) -> pa.Table:
    """Numbers the words of one dictionary part in their order."""
    lists = [_word_list(joined) for joined in table["words"].to_pylist()]
    words = pa.array([word for own in lists for word in own], pa.string())
    distinct = pc.unique(words)
    distinct = distinct.take(pc.sort_indices(distinct))
    part = table["part"][0].as_py()
    terms = pc.index_in(words, distinct).to_numpy().astype(np.int64) + part * _PART_STEP
    ends = np.cumsum([len(own) for own in lists])
    rows = [packed(terms[end - len(own) : end]) for own, end in zip(lists, ends, strict=True)]
    return pa.table({
        "shard": pa.array([*table["shard"].to_pylist(), None], pa.int64()), "part": pa.array([part] * (len(rows) + 1), pa.int64()),
        "words": pa.array([None] * len(rows) + [" ".join(distinct.to_pylist())], pa.string()),
        "terms": pa.array([*rows, packed(np.arange(len(distinct)) + part * _PART_STEP)], pa.binary()),
    })


def _parts_of(words: list[str], bits: int) -> np.ndarray:
    """The dictionary part of every word."""
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def term_matrix(docs: DataFrame, shard_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of ``text``, and its dictionary.

    A shard has the other columns of ``docs`` as arrays over its rows, and the
    packed arrays ``starts``, ``terms`` and ``counts``.  Every row of ``docs`` is a
    row of the matrix, also with a null or empty text; those have no entries.  The
    dictionary has a row per part: its ``words``, parted by spaces, and ``terms``.

    Each shard asks for the numbers of its distinct words, so no task sees all
    words or all documents, and a word in every document comes once per shard.
    """
    local = _local_shards(docs, shard_bytes)
    bits = bucket_bits(local.agg(F.sum(F.length("words"))).head()[0] or 0)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, joined in zip(batch["shard"].to_pylist(), batch["words"].to_pylist(), strict=True):
                words = _word_list(joined)
                own = pd.Series(words, dtype=object).groupby(_parts_of(words, bits)).agg(" ".join)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(own), pa.int64()), pa.array(own.index, pa.int64()), pa.array(own, pa.string())], ["shard", "part", "words"]
                )

    asked = local.select("shard", "words").mapInArrow(ask, _WORDS)
    numbered = stored(asked.groupBy("part").applyInArrow(_number_terms, _NUMBERED), "matrix-dictionary")
    answers = numbered.where("shard is not null").groupBy("shard").agg(F.collect_list(F.struct("part", "terms")).alias("answers"))
    kept = [c for c in docs.columns if c != "text"]
    schema = T.StructType([*[local.schema[c] for c in kept], *[T.StructField(c, _BINARY) for c in ("starts", "terms", "counts")]])

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = []
            for joined, columns, answers in zip(*[batch[c].to_pylist() for c in ("words", "columns", "answers")], strict=True):
                parts = _parts_of(_word_list(joined), bits)
                of_word = np.empty(len(parts), np.int64)
                for answer in answers or []:
                    of_word[parts == answer["part"]] = unpacked(answer["terms"], np.int64)
                terms.append(packed(of_word[unpacked(columns, np.uint32)]))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], batch["starts"], pa.array(terms, pa.binary()), batch["counts"]], schema.names)

    shards = local.join(answers, "shard", "left").mapInArrow(renumber, schema)
    return shards, numbered.where("shard is null").select("words", "terms")


def row_totals(shards: DataFrame) -> DataFrame:
    """One row per document with the columns kept in the shards, the sum of its
    matrix row (``n_words``) and the number of its entries (``n_distinct``)."""
    kept = [f for f in shards.schema if f.name not in ("starts", "terms", "counts")]
    totals = ("n_words", "n_distinct")
    schema = T.StructType([*[T.StructField(f.name, f.dataType.elementType) for f in kept], *[T.StructField(c, _LONG) for c in totals]])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                starts = unpacked(batch["starts"][i].as_py(), np.int64)
                before = np.append(0, np.cumsum(unpacked(batch["counts"][i].as_py(), np.uint32), dtype=np.int64))
                sums = np.diff(before[starts]), np.diff(starts)
                yield pa.RecordBatch.from_arrays([*[batch[f.name][i].values for f in kept], *map(pa.array, sums)], schema.names)

    return shards.select(*[f.name for f in kept], "starts", "counts").mapInArrow(add_up, schema)
