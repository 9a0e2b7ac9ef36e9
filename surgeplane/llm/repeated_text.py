"""Removal of long strings that occur more than once in the corpus.

Sorting every suffix of a large corpus would multiply it several hundred times.
Instead every string of the given length is represented by one place in it, its
anchor: the start of the substring with the smallest hash.  Equal strings have
equal anchors at equal offsets, so only suffixes at anchors that occur repeatedly
are sorted, together with the text before them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.llm.chunks import (
    CHUNK_DOCUMENTS, KEY_ANSWERS, arrow_columns, arrow_rows, bucket_bits, corpus_totals, each_chunk, mixed, packed, unpacked,
)
from surgeplane.llm.suffixes import shared_reach
from surgeplane.llm.tables import read_corpus, stored

LENGTH = 400
#: Bytes of the substring that anchors a string.
ANCHOR = 128
#: Occurrences from which an anchor's strings are counted one by one instead of
#: being sorted in one task.
COMMON = 20_000
CHUNK_TEXT_BYTES = 6_000_000
#: Context text that one sorting task receives, about.
BUCKET_BYTES = 24_000_000
_BLOCK = 1 << 20

_CHUNK_SCHEMA = "chunk bigint, ids array<bigint>, sizes array<bigint>, text binary"
_CONTEXT_REQUESTS = "bucket bigint, chunk bigint, anchors binary, copies binary, lefts binary, rights binary, texts binary"
_POWER = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def _text_chunks(docs: DataFrame) -> DataFrame:
    """The texts as compressed chunks of UTF-8 bytes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 24
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            first, ends = 0, np.cumsum(sizes)
            while first < len(sizes):
                done = ends[first - 1] if first else 0
                last = max(first + 1, min(int(np.searchsorted(ends, done + CHUNK_TEXT_BYTES)), first + CHUNK_DOCUMENTS))
                texts = b"".join(t for t in batch["text"].slice(first, last - first).cast(pa.binary()).to_pylist() if t)
                yield arrow_rows(_CHUNK_SCHEMA, [
                    (number, batch["doc_id"].slice(first, last - first).to_pylist(), sizes[first:last], packed(np.frombuffer(texts, np.uint8)))
                ])
                number, first = number + 1, last

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return stored(narrow.mapInArrow(encode, _CHUNK_SCHEMA), "repeated-text")


class _Hashes:
    """Hashes of all substrings of a text, from running sums."""

    def __init__(self, text: np.ndarray):
        size = len(text)
        power = np.multiply.accumulate(np.full(size + 1, _POWER, np.uint64))
        self.inverse = np.multiply.accumulate(np.full(size + 1, pow(_POWER, -1, 1 << 64), np.uint64))
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[text] * power[:size], out=self.sums[1:])

    def of_length(self, length: int) -> np.ndarray:
        count = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


class _TextChunk:
    """The anchors of one chunk: where they are, their hashes, and the first and
    last start of the strings that each stands for."""

    def __init__(self, row: dict, with_strings: bool = False):
        self.row = row
        self.text = unpacked(row["text"], np.uint8)
        self.sizes = np.array(row["sizes"], np.int64)
        self.ends = np.cumsum(self.sizes)
        places, hashes, bounds, strings = [], [], [], []
        for start, end in zip(self.ends - self.sizes, self.ends, strict=True):
            for first in range(start, end - LENGTH + 1, _BLOCK):
                block = _Hashes(self.text[first : min(end, first + _BLOCK + LENGTH - 1)])
                names = block.of_length(ANCHOR)
                # The hash's high bits, then the place: the smallest is the leftmost.
                lowest = (names & ~np.uint64(2 * _BLOCK - 1)) | np.arange(len(names), dtype=np.uint64)
                width, wanted = 1, LENGTH - ANCHOR + 1
                while width < wanted:
                    step = min(width, wanted - width)
                    lowest = np.minimum(lowest[:-step], lowest[step:])
                    width += step
                at = (lowest & np.uint64(2 * _BLOCK - 1)).astype(np.int64)
                changes = np.flatnonzero(np.diff(at, prepend=-1))
                places.append(first + at[changes])
                # Anchors have small hashes; hashed again, they spread over all buckets.
                hashes.append(mixed(names[at[changes]] + np.uint64(1)))
                bounds.append(first + np.stack([changes, np.append(changes[1:], len(at)) - 1], 1))
                if with_strings:
                    strings.append((first, block.of_length(LENGTH)))
        places = np.concatenate(places or [np.empty(0, np.int64)])
        bounds = np.concatenate(bounds or [np.empty((0, 2), np.int64)])
        # Strings on both sides of a block's edge can have one anchor: it is one place.
        new = np.diff(places, prepend=-1) != 0
        self.places = places[new]
        self.hashes = np.concatenate(hashes or [np.empty(0, np.uint64)])[new]
        self.bounds = np.stack([bounds[new, 0], bounds[np.append(new, True)[1:], 1]], 1)
        self.strings = strings

    def totals(self, answers: str) -> np.ndarray:
        """Of each anchor, how often the corpus has it."""
        _, at = np.unique(self.hashes, return_inverse=True)
        return np.concatenate([unpacked(a["totals"], np.uint32) for a in self.row[answers] or []] or [np.empty(0, np.uint32)])[at]

    def contexts(self, common: int) -> dict[tuple, list[int]]:
        """Distinct surroundings of the anchors that occur again, each with the
        places that have them.  Those with more than ``common`` occurrences are
        left out."""
        totals, out = self.totals("anchor_totals"), {}
        starts = np.repeat(self.ends - self.sizes, self.sizes > 0)
        stops = self.ends[self.sizes > 0]
        text = self.text.tobytes()
        chosen = np.flatnonzero((totals > 1) & (totals <= common))
        of_document = np.searchsorted(stops, self.places[chosen], "right")
        low = np.maximum(starts[of_document], self.places[chosen] - (LENGTH - ANCHOR))
        high = np.minimum(stops[of_document], self.places[chosen] + LENGTH)
        for name, place, first, last in zip(
            self.hashes[chosen].tolist(), self.places[chosen].tolist(), low.tolist(), high.tolist(), strict=True
        ):
            out.setdefault((name, place - first, text[first:last]), []).append(place)
        return out

    def common_strings(self, common: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the strings that the other anchors stand for."""
        bounds = self.bounds[self.totals("anchor_totals") > common]
        starts = np.concatenate([np.arange(a, b + 1) for a, b in bounds] or [np.empty(0, np.int64)])
        out = np.empty(len(starts), np.uint64)
        for first, hashes in self.strings:
            own = (starts >= first) & (starts < first + len(hashes))
            out[own] = hashes[starts[own] - first]
        return starts, out


def _bucketed(contexts: dict, bits: int) -> dict[int, list[tuple]]:
    """The contexts by the leading bits of their anchor's hash."""
    out: dict[int, list[tuple]] = {}
    for key in contexts:
        out.setdefault(key[0] >> (64 - bits), []).append(key)
    return out


def _sorted_reach(table: pa.Table) -> pa.Table:
    """For the chunks that ask in one bucket, how far each context's repeated
    strings reach to the left and right of its anchor, as pairs."""
    contexts: dict[tuple, int] = {}
    asked = []
    for row in table.to_pylist():
        texts, at, own = unpacked(row["texts"], np.uint8).tobytes(), 0, []
        sizes = zip(unpacked(row["lefts"], np.uint16).tolist(), unpacked(row["rights"], np.uint16).tolist(), strict=True)
        for name, copies, (left, right) in zip(
            unpacked(row["anchors"], np.uint64).tolist(), unpacked(row["copies"], np.uint32).tolist(), sizes, strict=True
        ):
            key = (name, left, texts[at : at + left + right])
            contexts[key] = contexts.get(key, 0) + copies
            own.append(key)
            at += left + right
        asked.append(own)
    by_anchor: dict[int, list[tuple]] = {}
    for key in contexts:
        by_anchor.setdefault(key[0], []).append(key)
    reach: dict[tuple, tuple[int, int]] = {}
    for keys in by_anchor.values():
        found = [(0, 0)] * len(keys)
        if len(keys) > 1:
            found = shared_reach([k[2][: k[1]][::-1] for k in keys], [k[2][k[1] :] for k in keys], ANCHOR, LENGTH)
        for key, part in zip(keys, found, strict=True):
            whole = contexts[key] > 1 and len(key[2]) >= LENGTH
            reach[key] = (key[1], len(key[2]) - key[1]) if whole else part
    parts = [packed(np.array([reach[k] for k in own], np.uint32).ravel()) for own in asked]
    return pa.Table.from_batches([arrow_columns(KEY_ANSWERS, [table["chunk"].to_pylist(), table["bucket"].to_pylist(), parts])])


def _context_answers(chunks: DataFrame, bits: int, common: int) -> DataFrame:
    def requests(row: dict) -> Iterator[pa.RecordBatch]:
        contexts = _TextChunk(row).contexts(common)
        yield arrow_rows(_CONTEXT_REQUESTS, [
            (
                bucket, row["chunk"], packed(np.array([k[0] for k in keys], np.uint64)),
                packed(np.array([len(contexts[k]) for k in keys], np.uint32)), packed(np.array([k[1] for k in keys], np.uint16)),
                packed(np.array([len(k[2]) - k[1] for k in keys], np.uint16)),
                packed(np.frombuffer(b"".join(k[2] for k in keys), np.uint8)),
            )
            for bucket, keys in _bucketed(contexts, bits).items()
        ])

    return each_chunk(chunks, requests, _CONTEXT_REQUESTS).groupBy("bucket").applyInArrow(_sorted_reach, KEY_ANSWERS)


def _joined(chunks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    by_chunk = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "totals"))).alias(name))
    return chunks.join(by_chunk, "chunk", "left")


def without_repeated_text(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` of every row
    of ``docs`` (``doc_id``, ``text``).

    A byte is removed if it lies in a string of ``LENGTH`` bytes that starts
    anywhere else too, in the same text or another.  ``n_spans`` counts the
    maximal runs of removed bytes, and ``kept`` holds the remaining bytes, which
    may cut characters in half.  ``common`` only decides how the strings of an
    anchor are compared: sorted in one task, or counted by their hashes in many.

    Texts shorter than ``LENGTH``, empty and null texts stay whole.  A repeated row
    counts as another text, so both lose all they share.
    """
    chunks = _text_chunks(docs)
    size = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, n: a + n))).head()[0] or 0
    anchor_bits = bucket_bits(size * 2 // (LENGTH - ANCHOR))
    totals = stored(corpus_totals(chunks, lambda row: _TextChunk(row).hashes, anchor_bits), "anchor-totals")
    asked = _joined(chunks, totals, "anchor_totals")
    bits = max(3, math.ceil(math.log2(max(1, size * 2 / BUCKET_BYTES))))
    reach = stored(_context_answers(asked, bits, common), "anchor-reach")


    def has_common(row: dict) -> bool:
        return any((unpacked(a["totals"], np.uint32) > common).any() for a in row["anchor_totals"] or [])

    def common_hashes(row: dict) -> np.ndarray:
        return _TextChunk(row, True).common_strings(common)[1] if has_common(row) else np.empty(0, np.uint64)

    strings = stored(corpus_totals(asked, common_hashes, anchor_bits), "common-strings")
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"

    def remove(row: dict) -> Iterator[pa.RecordBatch]:
        chunk = _TextChunk(row, bool(row["string_totals"]))
        contexts = chunk.contexts(common)
        change = np.zeros(len(chunk.text) + 1, np.int32)
        answers = {a["bucket"]: unpacked(a["totals"], np.uint32).reshape(-1, 2).tolist() for a in row["reach"] or []}
        for bucket, keys in _bucketed(contexts, bits).items():
            for key, (left, right) in zip(keys, answers[bucket], strict=True):
                if right:
                    for place in contexts[key]:
                        change[place - left] += 1
                        change[place + right] -= 1
        if row["string_totals"]:
            starts, hashes = chunk.common_strings(common)
            _, at = np.unique(hashes, return_inverse=True)
            repeated = starts[np.concatenate([unpacked(a["totals"], np.uint32) for a in row["string_totals"]])[at] > 1]
            np.add.at(change, repeated, 1)
            np.add.at(change, repeated + LENGTH, -1)
        removed = np.cumsum(change[:-1]) > 0
        rows = []
        for doc_id, start, end in zip(row["ids"], chunk.ends - chunk.sizes, chunk.ends, strict=True):
            own = removed[start:end]
            spans = np.count_nonzero(own[1:] & ~own[:-1]) + bool(len(own) and own[0])
            rows.append((doc_id, end - start, np.count_nonzero(own), spans, chunk.text[start:end][~own].tobytes()))
        for first in range(0, len(rows), 1000):
            yield arrow_rows(schema, rows[first : first + 1000])

    return each_chunk(_joined(_joined(asked, reach, "reach"), strings, "string_totals"), remove, schema)


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much repeated text it loses and a digest of the rest."""
    return without_repeated_text(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
