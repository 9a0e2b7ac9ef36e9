"""A Katz backoff language model over words, with its counts in partitioned
tables.

Counts that occur up to five times are discounted by Good-Turing.  What a
history loses goes to the words never seen after it, in proportion to their
probability after the next shorter history; the backoff weight makes every
history's probabilities sum to one.  The model knows the words of the training
documents, the end of a text, and one class for all other words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.llm.chunks import (
    BUCKET_KEYS, HASH_BITS, arrow_columns, arrow_rows, bucket_bits, by_bucket, corpus_chunks, each_chunk, mixed, packed, unpacked,
)
from surgeplane.llm.tables import read_corpus, stored

ORDER = 2
#: Counts up to this one are discounted.
DISCOUNTED = 5
CHUNK_TEXT_BYTES = 10_000_000
#: Histories with at least this share of all tokens can be split between counting tasks.
MOST_SPLIT = 1 / 65_536

#: Histories are told apart by 48 hash bits too, and the words after one history
#: by the first 40.
_WORD_SHIFT, _WORD_BITS = np.uint64(24), np.uint64((1 << 40) - 1)
_END, _START = np.uint64(0x9AE16A3B2F900000), np.uint64(0xC949C7DEA3D50000)

_WORD_REQUESTS = "bucket bigint, chunk bigint, words binary, counts binary"
_REQUESTS = "bucket bigint, chunk bigint, histories binary, sizes binary, words binary, counts binary, levels binary, lower binary, split binary"
#: ``r1`` to ``r6``: how many n-grams occur that often; on one row per bucket.
_COUNTS_OF_COUNTS = ", ".join(f"r{r} bigint" for r in range(1, DISCOUNTED + 2))
_WORD_ANSWERS = f"chunk bigint, bucket bigint, counts binary, total bigint, types bigint, {_COUNTS_OF_COUNTS}"
_ANSWERS = f"chunk bigint, bucket bigint, counts binary, histories binary, split binary, split_facts binary, total bigint, types bigint, {_COUNTS_OF_COUNTS}"
_HISTORY = np.dtype([("total", np.float32), ("open", np.float32), *[(f"r{r}", np.uint32) for r in range(1, DISCOUNTED + 1)]])


def held_out_document(doc_id: int | None) -> bool:
    """The fifth of all documents that the model does not learn from."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def discounts(of_counts: list[int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``DISCOUNTED`` and one for all above,
    from the numbers of n-grams that occur once, twice and so on.  Where these
    are too irregular to give a factor below one, half a count is taken off."""
    n = [0, *of_counts]
    out = np.ones(DISCOUNTED + 2)
    above = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1
    for r in range(1, DISCOUNTED + 1):
        good_turing = (r + 1) * n[r + 1] / n[r] / r if n[r] else 0
        factor = (good_turing - above) / (1 - above) if above != 1 else 0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


class Asks(NamedTuple):
    """How the n-grams of a chunk are dealt to counting tasks."""

    histories: np.ndarray
    grams: np.ndarray
    #: The n-gram of each token, and the history and bucket of each n-gram.
    at: np.ndarray
    after: np.ndarray
    buckets: np.ndarray
    #: The n-grams by bucket, and where among them another history or bucket starts.
    order: np.ndarray
    first: np.ndarray
    #: Whether the words after a history go to several buckets.
    split: np.ndarray


class Chunk:
    """The tokens of one chunk, and their probabilities by growing order.

    N-grams are dealt to ``2 ** bits`` buckets by their history.  One with more than
    ``share`` tokens is split by the words after it, and its parts are added up."""

    def __init__(self, row: dict, held_out: Callable[[int | None], bool], bits: int = 0, share: float = math.inf):
        self.row, self.bits, self.share = row, bits, share
        self.sizes = np.array(row["n_words"], np.int64) + 1
        ends = np.cumsum(self.sizes) - 1
        self.starts = ends + 1 - self.sizes
        self.tokens = np.full(self.sizes.sum(), _END)
        inside = np.ones(len(self.tokens), bool)
        inside[ends] = False
        self.tokens[inside] = (mixed(unpacked(row["words"], np.uint64)) & HASH_BITS)[unpacked(row["codes"], np.uint32)]
        self.held_out = np.array([held_out(i) for i in row["ids"]], bool)
        self.learned = np.repeat(~self.held_out, self.sizes)

    def histories(self, length: int) -> np.ndarray:
        """A hash of the ``length`` tokens before each token."""
        before, out = self.tokens, np.zeros(len(self.tokens), np.uint64)
        for _ in range(length):
            before = np.roll(before, 1)
            before[self.starts] = _START
            out = mixed(out + before)
        return out & HASH_BITS

    def keys(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct histories, distinct n-grams as history and word bits, in that
        order, and the n-gram of each token."""
        histories, of_token = np.unique(self.histories(length), return_inverse=True)
        grams, at = np.unique((of_token.astype(np.uint64) << np.uint64(40)) | (self.tokens >> _WORD_SHIFT), return_inverse=True)
        return histories, grams, at

    def word_counts(self) -> np.ndarray:
        """How often training texts have each token."""
        _, at = np.unique(self.tokens, return_inverse=True)
        return self._told(1)[at]

    def _told(self, order: int) -> np.ndarray:
        return np.concatenate([unpacked(a["counts"], np.uint64) for a in self.row[f"answers{order}"]]).astype(np.float64)

    def gram_counts(self, order: int) -> np.ndarray:
        """How often training texts have the ``order`` tokens that end at each token."""
        if order == 1:
            return self.word_counts()
        asks = self.asks(order - 1)
        counts = np.empty(len(asks.grams))
        counts[asks.order] = self._told(order)
        return counts[asks.at]

    def asks(self, length: int) -> Asks:
        """The n-grams with histories of ``length`` tokens."""
        histories, grams, at = self.keys(length)
        after = (grams >> np.uint64(40)).astype(np.int64)
        before = np.roll(self.gram_counts(length), 1)
        before[self.starts] = self.word_counts()[-1]  # a text starts as often as one ends
        seen = np.zeros(len(histories))
        seen[after[at]] = before
        parts = np.clip(np.ceil(seen / self.share), 1, 1 << self.bits).astype(np.uint64)
        buckets = (histories >> np.uint64(64 - self.bits))[after] + (grams & _WORD_BITS) % parts[after]
        buckets = (buckets % np.uint64(1 << self.bits)).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        first = np.flatnonzero(np.diff(buckets[order] * len(histories) + after[order], prepend=-1))
        return Asks(histories, grams, at, after, buckets, order, first, parts > 1)

    def probabilities(self, order: int, models: list[dict]) -> np.ndarray:
        """Of each token after the ``order - 1`` tokens before it."""
        model = models[order - 1]
        factor = model["discounts"]
        if order == 1:
            counts = self.word_counts()
            taken = sum((1 - factor[r]) * r * model["of_counts"][r - 1] for r in range(1, DISCOUNTED + 1))
            total = model["total"] + (taken == 0)
            seen = factor[np.minimum(counts, DISCOUNTED + 1).astype(int)] * counts / total
            return np.where(counts > 0, seen, (taken + (taken == 0)) / total)
        lower = self.probabilities(order - 1, models)
        asks = self.asks(order - 1)
        at, after = asks.at, asks.after
        counts = np.empty(len(asks.grams))
        counts[asks.order] = self._told(order)
        history = np.empty(len(asks.histories), _HISTORY)
        told = [np.frombuffer(unpacked(a["histories"], np.uint8).tobytes(), _HISTORY) for a in self.row[f"answers{order}"]]
        history[after[asks.order[asks.first]]] = np.concatenate(told)
        _, own, whole = np.intersect1d(asks.histories, model["split"], assume_unique=True, return_indices=True)
        history[own] = model["split_facts"][whole]
        taken = sum((1 - factor[r]) * r * history[f"r{r}"].astype(np.float64) for r in range(1, DISCOUNTED + 1))
        total = history["total"].astype(np.float64) + (taken == 0)
        weight = np.where(history["total"] > 0, (taken + (taken == 0)) / total / history["open"], 1.0)
        seen = factor[np.minimum(counts, DISCOUNTED + 1).astype(int)] * counts / total[after]
        return np.where(counts[at] > 0, seen[at], weight[after][at] * lower)


def _word_answers(chunks: DataFrame, held_out, bits: int) -> DataFrame:
    """For every chunk, how often training texts have each of its words."""

    def requests(row: dict) -> Iterator[pa.RecordBatch]:
        chunk = Chunk(row, held_out)
        words, at = np.unique(chunk.tokens, return_inverse=True)
        counts = np.bincount(at, chunk.learned, len(words)).astype(np.uint32)
        buckets, bounds = by_bucket(words, bits)
        yield arrow_rows(_WORD_REQUESTS, [
            (int(b), row["chunk"], packed(words[bounds[i] : bounds[i + 1]]), packed(counts[bounds[i] : bounds[i + 1]]))
            for i, b in enumerate(buckets)
        ])

    def answer(table: pa.Table) -> pa.Table:
        words = [unpacked(w.as_py(), np.uint64) for w in table["words"]]
        _, at = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(at, np.concatenate([unpacked(c.as_py(), np.uint32) for c in table["counts"]])).astype(np.int64)
        ends, own = np.cumsum([len(w) for w in words]), counts.astype(np.uint64)[at]
        parts = [packed(own[e - len(w) : e]) for w, e in zip(words, ends, strict=True)]
        return _answer_table(_WORD_ANSWERS, table, [parts], counts)

    return each_chunk(chunks, requests, _WORD_REQUESTS).groupBy("bucket").applyInArrow(answer, _WORD_ANSWERS)


def _answer_table(schema: str, table: pa.Table, parts: list[list[bytes]], counts: np.ndarray) -> pa.Table:
    """Answers for the chunks that asked; the first carries the bucket's totals."""
    of_counts = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    summary = [counts.sum(), np.count_nonzero(counts), *of_counts]
    rest = [0] * (table.num_rows - 1)
    return pa.Table.from_batches([arrow_columns(schema, [
        table["chunk"].to_pylist(), table["bucket"].to_pylist(), *parts, *[[int(v), *rest] for v in summary]
    ])])


def _gram_answers(chunks: DataFrame, order: int, models: list[dict], held_out, bits: int, share: float) -> DataFrame:
    """For every chunk, the training counts of its n-grams, and of each history
    its total, what the next shorter history leaves for words unseen after it,
    and how many words follow it once, twice and so on."""

    def requests(row: dict) -> Iterator[pa.RecordBatch]:
        chunk = Chunk(row, held_out, bits, share)
        asks = chunk.asks(order - 1)
        counts = np.bincount(asks.at, chunk.learned, len(asks.grams)).astype(np.uint32)
        lower = np.zeros(len(asks.grams), np.float32)
        lower[asks.at] = chunk.probabilities(order - 1, models)
        lower[counts == 0] = 0
        # Words of equal count share a probability: each is sent once, then its number.
        levels, lower = np.unique(lower, return_inverse=True)
        sizes = np.diff(asks.first, append=len(asks.grams)).astype(np.uint32)
        asked = asks.after[asks.order[asks.first]]
        buckets, starts = np.unique(asks.buckets[asks.order], return_index=True)
        rows = []
        for bucket, start, end in zip(buckets, starts, np.append(starts[1:], len(asks.grams)), strict=True):
            part, own = asks.order[start:end], slice(*np.searchsorted(asks.first, [start, end]))
            names = asks.histories[asked[own]]
            rows.append((int(bucket), row["chunk"], packed(names), packed(sizes[own]), packed(asks.grams[part] & _WORD_BITS),
                         packed(counts[part]), packed(levels), packed(lower[part].astype(np.uint32)), packed(names[asks.split[asked[own]]])))
        yield arrow_rows(_REQUESTS, rows)

    def answer(table: pa.Table) -> pa.Table:
        def column(name, dtype):
            return [unpacked(v.as_py(), dtype) for v in table[name]]

        histories, sizes, words = column("histories", np.uint64), column("sizes", np.uint32), column("words", np.uint64)
        names, of_request = np.unique(np.concatenate(histories), return_inverse=True)
        after = np.repeat(of_request, np.concatenate(sizes))
        grams, at = np.unique((after.astype(np.uint64) << np.uint64(40)) | np.concatenate(words), return_inverse=True)
        counts = np.bincount(at, np.concatenate(column("counts", np.uint32))).astype(np.int64)
        lower = np.zeros(len(grams))
        sent = [levels[own] for levels, own in zip(column("levels", np.float32), column("lower", np.uint32), strict=True)]
        np.maximum.at(lower, at, np.concatenate(sent))
        after = (grams >> np.uint64(40)).astype(np.int64)
        facts = np.zeros(len(names), _HISTORY)
        facts["total"] = np.bincount(after, counts, len(names))
        facts["open"] = 1 - np.bincount(after, lower, len(names))
        for r in range(1, DISCOUNTED + 1):
            facts[f"r{r}"] = np.bincount(after[counts == r], minlength=len(names))
        own, gram_ends, history_ends = counts.astype(np.uint64)[at], np.cumsum([len(w) for w in words]), np.cumsum([len(h) for h in histories])
        parts = [packed(own[e - len(w) : e]) for w, e in zip(words, gram_ends, strict=True)]
        told = [
            packed(np.frombuffer(facts[of_request[e - len(h) : e]].tobytes(), np.uint8)) for h, e in zip(histories, history_ends, strict=True)
        ]
        split = np.unique(np.concatenate(column("split", np.uint64)))
        split_facts = np.frombuffer(facts[np.searchsorted(names, split)].tobytes(), np.uint8)
        rest = [None] * (table.num_rows - 1)
        return _answer_table(_ANSWERS, table, [parts, told, [packed(split), *rest], [packed(split_facts), *rest]], counts)

    return each_chunk(chunks, requests, _REQUESTS).groupBy("bucket").applyInArrow(answer, _ANSWERS)


def _split_histories(answers: DataFrame) -> dict:
    """The histories whose words several buckets counted, and what holds for all their parts.
    There are at most ``1 / MOST_SPLIT`` of them."""
    summed = [name for name in _HISTORY.names if name != "open"]
    schema = ", ".join(["history bigint", "used double", *[f"{name} double" for name in summed]])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split, facts in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                facts = np.frombuffer(unpacked(facts, np.uint8).tobytes(), _HISTORY)
                columns = [unpacked(split, np.uint64).view(np.int64), 1 - facts["open"].astype(float), *[facts[n].astype(float) for n in summed]]
                yield arrow_columns(schema, columns)

    told = answers.where("split is not null").select("split", "split_facts").mapInArrow(parts, schema)
    rows = told.groupBy("history").agg((1 - F.sum("used")).alias("open"), *[F.sum(n).alias(n) for n in summed]).collect()
    return {
        "split": np.array([r["history"] for r in rows], np.int64).view(np.uint64),
        "split_facts": np.array([tuple(r[n] for n in _HISTORY.names) for r in rows], _HISTORY),
    }


def _with_answers(chunks: DataFrame, answers: DataFrame, order: int) -> DataFrame:
    columns = ["bucket", "counts"] + ["histories"] * (order > 1)
    by_chunk = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(f"answers{order}"))
    return chunks.join(by_chunk, "chunk")


def _model(answers: DataFrame) -> dict:
    names = ["total", "types", *[f"r{r}" for r in range(1, DISCOUNTED + 2)]]
    total, types, *of_counts = [v or 0 for v in answers.agg(*[F.sum(n) for n in names]).head()]
    return {"total": total, "types": types, "of_counts": of_counts, "discounts": discounts(of_counts)}


def language_model_scores(
    docs: DataFrame, order: int = ORDER, held_out: Callable[[int | None], bool] = held_out_document
) -> DataFrame:
    """Scores every whole text of ``docs`` (``doc_id``, ``text``) with a model of
    ``order`` words learned from the documents that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (add-half word
    frequencies) and ``score`` (the model), both as log10 probability of the text.

    Chunks of the corpus ask a counting table, partitioned by history, once for
    each n-gram they hold, so a word pair of every document costs one entry per
    chunk.  Null and empty texts consist of their end.  Without training texts
    every token has probability one in the model.  Repeated rows count as often
    as they occur, and rows without an id are learned from.
    """
    chunks = corpus_chunks(docs, CHUNK_TEXT_BYTES)
    tokens = chunks.agg(F.sum(F.aggregate("n_words", F.lit(0).cast("bigint"), lambda a, n: a + n + 1))).head()[0] or 0
    bits, share = bucket_bits(tokens), max(BUCKET_KEYS, tokens * MOST_SPLIT)
    answers = stored(_word_answers(chunks, held_out, bucket_bits(tokens // 8)), "words")
    models, asked = [_model(answers)], _with_answers(chunks, answers, 1)
    for length in range(2, order + 1):
        answers = stored(_gram_answers(asked, length, models, held_out, bits, share), "word-grams")
        models.append(_model(answers) | _split_histories(answers))
        asked = _with_answers(asked, answers, length)

    schema = "doc_id bigint, held_out int, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    total, types = models[0]["total"], models[0]["types"]

    def score(row: dict) -> Iterator[pa.RecordBatch]:
        chunk = Chunk(row, held_out, bits, share)
        counts = chunk.word_counts()
        base = np.log10(counts + 0.5) - math.log10(total + 0.5 * (types + 1))
        model = np.log10(chunk.probabilities(order, models))
        sums = [np.add.reduceat(v, chunk.starts) for v in ((counts > 0).astype(np.int64), base, model)]
        n = len(chunk.sizes)
        yield arrow_columns(schema, [row["ids"], chunk.held_out.astype(np.int32), chunk.sizes, sums[0], [total] * n, sums[1], sums[2]])

    return each_chunk(asked, score, schema).withColumn("held_out", F.col("held_out") == 1)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language-model score of every document."""
    return language_model_scores(read_corpus(spark, tables_dir, "documents"))
