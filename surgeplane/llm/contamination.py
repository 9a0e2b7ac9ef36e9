"""Benchmark passages in training documents, found by Wu-Manber multi-pattern
search over words."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.llm.tables import read_corpus, stored

#: Words per benchmark window.
WINDOW = 10
#: Benchmark text that is searched for in one pass, and so sent to every task.
PASS_BYTES = 16_000_000

#: Words of lower-cased UTF-8: ASCII letters and digits, and all non-ASCII text.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOUND = "struct<n_words:bigint,spans:array<struct<first:int,last:int>>,items:array<string>>"
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])


def split_words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode("utf-8", "replace").lower())


class WordSearch:
    """Wu-Manber tables for patterns of one length.

    A block is the last two words under the search position.  ``shift`` says how
    far the position may move for a block that occurs in a pattern; a block that
    occurs in none moves it past every possible match.  A block that ends a
    pattern has shift 0, and ``ending`` lists the patterns to compare there.
    """

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.default = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list] = defaultdict(list)
        for words, items in patterns.items():
            for end in range(self.block, self.length + 1):
                key = words[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.default), self.length - end)
            self.ending[words[-self.block :]].append((words, items))

    def matches(self, words: list[bytes]):
        """(first word, items) of every occurrence."""
        end, block, length, default, shift = self.length, self.block, self.length, self.default, self.shift
        while end <= len(words):
            key = tuple(words[end - block : end])
            move = shift.get(key, default)
            if move:
                end += move
                continue
            first = end - length
            for pattern, items in self.ending[key]:
                if words[first] == pattern[0] and tuple(words[first:end]) == pattern:
                    yield first, items
            end += 1


def search_tables(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[WordSearch]:
    """One table per pattern length: ``window`` words, or a whole shorter item."""
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = split_words(text)
        length = min(window, len(words))
        for first in range(len(words) - length + 1 if words else 0):
            patterns[length][tuple(words[first : first + length])].add(item_id)
    return [WordSearch(found) for found in patterns.values()]


def find_items(text: str | None, tables: list[WordSearch], spans: list, items: list[str]) -> dict:
    """What the tables find in a text, merged with what earlier passes found."""
    words, found = split_words(text), set(items)
    hits = [(s["first"], s["last"]) for s in spans]
    for table in tables:
        for first, names in table.matches(words):
            hits.append((first, first + table.length - 1))
            found |= names
    merged: list[dict] = []
    for first, last in sorted(hits):
        if merged and first <= merged[-1]["last"] + 1:
            merged[-1]["last"] = max(last, merged[-1]["last"])
        else:
            merged.append({"first": first, "last": last})
    return {"n_words": len(words), "spans": merged, "items": sorted(found - {None})}


def _search_function(tables: list[WordSearch]):
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        known = ((e.as_py() or {"spans": [], "items": []}) for e in earlier)
        rows = [find_items(t.as_py(), tables, k["spans"], k["items"]) for t, k in zip(texts, known, strict=True)]
        return pa.array(rows, _FOUND_ARROW)

    return search.asNondeterministic()


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """Adds ``benchmark_hits`` to every document: its number of words, the runs
    of words that lie in an occurrence of a benchmark window (``spans``), and the
    sorted ids of the items with occurring windows.

    The benchmark is searched for in passes of at most about ``pass_bytes`` of
    item text, so the tables sent to the tasks stay small however large it grows.
    Null and empty texts have no words, on either side; items without words are
    never found; an item whose id is null marks words but is not listed; repeated
    items count once.  An existing column ``benchmark_hits`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    nothing = F.lit(None).cast(_FOUND)
    found = docs.withColumn("benchmark_hits", nothing)
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        tables = search_tables([(r["item_id"], r["text"]) for r in part], window)
        found = found.withColumn("benchmark_hits", _search_function(tables)("text", "benchmark_hits"))
        if number < passes - 1:
            found = stored(found, "benchmark-pass")
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with their columns."""
    return with_benchmark_hits(docs, benchmark).filter(F.size("benchmark_hits.spans") == 0).select(*docs.columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of
    the benchmark items found."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    hits = with_benchmark_hits(docs, read_corpus(spark, tables_dir, "benchmark")).select("doc_id", "benchmark_hits.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["last"] - s["first"] + 1)
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
