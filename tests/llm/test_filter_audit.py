"""The filter audit equals applying the filters one by one.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np

from surgeplane.llm.chunks import unpacked
from surgeplane.llm.filter_audit import failure_patterns, order_effects
from surgeplane.llm.term_matrix import row_totals, term_matrix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id bigint, quality int, toxic int, source string"


def failed_filters(rows):
    """Source and failed filters of (id, text, source, ...) rows."""
    seen = set()
    for row in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        text = row[1] or ""
        words = WORD.findall(text)
        yield row[0], row[2] or "", "".join(letter for letter, fails in (
            ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", re.search("[#$%&*|]", text)), ("E", text in seen),
        ) if fails)
        seen.add(text)


def one_by_one(rows, labels):
    effects, shapley = defaultdict(lambda: [0] * 6), Counter()
    good = {i for i, quality, _, _ in labels if quality == 1}
    toxic = {i for i, _, is_toxic, _ in labels if is_toxic == 1}
    flagged = list(failed_filters(rows))
    for order in map("".join, permutations("ABCDE")):
        for doc_id, part, failed in flagged:
            gone = False
            for step, letter in enumerate(order, 1):
                here, effect = letter in failed and not gone, effects[part, order, step]
                effect[2] += letter in failed and gone
                effect[3] += failed == letter
                gone |= here
                for i, value in enumerate((not gone, here)):
                    effect[i] += value
                effect[4] += here and doc_id in good
                effect[5] += here and doc_id in toxic
                shapley[part, letter] += here
    return {key: [*effect, shapley[key[0], key[1][key[2] - 1]]] for key, effect in effects.items()}


def audited(docs, labels):
    return {tuple(r)[:3]: list(tuple(r)[3:]) for r in order_effects(failure_patterns(docs, labels)).collect()}


def test_every_order_equals_filtering_one_by_one(spark, documents, odd_rows, prose):
    draw = random.Random(4)
    texts = [prose(i, draw.choice([10, 49, 50, 90])) + draw.choice(["", "", " | ", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 2, " so" * 60]) for i in range(40)]
    rows = [(100 + i, draw.choice(texts), draw.choice(["a", "a", "b", None])) for i in range(120)]
    # A null and a blank source are one part; odd rows have one null id.
    rows += [(*r[:2], r[2] if len(r) > 2 else "") for r in odd_rows if r[0] != 5]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1]), "own") for i in range(0, 200, 3)] + [(None, 1, 1, "own")]
    assert audited(documents(rows), spark.createDataFrame([*labels, *labels], LABELS)) == one_by_one(rows, labels)


def test_copies_without_order_leave_one_document(spark, documents, prose):
    text = prose(1, 60)
    rows = [(7, text), (7, text), (None, text), (None, text)]
    patterns = failure_patterns(documents(rows), spark.createDataFrame([], LABELS))
    assert {(r.failed, r.documents) for r in patterns.collect()} == {("", 1), ("E", 3)}
    assert order_effects(failure_patterns(documents([]), spark.createDataFrame([], LABELS))).isEmpty()


def test_the_matrix_can_be_read_back_as_word_counts(documents, odd_rows):
    rows = [*odd_rows, (11, "A a A\x0b\x0ca\xa0b \x1cA\x1d A")]
    shards, dictionary = term_matrix(documents(rows).select("doc_id", "text", "node"), shard_bytes=500)
    words = {int(t): w for r in dictionary.collect() for w, t in zip(r["words"].split(" "), unpacked(r.terms, np.int64), strict=True)}
    assert len(set(words.values())) == len(words)
    found = []
    for r in shards.collect():
        starts, terms, counts = unpacked(r.starts, np.int64), unpacked(r.terms, np.int64), unpacked(r.counts, np.uint32)
        for i, doc_id in enumerate(r.doc_id):
            cells = slice(starts[i], starts[i + 1])
            found.append((doc_id, {words[t]: c for t, c in zip(terms[cells].tolist(), counts[cells].tolist(), strict=True)}))
    expected = [(r[0], dict(Counter(WORD.findall(r[1] or "")))) for r in rows]
    def in_order(rows):
        return sorted(repr((doc_id, sorted(counted.items()))) for doc_id, counted in rows)

    assert in_order(found) == in_order(expected)
    totals = sorted((r.doc_id or 0, r.n_words, r.n_distinct, r.node) for r in row_totals(shards).collect())
    assert totals == sorted((i or 0, sum(c.values()), len(c), 0.5) for i, c in expected)
