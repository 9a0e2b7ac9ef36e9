import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surgeplane.llm.repeated_text import LENGTH, without_repeated_text
from surgeplane.llm.suffixes import common_length, deep_shallow_order, shared_reach

TEXTS = st.lists(st.text("ab", max_size=40).map(str.encode), max_size=25)


@given(TEXTS)
def test_order_is_sorted(texts):
    order = deep_shallow_order(texts)
    assert sorted(order) == list(range(len(texts))) and [texts[i] for i in order] == sorted(texts)


@given(st.lists(st.tuples(st.text("ab", max_size=9), st.text("ab", max_size=9)), min_size=2, max_size=12, unique=True))
@settings(max_examples=300)
def test_reach_equals_comparing_every_pair(places):
    left, right = [a.encode() for a, _ in places], [b"x" + b.encode() for _, b in places]
    expected = []
    for i in range(len(places)):
        pairs = [(common_length(left[i], left[j]), common_length(right[i], right[j])) for j in range(len(places)) if j != i]
        pairs = [p for p in pairs if sum(p) >= 8] or [(0, 0)]
        expected.append((max(a for a, _ in pairs), max(b for _, b in pairs)))
    assert shared_reach(left, right, 1, 8) == expected


def brute_force(rows):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed = [False] * len(text)
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                removed[i : i + LENGTH] = [True] * LENGTH
        spans = sum(r and not (i and removed[i - 1]) for i, r in enumerate(removed))
        kept = bytes(b for b, r in zip(text, removed, strict=True) if not r)
        out.append((doc_id, len(text), sum(removed), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("common", [20_000, 3])
def test_removal_equals_comparing_every_string(documents, odd_rows, prose, common):
    passage, other = prose(1, 90), prose(2, 70)
    rows = [r[:2] for r in odd_rows if r[0] != 9] + [
        (20, f"{prose(20, 30)} {passage} {prose(21, 30)}"), (21, f"{prose(22, 9)} {passage}"), (22, f"{passage[5:]} {other} é"),
        (23, f"{other[9:]} {prose(23, 9)} {other[:-9]}"), (24, "ab" * 400), (25, passage[:LENGTH]), (26, passage[: LENGTH - 1]),
        (27, f"{other} {passage}"),
    ]
    out = without_repeated_text(documents(rows), common).collect()
    assert sorted(((*r[:4], hashlib.sha256(r.kept).hexdigest()) for r in out), key=str) == brute_force(rows)


def test_a_very_long_text_and_an_empty_table(documents, prose):
    long_text = prose(3, 300_000)
    found = {r.doc_id: r for r in without_repeated_text(documents([(1, long_text), (2, long_text[1_048_000:1_049_500])])).collect()}
    assert found[2].n_removed == 1_500 and found[1].n_removed == 1_500 and found[1].n_spans == 1
    assert without_repeated_text(documents([])).isEmpty()


@pytest.mark.parametrize("common", [20_000, 1])
def test_a_very_long_text_without_repeats_stays_whole(documents, prose, common):
    long_text = prose(4, 450_000)
    assert len(long_text) > 2 << 20
    found = without_repeated_text(documents([(1, long_text)]), common).head()
    assert (found.n_removed, found.n_spans, bytes(found.kept)) == (0, 0, long_text.encode())
