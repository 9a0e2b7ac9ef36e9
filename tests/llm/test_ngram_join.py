import random

import pytest

from surgeplane.llm import ngram_join
from surgeplane.llm.ngram_join import keep_one_of_each, ngram_components


def shingles(text):
    words = [w for w in (text or "").lower().split()]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


def brute_force(rows):
    """Sizes and smallest reachable ids, from comparing every pair."""
    sets, root = [shingles(r[1]) for r in rows], list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if root[i] != root[j] and a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    names = {}
    for r, at in zip(rows, root, strict=True):
        names[at] = min([i for i in (names.get(at), r[0]) if i is not None], default=None)
    return sorted(((r[0], len(s), names[at]) for r, s, at in zip(rows, sets, root, strict=True)), key=str)


def edited(draw, text, changes):
    words = text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("blocks", [False, True])
def test_components_equal_comparing_every_pair(documents, prose, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 8)
    draw, texts = random.Random(4), [prose(i, 60 + i) for i in range(6)]
    for _ in range(90):  # chains of edits: some links hold, some just fail
        texts.append(edited(draw, draw.choice(texts), draw.randint(0, 3)))
    passage = prose(99, 55)
    texts += [f"{prose(100 + i, 3 + 4 * i)} {passage}" for i in range(12)]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    out = ngram_components(documents(rows)).collect()
    assert sorted((tuple(r) for r in out), key=str) == brute_force(rows)


def test_odd_rows(documents, odd_rows):
    out = ngram_components(documents(odd_rows)).collect()
    assert sorted((tuple(r) for r in out), key=str) == brute_force(odd_rows)
    docs = documents(odd_rows)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r[0]) for r in odd_rows if r[0] != 6)


def test_empty_tables(documents):
    assert ngram_components(documents([])).isEmpty()
    assert [tuple(r) for r in ngram_components(documents([(1, None)])).collect()] == [(1, 0, 1)]
