from collections import defaultdict

import pytest

from surgeplane.llm.mixing import mix_to_targets, mixed_documents


def expected_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Shares all words by weight, again and again, until none is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped: dict = {}
    while True:
        left, open_weight = sum(sizes.values()) - sum(capped.values()), sum(weight[s] for s in order if s not in capped)
        targets = capped | {s: left * weight[s] / open_weight for s in order if s not in capped}
        above = {s: most * sizes[s] for s in order if targets[s] > most * sizes[s] * (1 + 1e-12)}
        if not above:
            return targets
        capped |= above


def test_each_source_meets_its_target(documents):
    rows = [(i, "w " * (1 + i * 7 % 90), ["a", "b", "c", "ä", None, "tiny"][i % 5 if i % 50 else 5]) for i in range(1, 1_500)]
    out = mix_to_targets(documents(rows)).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        assert r.mix_size == len((r.text or "").split()) and 0 <= r.mix_copies <= 3
        sizes[r.source] += r.mix_size
        taken[r.source] += r.mix_size * r.mix_copies
        target[r.source] = r.mix_target
    wanted = expected_targets(sizes)
    assert target == pytest.approx(wanted) and min(wanted["tiny"] / sizes["tiny"], 3) == pytest.approx(3)
    for source, words in wanted.items():
        assert abs(taken[source] - words) <= 5
    again = mix_to_targets(documents(rows[::-1]).repartition(7)).collect()
    assert {(r.doc_id, r.mix_copies) for r in again} == {(r.doc_id, r.mix_copies) for r in out}


def test_rates_fall_with_size_where_words_are_left_out(documents):
    rows = [(i, "w " * (20 if i % 2 else 200), "big") for i in range(400)] + [(i, "w " * 100, "second") for i in range(400, 800)]
    out = mix_to_targets(documents(rows)).collect()
    copies = {size: sum(r.mix_copies for r in out if r.source == "big" and r.mix_size == size) for size in (20, 200)}
    assert copies[20] > copies[200]


def test_odd_rows_and_an_empty_table(documents, odd_rows):
    docs = documents(odd_rows)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} >= {1, 2, 3}
    assert mix_to_targets(docs).count() == len(odd_rows)
    assert mixed_documents(documents([])).isEmpty()
    assert mixed_documents(documents([(1, None), (2, "")])).count() == 2
