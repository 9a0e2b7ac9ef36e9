import math
from collections import Counter, defaultdict

import pytest

from surgeplane.llm import katz
from surgeplane.llm.katz import discounts, held_out_document, language_model_scores


class PlainKatz:
    """The same model by its definition, one token at a time."""

    def __init__(self, texts, order):
        self.grams = [Counter() for _ in range(order)]
        for words in texts:
            padded = ["<s>"] * (order - 1) + words
            for i in range(len(words)):
                for o in range(order):
                    self.grams[o][tuple(padded[i + order - 1 - o : i + order])] += 1
        self.factors = [discounts([sum(v == r for v in c.values()) for r in range(1, 7)]) for c in self.grams]
        self.after = [defaultdict(dict) for _ in range(order)]
        for o, counter in enumerate(self.grams):
            for gram, count in counter.items():
                self.after[o][gram[:-1]][gram[-1]] = count

    def probability(self, history, word):
        order = len(history)
        counts = self.after[order].get(history, {})
        if order and not counts:
            return self.probability(history[1:], word)
        taken = sum((1 - self.factors[order][c]) * c for c in counts.values() if c <= 5)
        total = sum(counts.values()) + (taken == 0)
        if word in counts:
            return self.factors[order][min(counts[word], 6)] * counts[word] / total
        rest = (taken + (taken == 0)) / total
        if not order:
            return rest
        return rest * self.probability(history[1:], word) / (1 - sum(self.probability(history[1:], w) for w in counts))


@pytest.mark.parametrize("order, bucket_keys", [(1, 2_000_000), (2, 2_000_000), (2, 8), (3, 8)])
def test_scores_equal_the_definition_and_sum_to_one(documents, monkeypatch, order, bucket_keys, prose):
    monkeypatch.setattr(katz, "BUCKET_KEYS", bucket_keys)  # frequent histories are split
    rows = [(i, " ".join(w[:3] for w in prose(i, i % 40).split())) for i in range(150)]
    words = {i: [*t.lower().split(), "</s>"] for i, t in rows}
    plain = PlainKatz([w for i, w in words.items() if not held_out_document(i)], order)
    vocabulary = [w[0] for w in plain.grams[0]]
    for history in [("<s>",) * (order - 1), tuple(words[33][3 : 2 + order])]:
        assert sum(plain.probability(history, w) for w in [*vocabulary, "never seen"]) == pytest.approx(1)
    total = sum(plain.grams[0].values())
    for r in language_model_scores(documents(rows), order).collect():
        own = words[r.doc_id]
        padded = ["<s>"] * (order - 1) + own
        score = sum(math.log10(plain.probability(tuple(padded[i : i + order - 1]), w)) for i, w in enumerate(own))
        base = sum(math.log10((plain.grams[0][(w,)] + 0.5) / (total + 0.5 * (len(vocabulary) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out_document(r.doc_id), len(own), total)
        assert r.n_known == sum((w,) in plain.grams[0] for w in own)
        assert r.score == pytest.approx(score, abs=1e-4) and r.base_score == pytest.approx(base)


def test_odd_rows_and_empty_tables(documents, odd_rows):
    out = language_model_scores(documents(odd_rows)).collect()
    assert len(out) == len(odd_rows) and all(r.score <= 0 and r.n_tokens >= 1 for r in out)
    assert sorted(r.n_tokens for r in out)[:4] == [1, 1, 1, 2]
    assert language_model_scores(documents([])).isEmpty()
    only_held_out = [(i, "a b") for i in range(60) if held_out_document(i)]
    assert {(r.n_known, r.score) for r in language_model_scores(documents(only_held_out)).collect()} == {(0, 0.0)}
