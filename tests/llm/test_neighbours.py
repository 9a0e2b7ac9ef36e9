import numpy as np
import pytest

from surgeplane.llm import neighbours
from surgeplane.llm.neighbours import near_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, weight string"


def brute_force(rows):
    units = {}
    for i, vector, label, _ in rows:
        values = np.array([np.nan if v is None else np.float32(v) for v in vector or []], float)
        if label is not None and np.isfinite(values).all() and values.any():
            units[i] = label, values / np.linalg.norm(values)
    links = {r[0]: {j for j, (b, v) in units.items() if r[0] in units and j != r[0] and units[r[0]][0] == b and units[r[0]][1] @ v >= 0.93} for r in rows}
    root = {i: i for i in links}
    for _ in links:
        new = {i: min([root[i], *(root[j] for j in own)]) for i, own in links.items()}
        if new == root:
            break
        root = new
    return {i: (len(own), root[i], root[i] == i) for i, own in links.items()}


@pytest.mark.parametrize("leaf", [1_000, 60])
def test_links_equal_comparing_every_pair(spark, monkeypatch, leaf):
    monkeypatch.setattr(neighbours, "LEAF", leaf)
    draw = np.random.default_rng(2)
    centres, rows = draw.normal(size=(40, 16)), []
    for i in range(900):
        vector = centres[int(40 * draw.random() ** 3)] + draw.choice([0, 0.1, 0.25, 0.4]) * draw.normal(size=16)
        rows.append((i, vector.tolist(), int(i % 3), "own"))
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16]
    rows += [(900 + i, v, 1, None) for i, v in enumerate(odd)] + [(910, rows[0][1], None, "own")]
    expected = brute_force(rows)
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == set(expected)
    total = sum(e[0] for e in expected.values())
    assert total * 0.99 <= sum(f[0] for f in found.values()) <= total
    assert all(found[i][0] <= e[0] for i, e in expected.items())
    assert sum(found[i] != e for i, e in expected.items()) <= (0 if leaf == 1_000 else 20)


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [2.0, 0.0], 1, ""), (3, [0.0, 1.0], 1, "")]
    found = sorted(tuple(r) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_a_large_group_of_noisy_copies_keeps_its_links(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=16) + 0.2 * draw.normal(size=(10_000, 16))).astype(np.float32)
    rows = [(i, v, 1, "") for i, v in enumerate(vectors.tolist())]
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    expected = np.concatenate([(part @ units.T >= 0.93).sum(1) - 1 for part in np.split(units, 10)])
    found = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i] for i in range(10_000)] == expected.tolist()


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vectors_keep_their_values_beside_odd_ones(spark, kind):
    nan = float("nan")
    vectors = [None, [0.1, -0.0], [], [None, 1.0], [0.1, 0.0], [nan, 1.0], [0.0, -0.0], [-1e-3, 7.5], [float("-inf"), 1.0], [3.0, 4.0]]
    rows = [(i, v, None if i == 9 else "a") for i, v in enumerate(vectors)]
    found = neighbours._usable(spark.createDataFrame(rows, f"vec_id int, embedding array<{kind}>, label string").coalesce(1)).collect()
    size = np.float32 if kind == "float" else np.float64
    expected = {i: np.array(v, size).tobytes() for i, v in [(1, [0.1, 0.0]), (4, [0.1, 0.0]), (7, [-1e-3, 7.5])]}
    assert {r.vec_id: r.vector and bytes(r.vector) for r in found} == {i: expected.get(i) for i in range(10)}
