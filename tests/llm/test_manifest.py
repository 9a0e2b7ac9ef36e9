"""Manifests equal trees that are built in one list.  All texts are made up."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from surgeplane.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(nodes):
    """The top of a tree and the siblings of each leaf, as (left, right) per level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for place, leaves in enumerate(below):
            first = place // 8 * 8
            for i in leaves:
                paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 8])))
        below = [sum(below[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    """Per row (id, text, lang, received text): what the check returns."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf(i, "web", lang, None, text) for i, text, lang, _ in groups[g]]) for g in order]
    root, upper = tree([top for top, _ in trees])
    for (top, paths), group, above in zip(trees, order, upper, strict=True):
        for (i, text, lang, received), path in zip(groups[group], paths, strict=True):
            folded = leaf(i, "web", lang, None, received)
            for left, right in path + above:
                folded = digest(left, folded, right)
            proof = digest(*[left + right for left, right in path + above])
            yield i, leaf(i, "web", lang, None, text), top, root, proof, folded, folded == root


def checked(documents, rows):
    langs = {r[0]: r[2] for r in rows}
    received = {r[0]: r[3] for r in rows}
    spark_rows = documents([(i, text) for i, text, _, _ in rows])
    extra = spark_rows.sparkSession.createDataFrame([(i, langs[i], received[i]) for i in langs], "key bigint, new string, received_text string")
    docs = spark_rows.join(extra, F.col("doc_id").eqNullSafe(F.col("key"))).withColumn("lang", F.col("new")).drop("key", "new")
    return manifest.verify_received(docs)


@pytest.mark.parametrize("stored_every", [1, 2, 4])
def test_every_proof_equals_that_of_one_tree(documents, monkeypatch, stored_every):
    monkeypatch.setattr(manifest, "STORED_EVERY", stored_every)
    monkeypatch.setattr(manifest, "SUBTREE", 8**stored_every)
    draw = random.Random(2)
    sizes = {None: 1, "": 8, "en": 585, "de": 65, "é": 9, "z": 2, "a": 1, "b": 1, "c": 3, "\U0001f600": 1, "￿": 1}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = draw.sample(range(-5_000, 5_000), len(langs))
    texts = [draw.choice([None, "", "Tëxt", "text"]) for _ in ids]
    rows = [(i, t, lang, draw.choice([t, t, "text", None])) for i, t, lang in zip(ids, texts, langs, strict=True)]
    found = checked(documents, rows)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {tuple(r) for r in found.collect()} == set(expected(rows)) and found.count() == len(rows)


def test_odd_rows(documents, odd_rows):
    docs = documents(odd_rows).withColumn("received_text", F.when(F.col("doc_id") != 9, F.col("text")))
    found = manifest.verify_received(docs).collect()
    assert len(found) == len(odd_rows) and len({r.root for r in found}) == 1
    assert {r.doc_id for r in found if not r.verified} == {9, None}
    assert len({r.leaf for r in found}) == len(odd_rows) - 1  # one row is repeated
    assert manifest.verify_received(docs.limit(0)).isEmpty()
    one = manifest.verify_received(docs.where("doc_id = 4")).collect()[0]
    assert one.leaf == one.subroot == one.root and one.proof_sha256 == digest("") and one.verified
