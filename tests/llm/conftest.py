"""Small document tables for the corpus tests.  All texts are made up."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, target int, node double, kind string"
SYLLABLES = ["ta", "ri", "mo", "ke", "lu", "so", "ne", "va", "pi", "do"]


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture
def prose():
    """Makes words that depend on a seed."""
    return _prose


@pytest.fixture
def documents(spark):
    """Makes a documents table from (id, text) or (id, text, source), with extra
    columns whose names the operators might use themselves."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None, "own", 7, 0.5, "own") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture
def odd_rows():
    """Null and blank texts, a null id, a null source, repeated rows and a very long text."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, _prose(5, 80)), (5, _prose(5, 80)), (6, _prose(5, 80)),
        (None, _prose(7, 60)), (8, _prose(8, 60), None), (9, _prose(9, 40_000)), (10, "Ünïcode 漢字   text"),
    ]
