import random
import re

import pytest
from pyspark.sql import functions as F

from surgeplane.llm.surrogates import (
    ANY_PATTERN, CAPITAL_PATTERNS, NUMBER_PATTERNS, WORD_PATTERNS, private_documents, surrogate_map, with_surrogates,
)

# All persons, addresses, numbers and secrets here are made up for the test.
TEXTS = [
    "Ask Mr. Adam Probe or Mrs. Eva Probe (eva.probe@firm.test.org), tel +1 (017) 555-7713.",
    "Mr. Probe, 10.20.30.40, card 4111 1111 1111 1111; token = \"abcdEFGH1234\" eva.probe@firm.test.org!",
    "госпожа Анна Пробова: 123-45-6789, " + "0a1b2c3d" * 5,
    "Clean: 12 words, version 1.2, in 2024, at 10:30, item 555-12.",
]


def test_surrogates_keep_kind_format_and_identity(documents):
    docs = documents(list(enumerate(TEXTS)))
    out = {r.doc_id: r for r in with_surrogates(docs, "key").collect()}
    first, second, third, clean = (out[i].text for i in range(4))
    assert [out[i].n_entities for i in range(4)] == [4, 5, 3, 0] and clean == TEXTS[3]
    family = re.fullmatch(r"Ask Mr\. ([A-Z][a-z]+n) ([A-Z][a-z]+) or Mrs\. ([A-Z][a-z]+na) \2 \(([a-z]+\.[a-z]+@\S+\.org)\), tel \+1 \(\d{3}\) \d{3}-\d{4}\.", first)
    assert family and second.startswith(f"Mr. {family[2]}, ") and second.endswith(f" {family[4]}!")
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4}); token = \"[a-z]{4}[A-Z]{4}\d{4}\"", second)[1].replace(" ", "")
    assert sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(card)) % 10 == 0
    assert re.fullmatch(r"госпожа [А-Я][а-я]+на [А-Я][а-я]+: \d{3}-\d\d-\d{4}, [0-9a-f]{40}", third)
    for secret in ("Probe", "firm", "555-7713", "10.20.30.40", "4111", "abcdEFGH1234", "Анна", "123-45-6789", "0a1b2c3d"):
        assert secret not in first + second + third
    assert with_surrogates(docs, "key").exceptAll(with_surrogates(docs, "key")).isEmpty()
    assert with_surrogates(docs, "other").filter("doc_id = 0").head().text != first


def test_an_address_after_another_number_is_replaced_whole(documents):
    numbers = [
        "+1 (826) 555-4081", "+18265554081", "+49 1234 5678", "(826) 555-4081", "4111 1111 1111 1111", "BE00 1234 5678 9012", "at",
    ]
    docs = documents([(i, f"{number} 190.137.223.204 up") for i, number in enumerate(numbers)] + [(7, "+33 1 42.68.53.12")])
    out = {r.doc_id: r for r in with_surrogates(docs, "key").collect()}
    address = out[6].text.split()[1]
    assert address != "190.137.223.204" and [out[i].n_entities for i in range(8)] == [2] * 6 + [1, 1]
    for i, number in enumerate(numbers[:6]):
        assert out[i].text.endswith(f" {address} up") and len(out[i].text) == len(f"{number} {address} up") and number not in out[i].text
    assert re.fullmatch(r"\+33 \d \d\d\.\d\d\.\d\d\.\d\d", out[7].text)


def test_clashing_surrogates_are_drawn_again(spark):
    numbers = spark.range(100).select(F.lit("number").alias("kind"), F.lpad(F.col("id").cast("string"), 2, "0").alias("value"))
    names = spark.range(3_000).select(F.lit("family name").alias("kind"), F.concat(F.lit("N"), F.col("id").cast("string")).alias("value"))
    found = surrogate_map(numbers.unionByName(names), "key").collect()
    assert len({(r.kind, r.surrogate) for r in found}) == len(found) == 3_100
    assert not {(r.kind, r.surrogate) for r in found} & {(r.kind, r.value) for r in found}


def test_odd_rows(documents, odd_rows):
    docs = documents([*odd_rows, (11, TEXTS[1]), (11, TEXTS[1]), (None, TEXTS[0])])
    out = with_surrogates(docs, "key")
    assert out.columns == [*docs.columns, "n_entities"]
    assert out.filter("n_entities = 0").drop("n_entities").exceptAll(documents(odd_rows)).isEmpty()
    assert [r.n_entities for r in out.filter("n_entities > 0").orderBy("doc_id").collect()] == [4, 5, 5]
    assert with_surrogates(documents([]), "key").isEmpty()


def test_names_are_replaced_wherever_they_stand(documents):
    docs = documents([
        (1, "Mr. Adam Probe called. Adam Probe left. Probe wrote. Probes and Adams stay, Adam."),
        (2, "Probe is no name here."), (3, "Dr Zoë Tester-Case met Frau Tester; Tester, Zoë!"),
    ])
    out = {r.doc_id: r for r in with_surrogates(docs, "key").collect()}
    first = re.fullmatch(r"Mr\. (\w+) (\w+) called\. \1 \2 left\. \2 wrote\. Probes and Adams stay, \1\.", out[1].text)
    assert first and not {"Adam", "Probe"} & set(first.groups()) and out[1].n_entities == 5
    assert out[2].text == "Probe is no name here." and not re.search("Zoë|Tester", out[3].text)


def test_a_key_is_needed(spark, documents, tmp_path):
    documents([(1, TEXTS[0])]).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match="spark.surgeplane.surrogateKey"):
        private_documents(spark, str(tmp_path))
    spark.conf.set("spark.surgeplane.surrogateKey", "made up for the test")
    try:
        from_setting = private_documents(spark, str(tmp_path)).head()
    finally:
        spark.conf.unset("spark.surgeplane.surrogateKey")
    assert from_setting == private_documents(spark, str(tmp_path), "made up for the test").head()


def test_texts_without_personal_data_take_no_part_in_a_join(documents):
    out = with_surrogates(documents(list(enumerate([*TEXTS, None, ""]))), "key")
    plan = out._jdf.queryExecution().optimizedPlan()
    replaced, unchanged = (plan.children().apply(i).toString() for i in range(2))
    assert "Join" in replaced and "Join" not in unchanged
    assert {r.doc_id: r.n_entities for r in out.collect()} == {0: 4, 1: 5, 2: 3, 3: 0, 4: 0, 5: 0}


def test_skipping_places_loses_nothing(spark):
    # Pieces of made-up addresses, numbers and names, in any order.
    pieces = [
        "a@b.org", "x", "é", "Q", " ", " ", "=", ": ", "key", "token=", '"', "abcdEFGH12", "0a1b2c3d" * 4, "ABCDEF01" * 4, "10.20.30.40", ".", "7",
        "+49 1234 5678", "(017) 555-7713", "017-555-7713", "123-45-6789", "BE00 1234 5678 9012", "4111 1111 1111 1111", "-", "Mr. Probe", "Dr", "г-н Пробов", "\n",
    ]
    draw = random.Random(3)
    texts = spark.createDataFrame([("".join(draw.choices(pieces, k=draw.randint(1, 8))),) for _ in range(5_000)], "text string")
    plain = "|".join(f"(?:{p})" for p in WORD_PATTERNS + NUMBER_PATTERNS + CAPITAL_PATTERNS)
    found = [F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (ANY_PATTERN, plain)]
    assert texts.filter(found[0] != found[1]).isEmpty() and texts.filter(F.size(found[0]) > 1).count() > 1_000
