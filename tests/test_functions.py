"""Column functions on small rows built here, edge cases included."""

import json
import math

import pytest
from pyspark.sql import functions as F

from surgeplane.functions import (
    classify_area,
    decode_positions,
    encode_position,
    is_json_media_type,
    parse_bare_number,
    raw_rate,
    surge_rate,
)

AREA_EDGES = [
    (0.0, 0.0, "JAKARTA"),
    (-0.0, 0.0, "JAKARTA"),
    (0.0, 100.0, "JAKARTA"),
    (100.0, 100.0, "JAKARTA"),
    (100.0, 100.5, "SURABAYA"),
    (100.5, 100.0, "SURABAYA"),
    (100.5, 100.5, "BANDUNG"),
    (200.0, 200.0, "BANDUNG"),
    (200.5, 200.0, "SURABAYA"),
    (-0.5, 50.0, "SURABAYA"),
    (50.0, 150.0, "SURABAYA"),
    (106.8, -6.2, "SURABAYA"),
    (float("nan"), 150.0, "SURABAYA"),
    (150.0, float("nan"), "SURABAYA"),
    (float("inf"), 150.0, "SURABAYA"),
    (float("-inf"), 50.0, "SURABAYA"),
]


def test_area_edges(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in AREA_EDGES], "lon double, lat double")
    got = [r[0] for r in df.select(classify_area(F.col("lon"), F.col("lat"))).collect()]
    assert got == [e for _, _, e in AREA_EDGES]


PRICES = [
    (1, 1, 10000.0),
    (1, 2, 10000.0),
    (2, 1, 10200.0),
    (3, 2, 10100.0),
    (4, 3, 10066.666666666666),
    (5, 4, 10049.999999999998),
    (7, 1, 11200.000000000002),
    (100, 1, 29800.0),
    (50001, 1, 1.001e7),
]


def test_prices_exact(spark):
    df = spark.createDataFrame([(c, s) for c, s, _ in PRICES], "cu long, co long")
    got = [r[0] for r in df.select(surge_rate(F.col("cu"), F.col("co"))).collect()]
    assert got == [p for _, _, p in PRICES]


def test_raw_rate_matches_python_order(spark):
    pairs = [(c, s) for c in range(1, 40) for s in range(1, 40)]
    df = spark.createDataFrame(pairs, "cu long, co long")
    got = [r[0] for r in df.select(raw_rate(F.col("cu"), F.col("co"))).collect()]
    assert got == [10000.0 * (1.0 + 0.02 * (c / s - 1.0)) for c, s in pairs]


def test_media_type(spark):
    values = ["application/json", "Application/JSON", "application/json;charset=UTF-8",
              "application/json ; charset=utf-8", "text/plain", None, "application/jsonx"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(is_json_media_type(F.col("c"))).collect()]
    assert got == [True, True, True, True, False, False, False]


# Request bodies made up for the test, one per decoding rule.
BODIES = [
    ('{"username":"u1","type":"customer","longitude":1,"latitude":2.5}', None, ("u1", "customer", 1.0, 2.5)),
    ('{"username":"u1","type":"CuStOmEr"}', None, ("u1", "CuStOmEr", 0.0, 0.0)),
    ('{"username":"u1","type":"customer","longitude":null,"latitude":5,"x":1}', None, ("u1", "customer", 0.0, 5.0)),
    ('{"username":"u1","type":"contractor","longitude":"150","latitude":"150.5"}', None, ("u1", "contractor", 150.0, 150.5)),
    ('{"type":"customer","longitude":-1,"latitude":5}', None, (None, "customer", -1.0, 5.0)),
    ('{"username":null,"type":" customer"}', None, (None, " customer", 0.0, 0.0)),
    ('{\n  "type" : "admin",\n  "latitude" : 0.9739169699999999E2\n}\n', None, (None, "admin", 0.0, 97.39169699999999)),
    ('{"type":"c","longitude":"NaN","latitude":"-Infinity"}', None, (None, "c", float("nan"), float("-inf"))),
    ('{}', "missing_type", None),
    ('{"Type":"customer"}', "missing_type", None),
    ('{"type":null}', "missing_type", None),
    ('{"type":{"role":"customer"}}', "bad_type", None),
    ('{"type":5}', "bad_type", None),
    ('{"type":"customer","username":7}', "bad_type", None),
    ('{"type":"customer","longitude":"abc"}', "bad_coordinate", None),
    ('{"type":"customer","longitude":""}', "bad_coordinate", None),
    ('{"type":"customer","latitude":"12,5"}', "bad_coordinate", None),
    ('{"type":"customer","latitude":true}', "bad_coordinate", None),
    ('{"username":', "malformed_json", None),
    ("{'type':'customer'}", "malformed_json", None),
    ('[{"type":"customer"}]', "malformed_json", None),
    ('{"type":"customer"} trailing', "malformed_json", None),
    ('{"type":"customer"}}', "malformed_json", None),
    ('{"type":"customer"}{"type":"customer"}', "malformed_json", None),
    ('{"type":"customer"},{"type":"customer"}', "malformed_json", None),
    ('{"type":"customer"} junk }', "malformed_json", None),
    ('{"type":"customer"}]', "malformed_json", None),
    ('{"type":"guest","type":"customer","latitude":1,"latitude":2}', None, (None, "customer", 0.0, 2.0)),
    ('{"type":"customer","longitude":"10400.0\\n"}', "bad_coordinate", None),
    ('"customer"', "malformed_json", None),
    ("", "malformed_json", None),
    ("   \n", "malformed_json", None),
    (None, "malformed_json", None),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("body,reason,fields", BODIES)
def test_decode_rules(spark, body, reason, fields):
    df = spark.createDataFrame([(body,)], "b string")
    row = decode_positions(df, "b").collect()[0]
    assert row["reason"] == reason
    got = (row["username"], row["type"], row["longitude"], row["latitude"])
    expected = fields or (None, None, None, None)
    assert all(_same(g, e) for g, e in zip(got, expected)), got


def _from_json_value(v):
    specials = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}
    return specials.get(v, v) if isinstance(v, str) else v


def test_encode_round_trip(spark):
    # Usernames made up for the test, with quotes, escapes and non-ASCII text.
    rows = [
        ("u1", "customer", 1.5, -0.25),
        (None, None, 0.0, 100.0),
        ('q"uo\\te\n', "Cüstomer ", float("nan"), float("inf")),
        ("ñlka194", "admin", float("-inf"), 1e-300),
        ("x", "contractor", 1.001e7, 123456789.123),
    ]
    df = spark.createDataFrame(rows, "username string, type string, longitude double, latitude double")
    enc = df.select(
        "*", encode_position(F.col("username"), F.col("type"), F.col("longitude"), F.col("latitude")).alias("v")
    ).collect()
    for r in enc:
        # A strict JSON parser reads the fields back, in order, nulls included.
        pairs = json.loads(r["v"], object_pairs_hook=list, parse_constant=lambda c: pytest.fail(c))
        assert [k for k, _ in pairs] == ["username", "type", "longitude", "latitude"]
        values = [_from_json_value(v) if k in ("longitude", "latitude") else v for k, v in pairs]
        assert all(_same(a, b) for a, b in zip(values, [r["username"], r["type"], r["longitude"], r["latitude"]]))


def test_encoded_reports_decode_back(spark):
    rows = [("u1", "Customer", 1.5, -0.25), (None, "contractor", float("nan"), 2e300)]
    df = spark.createDataFrame(rows, "u0 string, t0 string, x0 double, y0 double")
    enc = df.select("*", encode_position(F.col("u0"), F.col("t0"), F.col("x0"), F.col("y0")).alias("v"))
    for r in decode_positions(enc, "v").collect():
        assert r["reason"] is None
        for a, b in [("u0", "username"), ("t0", "type"), ("x0", "longitude"), ("y0", "latitude")]:
            assert _same(r[a], r[b]), (r[a], r[b])


def test_parse_bare_number(spark):
    values = ["10400.0", "1.001E7", "10000", '"10000.0"', '"NaN"', "abc", None, "NaN", " 1.0", "-5e-3"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_bare_number(F.col("v"))).collect()]
    assert got == [10400.0, 1.001e7, 10000.0, None, None, None, None, None, None, -0.005]
