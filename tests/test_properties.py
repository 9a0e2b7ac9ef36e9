"""Generated inputs: the area rule, the price and the decoding rules
against plain Python."""

import json
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surgeplane.functions import classify_area, surge_rate


def _area(lon, lat):
    if 0 <= lon <= 100 and 0 <= lat <= 100:
        return "JAKARTA"
    if 100 < lon <= 200 and 100 < lat <= 200:
        return "BANDUNG"
    return "SURABAYA"


coords = st.one_of(
    st.sampled_from([0.0, -0.0, 100.0, 200.0, 100.5, 99.999, 200.0001, float("nan"), float("inf"), float("-inf")]),
    st.floats(min_value=-60, max_value=260, allow_nan=False),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(coords, coords), min_size=1, max_size=200))
def test_area_rule(spark, points):
    df = spark.createDataFrame(points, "lon double, lat double")
    got = [r[0] for r in df.select(classify_area(F.col("lon"), F.col("lat"))).collect()]
    assert got == [_area(a, b) for a, b in points]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10**9), st.integers(1, 10**9)), min_size=1, max_size=200))
def test_price_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "cu long, co long")
    got = [r[0] for r in df.select(surge_rate(F.col("cu"), F.col("co"))).collect()]
    assert got == [max(10000.0, 10000.0 * (1.0 + 0.02 * (c / s - 1.0))) for c, s in pairs]
    assert all(g >= 10000.0 for g in got)


# Generated report bodies: each field may be absent or any JSON type, and
# the text may be damaged afterwards.  All made up for the test.
_NUMBER_TEXT = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}


def _expected(body):
    """The decoding rules, restated in plain Python."""
    if body is None:
        return "malformed_json", None
    try:
        doc = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed_json", None
    if not isinstance(doc, dict):
        return "malformed_json", None
    typ, user = doc.get("type"), doc.get("username")
    if typ is None:
        return "missing_type", None
    if not isinstance(typ, str) or (user is not None and not isinstance(user, str)):
        return "bad_type", None
    coords = []
    for name in ("longitude", "latitude"):
        v = doc.get(name)
        if v is None:
            coords.append(0.0)
        elif isinstance(v, bool):
            return "bad_coordinate", None
        elif isinstance(v, (int, float)):
            coords.append(float(v))
        elif isinstance(v, str) and v in _SPECIAL:
            coords.append(_SPECIAL[v])
        elif isinstance(v, str) and _NUMBER_TEXT.fullmatch(v):
            coords.append(float(v))
        else:
            return "bad_coordinate", None
    return None, (user, typ, coords[0], coords[1])


values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-10**20, 10**20),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.sampled_from(["customer", "Contractor", " customer", "NaN", "Infinity", "-Infinity", "12.5", "1e3",
                     "12,5", "abc", "", "0150", "-0.0", "ñ"]),
    st.text(max_size=5),
    st.just({"role": "customer"}),
    st.just([1, 2]),
)
fields = st.dictionaries(st.sampled_from(["username", "type", "longitude", "latitude", "Type", "x"]), values)
damage = st.sampled_from(["none", "none", "none", "pretty", "truncate", "quotes", "array", "trailing", "blank"])


def _render(doc, how):
    text = json.dumps(doc, indent=2 if how == "pretty" else None)
    if how == "truncate":
        return text[: max(1, len(text) // 2)]
    if how == "quotes":
        return text.replace('"', "'")
    if how == "array":
        return "[" + text + "]"
    if how == "trailing":
        return text + " x"
    if how == "blank":
        return " \n"
    return text


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(fields, damage), min_size=20, max_size=60))
def test_decoding_matches_the_rules(spark, docs):
    from surgeplane.functions import decode_positions

    bodies = [_render(d, how) for d, how in docs] + [None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    got = {r["i"]: r for r in decode_positions(df, "b").collect()}
    for i, body in enumerate(bodies):
        reason, fields_ = _expected(body)
        row = got[i]
        assert row["reason"] == reason, (body, row)
        if reason is None:
            user, typ, lon, lat = fields_
            assert (row["username"], row["type"]) == (user, typ), body
            for a, b in ((row["longitude"], lon), (row["latitude"], lat)):
                assert (math.isnan(a) and math.isnan(b)) or a == b, (body, a, b)
