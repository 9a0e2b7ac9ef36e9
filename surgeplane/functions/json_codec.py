"""JSON coding of position reports and rate values, as Column expressions.

A report is a JSON object with the fields username, type, longitude and
latitude.  Decoding is strict about the document and lenient about the
coordinates, the way a typed record binder is:

* the text must be one JSON object and nothing else (single quotes,
  truncation, trailing text, arrays, blank text fail) -- parsed with
  ``try_parse_json`` into a VARIANT, so the original JSON type of each field
  stays visible; of a repeated field the last value counts;
* field names are exact (``Type`` is an unknown field), unknown fields are
  ignored;
* ``type`` must be a string, ``username`` a string or null/absent;
* a coordinate may be a JSON number or a string holding one ("NaN",
  "Infinity" and "-Infinity" included); absent or null means 0.0; anything
  else fails.

The first failing rule names the reject reason, so every input row is either
decoded or rejected with exactly one reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reject reasons, in the order they are checked.
UNSUPPORTED_MEDIA_TYPE = "unsupported_media_type"
NULL_VALUE = "null_value"
MALFORMED_JSON = "malformed_json"
MISSING_TYPE = "missing_type"
BAD_TYPE = "bad_type"
BAD_COORDINATE = "bad_coordinate"

# Text of a JSON number, as accepted inside a string coordinate or as a bare
# rate value.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Spellings of the non-finite doubles, as strings.
SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity")

_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _kind(field: Column) -> Column:
    """'absent', 'null', or the variant's type name (STRING, BIGINT, ...)."""
    return (
        F.when(field.isNull(), F.lit("absent"))
        .when(F.is_variant_null(field), F.lit("null"))
        .otherwise(F.schema_of_variant(field))
    )


def _is_number_kind(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def _string_number(text: Column) -> Column:
    """Double held by a string coordinate, or null when it holds none."""
    return (
        F.when(text.isin(*SPECIAL_DOUBLES), text.cast("double"))
        .when(text.rlike(JSON_NUMBER), text.try_cast("double"))
    )


def _coordinate_text(field: Column, kind: Column) -> Column:
    """The text of a string coordinate; null for any other kind."""
    return F.when(kind == F.lit("STRING"), F.variant_get(field, "$", "string"))


def _coordinate_value(field: Column, kind: Column, text: Column) -> Column:
    """The coordinate as a double; null when it is neither number nor numeric text."""
    return (
        F.when(kind.isin("absent", "null"), F.lit(0.0))
        .when(_is_number_kind(kind), F.try_variant_get(field, "$", "double"))
        .otherwise(_string_number(text))
    )


def _reason(text: Column, is_object: Column, user_kind: Column, type_kind: Column,
            lon: Column, lat: Column, null_reason: str) -> Column:
    return (
        F.when(text.isNull(), F.lit(null_reason))
        .when(~is_object, F.lit(MALFORMED_JSON))
        .when(type_kind.isin("absent", "null"), F.lit(MISSING_TYPE))
        .when(
            (type_kind != F.lit("STRING")) | (~user_kind.isin("absent", "null", "STRING")),
            F.lit(BAD_TYPE),
        )
        .when(lon.isNull() | lat.isNull(), F.lit(BAD_COORDINATE))
    )


_TMP = "__pos_"
# Put after the text inside an array: it is only found there if the text is one
# complete JSON value, since the parser stops after the first value it has read.
_END_OF_TEXT = "end of text 7c1e0f5a"


def decode_positions(df: DataFrame, text: str, null_reason: str = MALFORMED_JSON) -> DataFrame:
    """Adds username, type, longitude, latitude and reason decoded from the
    JSON text column ``text``.

    ``reason`` is null when the text decodes; otherwise it is the first
    failing rule and the four fields are null.  ``null_reason`` names a null
    text (a log tombstone is not the same fault as an empty request body).

    The work is split into projections so that each document is parsed once
    and each field's JSON type is read once; Catalyst keeps them apart
    because the parsed values are used several times.
    """
    # Read when the query is planned; without it a repeated field is an error.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    t = F.col(text)
    staged = df.withColumn(f"{_TMP}doc", F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{_END_OF_TEXT}"]'))))
    doc = F.col(f"{_TMP}doc")
    staged = staged.withColumns(
        {
            f"{_TMP}obj": F.coalesce(F.try_variant_get(doc, "$[1]", "string") == F.lit(_END_OF_TEXT), F.lit(False))
            & t.rlike(r"^[ \t\n\r]*\{"),
            f"{_TMP}u": F.variant_get(doc, "$[0].username", "variant"),
            f"{_TMP}t": F.variant_get(doc, "$[0].type", "variant"),
            f"{_TMP}lo": F.variant_get(doc, "$[0].longitude", "variant"),
            f"{_TMP}la": F.variant_get(doc, "$[0].latitude", "variant"),
        }
    )
    staged = staged.withColumns(
        {f"{_TMP}{c}k": _kind(F.col(f"{_TMP}{c}")) for c in ("u", "t", "lo", "la")}
    )
    staged = staged.withColumns(
        {
            f"{_TMP}lot": _coordinate_text(F.col(f"{_TMP}lo"), F.col(f"{_TMP}lok")),
            f"{_TMP}lat": _coordinate_text(F.col(f"{_TMP}la"), F.col(f"{_TMP}lak")),
        }
    )
    staged = staged.withColumns(
        {
            f"{_TMP}lov": _coordinate_value(F.col(f"{_TMP}lo"), F.col(f"{_TMP}lok"), F.col(f"{_TMP}lot")),
            f"{_TMP}lav": _coordinate_value(F.col(f"{_TMP}la"), F.col(f"{_TMP}lak"), F.col(f"{_TMP}lat")),
        }
    )
    staged = staged.withColumn(
        f"{_TMP}r",
        _reason(
            t,
            F.col(f"{_TMP}obj"),
            F.col(f"{_TMP}uk"),
            F.col(f"{_TMP}tk"),
            F.col(f"{_TMP}lov"),
            F.col(f"{_TMP}lav"),
            null_reason,
        ),
    )
    good = F.col(f"{_TMP}r").isNull()
    decoded = F.struct(
        F.when(
            good & (F.col(f"{_TMP}uk") == F.lit("STRING")),
            F.variant_get(F.col(f"{_TMP}u"), "$", "string"),
        ).alias("username"),
        F.when(good, F.variant_get(F.col(f"{_TMP}t"), "$", "string")).alias("type"),
        F.when(good, F.col(f"{_TMP}lov")).alias("longitude"),
        F.when(good, F.col(f"{_TMP}lav")).alias("latitude"),
        F.col(f"{_TMP}r").alias("reason"),
    )
    # The decoded fields leave through a one-row generator.  Catalyst does
    # not push a filter on generated columns below the generator, so later
    # filters such as ``reason IS NULL`` run on the decoded values instead
    # of being rewritten onto the scan with the parse repeated inside them.
    keep = [c for c in df.columns if c not in _DECODED]
    return staged.select(*keep, F.inline(F.array(decoded)))


_DECODED = ("username", "type", "longitude", "latitude", "reason")


def _json_double(x: Column) -> Column:
    """A double as a JSON value: a number, or a string for the non-finite ones."""
    return (
        F.when(F.isnan(x), F.lit('"NaN"'))
        .when(x == F.lit(float("inf")), F.lit('"Infinity"'))
        .when(x == F.lit(float("-inf")), F.lit('"-Infinity"'))
        .when(x.isNull(), F.lit("null"))
        .otherwise(x.cast("string"))
    )


def _json_string(x: Column) -> Column:
    """A string as a JSON value (escaped), or the literal null."""
    # to_json of a one-field struct escapes the text; keep only the value.
    wrapped = F.to_json(F.struct(x.alias("v")), {"ignoreNullFields": "false"})
    return F.regexp_extract(wrapped, r'(?s)^\{"v":(.*)\}$', 1)


def encode_position(username: Column, type_col: Column, lon: Column, lat: Column) -> Column:
    """JSON object text with the four fields in order; nulls written as null."""
    return F.concat(
        F.lit('{"username":'),
        _json_string(username),
        F.lit(',"type":'),
        _json_string(type_col),
        F.lit(',"longitude":'),
        _json_double(lon),
        F.lit(',"latitude":'),
        _json_double(lat),
        F.lit("}"),
    )


def parse_bare_number(text: Column) -> Column:
    """The double of a bare JSON number text (10400.0, 1.001E7), else null.

    Quoted numbers, "NaN" text, garbage and null give null.
    """
    return F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))


def render_rate(rate: Column) -> Column:
    """A rate as a bare JSON number whose parsed value equals the rate."""
    return rate.cast("string")
