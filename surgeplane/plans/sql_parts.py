"""Shared pieces of the DuckDB statements that restate what each job
returns.  They are written independently of the Spark code, in plain SQL
over the tables as views, and the test suite compares every job with its
statement."""

# Area of a point: the two boxes in order, then the fallback area.
AREA = (
    "CASE WHEN {lon} >= 0 AND {lon} <= 100 AND {lat} >= 0 AND {lat} <= 100 THEN 'JAKARTA' "
    "WHEN {lon} > 100 AND {lon} <= 200 AND {lat} > 100 AND {lat} <= 200 THEN 'BANDUNG' "
    "ELSE 'SURABAYA' END"
)

# Unfloored and floored surge price, in doubles, in the formula's order.
RAW_RATE = (
    "(CAST(10000.0 AS DOUBLE) * (CAST(1.0 AS DOUBLE) + 2e-2 * "
    "(CAST({cu} AS DOUBLE) / CAST({co} AS DOUBLE) - CAST(1.0 AS DOUBLE))))"
)
RATE = "greatest(CAST(10000.0 AS DOUBLE), " + RAW_RATE + ")"

# One row per counted report of position_events: event_id, role, area.
HISTORY_REPORTS = (
    "SELECT DISTINCT event_id, lower(type) AS role, "
    + AREA.format(lon="longitude", lat="latitude")
    + " AS area FROM position_events WHERE lower(type) IN ('customer', 'contractor')"
)

# Per-area counts over a relation of (role, area) rows named reports.
COUNTS = (
    "SELECT area, count(CASE WHEN role = 'contractor' THEN 1 END) AS contractor_count, "
    "count(CASE WHEN role = 'customer' THEN 1 END) AS customer_count FROM reports GROUP BY area"
)

# Decoding of a JSON text column {col} of relation {src}: every column of
# the relation plus username, type, longitude, latitude and reason.
_NUM_KINDS = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_NUM_TEXT = "'-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _coord(name: str) -> str:
    kind = f"json_type(j, '$.{name}')"
    text = f"(j ->> '$.{name}')"
    return (
        f"CASE WHEN {kind} IS NULL OR {kind} = 'NULL' THEN CAST(0.0 AS DOUBLE) "
        f"WHEN {kind} IN {_NUM_KINDS} THEN TRY_CAST({text} AS DOUBLE) "
        f"WHEN {kind} = 'VARCHAR' AND {text} IN ('NaN', 'Infinity', '-Infinity') THEN CAST({text} AS DOUBLE) "
        f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, {_NUM_TEXT}) THEN TRY_CAST({text} AS DOUBLE) "
        "END"
    )


def decode(src: str, col: str, null_reason: str) -> str:
    return f"""
parsed AS (
  SELECT *, CASE WHEN json_valid({col}) AND json_type(CAST({col} AS JSON)) = 'OBJECT'
                 THEN CAST({col} AS JSON) END AS j
  FROM {src}
),
fields AS (
  SELECT *, {_coord('longitude')} AS lon_v, {_coord('latitude')} AS lat_v,
         json_type(j, '$.type') AS type_kind, json_type(j, '$.username') AS user_kind
  FROM parsed
),
decoded AS (
  SELECT *,
    CASE WHEN {col} IS NULL THEN '{null_reason}'
         WHEN j IS NULL THEN 'malformed_json'
         WHEN type_kind IS NULL OR type_kind = 'NULL' THEN 'missing_type'
         WHEN type_kind <> 'VARCHAR' OR (user_kind IS NOT NULL AND user_kind NOT IN ('NULL', 'VARCHAR')) THEN 'bad_type'
         WHEN lon_v IS NULL OR lat_v IS NULL THEN 'bad_coordinate'
    END AS reason,
    CASE WHEN user_kind = 'VARCHAR' THEN j ->> '$.username' END AS username,
    j ->> '$.type' AS type,
    lon_v AS longitude,
    lat_v AS latitude
  FROM fields
)"""
