"""Fixed schemas of the tables and logs the jobs read and write.

Streams need a schema up front, and batch reads use the same one so that a
table with an extra or reordered column still loads as the jobs expect.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HEADER = StructType([StructField("key", StringType()), StructField("value", StringType())])

POSITION_LOG = StructType(
    [
        StructField("msg_key", StringType()),
        StructField("msg_value", StringType()),
        StructField("topic", StringType()),
        StructField("log_partition", IntegerType()),
        StructField("log_offset", LongType()),
        StructField("log_time", TimestampType()),
        StructField("headers", ArrayType(HEADER)),
    ]
)

POSITION_EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("logged_at", TimestampType()),
        StructField("username", StringType()),
        StructField("type", StringType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
    ]
)

POSITION_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("content_type", StringType()),
        StructField("body", StringType()),
    ]
)

RATE_FEED = StructType(
    [
        StructField("msg_key", StringType()),
        StructField("msg_value", StringType()),
        StructField("topic", StringType()),
        StructField("log_partition", IntegerType()),
        StructField("log_offset", LongType()),
        StructField("log_time", TimestampType()),
    ]
)

RATE_TRIGGERS = StructType(
    [
        StructField("trigger_id", LongType()),
        StructField("topic", StringType()),
        StructField("log_partition", IntegerType()),
        StructField("first_offset", LongType()),
        StructField("last_offset", LongType()),
        StructField("published_at", TimestampType()),
    ]
)

REJECT = StructType(
    [
        StructField("request_id", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("message", StringType()),
        StructField("details", StringType()),
    ]
)

# Records as the publishing jobs append them to a log folder.
PUBLISHED_POSITION = StructType([StructField("event_id", LongType()), *POSITION_LOG.fields])
PUBLISHED_RATE = StructType([StructField("rate", DoubleType()), *RATE_FEED.fields])
INGESTED_POSITION = StructType([StructField("request_id", LongType()), *POSITION_LOG.fields])

LOG_REJECT = StructType([*RATE_FEED.fields, StructField("reason", StringType())])

TABLES = {
    "position_log": POSITION_LOG,
    "position_events": POSITION_EVENTS,
    "position_requests": POSITION_REQUESTS,
    "rate_feed": RATE_FEED,
    "rate_triggers": RATE_TRIGGERS,
}

# Columns that identify one record of a log; rows equal in these are copies.
RECORD_ID = ("topic", "log_partition", "log_offset")

# The landed position topic: one row per distinct record, decoded or
# quarantined (outcome 'landed' or 'quarantined'; raw value kept for the
# quarantined ones), laid out by topic, log partition, offset block and
# outcome, and tagged with the micro-batch that landed it.
LANDED_LOG = StructType(
    [
        StructField("log_offset", LongType()),
        StructField("log_time", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("msg_value", StringType()),
        StructField("username", StringType()),
        StructField("type", StringType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("reason", StringType()),
        StructField("batch_id", LongType()),
        StructField("topic", StringType()),
        StructField("log_partition", IntegerType()),
        StructField("offset_block", LongType()),
        StructField("outcome", StringType()),
    ]
)

_RECORD = [StructField("topic", StringType()), StructField("log_partition", IntegerType()), StructField("log_offset", LongType())]

# The landed rate feed as typed records, and as rendered lines.
LANDED_RATE = StructType(
    [
        *_RECORD,
        StructField("log_time", TimestampType()),
        StructField("area", StringType()),
        StructField("rate", DoubleType()),
        StructField("tombstone", BooleanType()),
    ]
)
LANDED_LINE = StructType([*_RECORD, StructField("line", StringType())])

AREA_RATE = StructType(
    [
        StructField("area", StringType()),
        StructField("contractor_count", LongType()),
        StructField("customer_count", LongType()),
        StructField("rate", DoubleType()),
    ]
)

# What the continuous jobs publish per micro-batch.  A rate update is a record of
# the rate feed, with the rate and the counts behind it.
RATE_UPDATE = StructType([*RATE_FEED.fields, *AREA_RATE.fields[1:], StructField("batch_id", LongType())])
WINDOW_RATE = StructType(
    [AREA_RATE.fields[0], StructField("window_start", TimestampType()), *AREA_RATE.fields[1:], StructField("batch_id", LongType())]
)
COUNT_CHANGE = StructType(
    [
        StructField("role", StringType()),
        StructField("area", StringType()),
        StructField("count", LongType()),
        StructField("batch_id", LongType()),
    ]
)

# Landed submissions: accepted (typed) or rejected (reason and raw body).
LANDED_SUBMISSIONS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("username", StringType()),
        StructField("type", StringType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("message", StringType()),
        StructField("details", StringType()),
        StructField("outcome", StringType()),
    ]
)
