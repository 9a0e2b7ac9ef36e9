"""Operators on keyed log records (the position topic and the rate feed).

A record is identified by ``(topic, log_partition, log_offset)``.  Exports
of a log can overlap, so the same record may be stored more than once; a
producer retry, by contrast, is a new record under a new offset and counts
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeplane.functions.json_codec import NULL_VALUE, decode_positions
from surgeplane.operators.copies import drop_copies
from surgeplane.schemas import RECORD_ID


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity (rows sharing one are identical)."""
    return drop_copies(records)


def duplicate_records(records: DataFrame) -> DataFrame:
    """``(topic, log_partition, log_offset, copies)`` for identities stored
    more than once.  The count combines on the map side."""
    return (
        records.groupBy(*RECORD_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Adds the decoded report fields and ``reason`` (null when the value
    decodes; a null value is ``null_value``)."""
    return decode_positions(records, "msg_value", null_reason=NULL_VALUE)


def receipts_by_key(records: DataFrame) -> DataFrame:
    """Per record key as stored (null keys together): how many distinct
    records landed, their partition, and their offset and time ranges.

    Min and max do not care about copies, so only the record count needs
    distinct identities; de-duplicating first keeps every aggregate exact,
    and the per-key aggregate combines on the map side, so a hot key costs
    one row per task.
    """
    distinct = distinct_records(records.select("msg_key", *RECORD_ID, "log_time"))
    return distinct.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.when(F.col("msg_key").isNotNull(), F.min("log_partition")).alias("log_partition"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
    )


def reason_summary(rejects: DataFrame, reason: str, time: str, count_name: str, first: str, last: str) -> DataFrame:
    """Per reject reason: how many, and the first and last time."""
    return rejects.groupBy(reason).agg(
        F.count(F.lit(1)).alias(count_name),
        F.min(time).alias(first),
        F.max(time).alias(last),
    )
