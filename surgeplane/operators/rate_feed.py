"""Operators on the published rate feed: typing, current state, changes
and distribution summaries.

Each area's records always land in one partition, so ``log_offset`` orders a
key's records.  Aggregates per key combine on the map side, so an area that
holds most records stays cheap; the one order-dependent operator, the change
filter, is bucketed by offset (see ``sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeplane.functions.json_codec import parse_bare_number
from surgeplane.operators.logs import distinct_records
from surgeplane.operators.sequence import previous_value
from surgeplane.schemas import RECORD_ID

OFFSET_BUCKET = 1 << 16


def typed_rates(records: DataFrame) -> DataFrame:
    """``(topic, log_partition, log_offset, log_time, area, rate, tombstone)``
    per distinct record; the rate is null unless the value is a bare JSON
    number."""
    return distinct_records(records).select(
        *RECORD_ID,
        "log_time",
        F.col("msg_key").alias("area"),
        parse_bare_number(F.col("msg_value")).alias("rate"),
        F.col("msg_value").isNull().alias("tombstone"),
    )


def latest_per_area(typed: DataFrame) -> DataFrame:
    """The greatest-offset record of each non-null key, tombstones kept:
    ``(area, rate, log_offset, log_time, tombstone)``.

    A key's offsets are unique once copies are gone, so one ``max_by`` per
    column picks the same record for all of them; their buffers are fixed
    width, so the aggregate is hash-based and merges on the map side, and
    no key's records gather in one task."""
    offset = F.col("log_offset")
    return (
        typed.where(F.col("area").isNotNull())
        .groupBy("area")
        .agg(
            F.max_by("rate", offset).alias("rate"),
            F.max(offset).alias("log_offset"),
            F.max_by("log_time", offset).alias("log_time"),
            F.max_by("tombstone", offset).alias("tombstone"),
        )
    )


def merge_rates(state: DataFrame | None, typed: DataFrame) -> DataFrame:
    """Upserts and deletes a batch of typed records into a rate state table.

    The state keeps tombstones as rows, so re-applying any records, old ones
    included, cannot bring a deleted area back; the current table is the
    state without tombstones.  Merging the same records twice gives the same
    state.
    """
    incoming = latest_per_area(typed)
    if state is None:
        return incoming
    both = state.select(*incoming.columns).unionByName(incoming)
    return latest_per_area(both)


def current_rates(state: DataFrame) -> DataFrame:
    """The live rows of a rate state table."""
    return state.where(~F.col("tombstone")).select("area", "rate", "log_offset", "log_time")


def _changes(records: DataFrame, width: int) -> DataFrame:
    keyed = records.where(F.col("msg_key").isNotNull()).select(
        *RECORD_ID,
        "log_time",
        F.col("msg_key").alias("area"),
        parse_bare_number(F.col("msg_value")).alias("rate"),
    )
    with_prev = previous_value(keyed, ["area"], "log_offset", "rate", "previous_rate", width, distinct=True)
    changed = ~F.col("has_previous") | ~F.col("rate").eqNullSafe(F.col("previous_rate"))
    return with_prev.where(changed)


def rate_changes(records: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """Records whose rate differs from the previous record of the same key
    (nulls equal to each other); a key's first record always counts.
    Stored copies of a record count once."""
    return _changes(records, width).select(*RECORD_ID, "area", "rate", "previous_rate")


def rate_timeline(records: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """Each real change of an area's rate as a validity interval: the rate
    holds from its record's log time until the log time of the area's next
    change (null while current).  Changes follow offset order; the next
    change is the previous one in descending order, so the same bucketed
    operator serves both directions."""
    changes = _changes(records, width).select(*RECORD_ID, "log_time", "area", "rate")
    descending = changes.withColumn("__desc", -F.col("log_offset"))
    with_next = previous_value(descending, ["area"], "__desc", "log_time", "valid_to", width)
    return with_next.select(
        "area",
        "rate",
        F.col("log_time").alias("valid_from"),
        "valid_to",
        *RECORD_ID,
    )


def rate_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per key: exact record count and approximate 50th/90th/99th percentile
    of the numeric rates.  The sketches merge on the map side; rank error is
    at most records/accuracy."""
    numeric = typed.where(F.col("area").isNotNull() & F.col("rate").isNotNull())
    q = F.percentile_approx("rate", [0.5, 0.9, 0.99], accuracy)
    return (
        numeric.groupBy("area")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select("area", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )
