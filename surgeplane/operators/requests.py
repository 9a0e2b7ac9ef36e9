"""Validation of raw report submissions.

A submission is accepted when its media type is JSON and its body decodes
to a report; otherwise it gets exactly one reject reason, checked in this
order: unsupported media type, malformed JSON, missing type, bad type, bad
coordinate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeplane.functions.json_codec import MALFORMED_JSON, UNSUPPORTED_MEDIA_TYPE, decode_positions
from surgeplane.functions.media import is_json_media_type

ACCEPTED = ["request_id", "received_at", "username", "type", "longitude", "latitude"]
REJECTED = ["request_id", "timestamp", "message", "details"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Adds the decoded report and ``reason`` (null when accepted)."""
    decoded = decode_positions(requests, "body", null_reason=MALFORMED_JSON)
    media_ok = is_json_media_type(F.col("content_type"))
    reason = F.when(~media_ok, F.lit(UNSUPPORTED_MEDIA_TYPE)).otherwise(F.col("reason"))
    ok = reason.isNull()
    return decoded.withColumn("reason", reason).withColumns(
        {c: F.when(ok, F.col(c)) for c in ("username", "type", "longitude", "latitude")}
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(*ACCEPTED)


def rejected(validated: DataFrame) -> DataFrame:
    """The reject table: receive time, reason and the body as received."""
    return validated.where(F.col("reason").isNotNull()).select(
        "request_id",
        F.col("received_at").alias("timestamp"),
        F.col("reason").alias("message"),
        F.col("body").alias("details"),
    )
