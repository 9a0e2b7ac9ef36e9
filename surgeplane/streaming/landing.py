"""Landing the two logs as typed tables, each record once.

Each landing is one streaming query whose micro-batches are appended with
``record_table.land_batch``: records already stored (a repeated export)
are skipped by comparing with the stored offset blocks the batch touches,
so no streaming state grows with the log, and a replayed micro-batch adds
only what an earlier attempt did not.  Late log times change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.config import RATE_LINE_PREFIX
from surgeplane.functions.json_codec import parse_bare_number
from surgeplane.operators.logs import decode_records
from surgeplane.plans import sql_parts
from surgeplane.schemas import LANDED_LINE, LANDED_LOG, LANDED_RATE, RECORD_ID
from surgeplane.session import run_dir
from surgeplane.sources.tables import ensure_folder, stream_table
from surgeplane.streaming.record_table import BLOCK, land_batch
from surgeplane.streaming.sinks import finish

LANDED = "landed"
QUARANTINED = "quarantined"


def landed_records(records: DataFrame) -> DataFrame:
    """Records decoded, with the outcome; the raw value is kept only for
    quarantined records.  Works on a stream or a batch."""
    decoded = decode_records(records.select(*RECORD_ID, BLOCK, "log_time", "msg_key", "msg_value"))
    bad = F.col("reason").isNotNull()
    return decoded.select(
        *RECORD_ID,
        BLOCK,
        "log_time",
        "msg_key",
        F.when(bad, F.col("msg_value")).alias("msg_value"),
        "username",
        "type",
        "longitude",
        "latitude",
        "reason",
        F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(LANDED)).alias("outcome"),
    )


def start_record_landing(
    stream: DataFrame,
    table_dir: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame],
    extra_layout: tuple[str, ...] = (),
    trigger: dict | None = None,
):
    """Starts a query that lands each micro-batch of a log stream into
    ``table_dir``."""
    ensure_folder(stream.sparkSession, table_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, table_dir, transform, extra_layout)

    records = stream.select(*RECORD_ID, "log_time", "msg_key", "msg_value")
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_landing(
    spark: SparkSession,
    tables_dir: str | None,
    out_dir: str,
    trigger: dict | None = None,
    options: dict[str, str] | None = None,
    stream: DataFrame | None = None,
):
    """Starts the landing of the position topic into ``out_dir/landed``.

    Records come from ``stream`` (a message topic, say) or else from the table
    ``position_log``.  Without a trigger the query runs once over what is
    available; ``options`` of the file source can split a large backlog into
    micro-batches."""
    return start_record_landing(
        stream if stream is not None else stream_table(spark, tables_dir, "position_log", options),
        f"{out_dir}/landed",
        f"{out_dir}/_checkpoints/landed",
        landed_records,
        ("outcome",),
        trigger,
    )


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed position table (decoded and quarantined records)."""
    return spark.read.schema(LANDED_LOG).parquet(f"{out_dir}/landed")


def land_position_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lands the position topic as typed events, quarantining undecodable
    records, and returns the landed events."""
    out_dir = out_dir or run_dir(spark, "land_position_log")
    finish(start_landing(spark, tables_dir, out_dir))
    landed = read_landed(spark, out_dir).where(F.col("outcome") == LANDED)
    return landed.select(*RECORD_ID, "log_time", "username", "type", "longitude", "latitude")


def rate_columns(records: DataFrame) -> DataFrame:
    """Typed rate records: the key as area, the value as a bare JSON number
    (else null), and whether the record is a tombstone."""
    return records.select(
        *RECORD_ID,
        BLOCK,
        "log_time",
        F.col("msg_key").alias("area"),
        parse_bare_number(F.col("msg_value")).alias("rate"),
        F.col("msg_value").isNull().alias("tombstone"),
    )


def start_rate_feed_landing(
    spark: SparkSession,
    tables_dir: str | None,
    out_dir: str,
    trigger: dict | None = None,
    options: dict[str, str] | None = None,
    stream: DataFrame | None = None,
):
    """Starts the landing of the rate feed as typed records into
    ``out_dir/rates``.  Without a trigger it runs once over what is
    available."""
    return start_record_landing(
        stream if stream is not None else stream_table(spark, tables_dir, "rate_feed", options),
        f"{out_dir}/rates",
        f"{out_dir}/_checkpoints/rates",
        rate_columns,
        trigger=trigger,
    )


def land_rate_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lands the rate feed as typed (area, rate) records, each once."""
    out_dir = out_dir or run_dir(spark, "land_rate_feed")
    finish(start_rate_feed_landing(spark, tables_dir, out_dir))
    return spark.read.schema(LANDED_RATE).parquet(f"{out_dir}/rates").select(*RECORD_ID, "log_time", "area", "rate", "tombstone")


def rate_lines(records: DataFrame) -> DataFrame:
    """One rendered line per rate record; the key is ignored."""
    return records.select(
        *RECORD_ID,
        BLOCK,
        F.concat(F.lit(RATE_LINE_PREFIX), F.coalesce(F.col("msg_value"), F.lit("null"))).alias("line"),
    )


def start_rate_listener(
    spark: SparkSession,
    tables_dir: str | None,
    out_dir: str,
    trigger: dict | None = None,
    options: dict[str, str] | None = None,
    stream: DataFrame | None = None,
):
    """Starts the listener: one rendered line per rate record into
    ``out_dir/lines``, with its own checkpoint."""
    return start_record_landing(
        stream if stream is not None else stream_table(spark, tables_dir, "rate_feed", options),
        f"{out_dir}/lines",
        f"{out_dir}/_checkpoints/lines",
        rate_lines,
        trigger=trigger,
    )


def rate_listener(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads the rate feed as a stream with its own checkpoint and renders
    one text line per record, each record once."""
    out_dir = out_dir or run_dir(spark, "rate_listener")
    finish(start_rate_listener(spark, tables_dir, out_dir))
    return spark.read.schema(LANDED_LINE).parquet(f"{out_dir}/lines").select(*RECORD_ID, "line")


# DuckDB statements restating what the landing jobs return; the tests
# compare the jobs with them.
LAND_POSITION_LOG_SQL = (
    "WITH distinct_log AS (SELECT DISTINCT topic, log_partition, log_offset, log_time, msg_key, msg_value "
    "FROM position_log), "
    + sql_parts.decode("distinct_log", "msg_value", "null_value")
    + " SELECT topic, log_partition, log_offset, log_time, username, type, longitude, latitude "
    "FROM decoded WHERE reason IS NULL"
)

RATE_LISTENER_SQL = (
    "SELECT DISTINCT topic, log_partition, log_offset, "
    "'Analytic Contractor Rate : ' || coalesce(msg_value, 'null') AS line FROM rate_feed"
)
