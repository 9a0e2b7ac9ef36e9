"""Jobs over raw report submissions (``position_requests``).

Every submission is either accepted as a position event or rejected with
one reason; client retries are separate submissions and all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.config import POSITION_TOPIC
from surgeplane.functions.json_codec import encode_position
from surgeplane.operators.reports import area_counts, counted_reports, price
from surgeplane.operators.logs import reason_summary
from surgeplane.operators.requests import ACCEPTED, accepted, rejected, validate_requests
from surgeplane.plans import sql_parts
from surgeplane.plans.history import log_partition_of
from surgeplane.schemas import INGESTED_POSITION, LANDED_SUBMISSIONS, RECORD_ID, REJECT
from surgeplane.session import run_dir
from surgeplane.sources.log_tables import append_records
from surgeplane.sources.tables import append_run, read_run, read_table


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_requests(read_table(spark, tables_dir, "position_requests"))


def reject_positions(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Appends every submission that cannot become a position event, with
    its receive time, reason and raw body, to a reject table, and returns
    the rows appended (read back from the table)."""
    table_dir = table_dir or run_dir(spark, "reject_positions")
    run_id = append_run(rejected(_validated(spark, tables_dir)), table_dir)
    return read_run(spark, table_dir, run_id, REJECT).select(*REJECT.fieldNames())


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per reason with the first and last receive time."""
    return reason_summary(
        rejected(_validated(spark, tables_dir)), "message", "timestamp", "rejects", "first_at", "last_at"
    )


def request_area_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate per area that the accepted submissions alone produce."""
    # Submission ids are unique and every retry counts, so nothing is
    # de-duplicated and the only shuffle is the per-area total.
    reports = counted_reports(accepted(_validated(spark, tables_dir)), ids=["request_id"], dedup=False)
    return price(area_counts(reports)).select("area", "contractor_count", "customer_count", "rate")


def position_records(events: DataFrame, id_column: str) -> DataFrame:
    """Accepted events as position-log records keyed by username, with the
    JSON value holding all four fields."""
    return events.select(
        id_column,
        F.col("username").alias("msg_key"),
        encode_position(F.col("username"), F.col("type"), F.col("longitude"), F.col("latitude")).alias(
            "msg_value"
        ),
        F.lit(POSITION_TOPIC).alias("topic"),
        log_partition_of(F.col("username"), F.col(id_column)).alias("log_partition"),
    )


def write_ingest(validated: DataFrame, out_dir: str) -> str:
    """Lands one validated set of submissions in a single pass into
    ``submissions``, split by outcome (accepted rows typed, rejected rows
    with reason and raw body) and tagged with a new run id, which it
    returns."""
    landed = validated.select(
        *ACCEPTED,
        F.col("reason").alias("message"),
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("details"),
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    return append_run(landed, f"{out_dir}/submissions", ("outcome",))


def _run_submissions(spark: SparkSession, out_dir: str, run_id: str, outcome: str) -> DataFrame:
    landed = read_run(spark, f"{out_dir}/submissions", run_id, LANDED_SUBMISSIONS)
    return landed.where(F.col("outcome") == F.lit(outcome))


def append_to_log(spark: SparkSession, out_dir: str, run_id: str, log_dir: str) -> str:
    """Appends one run's accepted submissions to the position log, reading
    them back from the landed submissions (the accepted partition only), so
    the bodies are not decoded twice.  Returns the run id of the append."""
    events = _run_submissions(spark, out_dir, run_id, "accepted")
    return append_records(position_records(events, "request_id"), log_dir, "request_id")


def receipts(spark: SparkSession, log_dir: str, run_id: str) -> DataFrame:
    """Where each record of one append landed in the position log: topic,
    partition, offset and time."""
    return read_run(spark, log_dir, run_id, INGESTED_POSITION).select("request_id", *RECORD_ID, "log_time")


def ingest_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates every submission, quarantines the rejects, appends accepted
    events to the position log, records where each append landed, and
    returns the accepted events of this run."""
    out_dir = out_dir or run_dir(spark, "ingest_requests")
    log_dir = f"{out_dir}/position_log.parquet"
    run_id = write_ingest(_validated(spark, tables_dir), out_dir)
    receipts(spark, log_dir, append_to_log(spark, out_dir, run_id, log_dir)).write.mode("append").parquet(f"{out_dir}/receipts")
    return _run_submissions(spark, out_dir, run_id, "accepted").select(*ACCEPTED)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reject table of an ingest folder: request id, receive time,
    reason and raw body."""
    landed = spark.read.schema(LANDED_SUBMISSIONS).parquet(f"{out_dir}/submissions").where(F.col("outcome") == "rejected")
    return landed.select("request_id", F.col("received_at").alias("timestamp"), "message", "details")


# DuckDB statements restating what each job returns; the tests compare the
# jobs with them.
_VALIDATED = (
    "WITH "
    + sql_parts.decode("position_requests", "body", "malformed_json")
    + ", validated AS (SELECT *, CASE WHEN content_type IS NULL OR "
    "lower(trim(split_part(content_type, ';', 1))) <> 'application/json' "
    "THEN 'unsupported_media_type' ELSE reason END AS outcome_reason FROM decoded)"
)

REJECT_POSITIONS_SQL = (
    f"{_VALIDATED} SELECT request_id, received_at AS timestamp, outcome_reason AS message, body AS details "
    "FROM validated WHERE outcome_reason IS NOT NULL"
)

REJECT_SUMMARY_SQL = (
    f"{_VALIDATED} SELECT outcome_reason AS message, count(*) AS rejects, min(received_at) AS first_at, "
    "max(received_at) AS last_at FROM validated WHERE outcome_reason IS NOT NULL GROUP BY outcome_reason"
)

INGEST_REQUESTS_SQL = (
    f"{_VALIDATED} SELECT request_id, received_at, username, type, longitude, latitude "
    "FROM validated WHERE outcome_reason IS NULL"
)

REQUEST_AREA_RATES_SQL = (
    f"{_VALIDATED}, reports AS (SELECT request_id, lower(type) AS role, "
    f"{sql_parts.AREA.format(lon='longitude', lat='latitude')} AS area FROM validated "
    "WHERE outcome_reason IS NULL AND lower(type) IN ('customer', 'contractor')), "
    f"counts AS ({sql_parts.COUNTS}) SELECT area, contractor_count, customer_count, "
    f"{sql_parts.RATE.format(cu='customer_count', co='contractor_count')} AS rate "
    "FROM counts WHERE contractor_count > 0 AND customer_count > 0"
)
