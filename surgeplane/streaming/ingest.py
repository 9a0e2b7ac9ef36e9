"""Continuous ingest of report submissions.

Two chained queries: submissions land once, split by outcome (accepted as
typed events, rejected with reason and raw body), with the file sink's
exactly-once commit; accepted submissions then stream into the position log,
keyed by username, and each gets a receipt.  A batch that is repeated after a failure
skips what the log already holds and writes the receipts that are missing, so a stop
and restart neither loses nor repeats a submission or its receipt.
Submission ids are unique, so no de-duplication state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.operators.requests import ACCEPTED, validate_requests
from surgeplane.plans.requests import position_records
from surgeplane.schemas import LANDED_SUBMISSIONS
from surgeplane.session import run_dir
from surgeplane.sources.log_tables import append_records, not_in_log, write_receipts
from surgeplane.sources.tables import ensure_folder, stream_folder, stream_table
from surgeplane.streaming.sinks import finish, start_append


def landed_submissions(requests: DataFrame) -> DataFrame:
    """Submissions validated, with the outcome; rejected ones keep their
    reason and raw body.  Works on a stream or a batch."""
    validated = validate_requests(requests)
    bad = F.col("reason").isNotNull()
    return validated.select(
        *ACCEPTED,
        F.col("reason").alias("message"),
        F.when(bad, F.col("body")).alias("details"),
        F.when(bad, F.lit("rejected")).otherwise(F.lit("accepted")).alias("outcome"),
    )


def start_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    trigger: dict | None = None,
    options: dict[str, str] | None = None,
    log_dir: str | None = None,
    stream: DataFrame | None = None,
    begins_in: DataFrame | None = None,
):
    """Starts the submission landing and the position-log append queries.
    Without a trigger each runs once over what is available, one after the
    other.  Submissions come from ``stream`` or else from the table
    ``position_requests``.  ``log_dir`` is the log to append to, by default one in
    ``out_dir``; its offsets continue after those in ``begins_in``, a small table of
    ``log_partition`` and ``log_offset``."""
    log_dir = log_dir or f"{out_dir}/position_log.parquet"
    submissions = start_append(
        landed_submissions(stream if stream is not None else stream_table(spark, tables_dir, "position_requests", options)),
        f"{out_dir}/submissions",
        f"{out_dir}/_checkpoints/submissions",
        partition_by=["outcome"],
        trigger=trigger,
    )
    if trigger is None:
        finish(submissions)
    landed = stream_folder(spark, ensure_folder(spark, f"{out_dir}/submissions"), LANDED_SUBMISSIONS)
    accepted = position_records(landed.where(F.col("outcome") == "accepted"), "request_id")

    def append(batch: DataFrame, batch_id: int) -> None:
        append_records(not_in_log(batch, log_dir, "request_id"), log_dir, "request_id", begins_in)
        write_receipts(batch, log_dir, f"{out_dir}/receipts", "request_id")

    log = accepted.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/position_log").foreachBatch(append)
    return submissions, log.trigger(**(trigger or {"availableNow": True})).start()


def stream_ingest_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingests submissions as a stream and returns the accepted events."""
    out_dir = out_dir or run_dir(spark, "stream_ingest_requests")
    finish(*start_ingest(spark, tables_dir, out_dir))
    landed = spark.read.schema(LANDED_SUBMISSIONS).parquet(f"{out_dir}/submissions")
    return landed.where(F.col("outcome") == "accepted").select(*ACCEPTED)
