"""The whole service as continuous queries: submissions in, rates out.

Submissions are validated and appended to the position log; areas are priced from the
whole log, what it held before included; rates go to the feed that the listener and
the current-rate table read.  Every query has its own checkpoint, so all of them
resume after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.plans.rate_feed import merge_into_rate_table
from surgeplane.schemas import POSITION_LOG, RATE_FEED, RECORD_ID
from surgeplane.session import run_dir
from surgeplane.sources.tables import ensure_folder, read_table, stream_folder, stream_table
from surgeplane.streaming.ingest import start_ingest
from surgeplane.streaming.landing import start_rate_listener
from surgeplane.streaming.live import start_live_job, start_rate_updates
from surgeplane.streaming.sinks import finish

_RECEIPT = "request_id bigint, msg_key string, topic string, log_partition int, log_offset bigint, log_time timestamp"


def start_rate_table(spark: SparkSession, out_dir: str, trigger: dict | None = None, options: dict[str, str] | None = None):
    """Starts the query that merges the feed in ``out_dir`` into the table
    ``out_dir/current_rates``.  Merging a record twice changes nothing."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            merge_into_rate_table(spark, batch, f"{out_dir}/current_rates")

    feed = stream_folder(spark, ensure_folder(spark, f"{out_dir}/rate_feed.parquet"), RATE_FEED, options)
    writer = feed.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/current_rates").foreachBatch(merge)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_service(
    spark: SparkSession,
    tables_dir: str | None,
    out_dir: str,
    trigger: dict | None = None,
    options: dict[str, str] | None = None,
    submissions: DataFrame | None = None,
    log: DataFrame | None = None,
    last_offsets: DataFrame | None = None,
):
    """Starts the service with everything that it keeps under ``out_dir``.

    The position log begins with the table ``position_log`` and goes on in
    ``out_dir/position_log.parquet``.  To read message topics instead, give
    ``submissions`` and ``log`` as streams, and ``last_offsets`` of the log as a table
    of ``log_partition`` and ``log_offset``.  Without a trigger the queries run one
    after the other over what is available."""
    if last_offsets is None:
        stored = read_table(spark, tables_dir, "position_log").groupBy("log_partition").agg(F.max("log_offset").alias("log_offset"))
        # One row per log partition, looked up once instead of in every micro-batch.
        last_offsets = spark.createDataFrame(stored.collect(), "log_partition int, log_offset bigint")
    log_dir = ensure_folder(spark, f"{out_dir}/position_log.parquet")
    ingest = start_ingest(spark, tables_dir, out_dir, trigger, options, log_dir, submissions, last_offsets)
    if trigger is None:
        finish(*ingest)
    columns = [*RECORD_ID, "log_time", "msg_key", "msg_value"]
    beginning = log if log is not None else stream_table(spark, tables_dir, "position_log", options)
    whole = beginning.select(*columns).unionByName(stream_folder(spark, log_dir, POSITION_LOG, options).select(*columns))
    rates = start_live_job(spark, None, out_dir, trigger, options, whole, (start_rate_updates,))
    if trigger is None:
        finish(*rates)
    readers = start_rate_listener(spark, out_dir, out_dir, trigger, options), start_rate_table(spark, out_dir, trigger, options)
    return (*ingest, *rates, *readers)


def serve_submissions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the service over what is available and returns the receipt of every
    accepted submission."""
    out_dir = out_dir or run_dir(spark, "serve_submissions")
    finish(*start_service(spark, tables_dir, out_dir))
    return spark.read.schema(_RECEIPT).parquet(ensure_folder(spark, f"{out_dir}/receipts"))
