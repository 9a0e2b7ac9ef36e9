"""The whole service in one run: submissions in, rates out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.operators.logs import distinct_records
from surgeplane.operators.reports import area_counts, counted_reports, price
from surgeplane.operators.requests import validate_requests
from surgeplane.plans import sql_parts
from surgeplane.plans.history import rate_records
from surgeplane.plans.position_log import decoded_log
from surgeplane.plans.rate_feed import merge_into_rate_table
from surgeplane.plans.requests import position_records, write_ingest
from surgeplane.schemas import AREA_RATE, LANDED_SUBMISSIONS, LOG_REJECT, POSITION_LOG, RATE_FEED, RECORD_ID
from surgeplane.session import run_dir
from surgeplane.sources.log_tables import append_records, not_in_log, write_receipts
from surgeplane.sources.tables import append_run, ensure_folder, read_run, read_table, stored


def run_rate_service(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
    feed_dir: str | None = None,
    log: DataFrame | None = None,
) -> DataFrame:
    """Appends the accepted submissions to the position log, prices the areas
    from the whole log, publishes the rates and merges them into the current-rate
    table; returns that table's areas with the counts behind their rates.

    The log begins with ``log`` (records read from a message topic, say) or else
    with the table ``position_log``, and goes on in the folder ``log_dir``.  Rates
    are published to the folder ``feed_dir``.  By default both lie in ``out_dir``,
    next to the receipts, the rejected submissions, the undecodable records and the
    rate table.  A later run with the same folders continues them: submissions that
    the log already holds are not appended again, and those without a receipt get one.
    """
    out_dir = out_dir or run_dir(spark, "run_rate_service")
    log_dir, feed_dir = log_dir or f"{out_dir}/position_log.parquet", feed_dir or f"{out_dir}/rate_feed.parquet"
    log = log if log is not None else read_table(spark, tables_dir, "position_log")
    beginning = log.select(*RECORD_ID, "log_time", "msg_key", "msg_value")

    submissions = f"{out_dir}/submissions"
    new = not_in_log(read_table(spark, tables_dir, "position_requests"), submissions, "request_id")
    write_ingest(validate_requests(new), out_dir)
    landed = spark.read.schema(LANDED_SUBMISSIONS).parquet(submissions).where("outcome = 'accepted'")
    # An earlier run may have stopped before the append, or before its receipts.
    records = position_records(landed, "request_id")
    append_records(not_in_log(records, log_dir, "request_id"), log_dir, "request_id", beginning)
    write_receipts(records, log_dir, f"{out_dir}/receipts", "request_id")

    whole = beginning.unionByName(spark.read.schema(POSITION_LOG).parquet(log_dir).select(*beginning.columns))
    bad = F.col("reason").isNotNull()
    decoded = stored(decoded_log(whole).select(
        *RECORD_ID, "log_time", "msg_key", F.when(bad, F.col("msg_value")).alias("msg_value"), "type", "longitude", "latitude", "reason"
    ), "decoded-log")
    rejects = distinct_records(decoded.where(bad).select(*LOG_REJECT.fieldNames()))
    known = spark.read.schema(LOG_REJECT).parquet(ensure_folder(spark, f"{out_dir}/log_rejects")).select(*RECORD_ID)
    append_run(rejects.join(known, [*RECORD_ID], "left_anti"), f"{out_dir}/log_rejects")
    run_id = append_run(price(area_counts(counted_reports(decoded.where(~bad), ids=RECORD_ID))), f"{out_dir}/area_rates")
    rates = read_run(spark, f"{out_dir}/area_rates", run_id, AREA_RATE)
    append_records(rate_records(rates), feed_dir, "rate_id")
    current = merge_into_rate_table(spark, spark.read.schema(RATE_FEED).parquet(feed_dir), f"{out_dir}/rates")
    return rates.drop("rate").join(current.select("area", "rate"), "area").select("area", "contractor_count", "customer_count", "rate")


# DuckDB statement restating what the job returns; the tests compare the job with it.
RUN_RATE_SERVICE_SQL = (
    "WITH texts AS (SELECT DISTINCT topic, log_partition, log_offset, msg_value AS body FROM position_log "
    "UNION ALL SELECT 'request', 0, request_id, body FROM position_requests "
    "WHERE lower(trim(split_part(content_type, ';', 1))) = 'application/json'), "
    + sql_parts.decode("texts", "body", "malformed_json")
    + f", reports AS (SELECT lower(type) AS role, {sql_parts.AREA.format(lon='longitude', lat='latitude')} AS area "
    "FROM decoded WHERE reason IS NULL AND lower(type) IN ('customer', 'contractor')), "
    f"counts AS ({sql_parts.COUNTS}) SELECT area, contractor_count, customer_count, "
    f"{sql_parts.RATE.format(cu='customer_count', co='contractor_count')} AS rate "
    "FROM counts WHERE contractor_count > 0 AND customer_count > 0"
)
