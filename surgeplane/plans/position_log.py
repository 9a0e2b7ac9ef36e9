"""Jobs over the stored position topic (``position_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.config import DEFAULT_AREAS
from surgeplane.functions.areas import area_name
from surgeplane.operators.logs import decode_records, distinct_records, duplicate_records, reason_summary, receipts_by_key
from surgeplane.operators.reports import area_counts, counted_reports, price
from surgeplane.operators.sequence import bucket_width, running_sums
from surgeplane.plans import sql_parts
from surgeplane.schemas import LOG_REJECT, RECORD_ID
from surgeplane.session import run_dir
from surgeplane.sources.tables import append_run, read_run, read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "position_log")


def decoded_log(records: DataFrame) -> DataFrame:
    """Identity, time and decoded report of each record (copies included)."""
    return decode_records(records.select(*RECORD_ID, "log_time", "msg_key", "msg_value"))


def decode_position_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position topic as typed events in one batch: each distinct record
    whose value decodes, with its identity and time.  The batch twin of the
    landing stream."""
    # Copies are dropped after decoding, on the typed columns alone.
    decoded = decoded_log(_log(spark, tables_dir)).where(F.col("reason").isNull())
    return distinct_records(decoded.select(*RECORD_ID, "log_time", "username", "type", "longitude", "latitude"))


def log_area_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rate per area recomputed in one batch from the stored
    topic, each record counted once."""
    decoded = decoded_log(_log(spark, tables_dir)).where(F.col("reason").isNull())
    reports = counted_reports(decoded, ids=RECORD_ID)
    return price(area_counts(reports)).select("area", "contractor_count", "customer_count", "rate")


def undecodable_records(records: DataFrame) -> DataFrame:
    """Distinct records whose value does not decode, with the reason."""
    rejects = decoded_log(records).where(F.col("reason").isNotNull())
    return distinct_records(rejects.select(*RECORD_ID, "log_time", "msg_key", "msg_value", "reason"))


def log_rejects(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Writes the undecodable records of the position topic to a reject
    table and returns them (read back from the table)."""
    table_dir = table_dir or run_dir(spark, "log_rejects")
    run_id = append_run(undecodable_records(_log(spark, tables_dir)), table_dir)
    return read_run(spark, table_dir, run_id, LOG_REJECT).select(*RECORD_ID, "log_time", "msg_key", "msg_value", "reason")


def log_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable records per reason with the first and last record time."""
    rejects = decoded_log(_log(spark, tables_dir)).where(F.col("reason").isNotNull())
    rejects = distinct_records(rejects.select(*RECORD_ID, "log_time", "reason"))
    return reason_summary(rejects, "reason", "log_time", "records", "first_time", "last_time")


def duplicate_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record identities stored more than once, with their copy count."""
    return duplicate_records(_log(spark, tables_dir).select(*RECORD_ID))


def position_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery receipts per reporting account."""
    return receipts_by_key(_log(spark, tables_dir))


def log_rate_replay(spark: SparkSession, tables_dir: str, width_micros: int | None = None) -> DataFrame:
    """The rate of the touched area after every counted record, in log
    order: producer time, ties broken by partition and offset.  Rows start
    once the area has both roles.  The time buckets that split the replay are
    as wide as the log's density asks for, unless ``width_micros`` is given."""
    log = _log(spark, tables_dir)
    decoded = decoded_log(log).where(F.col("reason").isNull())
    reports = counted_reports(decoded, ids=RECORD_ID, keep=["log_time"], dedup=False).select(
        *RECORD_ID,
        "log_time",
        "area_idx",
        "is_contractor",
        F.col("is_contractor").cast("long").alias("c"),
        (~F.col("is_contractor")).cast("long").alias("u"),
    )
    replay = running_sums(
        reports,
        keys=["area_idx"],
        order=["log_time", "topic", "log_partition", "log_offset"],
        values={"c": "contractor_count", "u": "customer_count"},
        width=width_micros or bucket_width(log, "log_time"),
        is_time=True,
        distinct=True,
    )
    return price(replay, with_raw=True).select(
        *RECORD_ID,
        "log_time",
        area_name(F.col("area_idx"), DEFAULT_AREAS).alias("area"),
        "contractor_count",
        "customer_count",
        "raw_rate",
        "rate",
    )


# DuckDB statements restating what each job returns; the tests compare the
# jobs with them.
_DISTINCT_LOG = (
    "distinct_log AS (SELECT DISTINCT topic, log_partition, log_offset, log_time, msg_key, msg_value "
    "FROM position_log)"
)
_DECODED_LOG = f"WITH {_DISTINCT_LOG}, " + sql_parts.decode("distinct_log", "msg_value", "null_value")

DECODE_POSITION_LOG_SQL = (
    f"{_DECODED_LOG} SELECT topic, log_partition, log_offset, log_time, username, type, longitude, latitude "
    "FROM decoded WHERE reason IS NULL"
)

LOG_AREA_RATES_SQL = (
    f"{_DECODED_LOG}, reports AS (SELECT lower(type) AS role, "
    f"{sql_parts.AREA.format(lon='longitude', lat='latitude')} AS area FROM decoded "
    "WHERE reason IS NULL AND lower(type) IN ('customer', 'contractor')), "
    f"counts AS ({sql_parts.COUNTS}) SELECT area, contractor_count, customer_count, "
    f"{sql_parts.RATE.format(cu='customer_count', co='contractor_count')} AS rate "
    "FROM counts WHERE contractor_count > 0 AND customer_count > 0"
)

LOG_REJECTS_SQL = (
    f"{_DECODED_LOG} SELECT topic, log_partition, log_offset, log_time, msg_key, msg_value, reason "
    "FROM decoded WHERE reason IS NOT NULL"
)

LOG_REJECT_SUMMARY_SQL = (
    f"{_DECODED_LOG} SELECT reason, count(*) AS records, min(log_time) AS first_time, "
    "max(log_time) AS last_time FROM decoded WHERE reason IS NOT NULL GROUP BY reason"
)

DUPLICATE_LOG_RECORDS_SQL = (
    "SELECT topic, log_partition, log_offset, count(*) AS copies FROM position_log "
    "GROUP BY topic, log_partition, log_offset HAVING count(*) > 1"
)

POSITION_RECEIPTS_SQL = (
    f"WITH {_DISTINCT_LOG} SELECT msg_key, count(*) AS receipts, "
    "CASE WHEN msg_key IS NOT NULL THEN min(log_partition) END AS log_partition, "
    "min(log_offset) AS first_offset, max(log_offset) AS last_offset, "
    "min(log_time) AS first_time, max(log_time) AS last_time FROM distinct_log GROUP BY msg_key"
)

LOG_RATE_REPLAY_SQL = (
    f"{_DECODED_LOG}, reports AS (SELECT topic, log_partition, log_offset, log_time, lower(type) AS role, "
    f"{sql_parts.AREA.format(lon='longitude', lat='latitude')} AS area FROM decoded "
    "WHERE reason IS NULL AND lower(type) IN ('customer', 'contractor')), "
    "running AS (SELECT topic, log_partition, log_offset, log_time, area, "
    "count(CASE WHEN role = 'contractor' THEN 1 END) OVER w AS contractor_count, "
    "count(CASE WHEN role = 'customer' THEN 1 END) OVER w AS customer_count FROM reports "
    "WINDOW w AS (PARTITION BY area ORDER BY log_time, topic, log_partition, log_offset "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) "
    "SELECT topic, log_partition, log_offset, log_time, area, contractor_count, customer_count, "
    f"{sql_parts.RAW_RATE.format(cu='customer_count', co='contractor_count')} AS raw_rate, "
    f"{sql_parts.RATE.format(cu='customer_count', co='contractor_count')} AS rate "
    "FROM running WHERE contractor_count > 0 AND customer_count > 0"
)
