"""Jobs over the typed position history (``position_events``).

Rows sharing an ``event_id`` are copies of one report (redelivery), so every
job first keeps one row per report, on as few columns as it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.config import CONTRACTOR, CUSTOMER, LOG_PARTITIONS, POSITION_TOPIC, RATE_TOPIC
from surgeplane.functions.areas import area_index, area_name, classify_area as area_of
from surgeplane.functions.json_codec import encode_position, render_rate
from surgeplane.functions.roles import is_counted, is_role
from surgeplane.operators.reports import (
    area_counts,
    counted_reports,
    one_per_report,
    one_sided,
    price,
    role_counts,
    role_name,
    supplied_and_demanded,
)
from surgeplane.operators.sequence import running_sums
from surgeplane.plans import sql_parts
from surgeplane.schemas import PUBLISHED_POSITION, PUBLISHED_RATE
from surgeplane.session import run_dir
from surgeplane.sources.log_tables import append_records
from surgeplane.sources.tables import read_run, read_table

EVENT_COLUMNS = ["event_id", "logged_at", "username", "type", "longitude", "latitude"]
# Width of the event-id buckets that split a replay into parallel tasks.
REPLAY_BUCKET = 1 << 16


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "position_events")


def history_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of each role per area, over the whole history."""
    return area_counts(counted_reports(_events(spark, tables_dir)))


def history_area_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contractor rate of every area that has both roles."""
    return price(history_counts(spark, tables_dir)).select(
        "area", "contractor_count", "customer_count", "rate"
    )


def surge_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate of each priced area with its unfloored value and whether the
    base-price floor applied."""
    return price(history_counts(spark, tables_dir), with_raw=True).select(
        "area", "contractor_count", "customer_count", "raw_rate", "rate", "floored"
    )


def join_supply_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's contractor and customer counts, for areas with both."""
    return supplied_and_demanded(history_counts(spark, tables_dir))


def unpriced_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas with reports of one role only: they get no rate."""
    return one_sided(history_counts(spark, tables_dir))


def _role_count(spark: SparkSession, tables_dir: str, role: str) -> DataFrame:
    events = _events(spark, tables_dir).where(is_role(F.col("type"), role))
    return role_counts(counted_reports(events)).select("area", "count")


def count_contractors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contractor reports per area over all time."""
    return _role_count(spark, tables_dir, CONTRACTOR)


def count_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer reports per area over all time."""
    return _role_count(spark, tables_dir, CUSTOMER)


def _role_reports(spark: SparkSession, tables_dir: str, role: str) -> DataFrame:
    events = _events(spark, tables_dir).where(is_role(F.col("type"), role))
    return one_per_report(events).select(*EVENT_COLUMNS)


def filter_contractors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contractor reports of the history, whole rows, one per report."""
    return _role_reports(spark, tables_dir, CONTRACTOR)


def filter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer reports of the history, whole rows, one per report."""
    return _role_reports(spark, tables_dir, CUSTOMER)


def classify_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area of every report, whatever its type."""
    events = _events(spark, tables_dir).select(
        "event_id", area_of(F.col("longitude"), F.col("latitude")).alias("area")
    )
    # Copies of a report are identical, so whole-row distinct keeps one,
    # grouping on keys alone.
    return events.distinct()


def key_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role-matching reports keyed by area instead of username, ready to be
    grouped per area."""
    events = _events(spark, tables_dir).where(is_counted(F.col("type")))
    keyed = events.select(
        "event_id",
        area_of(F.col("longitude"), F.col("latitude")).alias("key"),
        "username",
        "type",
        "longitude",
        "latitude",
    )
    return one_per_report(keyed)


def unmatched_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per stored type value that matches neither role."""
    events = _events(spark, tables_dir).where(~is_counted(F.col("type")))
    return events.select("event_id", "type").distinct().groupBy("type").agg(
        F.count(F.lit(1)).alias("reports")
    )


def distinct_reporters_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and role: reports and distinct non-null usernames."""
    reports = counted_reports(_events(spark, tables_dir), keep=["username"])
    return reports.groupBy("area_idx", "is_contractor").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("username").alias("reporters"),
    ).select(
        area_name(F.col("area_idx")).alias("area"),
        role_name(F.col("is_contractor")).alias("role"),
        "reports",
        "reporters",
    )


def approx_distinct_reporters_by_area(spark: SparkSession, tables_dir: str, rsd: float = 0.015) -> DataFrame:
    """Per area and role: exact reports and a HyperLogLog++ estimate of
    distinct non-null usernames.

    ``rsd`` is the estimate's standard error, chosen so that an error of 5% is
    several standard deviations away.  Usernames travel as hashes, so the shuffle
    that drops copies of a report moves narrow rows however long the names are."""
    hashed = _events(spark, tables_dir).withColumn(
        "reporter", F.when(F.col("username").isNotNull(), F.xxhash64("username"))
    )
    reports = counted_reports(hashed, keep=["reporter"])
    return reports.groupBy("area_idx", "is_contractor").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("reporter", rsd).cast("double").alias("reporters_estimate"),
    ).select(
        area_name(F.col("area_idx")).alias("area"),
        role_name(F.col("is_contractor")).alias("role"),
        "reports",
        "reporters_estimate",
    )


def _replay(spark: SparkSession, tables_dir: str, width: int) -> DataFrame:
    reports = counted_reports(_events(spark, tables_dir), dedup=False).select(
        "event_id",
        "area_idx",
        "is_contractor",
        F.col("is_contractor").cast("long").alias("c"),
        (~F.col("is_contractor")).cast("long").alias("u"),
    )
    return running_sums(
        reports,
        keys=["area_idx"],
        order=["event_id"],
        values={"c": "contractor_count", "u": "customer_count"},
        width=width,
        distinct=True,
    )


def rate_history_replay(spark: SparkSession, tables_dir: str, width: int = REPLAY_BUCKET) -> DataFrame:
    """The rate of the touched area after every counted report, in event-id
    order, once the area has both roles."""
    replay = price(_replay(spark, tables_dir, width), with_raw=True)
    return replay.select(
        "event_id",
        area_name(F.col("area_idx")).alias("area"),
        "contractor_count",
        "customer_count",
        "raw_rate",
        "rate",
    )


def count_history_replay(spark: SparkSession, tables_dir: str, width: int = REPLAY_BUCKET) -> DataFrame:
    """The running count of the report's role in its area after every
    counted report, in event-id order."""
    replay = _replay(spark, tables_dir, width)
    return replay.select(
        "event_id",
        role_name(F.col("is_contractor")).alias("role"),
        area_name(F.col("area_idx")).alias("area"),
        F.when(F.col("is_contractor"), F.col("contractor_count"))
        .otherwise(F.col("customer_count"))
        .alias("count"),
    )


def encode_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report as a keyed log record: key the username, value the report
    as a JSON object with nulls written out.

    Records are encoded before copies are dropped, so the de-duplication
    groups on text keys alone (a hash aggregate with no buffers), and the
    text keeps every value exactly as stored, -0.0 included."""
    events = _events(spark, tables_dir)
    records = events.select(
        "event_id",
        F.col("username").alias("msg_key"),
        encode_position(F.col("username"), F.col("type"), F.col("longitude"), F.col("latitude")).alias(
            "msg_value"
        ),
    )
    return records.distinct()


def log_partition_of(key, fallback, partitions: int = LOG_PARTITIONS):
    """Partition of a record: a hash of its key, so one key always lands in
    one partition; keyless records spread by ``fallback``."""
    # The hash of a null is a number, not null.
    return F.pmod(F.when(key.isNull(), F.hash(fallback)).otherwise(F.hash(key)), F.lit(partitions)).cast("int")


def publish_positions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Appends every report to a ten-partition position log keyed by
    username and returns the records as written (read back from the log).

    ``out_dir`` is the log's folder; named ``position_log.parquet``, it is a
    table that the log jobs read."""
    out_dir = out_dir or run_dir(spark, "position_log")
    records = encode_positions(spark, tables_dir).select(
        "event_id",
        "msg_key",
        "msg_value",
        F.lit(POSITION_TOPIC).alias("topic"),
        log_partition_of(F.col("msg_key"), F.col("event_id")).alias("log_partition"),
    )
    run_id = append_records(records, out_dir, "event_id")
    return read_run(spark, out_dir, run_id, PUBLISHED_POSITION).select("event_id", "msg_key", "msg_value", "log_partition")


def rate_records(rates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rates per area as records of the rate feed, keyed by area, with the
    columns to ``keep``."""
    return rates.select(
        F.xxhash64("area").alias("rate_id"),
        F.col("area").alias("msg_key"),
        render_rate(F.col("rate")).alias("msg_value"),
        "rate",
        F.lit(RATE_TOPIC).alias("topic"),
        log_partition_of(F.col("area"), F.col("area")).alias("log_partition"),
        *keep,
    )


def publish_rates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the current rate of every priced area as rate records keyed
    by area, and returns them as written.

    ``out_dir`` is the feed's folder; named ``rate_feed.parquet``, it is a table
    that the rate-feed jobs read."""
    out_dir = out_dir or run_dir(spark, "rate_feed")
    run_id = append_records(rate_records(history_area_rates(spark, tables_dir)), out_dir, "rate_id")
    return read_run(spark, out_dir, run_id, PUBLISHED_RATE).select("msg_key", "msg_value", "rate")


__all__ = [
    "approx_distinct_reporters_by_area",
    "classify_area",
    "count_contractors",
    "count_customers",
    "count_history_replay",
    "distinct_reporters_by_area",
    "encode_positions",
    "filter_contractors",
    "filter_customers",
    "history_area_rates",
    "join_supply_demand",
    "key_by_area",
    "publish_positions",
    "publish_rates",
    "rate_history_replay",
    "surge_rate",
    "unmatched_roles",
    "unpriced_areas",
]


# DuckDB statements over the tables as views, restating what each job
# returns; the tests compare the jobs with them.
_REPORTS = f"WITH reports AS ({sql_parts.HISTORY_REPORTS})"
_COUNTS = f"{_REPORTS}, counts AS ({sql_parts.COUNTS})"

HISTORY_AREA_RATES_SQL = (
    f"{_COUNTS} SELECT area, contractor_count, customer_count, "
    f"{sql_parts.RATE.format(cu='customer_count', co='contractor_count')} AS rate "
    "FROM counts WHERE contractor_count > 0 AND customer_count > 0"
)

SURGE_RATE_SQL = (
    f"{_COUNTS}, raw AS (SELECT *, {sql_parts.RAW_RATE.format(cu='customer_count', co='contractor_count')} AS raw_rate "
    "FROM counts WHERE contractor_count > 0 AND customer_count > 0) "
    "SELECT area, contractor_count, customer_count, raw_rate, "
    "CASE WHEN raw_rate >= 10000.0 THEN raw_rate ELSE CAST(10000.0 AS DOUBLE) END AS rate, "
    "raw_rate < 10000.0 AS floored FROM raw"
)

JOIN_SUPPLY_DEMAND_SQL = f"{_COUNTS} SELECT * FROM counts WHERE contractor_count > 0 AND customer_count > 0"

UNPRICED_AREAS_SQL = f"{_COUNTS} SELECT * FROM counts WHERE (contractor_count = 0) <> (customer_count = 0)"

COUNT_CONTRACTORS_SQL = f"{_REPORTS} SELECT area, count(*) AS count FROM reports WHERE role = 'contractor' GROUP BY area"

COUNT_CUSTOMERS_SQL = f"{_REPORTS} SELECT area, count(*) AS count FROM reports WHERE role = 'customer' GROUP BY area"

CLASSIFY_AREA_SQL = (
    f"SELECT DISTINCT event_id, {sql_parts.AREA.format(lon='longitude', lat='latitude')} AS area "
    "FROM position_events"
)

FILTER_CONTRACTORS_SQL = (
    "SELECT DISTINCT event_id, logged_at, username, type, longitude, latitude "
    "FROM position_events WHERE lower(type) = 'contractor'"
)

FILTER_CUSTOMERS_SQL = (
    "SELECT DISTINCT event_id, logged_at, username, type, longitude, latitude "
    "FROM position_events WHERE lower(type) = 'customer'"
)

KEY_BY_AREA_SQL = (
    f"SELECT DISTINCT event_id, {sql_parts.AREA.format(lon='longitude', lat='latitude')} AS key, "
    "username, type, longitude, latitude FROM position_events "
    "WHERE lower(type) IN ('customer', 'contractor')"
)

UNMATCHED_ROLES_SQL = (
    "SELECT type, count(*) AS reports FROM (SELECT DISTINCT event_id, type FROM position_events "
    "WHERE type IS NULL OR lower(type) NOT IN ('customer', 'contractor')) GROUP BY type"
)

DISTINCT_REPORTERS_BY_AREA_SQL = (
    "WITH reports AS (SELECT DISTINCT event_id, lower(type) AS role, username, "
    f"{sql_parts.AREA.format(lon='longitude', lat='latitude')} AS area FROM position_events "
    "WHERE lower(type) IN ('customer', 'contractor')) "
    "SELECT area, role, count(*) AS reports, count(DISTINCT username) AS reporters "
    "FROM reports GROUP BY area, role"
)

_RUNNING = (
    f"{_REPORTS}, running AS (SELECT event_id, role, area, "
    "count(CASE WHEN role = 'contractor' THEN 1 END) OVER w AS contractor_count, "
    "count(CASE WHEN role = 'customer' THEN 1 END) OVER w AS customer_count FROM reports "
    "WINDOW w AS (PARTITION BY area ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"
)

RATE_HISTORY_REPLAY_SQL = (
    f"{_RUNNING} SELECT event_id, area, contractor_count, customer_count, "
    f"{sql_parts.RAW_RATE.format(cu='customer_count', co='contractor_count')} AS raw_rate, "
    f"{sql_parts.RATE.format(cu='customer_count', co='contractor_count')} AS rate "
    "FROM running WHERE contractor_count > 0 AND customer_count > 0"
)

COUNT_HISTORY_REPLAY_SQL = (
    f"{_RUNNING} SELECT event_id, role, area, "
    "CASE WHEN role = 'contractor' THEN contractor_count ELSE customer_count END AS count FROM running"
)

PUBLISH_RATES_SQL = (
    f"{_COUNTS}, priced AS (SELECT area, {sql_parts.RATE.format(cu='customer_count', co='contractor_count')} AS rate "
    "FROM counts WHERE contractor_count > 0 AND customer_count > 0) "
    "SELECT area AS msg_key, CAST(rate AS VARCHAR) AS msg_value, rate FROM priced"
)
