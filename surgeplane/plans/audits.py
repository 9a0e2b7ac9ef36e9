"""Audits of the prices: who moved them, what was quoted, and how late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.config import BASE_PRICE, CUSTOMER, SENSITIVITY
from surgeplane.functions.areas import area_name, classify_area
from surgeplane.functions.json_codec import parse_bare_number
from surgeplane.functions.pricing import surge_rate
from surgeplane.functions.roles import is_role
from surgeplane.operators.reports import counted_reports
from surgeplane.operators.sequence import as_of
from surgeplane.plans import sql_parts
from surgeplane.plans.position_log import decoded_log
from surgeplane.schemas import RECORD_ID
from surgeplane.sources.tables import read_table

# Offsets per block when records are matched with the runs that took them.
TRIGGER_BLOCK = 1_000


def _rate(customers: Column, contractors: Column) -> Column:
    """The rate, or null where one of the counts is zero."""
    both = (customers > 0) & (contractors > 0)
    return F.when(both, surge_rate(customers, F.when(both, contractors), BASE_PRICE, SENSITIVITY))


def account_rate_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate of each area as it is, and as it would be without one account's
    reports, for every account that reported there."""
    reports = counted_reports(read_table(spark, tables_dir, "position_events"), keep=["username"])
    accounts = reports.groupBy("area_idx", "username").agg(
        F.count_if("is_contractor").alias("contractor_reports"), F.count_if(~F.col("is_contractor")).alias("customer_reports")
    )
    # At most one row per area.
    totals = accounts.groupBy("area_idx").agg(
        F.sum("contractor_reports").alias("contractors"), F.sum("customer_reports").alias("customers")
    )
    return accounts.where("username is not null").join(F.broadcast(totals), "area_idx").select(
        area_name(F.col("area_idx")).alias("area"),
        "username",
        "contractor_reports",
        "customer_reports",
        _rate(F.col("customers"), F.col("contractors")).alias("rate"),
        _rate(F.col("customers") - F.col("customer_reports"), F.col("contractors") - F.col("contractor_reports")).alias("rate_without"),
    )


def quoted_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published rate that was in force in the customer's area at the moment
    of each customer report.  A record that holds no number gives a null rate."""
    events = read_table(spark, tables_dir, "position_events").where(is_role(F.col("type"), CUSTOMER))
    reports = events.select(
        "event_id", "username", "logged_at", classify_area(F.col("longitude"), F.col("latitude")).alias("area")
    ).distinct()
    quotes = read_table(spark, tables_dir, "rate_feed").where("msg_key is not null").select(
        F.col("msg_key").alias("area"), F.col("log_time").alias("logged_at"), "log_offset", "log_partition", "topic",
        F.col("log_time").alias("quoted_at"), parse_bare_number(F.col("msg_value")).alias("rate"),
    )
    return as_of(reports, quotes, "area", "logged_at", ["log_offset", "log_partition", "topic"], ["quoted_at", "rate"]).select(
        "event_id", "username", "logged_at", "area", "quoted_at", "rate"
    )


def rate_update_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per priced area: how many counted reports the continuous rate job has
    published, how many are pending, and how long the published ones waited."""
    decoded = decoded_log(read_table(spark, tables_dir, "position_log")).where(F.col("reason").isNull())
    block = F.floor(F.col("log_offset") / TRIGGER_BLOCK).cast("long")
    reports = counted_reports(decoded, ids=RECORD_ID, keep=["log_time"]).withColumn("block", block)
    # A run is listed under every block of offsets that it took records from.
    runs = read_table(spark, tables_dir, "rate_triggers").where("published_at is not null").select(
        "topic", "log_partition", "first_offset", "last_offset", "published_at",
        F.explode(F.sequence(F.floor(F.col("first_offset") / TRIGGER_BLOCK), F.floor(F.col("last_offset") / TRIGGER_BLOCK))).alias("block"),
    ).where("first_offset <= last_offset")
    same_place = [reports[c] == runs[c] for c in ("topic", "log_partition", "block")]
    taken = reports["log_offset"].between(runs["first_offset"], runs["last_offset"])
    published = reports.join(runs, [*same_place, taken], "left").groupBy(
        *[reports[c] for c in (*RECORD_ID, "log_time", "area_idx", "is_contractor")]
    ).agg(F.min("published_at").alias("published_at"))
    seconds = (F.unix_micros("published_at") - F.unix_micros("log_time")) / F.lit(1e6)
    areas = published.withColumn("seconds", seconds).groupBy("area_idx").agg(
        F.count("seconds").alias("published"),
        F.count_if(F.col("seconds").isNull()).alias("pending"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.percentile_approx("seconds", 0.95, 1_000).alias("p95_seconds"),
        F.count_if("is_contractor").alias("contractors"),
        F.count_if(~F.col("is_contractor")).alias("customers"),
    )
    return areas.where("contractors > 0 and customers > 0").select(
        area_name(F.col("area_idx")).alias("area"), "published", "pending", "mean_seconds", "max_seconds", "p95_seconds"
    )


# DuckDB statements restating what the jobs return; the tests compare the jobs
# with them.
ACCOUNT_RATE_INFLUENCE_SQL = f"""
WITH reports AS (SELECT DISTINCT event_id, username, lower(type) AS role, {sql_parts.AREA.format(lon='longitude', lat='latitude')} AS area
  FROM position_events WHERE lower(type) IN ('customer', 'contractor')),
own AS (SELECT area, username, count(*) FILTER (role = 'contractor') AS co, count(*) FILTER (role = 'customer') AS cu
  FROM reports GROUP BY ALL),
total AS (SELECT area, sum(co) AS all_co, sum(cu) AS all_cu FROM own GROUP BY area)
SELECT area, username, co AS contractor_reports, cu AS customer_reports,
  CASE WHEN all_co > 0 AND all_cu > 0 THEN {sql_parts.RATE.format(cu='all_cu', co='all_co')} END AS rate,
  CASE WHEN all_co > co AND all_cu > cu THEN {sql_parts.RATE.format(cu='(all_cu - cu)', co='(all_co - co)')} END AS rate_without
FROM own JOIN total USING (area) WHERE username IS NOT NULL
"""

QUOTED_RATES_SQL = f"""
WITH reports AS (SELECT DISTINCT event_id, username, logged_at, {sql_parts.AREA.format(lon='longitude', lat='latitude')} AS area
  FROM position_events WHERE lower(type) = 'customer'),
quotes AS (SELECT msg_key AS area, log_time, CASE WHEN regexp_full_match(msg_value, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(msg_value AS DOUBLE) END AS rate
  FROM (SELECT DISTINCT * FROM rate_feed) QUALIFY row_number() OVER (PARTITION BY msg_key, log_time ORDER BY log_offset DESC, log_partition DESC, topic DESC) = 1)
SELECT event_id, username, logged_at, reports.area AS area, log_time AS quoted_at, rate
FROM reports ASOF LEFT JOIN quotes ON reports.area = quotes.area AND reports.logged_at >= quotes.log_time
"""

# Without the percentile, which may be any latency near the 95th percent.
RATE_UPDATE_LATENCY_SQL = (
    "WITH distinct_log AS (SELECT DISTINCT topic, log_partition, log_offset, log_time, msg_value FROM position_log), "
    + sql_parts.decode("distinct_log", "msg_value", "null_value")
    + f""", reports AS (SELECT topic, log_partition, log_offset, log_time, lower(type) AS role,
  {sql_parts.AREA.format(lon='longitude', lat='latitude')} AS area
  FROM decoded WHERE reason IS NULL AND lower(type) IN ('customer', 'contractor')),
waits AS (SELECT area, role, (SELECT min(epoch_us(published_at)) FROM rate_triggers t WHERE t.topic = r.topic
    AND t.log_partition = r.log_partition AND r.log_offset BETWEEN t.first_offset AND t.last_offset) - epoch_us(log_time) AS micros
  FROM reports r)
SELECT area, count(micros) AS published, count(*) - count(micros) AS pending, max(micros) / 1e6 AS max_seconds
FROM waits GROUP BY area HAVING count(DISTINCT role) = 2"""
)
