"""The continuous rate job.

Three streaming queries, each with its own checkpoint:

1. ``landing`` lands the position topic as a table: each record once, decoded
   once, undecodable ones quarantined;
2. the rates query reads that table and counts both roles per area; for every
   area whose counts changed and that has both roles it appends a record to the
   rate feed ``rate_feed.parquet``, with offset and time: the area as its key and
   the rate as a bare JSON number, next to the counts behind it;
3. the changelog query reads the same table and publishes each changed count
   of a role in an area.

Spark keeps the running counts, at most six rows, as streaming state.  Counts
never fall, so a published rate is never retracted.  A micro-batch that is repeated
after a failure publishes no rate again.  It may append count changes again, which
carry its number; readers take them once.

``start_window_rates`` adds a query that prices areas by recent demand: the reports
of one hour, for an hour that starts every ten minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.config import DEFAULT_AREAS
from surgeplane.operators.reports import area_counts, counted_reports, price, role_counts
from surgeplane.plans import sql_parts
from surgeplane.plans.history import rate_records
from surgeplane.schemas import COUNT_CHANGE, LANDED_LOG, RATE_UPDATE, WINDOW_RATE
from surgeplane.session import run_dir
from surgeplane.sources.log_tables import append_records, not_in_log
from surgeplane.sources.tables import ensure_folder, stream_folder
from surgeplane.streaming.landing import LANDED, start_landing
from surgeplane.streaming.sinks import finish

RATE_WINDOW, WINDOW_STEP = "1 hour", "10 minutes"

def _reports(spark: SparkSession, out_dir: str, options: dict[str, str] | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The landed reports that count, as a stream of area and role."""
    landed = stream_folder(spark, ensure_folder(spark, f"{out_dir}/landed"), LANDED_LOG, options)
    return counted_reports(landed.where(F.col("outcome") == LANDED), ids=[], keep=keep, dedup=False)


def _start_changes(changed: DataFrame, out_dir: str, name: str, publish, trigger: dict | None):
    """Runs ``publish`` on each micro-batch's changed rows."""
    writer = changed.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
    return writer.foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start()


def _start_updates(changed: DataFrame, out_dir: str, name: str, trigger: dict | None):
    """Appends each micro-batch's changed rows to ``out_dir/name``."""
    table_dir = ensure_folder(changed.sparkSession, f"{out_dir}/{name}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table_dir)

    return _start_changes(changed, out_dir, name, publish, trigger)


def start_rate_updates(spark: SparkSession, out_dir: str, trigger: dict | None = None, options: dict[str, str] | None = None):
    """Starts the query that prices the areas of the landed table and publishes
    their rates to the feed ``out_dir/rate_feed.parquet``."""
    feed_dir = ensure_folder(spark, f"{out_dir}/rate_feed.parquet")
    areas = DEFAULT_AREAS.areas

    def publish(batch: DataFrame, batch_id: int) -> None:
        # One id per area and micro-batch, so that a repeated one is known.
        place = F.array_position(F.array(*map(F.lit, areas)), F.col("msg_key"))
        records = rate_records(batch.persist(), ("contractor_count", "customer_count")).withColumns({
            "rate_id": F.lit(batch_id).cast("long") * len(areas) + place, "batch_id": F.lit(batch_id).cast("long"),
        })
        append_records(not_in_log(records, feed_dir, "rate_id"), feed_dir, "rate_id", few=True)
        batch.unpersist()

    return _start_changes(price(area_counts(_reports(spark, out_dir, options))), out_dir, "rate_updates", publish, trigger)


def start_window_rates(spark: SparkSession, out_dir: str, trigger: dict | None = None, options: dict[str, str] | None = None):
    """Starts the query that prices each area in every window of the landed table.

    A report counts in all windows that hold its time, however late it arrives, so no
    window is ever closed: the state has one row per area and window."""
    reports = _reports(spark, out_dir, options, ("log_time",))
    in_windows = reports.withColumn("window_start", F.window("log_time", RATE_WINDOW, WINDOW_STEP)["start"])
    return _start_updates(price(area_counts(in_windows, by=["window_start"])), out_dir, "window_rates", trigger)


def start_count_changelog(spark: SparkSession, out_dir: str, trigger: dict | None = None, options: dict[str, str] | None = None):
    """Starts the query that publishes each changed count of the landed table."""
    changes = role_counts(_reports(spark, out_dir, options))
    return _start_updates(changes, out_dir, "count_changes", trigger)


def start_live_job(
    spark: SparkSession,
    tables_dir: str | None,
    out_dir: str,
    trigger: dict | None = None,
    options: dict[str, str] | None = None,
    stream: DataFrame | None = None,
    outputs=(start_rate_updates, start_count_changelog),
):
    """Starts the continuous rate job with everything it keeps under
    ``out_dir``.  Records come from ``stream`` or else from the table
    ``position_log``.  Without a trigger the landing runs to its end over what is
    available before the other queries do the same."""
    landing = start_landing(spark, tables_dir, out_dir, trigger, options, stream)
    if trigger is None:
        finish(landing)
    return (landing, *(start(spark, out_dir, trigger, options) for start in outputs))


def _latest(updates: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    latest = F.max_by(F.struct(*cols), F.col("batch_id")).alias("latest")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"latest.{c}").alias(c) for c in cols])


def read_rate_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every published rate update, with the area that its key names."""
    return spark.read.schema(RATE_UPDATE).parquet(f"{out_dir}/rate_feed.parquet").withColumn("area", F.col("msg_key"))


def live_area_rates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the continuous rate job over the position topic and returns the
    final state: the latest published update of every priced area."""
    out_dir = out_dir or run_dir(spark, "live_area_rates")
    finish(*start_live_job(spark, tables_dir, out_dir, outputs=(start_rate_updates,)))
    return _latest(read_rate_updates(spark, out_dir), ["area"], ["contractor_count", "customer_count", "rate"])


def stream_rate_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rate update rows emitted per trigger by the continuous rate job."""
    out_dir = out_dir or run_dir(spark, "stream_rate_updates")
    finish(*start_live_job(spark, tables_dir, out_dir, outputs=(start_rate_updates,)))
    return read_rate_updates(spark, out_dir).select(
        "batch_id", "area", "contractor_count", "customer_count", "rate", "msg_key", "msg_value",
        "topic", "log_partition", "log_offset", "log_time",
    )


def windowed_area_rates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prices areas by recent demand from the position topic; returns the latest
    rate of every area and window that has both roles."""
    out_dir = out_dir or run_dir(spark, "windowed_area_rates")
    finish(*start_live_job(spark, tables_dir, out_dir, outputs=(start_window_rates,)))
    updates = spark.read.schema(WINDOW_RATE).parquet(f"{out_dir}/window_rates")
    return _latest(updates, ["area", "window_start"], ["contractor_count", "customer_count", "rate"])


def stream_count_changelog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keeps the running count of each role per area from the position
    topic, emitting each change; returns the final counts."""
    out_dir = out_dir or run_dir(spark, "stream_count_changelog")
    finish(*start_live_job(spark, tables_dir, out_dir, outputs=(start_count_changelog,)))
    changes = spark.read.schema(COUNT_CHANGE).parquet(f"{out_dir}/count_changes")
    return _latest(changes, ["role", "area"], ["count"])


# DuckDB statements restating the final state; the tests compare the jobs
# with them.
WINDOWED_AREA_RATES_SQL = (
    "WITH distinct_log AS (SELECT DISTINCT topic, log_partition, log_offset, log_time, msg_key, msg_value "
    "FROM position_log), "
    + sql_parts.decode("distinct_log", "msg_value", "null_value")
    + ", reports AS (SELECT lower(type) AS role, "
    + sql_parts.AREA.format(lon="longitude", lat="latitude")
    + " AS area, unnest(range(6)) AS back, time_bucket(INTERVAL 10 MINUTE, log_time) AS slot FROM decoded "
    "WHERE reason IS NULL AND lower(type) IN ('customer', 'contractor')), "
    "counts AS (SELECT area, slot - to_minutes(10 * back) AS window_start, count(CASE WHEN role = 'contractor' THEN 1 END) AS contractor_count, "
    "count(CASE WHEN role = 'customer' THEN 1 END) AS customer_count FROM reports GROUP BY ALL) "
    "SELECT area, window_start, contractor_count, customer_count, "
    + sql_parts.RATE.format(cu="customer_count", co="contractor_count")
    + " AS rate FROM counts WHERE contractor_count > 0 AND customer_count > 0"
)

STREAM_COUNT_CHANGELOG_SQL = (
    "WITH distinct_log AS (SELECT DISTINCT topic, log_partition, log_offset, log_time, msg_key, msg_value "
    "FROM position_log), "
    + sql_parts.decode("distinct_log", "msg_value", "null_value")
    + ", reports AS (SELECT lower(type) AS role, "
    + sql_parts.AREA.format(lon="longitude", lat="latitude")
    + " AS area FROM decoded WHERE reason IS NULL AND lower(type) IN ('customer', 'contractor')) "
    "SELECT role, area, count(*) AS count FROM reports GROUP BY role, area"
)
