"""Jobs over the published rate feed (``rate_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.operators.rate_feed import (
    current_rates,
    latest_per_area,
    merge_rates,
    rate_changes,
    rate_quantiles,
    rate_timeline,
    typed_rates,
)
from surgeplane.plans.history import HISTORY_AREA_RATES_SQL, history_area_rates
from surgeplane.session import run_dir
from surgeplane.sources.tables import read_table


# A hidden file that marks a version of the rate table as written in full.
COMPLETE = "_COMPLETE"


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_rates(read_table(spark, tables_dir, "rate_feed"))


def decode_rate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct rate record as (area, rate), flagging tombstones and
    values that are not bare numbers (rate null)."""
    return _typed(spark, tables_dir)


def _versions(spark: SparkSession, table_dir: str) -> dict[int, bool]:
    """The stored versions of a rate table, and whether each is complete."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    folders = [status.getPath() for status in fs.listStatus(path) if status.isDirectory()]
    return {
        int(f.getName().split("=", 1)[1]): fs.exists(jvm.org.apache.hadoop.fs.Path(f, COMPLETE))
        for f in folders if f.getName().startswith("version=")
    }


def _mark_complete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMPLETE}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()


def merge_into_rate_table(spark: SparkSession, records: DataFrame, table_dir: str) -> DataFrame:
    """Merges rate records into the rate table at ``table_dir`` as upserts
    and deletes, and returns the table's current rows.

    Each merge reads the newest complete version, merges the records into
    it and writes the result as the next version folder; nothing is
    overwritten or deleted.  A failed merge leaves an incomplete version behind,
    which later merges pass over.  The stored state keeps tombstones, so merging the same records
    again, or older ones, changes nothing.
    """
    versions = _versions(spark, table_dir)
    latest = max((number for number, complete in versions.items() if complete), default=None)
    state = None if latest is None else spark.read.parquet(f"{table_dir}/version={latest}")
    merged = merge_rates(state, typed_rates(records))
    target = f"{table_dir}/version={max(versions, default=-1) + 1}"
    merged.write.mode("errorifexists").parquet(target)
    _mark_complete(spark, target)
    return current_rates(spark.read.schema(merged.schema).parquet(target))


def current_rate_table(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merges the feed's records into a rate table keyed by area (upsert;
    delete on a tombstone) and returns the current rows."""
    table_dir = table_dir or run_dir(spark, "current_rate_table")
    return merge_into_rate_table(spark, read_table(spark, tables_dir, "rate_feed"), table_dir)


def rate_feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed reduced to real changes of each area's rate."""
    return rate_changes(read_table(spark, tables_dir, "rate_feed"))


def area_rate_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's published rate as intervals of validity, one per real
    change, for dashboards and audits of what price held when."""
    return rate_timeline(read_table(spark, tables_dir, "rate_feed"))


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of published rates per area."""
    return rate_quantiles(_typed(spark, tables_dir))


def rate_feed_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published current rate of each area next to the rate recomputed
    from the typed history.  Both sides hold one row per area."""
    latest = latest_per_area(_typed(spark, tables_dir))
    published = latest.where(~F.col("tombstone")).select("area", F.col("rate").alias("published_rate"))
    recomputed = history_area_rates(spark, tables_dir).select("area", F.col("rate").alias("recomputed_rate"))
    joined = published.join(recomputed, "area", "full_outer")
    return joined.select(
        "area",
        "published_rate",
        "recomputed_rate",
        F.coalesce(F.col("published_rate") == F.col("recomputed_rate"), F.lit(False)).alias("matches"),
    )


# DuckDB statements restating what each job returns; the tests compare the
# jobs with them.
_TYPED = (
    "WITH typed AS (SELECT DISTINCT topic, log_partition, log_offset, log_time, msg_key AS area, "
    "CASE WHEN regexp_full_match(msg_value, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(msg_value AS DOUBLE) END AS rate, msg_value IS NULL AS tombstone FROM rate_feed)"
)

DECODE_RATE_FEED_SQL = f"{_TYPED} SELECT * FROM typed"

_LATEST = (
    f"{_TYPED}, latest AS (SELECT * FROM (SELECT *, row_number() OVER "
    "(PARTITION BY area ORDER BY log_offset DESC) AS rn FROM typed WHERE area IS NOT NULL) WHERE rn = 1)"
)

CURRENT_RATE_TABLE_SQL = f"{_LATEST} SELECT area, rate, log_offset, log_time FROM latest WHERE NOT tombstone"

RATE_FEED_CHANGES_SQL = (
    f"{_TYPED}, ordered AS (SELECT topic, log_partition, log_offset, area, rate, "
    "lag(rate) OVER w AS previous_rate, row_number() OVER w AS rn FROM typed WHERE area IS NOT NULL "
    "WINDOW w AS (PARTITION BY area ORDER BY log_offset)) "
    "SELECT topic, log_partition, log_offset, area, rate, previous_rate FROM ordered "
    "WHERE rn = 1 OR rate IS DISTINCT FROM previous_rate"
)

AREA_RATE_TIMELINE_SQL = (
    f"{_TYPED}, ordered AS (SELECT topic, log_partition, log_offset, log_time, area, rate, "
    "lag(rate) OVER w AS previous_rate, row_number() OVER w AS rn FROM typed WHERE area IS NOT NULL "
    "WINDOW w AS (PARTITION BY area ORDER BY log_offset)), "
    "changes AS (SELECT * FROM ordered WHERE rn = 1 OR rate IS DISTINCT FROM previous_rate) "
    "SELECT area, rate, log_time AS valid_from, "
    "lead(log_time) OVER (PARTITION BY area ORDER BY log_offset) AS valid_to, "
    "topic, log_partition, log_offset FROM changes"
)

RATE_FEED_RECONCILE_SQL = (
    f"{_LATEST}, published AS (SELECT area, rate AS published_rate FROM latest WHERE NOT tombstone), "
    "recomputed AS (" + HISTORY_AREA_RATES_SQL + ") "
    "SELECT coalesce(p.area, r.area) AS area, published_rate, r.rate AS recomputed_rate, "
    "coalesce(published_rate = r.rate, false) AS matches "
    "FROM published p FULL OUTER JOIN recomputed r ON p.area = r.area"
)
