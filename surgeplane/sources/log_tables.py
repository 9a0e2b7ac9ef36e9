"""Logs kept as parquet folders, written so that every job can read them.

A log folder holds one sub-folder per log partition.  Each appended record
gets a time, and an offset above all earlier ones of its partition, the way
a message broker would give them.  One writer appends to a log at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeplane.operators.sequence import running_sums
from surgeplane.schemas import RECORD_ID
from surgeplane.sources.tables import append_run, is_folder

_PLACE = "log_partition int, log_offset bigint"
# Ids per bucket when records are numbered; see ``running_sums``.
NUMBERING_WIDTH = 1_000_000


def last_offsets(spark: SparkSession, log_dir: str) -> DataFrame:
    """The highest stored offset of each log partition: one row per partition."""
    stored = spark.read.schema(_PLACE).parquet(log_dir) if is_folder(spark, log_dir) else spark.createDataFrame([], _PLACE)
    return stored.groupBy("log_partition").agg(F.max("log_offset").alias("last_offset"))


def not_in_log(records: DataFrame, log_dir: str, record_id: str) -> DataFrame:
    """The records whose id the log does not hold yet, so that a run that is
    repeated appends nothing twice.  Ids grow over time, so only the files that
    hold ids of this range are read."""
    spark = records.sparkSession
    if not is_folder(spark, log_dir):
        return records
    low, high = records.agg(F.min(record_id), F.max(record_id)).head()
    stored = spark.read.schema(f"{record_id} bigint").parquet(log_dir)
    return records.join(stored.where(F.col(record_id).between(low, high)), record_id, "left_anti")


def append_records(
    records: DataFrame, log_dir: str, record_id: str, begins_in: DataFrame | None = None, few: bool = False
) -> str:
    """Appends records (``topic``, ``log_partition``, key, value and a unique
    long ``record_id``) to a log in the order of their ids, and returns the run
    id they carry.  The job fails if any write fails.

    ``begins_in`` holds earlier records of the same log that are stored elsewhere;
    offsets continue after those too.  ``few`` records, a task's worth per log
    partition, are numbered without the passes that many of them need."""
    last = last_offsets(records.sparkSession, log_dir)
    if begins_in is not None:
        earlier = begins_in.groupBy("log_partition").agg(F.max("log_offset").alias("last_offset"))
        last = last.unionByName(earlier).groupBy("log_partition").agg(F.max("last_offset").alias("last_offset"))
    if few:
        numbered = records.withColumn("__number", F.row_number().over(Window.partitionBy("log_partition").orderBy(record_id)))
    else:
        numbered = running_sums(
            records.withColumn("__one", F.lit(1)), ["log_partition"], [record_id], {"__one": "__number"}, NUMBERING_WIDTH
        )
    # One row per log partition, so it is sent to every task.
    placed = numbered.join(F.broadcast(last), "log_partition", "left").select(
        *records.columns,
        (F.coalesce("last_offset", F.lit(-1)) + F.col("__number")).cast("long").alias("log_offset"),
        F.current_timestamp().alias("log_time"),
    )
    return append_run(placed, log_dir, ("log_partition",))


def write_receipts(records: DataFrame, log_dir: str, receipts_dir: str, record_id: str) -> None:
    """Writes where and when each of ``records`` landed in the log: id, key, topic,
    partition, offset and time.  Records that have a receipt are passed over, so a run
    that stopped before its receipts were written gets them when it is repeated."""
    spark = records.sparkSession
    low, high = records.agg(F.min(record_id), F.max(record_id)).head()
    if low is None or not is_folder(spark, log_dir):
        return
    schema = f"{record_id} bigint, msg_key string, topic string, log_partition int, log_offset bigint, log_time timestamp"
    landed = spark.read.schema(schema).parquet(log_dir).where(F.col(record_id).between(low, high))
    not_in_log(landed.select(record_id, "msg_key", *RECORD_ID, "log_time"), receipts_dir, record_id).write.mode("append").parquet(receipts_dir)
