"""A table of log records that holds each record once.

An export of a log can repeat records, so landing must keep each record
identity ``(topic, log_partition, log_offset)`` once however often it
arrives.  The landed table itself is the index: it is laid out by topic,
log partition and a block of offsets, and each micro-batch compares its
records only with the stored blocks it touches before appending what is
new.  Nothing is kept in streaming state, so only the table grows with the
data, and a micro-batch replayed after a failure finds its own earlier rows
and appends only what is still missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeplane.schemas import RECORD_ID
from surgeplane.sources.tables import ensure_folder

# Offsets per block: the table is laid out by it, so a micro-batch reads back
# only the blocks that it touches.  Tables landed with one size keep it, since
# stored records are looked up by their block.
OFFSET_BLOCK_SIZE = 1 << 20
BLOCK = "offset_block"
BATCH = "batch_id"
_STORED = "__stored"
LAYOUT = ("topic", "log_partition", BLOCK)
_IDENTITIES = f"log_offset bigint, topic string, log_partition int, {BLOCK} bigint"


def with_block(records: DataFrame) -> DataFrame:
    return records.withColumn(BLOCK, F.floor(F.col("log_offset") / F.lit(OFFSET_BLOCK_SIZE)).cast("long"))


def stored_identities(spark: SparkSession, table_dir: str, blocked: DataFrame) -> DataFrame | None:
    """The identities that the table holds in the blocks of a micro-batch, or
    None for an empty batch.  The filter names partition columns only, so Spark
    reads no file of another block; it takes one small row per log partition."""
    ranges = blocked.groupBy("topic", "log_partition").agg(F.min(BLOCK).alias("lo"), F.max(BLOCK).alias("hi")).collect()
    touched = [
        (F.col("topic") == r["topic"]) & (F.col("log_partition") == r["log_partition"]) & F.col(BLOCK).between(r["lo"], r["hi"])
        for r in ranges
    ]
    return spark.read.schema(_IDENTITIES).parquet(table_dir).where(reduce(Column.__or__, touched)) if touched else None


def land_batch(
    batch: DataFrame,
    batch_id: int,
    table_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    extra_layout: Sequence[str] = (),
) -> None:
    """Appends the records of one micro-batch that the table does not hold
    yet, transformed and tagged with the batch id.

    The identities stored in the blocks that the batch touches are put beside
    the batch, and one shuffle by (topic, log partition, block) brings each
    record together with its copies and its stored identity.  A block holds at
    most ``OFFSET_BLOCK_SIZE`` offsets of one partition, so a busy partition still spreads
    over many tasks.
    """
    spark = batch.sparkSession
    blocked = with_block(batch)
    stored = stored_identities(spark, ensure_folder(spark, table_dir), blocked)
    if stored is None:
        return
    both = blocked.withColumn(_STORED, F.lit(False)).unionByName(stored.withColumn(_STORED, F.lit(True)), allowMissingColumns=True)
    same_record = Window.partitionBy(*LAYOUT, "log_offset").orderBy(F.desc(_STORED))
    first = both.repartition(*LAYOUT).withColumn("__copy", F.row_number().over(same_record)).where(
        (F.col("__copy") == 1) & ~F.col(_STORED)
    )
    landed = transform(first.drop("__copy", _STORED)).withColumn(BATCH, F.lit(batch_id).cast("long"))
    landed.write.mode("append").partitionBy(*LAYOUT, *extra_layout).parquet(table_dir)
