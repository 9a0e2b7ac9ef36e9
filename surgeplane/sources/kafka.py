"""Kafka transport for the two logs.

The jobs exchange ``(msg_key, msg_value, topic, log_partition, log_offset,
log_time)`` frames, so a Kafka topic and a parquet landing of it are
interchangeable.  These helpers map Spark's Kafka source and sink columns to
that frame.  They need the spark-sql-kafka package on the classpath, which a
plain PySpark install lacks; the file-based paths are the tested ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """A topic as a stream of log frames, from the earliest offset."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("includeHeaders", "true")
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        "topic",
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"),
        F.transform(
            "headers", lambda h: F.struct(h["key"].alias("key"), h["value"].cast("string").alias("value"))
        ).alias("headers"),
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """``msg_key``/``msg_value`` frames as the Kafka sink's key/value columns."""
    return records.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publishes ``msg_key``/``msg_value`` records to a topic in one batch;
    Kafka picks each record's partition from its key."""
    (
        to_kafka_columns(records)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def start_topic_sink(stream: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, trigger: dict):
    """Publishes a stream of ``msg_key``/``msg_value`` records to a topic
    (at-least-once, as Kafka producers are)."""
    return (
        to_kafka_columns(stream)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
