"""The landed record table keeps each record identity once, across batches,
replays and block layouts.  The records are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from surgeplane.schemas import RATE_FEED
from surgeplane.streaming import record_table
from surgeplane.streaming.record_table import BATCH, land_batch

T0 = dt.datetime(2026, 3, 2)


def _records(spark, rows):
    return spark.createDataFrame(
        [(f"k{p}", f"v{o}", "area-rates", p, o, T0) for p, o in rows], RATE_FEED
    )


def _keep(df):
    return df.select("topic", "log_partition", "log_offset", "offset_block", F.col("msg_value").alias("v"))


def _stored(spark, table_dir):
    return sorted((r["log_partition"], r["log_offset"]) for r in spark.read.parquet(table_dir).collect())


def test_batches_and_replays_land_each_record_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_table, "OFFSET_BLOCK_SIZE", 2)
    table_dir = str(tmp_path / "t")
    first = [(0, 1), (0, 2), (0, 2), (1, 5)]
    land_batch(_records(spark, first), 0, table_dir, _keep)
    # The same batch again (a replay) adds nothing.
    land_batch(_records(spark, first), 0, table_dir, _keep)
    assert _stored(spark, table_dir) == [(0, 1), (0, 2), (1, 5)]
    # A later batch repeating old records lands only the new ones.
    second = [(0, 2), (1, 5), (1, 6), (0, 9)]
    land_batch(_records(spark, second), 1, table_dir, _keep)
    assert _stored(spark, table_dir) == [(0, 1), (0, 2), (0, 9), (1, 5), (1, 6)]
    assert {r[BATCH] for r in spark.read.parquet(table_dir).collect()} == {0, 1}


def test_wide_block_ranges_are_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_table, "OFFSET_BLOCK_SIZE", 1)
    table_dir = str(tmp_path / "t")
    # Offsets spread over more than a hundred blocks of size 1.
    rows = [(0, o) for o in range(0, 300, 2)]
    land_batch(_records(spark, rows), 0, table_dir, _keep)
    more = [(0, o) for o in range(0, 300, 3)]
    land_batch(_records(spark, more), 1, table_dir, _keep)
    expected = sorted({(0, o) for o in range(0, 300, 2)} | {(0, o) for o in range(0, 300, 3)})
    assert _stored(spark, table_dir) == expected


def test_topic_names_may_hold_any_character(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_table, "OFFSET_BLOCK_SIZE", 2)
    table_dir = str(tmp_path / "t")
    odd_topic = "rates:eu/1 #a=b"
    df = spark.createDataFrame([("k", "v", odd_topic, 0, o, T0) for o in (1, 2)], RATE_FEED)
    land_batch(df, 0, table_dir, _keep)
    land_batch(df, 1, table_dir, _keep)
    stored = spark.read.parquet(table_dir)
    assert stored.count() == 2
    assert {r["topic"] for r in stored.collect()} == {odd_topic}


def test_a_batch_reads_only_the_blocks_it_touches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_table, "OFFSET_BLOCK_SIZE", 10)
    table_dir = tmp_path / "t"
    land_batch(_records(spark, [(0, 1), (0, 25), (1, 1)]), 0, str(table_dir), _keep)
    # Corrupted on purpose: reading any other block would fail.
    for block in ("log_partition=0/offset_block=2", "log_partition=1/offset_block=0"):
        for path in (table_dir / "topic=area-rates" / block).glob("part-*"):
            path.write_bytes(b"not parquet")
    batch = record_table.with_block(_records(spark, [(0, 1), (0, 15)]))
    stored = record_table.stored_identities(spark, str(table_dir), batch)
    assert [r["log_offset"] for r in stored.collect()] == [1]
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "offset_block" in plan.split("PartitionFilters: [")[1].split("]")[0]
    land_batch(_records(spark, [(0, 1), (0, 15)]), 1, str(table_dir), _keep)
    assert sorted(p.parent.name for p in table_dir.glob("*/log_partition=0/*/part-*")) == ["offset_block=0", "offset_block=1", "offset_block=2"]
