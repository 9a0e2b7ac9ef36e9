"""Logs that one job writes and others read, including jobs with nothing to
write.  The records are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from surgeplane.plans import history, position_log, rate_feed, requests
from surgeplane.schemas import POSITION_EVENTS, POSITION_LOG, POSITION_REQUESTS, RATE_FEED
from surgeplane.streaming import ingest, landing, live
from table_folders import tables

T0 = dt.datetime(2026, 3, 2)


def _places(spark, log_dir):
    rows = spark.read.parquet(log_dir).select("log_partition", "log_offset").collect()
    return sorted((r["log_partition"], r["log_offset"]) for r in rows)


def test_published_history_gives_the_same_rates(spark, tmp_path):
    folder, log_dir = tables("sf0.001"), str(tmp_path / "position_log.parquet")
    history.publish_positions(spark, folder, log_dir)
    expected = {tuple(r) for r in history.history_area_rates(spark, folder).collect()}
    assert {tuple(r) for r in position_log.log_area_rates(spark, str(tmp_path)).collect()} == expected
    assert {tuple(r) for r in live.live_area_rates(spark, str(tmp_path)).collect()} == expected


def test_offsets_continue_and_keyless_records_spread(spark, tmp_path):
    folder, log_dir = tables("sf0.01"), str(tmp_path / "log")
    count = history.publish_positions(spark, folder, log_dir).count()
    history.publish_positions(spark, folder, log_dir)
    places = _places(spark, log_dir)
    assert len(places) == len(set(places)) == 2 * count
    per_partition = {p: [o for q, o in places if q == p] for p, _ in places}
    assert len(per_partition) == 10 and all(o == list(range(len(o))) for o in per_partition.values())
    keyless = spark.read.parquet(log_dir).where("msg_key is null").select("log_partition").distinct().count()
    assert keyless > 5


def test_published_rates_reach_the_feed_jobs(spark, tmp_path):
    published = history.publish_rates(spark, tables("sf0.001"), str(tmp_path / "rate_feed.parquet")).collect()
    assert published
    current = rate_feed.current_rate_table(spark, str(tmp_path)).collect()
    assert {r["area"]: r["rate"] for r in current} == {r["msg_key"]: r["rate"] for r in published}
    lines = {r["line"] for r in landing.rate_listener(spark, str(tmp_path)).collect()}
    assert lines == {f"Analytic Contractor Rate : {r['msg_value']}" for r in published}


@pytest.fixture
def bare_tables(spark, tmp_path):
    """Tables without a priced area and without an accepted submission, or empty."""
    def write(name, schema, rows=()):
        spark.createDataFrame(list(rows), schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    write("position_events", POSITION_EVENTS, [
        (1, T0, "a", "customer", 1.0, 1.0), (2, T0, "b", "contractor", 150.0, 150.0), (3, T0, "c", "guest", 1.0, 1.0)])
    write("position_requests", POSITION_REQUESTS, [(1, T0, "text/plain", "{}"), (2, T0, "application/json", None)])
    write("position_log", POSITION_LOG)
    write("rate_feed", RATE_FEED)
    return str(tmp_path)


def test_jobs_with_nothing_to_write_return_no_rows(spark, bare_tables):
    for job in (
        history.publish_rates, requests.ingest_requests, ingest.stream_ingest_requests, position_log.log_rejects,
        landing.land_position_log, landing.land_rate_feed, landing.rate_listener, live.live_area_rates,
        live.stream_rate_updates, live.stream_count_changelog, rate_feed.current_rate_table, position_log.log_rate_replay,
    ):
        assert job(spark, bare_tables).isEmpty(), job.__name__
    assert requests.reject_positions(spark, bare_tables).count() == 2


def test_publishing_an_empty_history(spark, tmp_path):
    spark.createDataFrame([], POSITION_EVENTS).write.parquet(str(tmp_path / "position_events.parquet"))
    assert history.publish_positions(spark, str(tmp_path)).isEmpty()


def test_unpriced_areas_have_one_role(spark, bare_tables):
    rows = {(r["area"], r["contractor_count"], r["customer_count"]) for r in history.unpriced_areas(spark, bare_tables).select(
        "area", "contractor_count", "customer_count").collect()}
    assert rows == {("JAKARTA", 0, 1), ("BANDUNG", 1, 0)}


def test_the_rate_table_survives_an_aborted_merge(spark, tmp_path):
    feed = spark.createDataFrame([("JAKARTA", "10400.0", "area-rates", 0, 1, T0)], RATE_FEED)
    table = tmp_path / "rates"
    rate_feed.merge_into_rate_table(spark, feed, str(table))
    (table / "version=1").mkdir()
    newer = feed.withColumn("log_offset", F.lit(2).cast("long")).withColumn("msg_value", F.lit("10500.0"))
    assert [r["rate"] for r in rate_feed.merge_into_rate_table(spark, newer, str(table)).collect()] == [10500.0]
    assert [r["rate"] for r in rate_feed.merge_into_rate_table(spark, feed, str(table)).collect()] == [10500.0]
