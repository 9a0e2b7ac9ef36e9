"""The continuous service, stopped and resumed.  Submissions are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from surgeplane.plans import rate_feed, requests, service
from surgeplane.schemas import POSITION_LOG, POSITION_REQUESTS
from surgeplane.sources import log_tables
from surgeplane.streaming import ingest, landing, live, serving
from surgeplane.testing import duckdb_rows, spark_rows
from table_folders import tables

T0 = dt.datetime(2026, 3, 2)


def _request(number, user, role, place):
    body = f'{{"username":"{user}","type":"{role}","longitude":{place},"latitude":{place}}}'
    return number, T0, "application/json", body


def _write(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_receipts_match_the_accepted_submissions(spark, tmp_path):
    folder, out_dir = tables("sf0.001"), str(tmp_path / "service")
    receipts = serving.serve_submissions(spark, folder, out_dir)
    accepted = duckdb_rows(f"SELECT request_id, username FROM ({requests.INGEST_REQUESTS_SQL})", folder)[1]
    assert sorted(map(repr, spark_rows(receipts.select("request_id", "msg_key"))[1])) == sorted(map(repr, accepted))
    assert receipts.select("log_partition", "log_offset").distinct().count() == len(accepted)
    last = spark.read.parquet(f"{folder}/position_log.parquet").groupBy("log_partition").agg(F.max("log_offset").alias("last"))
    assert receipts.join(last, "log_partition").where("log_offset <= last").isEmpty()
    assert receipts.where("msg_key is not null").groupBy("msg_key").agg(F.countDistinct("log_partition").alias("n")).where("n > 1").isEmpty()
    # Rates, lines and the current table all come from the whole log.
    expected = {r[0]: r[3] for r in duckdb_rows(service.RUN_RATE_SERVICE_SQL, folder)[1]}
    current = rate_feed.merge_into_rate_table(spark, spark.read.parquet(f"{out_dir}/rate_feed.parquet"), f"{out_dir}/current_rates")
    assert {r["area"]: r["rate"] for r in current.collect()} == expected
    lines = {r["line"] for r in landing.rate_listener(spark, out_dir, out_dir).collect()}
    assert lines == {f"Analytic Contractor Rate : {rate}" for rate in expected.values()}


def test_a_stop_between_append_and_receipt_loses_neither(spark, tmp_path, monkeypatch):
    folder, out_dir = str(tmp_path), str(tmp_path / "out")
    _write(spark, folder, "position_log", POSITION_LOG, [("u", "{}", "position-reports", p, 100 + p, T0, None) for p in range(10)])
    _write(spark, folder, "position_requests", POSITION_REQUESTS, [_request(1, "a", "customer", 1), _request(2, "b", "contractor", 1)])

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped for the test"):
        patched.setattr(ingest, "write_receipts", stop)
        serving.serve_submissions(spark, folder, out_dir)
    _write(spark, folder, "position_requests", POSITION_REQUESTS, [_request(3, "a", "customer", 1)])
    for _ in range(2):
        receipts = serving.serve_submissions(spark, folder, out_dir).collect()
        assert sorted(r["request_id"] for r in receipts) == [1, 2, 3]
        assert all(r["log_offset"] > 100 + r["log_partition"] for r in receipts)
        assert spark.read.parquet(f"{out_dir}/position_log.parquet").count() == 3
        assert [r["msg_value"] for r in live.read_rate_updates(spark, out_dir).collect()] == ["10200.0"]

    batch_dir = str(tmp_path / "batch")
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped for the test"):
        patched.setattr(service, "write_receipts", stop)
        service.run_rate_service(spark, folder, batch_dir)
    for _ in range(2):
        assert [tuple(r) for r in service.run_rate_service(spark, folder, batch_dir).collect()] == [("JAKARTA", 1, 2, 10200.0)]
        assert spark.read.parquet(f"{batch_dir}/receipts").count() == spark.read.parquet(f"{batch_dir}/position_log.parquet").count() == 3
        assert spark.read.parquet(f"{batch_dir}/log_rejects").count() == 10


def test_a_repeated_batch_publishes_no_rate_twice(spark, tmp_path):
    rates = spark.createDataFrame([(7, "k", "v", "t", p, p) for p in range(3)], "id bigint, msg_key string, msg_value string, topic string, log_partition int, n int")
    feed = str(tmp_path / "feed")
    rates = rates.withColumn("id", F.col("id") + F.col("n")).drop("n")
    for _ in range(2):
        log_tables.append_records(log_tables.not_in_log(rates, feed, "id"), feed, "id", few=True)
    assert sorted(tuple(r) for r in spark.read.parquet(feed).select("id", "log_partition", "log_offset").collect()) == [(7, 0, 0), (8, 1, 0), (9, 2, 0)]
