"""Price audits and the whole service, compared with their statements."""

import pytest
from pyspark.sql import functions as F

from surgeplane.operators import sequence
from surgeplane.plans import audits, service
from surgeplane.testing import diff
from table_folders import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_latency_counts(spark, scale):
    df = audits.rate_update_latency(spark, tables(scale))
    assert diff(df.select("area", "published", "pending", "max_seconds"), audits.RATE_UPDATE_LATENCY_SQL, tables(scale)) is None
    for r in df.collect():
        assert 0 < r["mean_seconds"] < r["p95_seconds"] <= r["max_seconds"]


def test_quotes_do_not_depend_on_the_buckets(spark, monkeypatch):
    monkeypatch.setattr(sequence, "BUCKETS_PER_GROUP", 5)
    monkeypatch.setattr(sequence.as_of, "__defaults__", (20,))
    assert diff(audits.quoted_rates(spark, tables("sf0.001")), audits.QUOTED_RATES_SQL, tables("sf0.001")) is None


def test_a_second_run_of_the_service_continues_its_logs(spark, tmp_path):
    folder, out_dir = tables("sf0.001"), str(tmp_path / "service")
    for _ in range(2):
        assert diff(service.run_rate_service(spark, folder, out_dir), service.RUN_RATE_SERVICE_SQL, folder) is None
    log = spark.read.parquet(f"{out_dir}/position_log.parquet")
    assert log.count() == log.select("request_id").distinct().count() == spark.read.parquet(f"{out_dir}/receipts").count()
    last = spark.read.parquet(f"{folder}/position_log.parquet").groupBy("log_partition").agg(F.max("log_offset").alias("last"))
    assert log.join(last, "log_partition").where("log_offset <= last").isEmpty()
    submissions = spark.read.parquet(f"{out_dir}/submissions")
    assert submissions.count() == spark.read.parquet(f"{folder}/position_requests.parquet").count()
    feed = spark.read.parquet(f"{out_dir}/rate_feed.parquet")
    assert feed.count() == 2 * feed.select("msg_key").distinct().count()
