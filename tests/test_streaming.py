"""Streaming jobs over a log that grows between runs, with restarts from
the checkpoint.  The records are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from surgeplane.schemas import POSITION_LOG, POSITION_REQUESTS, RATE_FEED
from surgeplane.streaming import ingest, landing, live
from surgeplane.streaming.live import start_live_job
from surgeplane.streaming.sinks import finish

T0 = dt.datetime(2026, 3, 2)


def _record(offset, value, key="u", partition=0, minutes=0):
    return (key, value, "position-reports", partition, offset, T0 + dt.timedelta(minutes=minutes), None)


def _report(user, typ, lon, lat):
    user_json = "null" if user is None else f'"{user}"'
    return f'{{"username":{user_json},"type":"{typ}","longitude":{lon},"latitude":{lat}}}'


# Three batches of a small stream: repeated users, a moving user, a null
# username, an ignored role, plus a copy of an earlier record and a bad one.
BATCHES = [
    [
        _record(1, _report("u1", "customer", 10, 10)),
        _record(2, _report("u1", "Customer", 10, 10)),
        _record(3, _report("u2", "contractor", 150, 150)),
    ],
    [
        _record(4, _report("u2", "CONTRACTOR", 100, 100)),
        _record(5, _report(None, "customer", 0, 0)),
        _record(6, _report("u3", "admin", 10, 10)),
        _record(2, _report("u1", "Customer", 10, 10)),
        _record(7, "{truncated"),
    ],
    [
        _record(8, _report("u4", "customer", 200, 200)),
        _record(9, _report("u5", "contractor", 101, 101)),
        _record(10, _report("u6", "customer", 50, 150)),
        _record(11, _report("u7", "contractor", 5, 5)),
    ],
]

EXPECTED_AFTER = [
    {},
    {"JAKARTA": (1, 3, 10400.0)},
    {"JAKARTA": (2, 3, 10100.0), "BANDUNG": (2, 1, 10000.0)},
]


def _append_log(spark, folder, rows, schema=POSITION_LOG):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/position_log.parquet")


def test_live_rates_survive_restarts(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    out_dir = str(tmp_path / "run")
    seen_batches = []
    for batch, expected in zip(BATCHES, EXPECTED_AFTER):
        _append_log(spark, tables_dir, batch)
        finish(*start_live_job(spark, tables_dir, out_dir))
        updates = live.read_rate_updates(spark, out_dir)
        latest = updates.groupBy("area").agg(
            F.max_by(F.struct("contractor_count", "customer_count", "rate"), "batch_id").alias("s")
        )
        state = {r["area"]: tuple(r["s"]) for r in latest.collect()}
        assert state == expected
        seen_batches.append(updates.select("batch_id").distinct().count())
    # Rows per trigger: only areas whose counts changed, once priced.
    per_batch = {}
    for r in live.read_rate_updates(spark, out_dir).collect():
        per_batch.setdefault(r["batch_id"], set()).add((r["area"], r["contractor_count"], r["customer_count"], r["rate"]))
    assert per_batch.get(0, set()) == set()
    assert per_batch[1] == {("JAKARTA", 1, 3, 10400.0)}
    assert per_batch[2] == {("BANDUNG", 2, 1, 10000.0), ("JAKARTA", 2, 3, 10100.0)}
    landed = landing.read_landed(spark, out_dir)
    ids = [r["log_offset"] for r in landed.collect()]
    assert sorted(ids) == list(range(1, 12))
    quarantined = landed.where("outcome = 'quarantined'").collect()
    assert [(r["log_offset"], r["reason"]) for r in quarantined] == [(7, "malformed_json")]
    # Rate messages are bare JSON numbers keyed by area.
    for r in live.read_rate_updates(spark, out_dir).collect():
        assert float(r["msg_value"]) == r["rate"] and r["msg_key"] == r["area"]


def test_final_stream_state_equals_batch(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    for batch in BATCHES:
        _append_log(spark, tables_dir, batch)
    streamed = {tuple(r) for r in live.live_area_rates(spark, tables_dir, str(tmp_path / "a")).collect()}
    from surgeplane.plans.position_log import log_area_rates

    batch = {tuple(r) for r in log_area_rates(spark, tables_dir).collect()}
    assert streamed == batch
    counts = {tuple(r) for r in live.stream_count_changelog(spark, tables_dir, str(tmp_path / "b")).collect()}
    assert counts == {
        ("customer", "JAKARTA", 3),
        ("contractor", "JAKARTA", 2),
        ("contractor", "BANDUNG", 2),
        ("customer", "BANDUNG", 1),
        ("customer", "SURABAYA", 1),
    }


def test_rate_listener_and_landing_resume_without_repeats(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    out_dir = str(tmp_path / "run")
    first = [
        ("JAKARTA", "10400.0", "area-rates", 0, 1, T0),
        ("JAKARTA", None, "area-rates", 0, 2, T0),
    ]
    second = [
        ("JAKARTA", None, "area-rates", 0, 2, T0),
        ("jakarta", '"NaN"', "area-rates", 3, 1, T0),
    ]
    for rows in (first, second):
        spark.createDataFrame(rows, RATE_FEED).coalesce(1).write.mode("append").parquet(
            f"{tables_dir}/rate_feed.parquet"
        )
        lines = landing.rate_listener(spark, tables_dir, out_dir)
        typed = landing.land_rate_feed(spark, tables_dir, out_dir)
    assert sorted(r["line"] for r in lines.collect()) == [
        'Analytic Contractor Rate : "NaN"',
        "Analytic Contractor Rate : 10400.0",
        "Analytic Contractor Rate : null",
    ]
    got = sorted((r["log_partition"], r["log_offset"], r["rate"], r["tombstone"]) for r in typed.collect())
    assert got == [(0, 1, 10400.0, False), (0, 2, None, True), (3, 1, None, False)]


def test_ingest_stream_resumes(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    out_dir = str(tmp_path / "run")
    # Submissions made up for the test.
    parts = [
        [(1, T0, "application/json", _report("a", "customer", 1, 1)), (2, T0, "text/plain", "{}")],
        [(3, T0, "application/json", "{'type':'x'}"), (4, T0, "Application/JSON", _report("b", "contractor", 2, 2))],
    ]
    for rows in parts:
        spark.createDataFrame(rows, POSITION_REQUESTS).coalesce(1).write.mode("append").parquet(
            f"{tables_dir}/position_requests.parquet"
        )
        accepted = ingest.stream_ingest_requests(spark, tables_dir, out_dir)
    assert sorted(r["request_id"] for r in accepted.collect()) == [1, 4]
    log = spark.read.parquet(f"{out_dir}/position_log.parquet")
    assert sorted(r["request_id"] for r in log.collect()) == [1, 4]
    rejected = spark.read.parquet(f"{out_dir}/submissions").where("outcome = 'rejected'")
    assert sorted((r["request_id"], r["message"]) for r in rejected.collect()) == [
        (2, "unsupported_media_type"),
        (3, "malformed_json"),
    ]




def test_any_batching_gives_the_batch_result(spark, tmp_path):
    from table_folders import tables
    from surgeplane.plans.position_log import log_area_rates
    from surgeplane.streaming.live import live_area_rates

    source = spark.read.parquet(tables("sf0.001") + "/position_log.parquet")
    # Three slices in a random order; the second and third repeat some
    # records of the earlier ones, as overlapping exports do.
    slices = source.randomSplit([0.4, 0.3, 0.3], seed=5)
    slices[1] = slices[1].unionByName(slices[0].sample(fraction=0.2, seed=1))
    slices[2] = slices[2].unionByName(slices[1].sample(fraction=0.2, seed=2))
    tables_dir = str(tmp_path / "tables")
    out_dir = str(tmp_path / "run")
    for part in slices:
        part.coalesce(1).write.mode("append").parquet(f"{tables_dir}/position_log.parquet")
        streamed = {tuple(r) for r in live_area_rates(spark, tables_dir, out_dir).collect()}
    expected = {tuple(r) for r in log_area_rates(spark, tables("sf0.001")).collect()}
    assert streamed == expected


def test_files_much_older_than_the_newest_are_landed(spark, tmp_path):
    import os
    import time

    tables_dir, out_dir = str(tmp_path / "tables"), str(tmp_path / "run")
    _append_log(spark, tables_dir, BATCHES[0])
    landing.land_position_log(spark, tables_dir, out_dir)
    known = set((tmp_path / "tables" / "position_log.parquet").glob("part-*"))
    _append_log(spark, tables_dir, BATCHES[2])
    for path in set((tmp_path / "tables" / "position_log.parquet").glob("part-*")) - known:
        os.utime(path, (time.time() - 10 * 86400,) * 2)
    landed = landing.land_position_log(spark, tables_dir, out_dir)
    assert sorted(r["log_offset"] for r in landed.collect()) == [1, 2, 3, 8, 9, 10, 11]


def test_rates_after_landing_alone_and_without_success_files(spark, tmp_path):
    tables_dir, out_dir = str(tmp_path / "tables"), str(tmp_path / "run")
    setting = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(setting, "false")
    try:
        for batch in BATCHES:
            _append_log(spark, tables_dir, batch)
            finish(landing.start_landing(spark, tables_dir, out_dir))
        rates = {tuple(r) for r in live.live_area_rates(spark, tables_dir, out_dir).collect()}
    finally:
        spark.conf.unset(setting)
    assert rates == {("JAKARTA", 2, 3, 10100.0), ("BANDUNG", 2, 1, 10000.0)}


def test_many_micro_batches_and_a_given_stream_equal_one_run(spark, tmp_path):
    from surgeplane.sources.tables import stream_folder

    tables_dir = str(tmp_path / "tables")
    for batch in BATCHES:
        _append_log(spark, tables_dir, batch)
    one = {tuple(r) for r in live.live_area_rates(spark, tables_dir, str(tmp_path / "one")).collect()}
    split = str(tmp_path / "split")
    finish(*start_live_job(spark, tables_dir, split, options={"maxFilesPerTrigger": "1"}))
    assert landing.read_landed(spark, split).select("batch_id").distinct().count() == 3
    assert {tuple(r) for r in live.live_area_rates(spark, tables_dir, split).collect()} == one
    given = str(tmp_path / "given")
    stream = stream_folder(spark, f"{tables_dir}/position_log.parquet", POSITION_LOG)
    finish(*start_live_job(spark, None, given, stream=stream))
    latest = live.read_rate_updates(spark, given).select("area", "contractor_count", "customer_count", "rate")
    assert {tuple(r) for r in latest.collect()} == one
