"""Physical plan shape: pruned scans, few shuffles, no Python evaluation,
one JSON parse per record."""

from table_folders import tables
from surgeplane.plans import history, position_log, requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    plan = _plan(history.history_area_rates(spark, tables("sf0.01")))
    assert plan.count("FileScan parquet") == 1
    # One shuffle to drop copies by report id, one (tiny) for the per-area totals.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan
    assert "ReadSchema: struct<event_id:bigint,type:string,longitude:double,latitude:double>" in plan
    assert "isnotnull(type" in plan.split("FileScan")[1]


def test_decode_parses_once(spark):
    for df in (
        position_log.log_area_rates(spark, tables("sf0.01")),
        requests.request_area_rates(spark, tables("sf0.01")),
        position_log.undecodable_records(spark.read.parquet(tables("sf0.01") + "/position_log.parquet")),
    ):
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("parseJson") == 1, optimized
        assert "Python" not in _plan(df)


def test_replay_scans_and_shuffles_history_once(spark):
    df = history.rate_history_replay(spark, tables("sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    plan = plan.split("== Initial Plan ==")[0]
    assert "Python" not in plan
    # The window pass and the per-bucket totals share one scan and one
    # shuffle by area and bucket; the second use is a reused exchange.
    assert plan.count("FileScan parquet") == 1, plan
    assert "ReusedExchange" in plan
    for line in plan.splitlines():
        if "Window [" in line and "event_id" in line:
            assert "windowspecdefinition(area_idx#" in line and "__seq_bucket" in line


def test_rejects_are_found_before_copies_are_dropped(spark):
    df = position_log.log_reject_summary(spark, tables("sf0.01"))
    plan = _plan(df)
    assert "headers" not in plan and "msg_key" not in plan.split("ReadSchema")[1]
    for line in plan.splitlines():
        if "HashAggregate(keys=" in line:
            assert "msg_value" not in line
    typed = _plan(position_log.decode_position_log(spark, tables("sf0.01")))
    assert "headers" not in typed and all("msg_value" not in row for row in typed.splitlines() if "HashAggregate(keys=" in row)


def test_landing_shuffles_a_batch_once(spark, tmp_path, monkeypatch):
    from surgeplane.schemas import RECORD_ID
    from surgeplane.streaming import record_table

    log = spark.read.parquet(tables("sf0.001") + "/rate_feed.parquet").select(*RECORD_ID, "log_time", "msg_key", "msg_value")
    plans = []

    def keep(df):
        plans.append(_plan(df))
        return df

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for batch_id in (0, 1):
            record_table.land_batch(log, batch_id, str(tmp_path / "t"), keep)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    assert spark.read.parquet(str(tmp_path / "t")).count() == log.select(*RECORD_ID).distinct().count()
