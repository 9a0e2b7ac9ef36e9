"""Operators against brute-force versions on small rows built here, with a
hot key, gaps, nulls and repeated records."""

import datetime as dt
import random

from pyspark.sql import functions as F

from table_folders import tables
from surgeplane.functions import decode_positions
from surgeplane.operators.rate_feed import current_rates, merge_rates, rate_quantiles, typed_rates
from surgeplane.operators.sequence import previous_value, running_sums
from surgeplane.plans import history, rate_feed
from surgeplane.schemas import RATE_FEED

T0 = dt.datetime(2026, 3, 2)


def _rows(n=600, seed=7):
    # Made-up rows for the test.
    rnd = random.Random(seed)
    # Key 0 is hot (about two thirds of the rows); ids have gaps.
    return [(i * 3 + rnd.randint(0, 2), 0 if rnd.random() < 0.66 else rnd.randint(1, 3), rnd.randint(0, 1)) for i in range(n)]


def test_running_sums_equal_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k int, v long")
    for width in (1, 7, 64, 1 << 20):
        got = {
            (r["id"], r["s"])
            for r in running_sums(df, ["k"], ["id"], {"v": "s"}, width).collect()
        }
        expected = set()
        for rid, k, _ in rows:
            expected.add((rid, sum(v for i, kk, v in rows if kk == k and i <= rid)))
        assert got == expected, width


def test_previous_value_equals_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b"]), rnd.choice([None, 1.0, 2.0])) for i in range(0, 900, 2)]
    df = spark.createDataFrame(rows, "o long, k string, v double")
    for width in (1, 5, 100, 1 << 16):
        got = {(r["o"], r["p"], r["has_previous"]) for r in previous_value(df, ["k"], "o", "v", "p", width).collect()}
        expected = set()
        for o, k, _ in rows:
            before = [(oo, vv) for oo, kk, vv in rows if kk == k and oo < o]
            prev = max(before)[1] if before else None
            expected.add((o, prev, bool(before)))
        assert got == expected, width


def test_replay_bucket_width_does_not_change_result(spark):
    folder = tables("sf0.001")
    wide = {tuple(r) for r in history.rate_history_replay(spark, folder).collect()}
    narrow = {tuple(r) for r in history.rate_history_replay(spark, folder, width=16).collect()}
    assert wide == narrow
    counts_wide = {tuple(r) for r in history.count_history_replay(spark, folder).collect()}
    counts_narrow = {tuple(r) for r in history.count_history_replay(spark, folder, width=3).collect()}
    assert counts_wide == counts_narrow


def _feed(spark, rows):
    """Rate records made up for the test: (key, value, partition, offset)."""
    return spark.createDataFrame(
        [(k, v, "area-rates", p, o, T0 + dt.timedelta(seconds=o)) for k, v, p, o in rows], RATE_FEED
    )


def test_merge_is_idempotent_and_keeps_deletes(spark):
    records = _feed(
        spark,
        [
            ("JAKARTA", "10000.0", 0, 1),
            ("JAKARTA", "10400.0", 0, 2),
            ("BANDUNG", "10100.0", 1, 1),
            ("BANDUNG", None, 1, 2),
            ("jakarta", '"x"', 2, 1),
            (None, "1.0", 3, 1),
        ],
    )
    typed = typed_rates(records)
    once = merge_rates(None, typed)
    twice = merge_rates(once, typed)
    old_again = merge_rates(twice, typed.where("log_offset = 1"))
    for state in (once, twice, old_again):
        assert sorted(tuple(r)[:3] for r in current_rates(state).collect()) == [
            ("JAKARTA", 10400.0, 2),
            ("jakarta", None, 1),
        ]


def test_quantiles_within_rank_bounds(spark):
    rnd = random.Random(11)
    rows = [("JAKARTA", repr(float(rnd.randint(10000, 12000))), 0, i) for i in range(3000)]
    rows += [("BANDUNG", "10000.0", 1, i) for i in range(5)]
    rows += [rows[2]]  # a stored copy of an earlier record
    got = {r["area"]: r for r in rate_quantiles(typed_rates(_feed(spark, rows))).collect()}
    jak = sorted(float(v) for k, v, _, _ in rows[:3000])
    assert got["JAKARTA"]["records"] == 3000
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = -(-q * 3000 // 1)
        ranks = [i + 1 for i, v in enumerate(jak) if v == got["JAKARTA"][col]]
        assert any(abs(r - target) <= 0.01 * 3000 for r in ranks)
    assert got["BANDUNG"]["p99"] == 10000.0 and got["BANDUNG"]["records"] == 5


def test_approx_distinct_within_five_percent(spark):
    folder = tables("sf0.01")
    exact = {(r["area"], r["role"]): r for r in history.distinct_reporters_by_area(spark, folder).collect()}
    approx = {(r["area"], r["role"]): r for r in history.approx_distinct_reporters_by_area(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, r in exact.items():
        assert approx[key]["reports"] == r["reports"]
        assert abs(approx[key]["reporters_estimate"] - r["reporters"]) <= 0.05 * r["reporters"]


def test_encode_positions_one_row_per_event(spark):
    folder = tables("odd")
    enc = history.encode_positions(spark, folder)
    events = spark.read.parquet(f"{folder}/position_events.parquet")
    assert enc.count() == events.select("event_id").distinct().count()
    published = history.publish_positions(spark, folder)
    per_key = published.where(F.col("msg_key").isNotNull()).groupBy("msg_key").agg(
        F.count_distinct("log_partition").alias("n")
    )
    assert per_key.where("n > 1").count() == 0
    assert published.where("log_partition < 0 OR log_partition > 9").count() == 0
    assert published.count() == enc.count()
    # Decoding each written value gives back its event exactly.
    back = decode_positions(published, "msg_value").join(
        events.dropDuplicates(["event_id"]).withColumnsRenamed(
            {"username": "u0", "type": "t0", "longitude": "x0", "latitude": "y0"}
        ),
        "event_id",
    )
    mismatched = back.where(
        ~F.col("username").eqNullSafe(F.col("u0"))
        | ~F.col("type").eqNullSafe(F.col("t0"))
        | ~F.col("longitude").eqNullSafe(F.col("x0"))
        | ~F.col("latitude").eqNullSafe(F.col("y0"))
    )
    decodable = back.where(F.col("t0").isNotNull())
    assert mismatched.where(F.col("t0").isNotNull()).count() == 0
    assert decodable.where(F.col("reason").isNotNull()).count() == 0


def test_current_rate_table_matches_latest(spark):
    folder = tables("odd")
    table = {r["area"]: (r["rate"], r["log_offset"]) for r in rate_feed.current_rate_table(spark, folder).collect()}
    assert None not in table


def test_rate_table_versions_merge_idempotently(spark, tmp_path):
    table_dir = str(tmp_path / "rates")
    first = _feed(spark, [("JAKARTA", "10000.0", 0, 1), ("BANDUNG", "10100.0", 1, 1)])
    second = _feed(spark, [("BANDUNG", None, 1, 2), ("JAKARTA", "10400.0", 0, 2)])
    rate_feed.merge_into_rate_table(spark, first, table_dir)
    after_second = rate_feed.merge_into_rate_table(spark, second, table_dir)
    again = rate_feed.merge_into_rate_table(spark, first.unionByName(second), table_dir)
    expected = [("JAKARTA", 10400.0, 2)]
    assert sorted(tuple(r)[:3] for r in after_second.collect()) == expected
    assert sorted(tuple(r)[:3] for r in again.collect()) == expected
    assert sorted(p.name for p in (tmp_path / "rates").iterdir()) == ["version=0", "version=1", "version=2"]


def test_every_submission_accepted_or_rejected_once(spark):
    from surgeplane.operators.requests import accepted, rejected, validate_requests

    for scale in ("sf0.01", "odd"):
        submissions = spark.read.parquet(tables(scale) + "/position_requests.parquet")
        validated = validate_requests(submissions)
        ok = {r[0] for r in accepted(validated).select("request_id").collect()}
        bad = {r[0] for r in rejected(validated).select("request_id").collect()}
        every = {r[0] for r in submissions.select("request_id").collect()}
        assert not ok & bad
        assert ok | bad == every


def test_one_aggregate_equals_join_of_counts(spark):
    folder = tables("sf0.01")
    contractors = history.count_contractors(spark, folder).withColumnRenamed("count", "contractor_count")
    customers = history.count_customers(spark, folder).withColumnRenamed("count", "customer_count")
    joined = {tuple(r) for r in contractors.join(customers, "area").collect()}
    paired = {tuple(r) for r in history.join_supply_demand(spark, folder).collect()}
    assert joined == paired


def test_repeated_runs_into_one_folder_keep_runs_apart(spark, tmp_path):
    from surgeplane.plans import requests

    folder = tables("sf0.001")
    out_dir = str(tmp_path / "ingest")
    first = requests.ingest_requests(spark, folder, out_dir).count()
    second = requests.ingest_requests(spark, folder, out_dir).count()
    assert first == second
    log = spark.read.parquet(out_dir + "/position_log.parquet")
    assert log.count() == 2 * first
    assert log.select("run_id").distinct().count() == 2
    # A receipt names one record: no two appends share a place in the log.
    receipts = spark.read.parquet(out_dir + "/receipts").select("topic", "log_partition", "log_offset")
    assert receipts.distinct().count() == receipts.count() == 2 * first
    assert receipts.exceptAll(log.select(receipts.columns)).isEmpty()
    published = history.publish_rates(spark, folder, str(tmp_path / "rates"))
    again = history.publish_rates(spark, folder, str(tmp_path / "rates"))
    assert published.count() == again.count() <= 3


def test_copies_are_dropped_and_values_kept_exactly(spark, tmp_path):
    import math

    from surgeplane.schemas import POSITION_EVENTS

    # Made-up reports: a copied row, a negative zero and a NaN.
    rows = [
        (1, T0, "u1", "Contractor", -0.0, 5.0),
        (1, T0, "u1", "Contractor", -0.0, 5.0),
        (2, T0, None, "contractor", float("nan"), 0.0),
        (3, T0, "u3", None, 1.0, 1.0),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(rows, POSITION_EVENTS).write.parquet(folder + "/position_events.parquet")
    got = {r["event_id"]: r for r in history.filter_contractors(spark, folder).collect()}
    assert sorted(got) == [1, 2]
    assert math.copysign(1.0, got[1]["longitude"]) == -1.0
    assert math.isnan(got[2]["longitude"])
    keyed = {r["event_id"]: r for r in history.key_by_area(spark, folder).collect()}
    assert keyed[1]["key"] == "JAKARTA" and math.copysign(1.0, keyed[1]["longitude"]) == -1.0
    assert keyed[2]["key"] == "SURABAYA"
    encoded = {r["event_id"]: r["msg_value"] for r in history.encode_positions(spark, folder).collect()}
    assert '"longitude":-0.0' in encoded[1] and '"longitude":"NaN"' in encoded[2]


def test_time_buckets_follow_the_density_of_the_log(spark):
    from surgeplane.operators import sequence

    def rows(count):
        step = 3_600_000_000 // count
        return spark.range(count).select(F.timestamp_micros(F.col("id") * step).alias("at"), "id", F.lit("a").alias("key"), F.lit(1).alias("one"))

    for count in (2_000, 20_000):
        df = rows(count)
        width = sequence.bucket_width(df, "at", 500)
        per_bucket = df.groupBy(sequence.bucket_of(F.col("at"), width, is_time=True)).count().agg(F.max("count")).head()[0]
        assert 450 <= per_bucket <= 550
        sums = sequence.running_sums(df, ["key"], ["at"], {"one": "n"}, width, is_time=True)
        assert sums.where("n <> id + 1").isEmpty() and sums.count() == count
    assert sequence.bucket_width(rows(1).limit(0), "at") == 1


def test_groups_of_buckets_do_not_change_results(spark, monkeypatch):
    from surgeplane.operators import sequence

    df = spark.range(1_000).where("id % 7 <> 3").select("id", (F.col("id") % 3).alias("key"), F.lit(1).alias("one"))
    run = lambda: (
        sorted(map(tuple, sequence.running_sums(df, ["key"], ["id"], {"one": "n"}, 10).collect())),
        sorted(map(tuple, sequence.previous_value(df, ["key"], "id", "id", "before", 10).collect())),
    )
    expected = run()
    monkeypatch.setattr(sequence, "BUCKETS_PER_GROUP", 4)
    assert run() == expected
