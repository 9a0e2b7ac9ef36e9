"""The named jobs, for the command line and for tools that list them.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from surgeplane.plans import audits, dispatch, history, position_log, rate_feed, requests, service
from surgeplane.streaming import ingest, landing, live, serving

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    "history_area_rates": history.history_area_rates,
    "surge_rate": history.surge_rate,
    "join_supply_demand": history.join_supply_demand,
    "unpriced_areas": history.unpriced_areas,
    "count_contractors": history.count_contractors,
    "count_customers": history.count_customers,
    "filter_contractors": history.filter_contractors,
    "filter_customers": history.filter_customers,
    "classify_area": history.classify_area,
    "key_by_area": history.key_by_area,
    "unmatched_roles": history.unmatched_roles,
    "distinct_reporters_by_area": history.distinct_reporters_by_area,
    "approx_distinct_reporters_by_area": history.approx_distinct_reporters_by_area,
    "rate_history_replay": history.rate_history_replay,
    "count_history_replay": history.count_history_replay,
    "encode_positions": history.encode_positions,
    "publish_positions": history.publish_positions,
    "publish_rates": history.publish_rates,
    "ingest_requests": requests.ingest_requests,
    "reject_positions": requests.reject_positions,
    "reject_summary": requests.reject_summary,
    "request_area_rates": requests.request_area_rates,
    "decode_position_log": position_log.decode_position_log,
    "log_area_rates": position_log.log_area_rates,
    "log_rejects": position_log.log_rejects,
    "log_reject_summary": position_log.log_reject_summary,
    "duplicate_log_records": position_log.duplicate_log_records,
    "position_receipts": position_log.position_receipts,
    "log_rate_replay": position_log.log_rate_replay,
    "decode_rate_feed": rate_feed.decode_rate_feed,
    "current_rate_table": rate_feed.current_rate_table,
    "rate_feed_changes": rate_feed.rate_feed_changes,
    "approx_rate_quantiles": rate_feed.approx_rate_quantiles,
    "area_rate_timeline": rate_feed.area_rate_timeline,
    "rate_feed_reconcile": rate_feed.rate_feed_reconcile,
    "account_rate_influence": audits.account_rate_influence,
    "quoted_rates": audits.quoted_rates,
    "nearest_contractors": dispatch.nearest_contractors,
    "assign_contractors": dispatch.assign_contractors,
    "demand_hotspots": dispatch.demand_hotspots,
    "rate_update_latency": audits.rate_update_latency,
    "run_rate_service": service.run_rate_service,
}

# Streaming jobs run once over what is available and return their final
# state; ``STREAMS`` starts the same queries continuously.
ONE_SHOT_STREAM_JOBS: dict[str, Job] = {
    "land_position_log": landing.land_position_log,
    "land_rate_feed": landing.land_rate_feed,
    "rate_listener": landing.rate_listener,
    "live_area_rates": live.live_area_rates,
    "stream_rate_updates": live.stream_rate_updates,
    "stream_count_changelog": live.stream_count_changelog,
    "stream_ingest_requests": ingest.stream_ingest_requests,
    "windowed_area_rates": live.windowed_area_rates,
    "serve_submissions": serving.serve_submissions,
}

JOBS: dict[str, Job] = {**BATCH_JOBS, **ONE_SHOT_STREAM_JOBS}

# Jobs that keep a log or table: they take its folder as a third argument, and
# a later run with the same folder continues it.
KEEPING_JOBS = {
    "publish_positions", "publish_rates", "ingest_requests", "reject_positions", "log_rejects", "current_rate_table",
    "run_rate_service",
    *ONE_SHOT_STREAM_JOBS,
}

STREAMS = {
    "rates": live.start_live_job,
    "landing": landing.start_landing,
    "ingest": ingest.start_ingest,
    "rate-feed": landing.start_rate_feed_landing,
    "listener": landing.start_rate_listener,
    "recent-rates": partial(live.start_live_job, outputs=(live.start_window_rates,)),
    "service": serving.start_service,
}
