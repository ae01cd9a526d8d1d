"""Streaming jobs as (spark, base_dir) entry points, with the SQL of their final state."""

from __future__ import annotations

from clickforge.plans.gap_jobs import DEVICE_EXPOSURE_GAPS_SQL
from clickforge.plans.history_jobs import DEVICE_PREV_DAY_HISTORY_SQL
from clickforge.plans.ingest_jobs import IMPRESSION_INGEST_SQL
from clickforge.plans.report_jobs import CLICK_LOG_BUILD_SQL, _TD
from clickforge.streaming.gaps import PREV_GAPS, streaming_device_prev_gaps
from clickforge.streaming.jobs import (streaming_click_log, streaming_daily_device_counts,
                                       streaming_impression_ingest, streaming_prev_day_history)

__all__ = ["streaming_click_log", "streaming_daily_device_counts", "streaming_device_prev_gaps",
           "streaming_impression_ingest", "streaming_prev_day_history"]

STREAMING_IMPRESSION_INGEST_SQL = f"SELECT * FROM ({IMPRESSION_INGEST_SQL}) WHERE split = 'train'"
STREAMING_CLICK_LOG_SQL = CLICK_LOG_BUILD_SQL
STREAMING_PREV_DAY_HISTORY_SQL = DEVICE_PREV_DAY_HISTORY_SQL
STREAMING_DEVICE_PREV_GAPS_SQL = f"SELECT id, {', '.join(PREV_GAPS)} FROM ({DEVICE_EXPOSURE_GAPS_SQL})"
STREAMING_DAILY_DEVICE_COUNTS_SQL = f"""
SELECT deviceid, day, count(*) AS impressions, CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicked
FROM {_TD} GROUP BY deviceid, day"""
