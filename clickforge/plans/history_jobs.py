"""Previous-day history jobs and the entry query that combines history with gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge import config
from clickforge.operators.gaps import exposure_gaps
from clickforge.operators.history import prev_day_features
from clickforge.plans.common import (SQL_CLICK_DAY, clicks_of, narrow_impressions,
                                     stacked_impressions_sql)

_HISTORY_INPUT = ("id", "split", "day", "ts", "timestamp", "target", "deviceid", "pos")


def history_for(spark: SparkSession, base_dir: str, keys: Sequence[str]) -> DataFrame:
    rows = narrow_impressions(spark, base_dir, *_HISTORY_INPUT, *keys)
    feats = prev_day_features(rows, clicks_of(rows), keys, config.FIRST_DAY)
    prefix = "_".join(keys)
    return feats.select("id", f"{prefix}_prev_day_click_count", f"{prefix}_prev_day_count",
                        f"{prefix}_prev_day_ctr")


def device_prev_day_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_for(spark, base_dir, ("deviceid",))


def pos_device_prev_day_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_for(spark, base_dir, ("pos", "deviceid"))


def device_ctr_and_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each impression: the device's smoothed click rate yesterday and the time since
    its last and until its next impression."""
    rows = narrow_impressions(spark, base_dir, *_HISTORY_INPUT)
    hist = prev_day_features(rows, clicks_of(rows), ("deviceid",), config.FIRST_DAY)
    gaps = exposure_gaps(hist, ("deviceid",), offsets=(1,),
                         carry=("id", "deviceid_prev_day_ctr"))
    return gaps.select("id", "deviceid_prev_day_ctr", "deviceid_prev1_exposure_ts_gap",
                       "deviceid_next1_exposure_ts_gap")


def _history_sql(keys: Sequence[str]) -> str:
    prefix = "_".join(keys)
    group = ", ".join(keys)
    match = " AND ".join(f"i.{k} IS NOT DISTINCT FROM p.{k}" for k in keys)
    return f"""WITH {stacked_impressions_sql()},
clk AS (SELECT {group}, {SQL_CLICK_DAY} AS day FROM (SELECT DISTINCT * FROM train_impressions)
        WHERE target = 1 AND "timestamp" IS NOT NULL AND "timestamp" >= ts),
di AS (SELECT {group}, day + 1 AS day, count(*) AS n FROM imp GROUP BY ALL),
dc AS (SELECT {group}, day + 1 AS day, count(*) AS n FROM clk GROUP BY ALL),
f AS (
  SELECT i.id, i.day,
    CASE WHEN i.day = DATE '2025-03-08' THEN NULL ELSE coalesce(
      (SELECT p.n FROM dc p WHERE {match} AND p.day = i.day), 0) END AS clicks,
    CASE WHEN i.day = DATE '2025-03-08' THEN NULL ELSE coalesce(
      (SELECT p.n FROM di p WHERE {match} AND p.day = i.day), 0) END AS imps
  FROM imp i)
SELECT id, CAST(clicks AS BIGINT) AS {prefix}_prev_day_click_count,
       CAST(imps AS BIGINT) AS {prefix}_prev_day_count,
       CASE WHEN imps + avg(imps) OVER () <> 0 THEN clicks / (imps + avg(imps) OVER ()) END
         AS {prefix}_prev_day_ctr
FROM f"""


DEVICE_PREV_DAY_HISTORY_SQL = _history_sql(("deviceid",))
POS_DEVICE_PREV_DAY_HISTORY_SQL = _history_sql(("pos", "deviceid"))

DEVICE_CTR_AND_GAPS_SQL = f"""WITH h AS ({DEVICE_PREV_DAY_HISTORY_SQL}),
g AS (WITH {stacked_impressions_sql()},
  t AS (SELECT id, ts, deviceid, rank() OVER (PARTITION BY deviceid ORDER BY ts) AS r FROM imp),
  l AS (SELECT deviceid, list(ts ORDER BY ts) AS lst, count(*) AS n FROM imp GROUP BY deviceid)
  SELECT t.id, CASE WHEN t.r > 1 THEN t.ts - l.lst[t.r - 1] END AS prev1,
         CASE WHEN t.r + 1 <= l.n THEN l.lst[t.r + 1] - t.ts END AS next1
  FROM t JOIN l ON t.deviceid IS NOT DISTINCT FROM l.deviceid)
SELECT h.id, h.deviceid_prev_day_ctr, g.prev1 AS deviceid_prev1_exposure_ts_gap,
       g.next1 AS deviceid_next1_exposure_ts_gap
FROM h JOIN g USING (id)"""
