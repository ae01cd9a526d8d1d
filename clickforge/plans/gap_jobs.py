"""Exposure-gap jobs: per impression, time since and until the k-th neighbouring
impressions of the same device, article, location or (position, vendor)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickforge import config
from clickforge.operators.gaps import exposure_gaps
from clickforge.plans.common import impressions_with_days, stacked_impressions_sql


def gaps_for(spark: SparkSession, base_dir: str, keys: Sequence[str],
             offsets: Sequence[int] = config.GAP_OFFSETS,
             bucket_ms: int = config.GAP_BUCKET_MS) -> DataFrame:
    rows = impressions_with_days(spark, base_dir)
    return exposure_gaps(rows, keys, offsets, bucket_ms)


def device_exposure_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return gaps_for(spark, base_dir, ("deviceid",))


def news_exposure_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return gaps_for(spark, base_dir, ("newsid",))


def location_exposure_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return gaps_for(spark, base_dir, ("lng_lat",))


def pos_vendor_exposure_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Few, huge and skewed groups: the time buckets split each over many tasks."""
    return gaps_for(spark, base_dir, ("pos", "device_vendor"))


def _gap_sql(keys: Sequence[str], offsets: Sequence[int] = config.GAP_OFFSETS) -> str:
    """Rank formula over the full sorted list of each group's times."""
    prefix = "_".join(keys)
    group = ", ".join(keys)
    match = " AND ".join(f"t.{k} IS NOT DISTINCT FROM l.{k}" for k in keys)
    cols = []
    for k in offsets:
        cols.append(f"CASE WHEN t.r - {k} >= 1 THEN t.ts - l.lst[t.r - {k}] END "
                    f"AS {prefix}_prev{k}_exposure_ts_gap")
        cols.append(f"CASE WHEN t.r + {k} <= l.n THEN l.lst[t.r + {k}] - t.ts END "
                    f"AS {prefix}_next{k}_exposure_ts_gap")
    return f"""WITH {stacked_impressions_sql()},
t AS (SELECT id, ts, {group}, rank() OVER (PARTITION BY {group} ORDER BY ts) AS r FROM imp),
l AS (SELECT {group}, list(ts ORDER BY ts) AS lst, count(*) AS n FROM imp GROUP BY {group})
SELECT t.id, {", ".join(cols)}
FROM t JOIN l ON {match}"""


DEVICE_EXPOSURE_GAPS_SQL = _gap_sql(("deviceid",))
NEWS_EXPOSURE_GAPS_SQL = _gap_sql(("newsid",))
LOCATION_EXPOSURE_GAPS_SQL = _gap_sql(("lng_lat",))
POS_VENDOR_EXPOSURE_GAPS_SQL = _gap_sql(("pos", "device_vendor"))
