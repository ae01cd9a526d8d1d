"""Shared inputs of the jobs: the deduplicated impression table with days and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.keys import with_location
from clickforge.operators.clicks import click_log, train_day, with_time_parts
from clickforge.session import stored_copy
from clickforge.sources import tables


def impressions_with_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both logs, one row per impression, with split, day, hour, minute and lng_lat."""
    rows = tables.impressions(spark, base_dir)
    return with_location(with_time_parts(rows))


def train_with_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled impressions, one row per id, with their (folded) day."""
    return tables.train_rows(spark, base_dir).withColumn("day", train_day())


def clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click log. Repeats are exact copies, so unclicked rows leave at the scan already."""
    return tables.dedupe_by_id(click_log(tables.train_rows(spark, base_dir, dedupe=False)))


def materialise(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once under the checkpoint folder and read it back.

    Used where one deduplicated input feeds several branches of a plan: each branch
    would otherwise scan the logs and repeat the deduplication shuffle.
    """
    return stored_copy(frame, "rows")


def narrow_impressions(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The deduplicated, stacked impressions with only ``columns``, materialised."""
    rows = impressions_with_days(spark, base_dir)
    return materialise(rows.select(*dict.fromkeys(columns)))


def clicks_of(rows: DataFrame) -> DataFrame:
    """The click log of a stacked impression table (its train rows)."""
    return click_log(rows.where(F.col("split") == "train"))


def stacked_impressions_sql() -> str:
    """Common SQL prefix: both logs stacked, an exact repeat counted once, with day."""
    return f"""impressions AS (
  SELECT id, 'train' AS split, target, "timestamp", ts, deviceid, newsid, guid, pos,
         app_version, device_vendor, netmodel, osversion, device_version, lng, lat
  FROM (SELECT DISTINCT * FROM train_impressions)
  UNION ALL
  SELECT id, 'test', CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), ts, deviceid, newsid, guid,
         pos, app_version, device_vendor, netmodel, osversion, device_version, lng, lat
  FROM test_impressions
), imp AS (
  SELECT *,
    CASE WHEN split = 'train' AND {SQL_LOCAL_DAY.format(c='ts')} = DATE '2025-03-07' THEN DATE '2025-03-08'
         WHEN split = 'test' AND {SQL_LOCAL_DAY.format(c='ts')} = DATE '2025-03-10' THEN DATE '2025-03-11'
         ELSE {SQL_LOCAL_DAY.format(c='ts')} END AS day,
    CASE WHEN lng IS NOT NULL AND lat IS NOT NULL THEN {{'lng': lng, 'lat': lat}} END AS lng_lat
  FROM impressions
)"""


# Local date at UTC+08:00 of an epoch-ms column, in SQL.
SQL_LOCAL_DAY = "(DATE '1970-01-01' + CAST(floor(({c} + 28800000) / 86400000) AS INTEGER))"
SQL_CLICK_DAY = ("CASE WHEN " + SQL_LOCAL_DAY.format(c='"timestamp"') + " = DATE '2025-03-07' "
                 "THEN DATE '2025-03-08' ELSE " + SQL_LOCAL_DAY.format(c='"timestamp"') + " END")
