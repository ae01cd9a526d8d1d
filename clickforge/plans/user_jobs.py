"""What the user profiles and app lists say about the user of each impression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.plans.common import stacked_impressions_sql
from clickforge.plans.report_jobs import _APPS, device_apps
from clickforge.sources import tables


def _summary(profiles: DataFrame, *keys: str) -> DataFrame:
    """(keys..., p): the profiles of a device, or of a device and account, in one struct."""
    return profiles.groupBy(*keys).agg(F.struct(
        F.count(F.lit(1)).alias("profiles"),
        F.when(F.min("gender") == F.max("gender"), F.max("gender")).alias("gender"),
        F.max("level").alias("level"), F.max(F.col("personidentification") == 1).alias("low_quality"),
        F.avg("personalscore").alias("personalscore"), F.avg("followscore").alias("followscore")).alias("p"))


def user_side_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per impression: its user's profile values and number of installed apps.

    Profiles of the impression's own account count where there are any, else all profiles
    of the device. Both are summed up before the join, so a hot device meets one row.
    """
    rows = tables.impressions(spark, base_dir).select("id", "deviceid", "guid")
    profiles = tables.read_table(spark, base_dir, "user_profiles").distinct()
    own = _summary(profiles.where(F.col("guid").isNotNull()), "deviceid", "guid").withColumnRenamed("p", "own")
    device = _summary(profiles, "deviceid")
    apps = device_apps(spark, base_dir).groupBy("deviceid").agg(F.count(F.lit(1)).alias("apps"))
    about = device.join(apps, "deviceid", "full")
    used = rows.join(own, ["deviceid", "guid"], "left").join(about, "deviceid", "left").select(
        "id", F.coalesce("own", "p").alias("p"), F.coalesce("apps", F.lit(0)).cast("long").alias("apps"))
    return used.select("id", F.coalesce("p.profiles", F.lit(0)).cast("long").alias("profiles"), "p.gender", "p.level",
                       "p.low_quality", "p.personalscore", "p.followscore", "apps")


USER_SIDE_FEATURES_SQL = f"""WITH {stacked_impressions_sql()},
p AS (SELECT DISTINCT * FROM user_profiles),
own AS (SELECT DISTINCT deviceid, guid, 1 AS has FROM p WHERE guid IS NOT NULL),
i AS (SELECT imp.id, imp.deviceid, imp.guid, own.has FROM imp
      LEFT JOIN own ON imp.deviceid = own.deviceid AND imp.guid = own.guid),
a AS (SELECT deviceid, count(*) AS apps FROM {_APPS} GROUP BY deviceid)
SELECT i.id, count(p.deviceid) AS profiles, CASE WHEN min(gender) = max(gender) THEN max(gender) END AS gender,
       max(level) AS level, max(personidentification) = 1 AS low_quality, avg(personalscore) AS personalscore,
       avg(followscore) AS followscore, coalesce(any_value(a.apps), 0) AS apps
FROM i LEFT JOIN p ON i.deviceid = p.deviceid AND (i.has IS NULL OR i.guid = p.guid)
LEFT JOIN a ON i.deviceid = a.deviceid GROUP BY i.id"""
