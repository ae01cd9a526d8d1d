"""Business reports over the labelled log: daily and positional click rates, article
popularity, device activity, user segments, installed apps and hot keys.

Reports that combine impressions with profiles or app lists aggregate the impressions per
device first and join at the device level, so the hot device never meets a join key
holding millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge import config
from clickforge.functions.apps import app_ids
from clickforge.functions.stats import ratio
from clickforge.functions.timefn import local_hour
from clickforge.operators.clicks import CLICK_LOG_COLUMNS, click_log
from clickforge.operators.quantiles import nearest_rank_quantiles
from clickforge.plans.common import (SQL_CLICK_DAY, SQL_LOCAL_DAY, stacked_impressions_sql,
                                     train_with_days)
from clickforge.plans.common import clicks as log_of_clicks
from clickforge.sources import tables

def clicked() -> "F.Column":
    return (F.col("target") == 1).cast("long")


def _train_days(spark, base_dir):
    return train_with_days(spark, base_dir)


def click_log_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_of_clicks(spark, base_dir).select(*CLICK_LOG_COLUMNS)


def daily_ctr_report(spark: SparkSession, base_dir: str) -> DataFrame:
    train = _train_days(spark, base_dir)
    imps = train.select("day", F.lit(1).alias("i"), clicked().alias("c"), F.lit(0).alias("d"))
    clk = click_log(train).select(F.col("click_day").alias("day"), F.lit(0).alias("i"),
                                  F.lit(0).cast("long").alias("c"), F.lit(1).alias("d"))
    daily = imps.unionByName(clk).groupBy("day").agg(
        F.sum("i").cast("long").alias("impressions"), F.sum("c").cast("long").alias("clicked"),
        F.sum("d").cast("long").alias("clicks_dated"))
    return daily.select("day", "impressions", "clicked",
                        ratio(F.col("clicked"), F.col("impressions")).alias("ctr"), "clicks_dated")


def _ctr_and_share(train: DataFrame, key: str) -> DataFrame:
    per_key = train.groupBy(key).agg(F.count(F.lit(1)).alias("impressions"),
                                     F.sum(clicked()).cast("long").alias("clicked"))
    total = train.agg(F.count(F.lit(1)).alias("__total"))
    return per_key.crossJoin(F.broadcast(total)).select(
        key, "impressions", "clicked", ratio(F.col("clicked"), F.col("impressions")).alias("ctr"),
        ratio(F.col("impressions"), F.col("__total")).alias("share"))


def position_ctr_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ctr_and_share(tables.train_rows(spark, base_dir), "pos")


def device_hourly_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click rate and share of impressions by local hour, all labelled days together."""
    return _ctr_and_share(tables.train_rows(spark, base_dir).withColumn("hour", local_hour("ts")), "hour")


def news_daily_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    train = _train_days(spark, base_dir)
    out = train.groupBy("newsid", "day").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct("deviceid").alias("devices"),
        F.sum(clicked()).cast("long").alias("clicked"))
    return out.withColumn("ctr", ratio(F.col("clicked"), F.col("impressions")))


def device_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (deviceid, app_id) over all app-list rows."""
    apps = tables.read_table(spark, base_dir, "app_lists")
    return apps.select("deviceid", F.explode(app_ids("applist")).alias("app_id")).distinct()


def device_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    train = tables.train_rows(spark, base_dir)
    per_dev = train.groupBy("deviceid").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum(clicked()).cast("long").alias("clicked"),
        F.count_distinct("newsid").alias("news"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    profiles = tables.read_table(spark, base_dir, "user_profiles").select("deviceid").distinct() \
        .withColumn("has_profile", F.lit(True))
    apps = device_apps(spark, base_dir).groupBy("deviceid").agg(F.count(F.lit(1)).alias("apps"))
    out = per_dev.join(profiles, "deviceid", "left").join(apps, "deviceid", "left")
    return out.select("deviceid", "impressions", "clicked",
                      ratio(F.col("clicked"), F.col("impressions")).alias("ctr"), "news",
                      "first_ts", "last_ts", F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
                      F.coalesce("apps", F.lit(0)).cast("long").alias("apps"))


def _per_device(train: DataFrame, *extra: str) -> DataFrame:
    return train.groupBy("deviceid", *extra).agg(F.count(F.lit(1)).alias("impressions"),
                                                 F.sum(clicked()).cast("long").alias("clicked"))


def user_level_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    train = tables.train_rows(spark, base_dir)
    levels = tables.read_table(spark, base_dir, "user_profiles").groupBy("deviceid") \
        .agg(F.max("level").alias("level"))
    per_dev = _per_device(train).join(levels, "deviceid", "left")
    out = per_dev.groupBy("level").agg(F.count(F.lit(1)).alias("devices"),
                                       F.sum("impressions").cast("long").alias("impressions"),
                                       F.sum("clicked").cast("long").alias("clicked"))
    return out.withColumn("ctr", ratio(F.col("clicked"), F.col("impressions")))


def low_quality_traffic_share(spark: SparkSession, base_dir: str) -> DataFrame:
    train = _train_days(spark, base_dir)
    flags = tables.read_table(spark, base_dir, "user_profiles").groupBy("deviceid").agg(
        F.max((F.col("personidentification") == 1).cast("int")).alias("__flag"))
    per = _per_device(train, "day").join(flags, "deviceid", "left")
    flagged = F.coalesce(F.col("__flag"), F.lit(0)) == 1
    out = per.groupBy("day").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum(F.when(flagged, F.col("impressions")).otherwise(0)).cast("long").alias("flagged_impressions"),
        F.sum(F.when(flagged, F.col("clicked")).otherwise(0)).alias("__fc"),
        F.sum(F.when(~flagged, F.col("impressions")).otherwise(0)).alias("__oi"),
        F.sum(F.when(~flagged, F.col("clicked")).otherwise(0)).alias("__oc"))
    return out.select("day", "impressions", "flagged_impressions",
                      ratio(F.col("flagged_impressions"), F.col("impressions")).alias("flagged_share"),
                      ratio(F.col("__fc"), F.col("flagged_impressions")).alias("flagged_ctr"),
                      ratio(F.col("__oc"), F.col("__oi")).alias("other_ctr"))


def app_install_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    per_dev = _per_device(tables.train_rows(spark, base_dir))
    joined = device_apps(spark, base_dir).join(per_dev, "deviceid")
    out = joined.groupBy("app_id").agg(F.count(F.lit(1)).alias("devices"),
                                       F.sum("impressions").cast("long").alias("impressions"),
                                       F.sum("clicked").cast("long").alias("clicked"))
    return out.withColumn("ctr", ratio(F.col("clicked"), F.col("impressions")))


def _top(counts: DataFrame, order, n: int) -> DataFrame:
    # orderBy + limit plans as a distributed top-k; the numbering runs on n rows only.
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_devices_by_impressions(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    rows = tables.impressions(spark, base_dir)
    counts = rows.groupBy("deviceid").agg(F.count(F.lit(1)).alias("impressions"))
    total = rows.agg(F.count(F.lit(1)).alias("__total"))
    top = _top(counts, [F.desc("impressions"), F.asc("deviceid")], n)
    return top.crossJoin(F.broadcast(total)).select(
        "rank", "deviceid", "impressions", ratio(F.col("impressions"), F.col("__total")).alias("share"))


def top_news_by_clicks(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    train = tables.train_rows(spark, base_dir)
    counts = train.groupBy("newsid").agg(F.sum(clicked()).cast("long").alias("clicked"),
                                         F.count(F.lit(1)).alias("impressions"))
    top = _top(counts, [F.desc("clicked"), F.asc("newsid")], n)
    return top.select("rank", "newsid", "clicked", "impressions",
                      ratio(F.col("clicked"), F.col("impressions")).alias("ctr"))


def train_test_device_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    train_dev = tables.read_table(spark, base_dir, "train_impressions").select("deviceid") \
        .distinct().withColumn("in_train", F.lit(True))
    test_dev = tables.test_rows(spark, base_dir).groupBy("deviceid").agg(
        F.count(F.lit(1)).alias("test_rows"))
    both = train_dev.join(test_dev, "deviceid", "full")
    group = (F.when(F.col("in_train").isNull(), "test_only")
             .when(F.col("test_rows").isNull(), "train_only").otherwise("both"))
    out = both.groupBy(group.alias("group_name")).agg(
        F.count(F.lit(1)).alias("devices"),
        F.coalesce(F.sum("test_rows"), F.lit(0)).cast("long").alias("test_impressions"))
    names = train_dev.sparkSession.createDataFrame(
        [("train_only",), ("test_only",), ("both",)], "group_name string")
    return names.join(out, "group_name", "left").select(
        "group_name", F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
        F.coalesce("test_impressions", F.lit(0)).cast("long").alias("test_impressions"))


def temporal_holdout_split(spark: SparkSession, base_dir: str,
                           valid_day=config.VALIDATION_DAY) -> DataFrame:
    train = _train_days(spark, base_dir)
    return train.select("id", "day", F.when(F.col("day") == F.lit(valid_day), "valid")
                        .otherwise("fit").alias("part"))


def click_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    q = nearest_rank_quantiles(log_of_clicks(spark, base_dir), "click_day", "delay_ms", (50, 90, 99))
    return q.select("click_day", F.col("n").cast("long").alias("clicks"), "p50", "p90", "p99")


_T = "(SELECT DISTINCT * FROM train_impressions)"
_TD = ("(SELECT *, CASE WHEN " + SQL_LOCAL_DAY.format(c="ts") + " = DATE '2025-03-07' THEN DATE '2025-03-08' "
       "ELSE " + SQL_LOCAL_DAY.format(c="ts") + " END AS day FROM (SELECT DISTINCT * FROM train_impressions))")
_CLK = (f"(SELECT *, \"timestamp\" - ts AS delay_ms, {SQL_CLICK_DAY} AS click_day FROM {_T} "
        "WHERE target = 1 AND \"timestamp\" IS NOT NULL AND \"timestamp\" >= ts)")

CLICK_LOG_BUILD_SQL = f"SELECT {', '.join(CLICK_LOG_COLUMNS).replace('timestamp', chr(34) + 'timestamp' + chr(34))} FROM {_CLK}"

DAILY_CTR_REPORT_SQL = f"""
WITH a AS (SELECT day, count(*) AS impressions, sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS clicked
           FROM {_TD} GROUP BY day),
b AS (SELECT click_day AS day, count(*) AS clicks_dated FROM {_CLK} GROUP BY click_day)
SELECT coalesce(a.day, b.day) AS day, CAST(coalesce(impressions, 0) AS BIGINT) AS impressions,
       CAST(coalesce(clicked, 0) AS BIGINT) AS clicked,
       CASE WHEN coalesce(impressions, 0) > 0 THEN clicked / impressions END AS ctr,
       CAST(coalesce(clicks_dated, 0) AS BIGINT) AS clicks_dated
FROM a FULL JOIN b ON a.day = b.day"""

POSITION_CTR_REPORT_SQL = f"""
SELECT pos, count(*) AS impressions, CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicked,
       sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) / count(*) AS ctr,
       count(*) / sum(count(*)) OVER () AS share
FROM {_T} GROUP BY pos"""

DEVICE_HOURLY_CTR_SQL = f"""
SELECT CAST(floor(((ts + 28800000) % 86400000) / 3600000) AS INTEGER) AS hour, count(*) AS impressions,
       CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicked,
       sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) / count(*) AS ctr,
       count(*) / sum(count(*)) OVER () AS share
FROM {_T} GROUP BY hour"""

NEWS_DAILY_POPULARITY_SQL = f"""
SELECT newsid, day, count(*) AS impressions, count(DISTINCT deviceid) AS devices,
       CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicked,
       sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) / count(*) AS ctr
FROM {_TD} GROUP BY newsid, day"""

_APPS = ("(SELECT DISTINCT deviceid, CAST(x AS BIGINT) AS app_id FROM (SELECT deviceid, "
         "unnest(list_filter(regexp_extract_all(coalesce(applist, ''), '[0-9]+(\\.[0-9]+)?'), "
         "lambda s: NOT contains(s, '.'))) AS x FROM app_lists))")

DEVICE_ACTIVITY_SUMMARY_SQL = f"""
WITH d AS (SELECT deviceid, count(*) AS impressions,
                  CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicked,
                  count(DISTINCT newsid) AS news, min(ts) AS first_ts, max(ts) AS last_ts
           FROM {_T} GROUP BY deviceid),
a AS (SELECT deviceid, count(*) AS apps FROM {_APPS} GROUP BY deviceid)
SELECT d.deviceid, impressions, clicked, clicked / impressions AS ctr, news, first_ts, last_ts,
       d.deviceid IN (SELECT deviceid FROM user_profiles) AS has_profile,
       CAST(coalesce(a.apps, 0) AS BIGINT) AS apps
FROM d LEFT JOIN a ON d.deviceid = a.deviceid"""

USER_LEVEL_CTR_SQL = f"""
WITH l AS (SELECT deviceid, max(level) AS level FROM user_profiles GROUP BY deviceid)
SELECT l.level, count(DISTINCT t.deviceid) AS devices, count(*) AS impressions,
       CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicked,
       sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) / count(*) AS ctr
FROM {_T} t LEFT JOIN l ON t.deviceid = l.deviceid GROUP BY l.level"""

LOW_QUALITY_TRAFFIC_SHARE_SQL = f"""
WITH f AS (SELECT DISTINCT deviceid FROM user_profiles WHERE personidentification = 1),
t AS (SELECT t.*, t.deviceid IN (SELECT deviceid FROM f) AS flagged FROM {_TD} t)
SELECT day, count(*) AS impressions, CAST(sum(CASE WHEN flagged THEN 1 ELSE 0 END) AS BIGINT) AS flagged_impressions,
       sum(CASE WHEN flagged THEN 1 ELSE 0 END) / count(*) AS flagged_share,
       avg(CASE WHEN flagged THEN CAST(target = 1 AS INTEGER) END) AS flagged_ctr,
       avg(CASE WHEN NOT flagged THEN CAST(target = 1 AS INTEGER) END) AS other_ctr
FROM t GROUP BY day"""

APP_INSTALL_CTR_SQL = f"""
SELECT a.app_id, count(DISTINCT a.deviceid) AS devices, count(*) AS impressions,
       CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicked,
       sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) / count(*) AS ctr
FROM {_APPS} a JOIN {_T} t ON a.deviceid = t.deviceid GROUP BY a.app_id"""

TOP_DEVICES_BY_IMPRESSIONS_SQL = f"""
WITH {stacked_impressions_sql()},
c AS (SELECT deviceid, count(*) AS impressions FROM imp GROUP BY deviceid)
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, deviceid) AS INTEGER) AS rank, deviceid,
       impressions, impressions / (SELECT count(*) FROM imp) AS share
FROM c ORDER BY impressions DESC, deviceid LIMIT 20"""

TOP_NEWS_BY_CLICKS_SQL = f"""
WITH c AS (SELECT newsid, CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicked,
                  count(*) AS impressions FROM {_T} GROUP BY newsid)
SELECT CAST(row_number() OVER (ORDER BY clicked DESC, newsid) AS INTEGER) AS rank, newsid, clicked,
       impressions, clicked / impressions AS ctr
FROM c ORDER BY clicked DESC, newsid LIMIT 20"""

TRAIN_TEST_DEVICE_OVERLAP_SQL = """
WITH tr AS (SELECT DISTINCT deviceid FROM train_impressions),
te AS (SELECT deviceid, count(*) AS n FROM test_impressions GROUP BY deviceid),
j AS (SELECT CASE WHEN tr.deviceid IS NULL THEN 'test_only' WHEN te.deviceid IS NULL THEN 'train_only'
                  ELSE 'both' END AS g, coalesce(te.n, 0) AS n
      FROM tr FULL JOIN te ON tr.deviceid = te.deviceid),
names AS (SELECT * FROM (VALUES ('train_only'), ('test_only'), ('both')) v(group_name))
SELECT group_name, CAST(count(j.g) AS BIGINT) AS devices, CAST(coalesce(sum(j.n), 0) AS BIGINT) AS test_impressions
FROM names LEFT JOIN j ON names.group_name = j.g GROUP BY group_name"""

TEMPORAL_HOLDOUT_SPLIT_SQL = f"""
SELECT id, day, CASE WHEN day = DATE '2025-03-10' THEN 'valid' ELSE 'fit' END AS part FROM {_TD}"""

CLICK_DELAY_QUANTILES_SQL = f"""
WITH c AS (SELECT click_day, delay_ms FROM {_CLK}),
r AS (SELECT click_day, delay_ms, count(*) OVER (PARTITION BY click_day) AS n,
             row_number() OVER (PARTITION BY click_day ORDER BY delay_ms) AS k FROM c)
SELECT click_day, max(n) AS clicks,
       min(CASE WHEN k * 100 >= n * 50 THEN delay_ms END) AS p50,
       min(CASE WHEN k * 100 >= n * 90 THEN delay_ms END) AS p90,
       min(CASE WHEN k * 100 >= n * 99 THEN delay_ms END) AS p99
FROM r GROUP BY click_day"""
