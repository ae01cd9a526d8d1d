"""Declared schemas of the five inputs. Readers never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

TRAIN_IMPRESSIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),      # click time, epoch ms
    T.StructField("ts", T.LongType()),             # impression time, epoch ms
    T.StructField("deviceid", T.StringType()),
    T.StructField("newsid", T.StringType()),
    T.StructField("guid", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("device_vendor", T.StringType()),
    T.StructField("netmodel", T.StringType()),
    T.StructField("osversion", T.StringType()),
    T.StructField("device_version", T.StringType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

TEST_IMPRESSIONS = T.StructType(
    [f for f in TRAIN_IMPRESSIONS.fields if f.name not in ("target", "timestamp")])

SUBMISSION_TEMPLATE = T.StructType([T.StructField("id", T.LongType())])

USER_PROFILES = T.StructType([
    T.StructField("deviceid", T.StringType()),
    T.StructField("guid", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("personalscore", T.DoubleType()),
    T.StructField("followscore", T.DoubleType()),
    T.StructField("personidentification", T.IntegerType()),
    T.StructField("level", T.IntegerType()),
])

APP_LISTS = T.StructType([
    T.StructField("deviceid", T.StringType()),
    T.StructField("applist", T.StringType()),
])

SCHEMAS = {
    "train_impressions": TRAIN_IMPRESSIONS,
    "test_impressions": TEST_IMPRESSIONS,
    "submission_template": SUBMISSION_TEMPLATE,
    "user_profiles": USER_PROFILES,
    "app_lists": APP_LISTS,
}

# Columns of the stacked impression table, in order.
STACKED_COLUMNS = ("id", "split", "target", "timestamp", "ts", "deviceid", "newsid", "guid",
                   "pos", "app_version", "device_vendor", "netmodel", "osversion",
                   "device_version", "lng", "lat")
RAW_KEY_COLUMNS = ("deviceid", "newsid", "pos", "app_version", "device_vendor", "netmodel",
                   "osversion", "device_version", "lng", "lat")
