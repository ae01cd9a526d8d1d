"""Streaming ingest, click log, running daily device counts and previous-day history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge import config
from clickforge.functions.keys import group_key
from clickforge.operators.clicks import CLICK_LOG_COLUMNS, click_log
from clickforge.operators.encoding import ENTRY_BYTES, copied_if_small
from clickforge.operators.history import prev_day_features_from_daily
from clickforge.session import new_work_dir
from clickforge.sources import schemas, tables
from clickforge.sources.ingest import checked_rows
from clickforge.streaming.microbatch import file_stream, read_committed, run_to_end, write_batch

INGESTED_SCHEMA = T.StructType(
    [f for f in schemas.TRAIN_IMPRESSIONS.fields[:1]]
    + [T.StructField("split", T.StringType())]
    + list(schemas.TRAIN_IMPRESSIONS.fields[1:])
    + [T.StructField("day", T.DateType()), T.StructField("hour", T.IntegerType()),
       T.StructField("minute", T.IntegerType())])
QUARANTINE_SCHEMA = T.StructType(
    [INGESTED_SCHEMA[c] for c in schemas.STACKED_COLUMNS] + [T.StructField("reason", T.StringType())])


def _stream_rows(spark: SparkSession, base_dir: str, name: str, split: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    schema = schemas.SCHEMAS[name]
    stream = file_stream(spark, tables.table_path(base_dir, name), schema, max_files_per_trigger)
    return stream.withColumn("split", F.lit(split))


def new_rows_of_batch(batch: DataFrame, accepted_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Split one micro-batch into (new accepted rows, quarantined rows).

    Accepted rows are those whose id is new, once each; an id already committed with
    different content is quarantined. The same rules as the batch ingest decide the rest.
    """
    spark = batch.sparkSession
    stacked = batch.select(*[F.col(c) if c in batch.columns else F.lit(None).alias(c)
                             for c in schemas.STACKED_COLUMNS])
    stacked = stacked.select(*[F.col(c).cast(INGESTED_SCHEMA[c].dataType) for c in schemas.STACKED_COLUMNS])
    return checked_rows(stacked, read_committed(spark, accepted_dir, INGESTED_SCHEMA, before_batch=batch_id))


def _ingest_handler(out_dir: str, extra=None):
    accepted_dir = os.path.join(out_dir, "impressions")
    quarantine_dir = os.path.join(out_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh, quarantined = new_rows_of_batch(batch, accepted_dir, batch_id)
        if extra is not None:
            extra(fresh, batch_id)
        write_batch(quarantined, quarantine_dir, batch_id)
        # The accepted rows are written last: they are the state later batches read.
        write_batch(fresh, accepted_dir, batch_id)
    return handle


def _run(spark, base_dir, out_dir, name, logs, extra=None, max_files_per_trigger=None) -> str:
    target = out_dir or new_work_dir(spark, name)
    streams = [_stream_rows(spark, base_dir, table, split, max_files_per_trigger) for table, split in logs]
    stream = streams[0]
    for s in streams[1:]:
        stream = stream.unionByName(s, allowMissingColumns=True)
    run_to_end(stream, _ingest_handler(target, extra), os.path.join(target, "_checkpoint"))
    return target


def streaming_impression_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Train impressions ingested as a stream; returns the accepted table.

    A row may be accepted before another one with its id is rejected. Such ids leave the
    table here, as they do in the batch ingest.
    """
    target = _run(spark, base_dir, out_dir, "stream_ingest", [("train_impressions", "train")],
                  max_files_per_trigger=max_files_per_trigger)
    rejected = read_committed(spark, os.path.join(target, "quarantine"), QUARANTINE_SCHEMA).select("id").distinct()
    return read_committed(spark, os.path.join(target, "impressions"), INGESTED_SCHEMA).join(
        copied_if_small(rejected, rejected.count() * ENTRY_BYTES), "id", "left_anti")


CLICK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("ts", T.LongType()),
    T.StructField("timestamp", T.LongType()), T.StructField("delay_ms", T.LongType()),
    T.StructField("click_day", T.DateType()), T.StructField("deviceid", T.StringType()),
    T.StructField("newsid", T.StringType()), T.StructField("pos", T.IntegerType()),
    T.StructField("app_version", T.StringType()), T.StructField("device_vendor", T.StringType()),
    T.StructField("netmodel", T.StringType()), T.StructField("osversion", T.StringType()),
    T.StructField("device_version", T.StringType()), T.StructField("lng", T.DoubleType()),
    T.StructField("lat", T.DoubleType())])


def streaming_click_log(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The click log maintained from the labelled stream; a late click lands on its day."""
    target = out_dir or new_work_dir(spark, "stream_clicks")
    clicks_dir = os.path.join(target, "clicks")

    def extra(fresh: DataFrame, batch_id: int) -> None:
        write_batch(click_log(fresh.where(F.col("split") == "train")).select(*CLICK_LOG_COLUMNS),
                    clicks_dir, batch_id)

    _run(spark, base_dir, target, "stream_clicks", [("train_impressions", "train")], extra,
         max_files_per_trigger)
    return read_committed(spark, clicks_dir, CLICK_SCHEMA)


COUNTS_SCHEMA = T.StructType([T.StructField("deviceid", T.StringType()),
                              T.StructField("day", T.DateType()),
                              T.StructField("impressions", T.LongType()),
                              T.StructField("clicked", T.LongType())])


def streaming_daily_device_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (device, day) impression and click counts, kept as per-batch partial sums."""
    target = out_dir or new_work_dir(spark, "stream_device_counts")
    partial_dir = os.path.join(target, "partials")

    def extra(fresh: DataFrame, batch_id: int) -> None:
        part = fresh.groupBy("deviceid", "day").agg(
            F.count(F.lit(1)).alias("impressions"),
            F.sum((F.col("target") == 1).cast("long")).alias("clicked"))
        write_batch(part, partial_dir, batch_id)

    _run(spark, base_dir, target, "stream_device_counts", [("train_impressions", "train")], extra,
         max_files_per_trigger)
    partials = read_committed(spark, partial_dir, COUNTS_SCHEMA)
    return partials.groupBy("deviceid", "day").agg(F.sum("impressions").cast("long").alias("impressions"),
                                                   F.sum("clicked").cast("long").alias("clicked"))


DAILY_SCHEMA = T.StructType([T.StructField("deviceid", T.StringType()),
                             T.StructField("day", T.DateType()),
                             T.StructField("impressions", T.LongType()),
                             T.StructField("clicks", T.LongType())])


def streaming_prev_day_history(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Device history features from both logs read as streams.

    Each micro-batch adds its impressions per (device, day) and its clicks per (device,
    click day) to per-batch partial tables; the features are then a join of the ingested
    impressions with the summed partials, equal to the batch job's result.
    """
    target = out_dir or new_work_dir(spark, "stream_history")
    partial_dir = os.path.join(target, "daily")

    def extra(fresh: DataFrame, batch_id: int) -> None:
        imps = fresh.select("deviceid", "day", F.lit(1).alias("i"), F.lit(0).alias("c"))
        clk = click_log(fresh.where(F.col("split") == "train")).select(
            "deviceid", F.col("click_day").alias("day"), F.lit(0).alias("i"), F.lit(1).alias("c"))
        part = imps.unionByName(clk).groupBy("deviceid", "day").agg(
            F.sum("i").cast("long").alias("impressions"), F.sum("c").cast("long").alias("clicks"))
        write_batch(part, partial_dir, batch_id)

    _run(spark, base_dir, target, "stream_history",
         [("train_impressions", "train"), ("test_impressions", "test")], extra, max_files_per_trigger)
    rows = read_committed(spark, os.path.join(target, "impressions"), INGESTED_SCHEMA)
    daily = (read_committed(spark, partial_dir, DAILY_SCHEMA)
             .groupBy(group_key(["deviceid"]).alias("gk"), "day")
             .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    feats = prev_day_features_from_daily(rows, daily, ("deviceid",), config.FIRST_DAY)
    return feats.select("id", "deviceid_prev_day_click_count", "deviceid_prev_day_count",
                        "deviceid_prev_day_ctr")
