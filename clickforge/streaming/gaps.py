"""Gaps to a device's previous impressions, kept up to date while both logs arrive.

Each micro-batch adds its new impressions to a table of times, stored by day, and writes the
gaps that are new or have changed. An impression can only change gaps of its own device and
of later times, so a batch looks at the devices that it holds and at the days from its
earliest one on. Of older days it needs ten times a device, read from two columns.
Gaps come from the operator of the batch job, which splits busy devices over tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge import config
from clickforge.functions.keys import group_key
from clickforge.functions.timefn import local_date
from clickforge.operators.encoding import ENTRY_BYTES, copied_if_small
from clickforge.operators.gaps import exposure_gaps
from clickforge.session import new_work_dir, stored_copy
from clickforge.sources import schemas, tables
from clickforge.streaming.microbatch import file_stream, read_committed, read_latest, run_to_end, write_batch

PREV_GAPS = [f"deviceid_prev{k}_exposure_ts_gap" for k in config.GAP_OFFSETS]
GAPS_SCHEMA = T.StructType([T.StructField("id", T.LongType()), *[T.StructField(c, T.LongType()) for c in PREV_GAPS]])
TIMES_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("deviceid", T.StringType()),
                             T.StructField("ts", T.LongType()), T.StructField("day", T.DateType())])


def _prev_gaps(times: DataFrame) -> DataFrame:
    return exposure_gaps(times, ["deviceid"]).where("id IS NOT NULL").select("id", *PREV_GAPS)


def changed_gaps(fresh: DataFrame, stored: DataFrame, first_day) -> DataFrame:
    """(id, gaps) of the ``fresh`` impressions, and of those in ``stored`` whose gaps they change.

    ``first_day`` is the earliest day of the fresh ones.
    """
    touched = fresh.select(group_key(["deviceid"]).alias("__device")).distinct()
    known = stored.join(touched, group_key(["deviceid"]) == F.col("__device"), "left_semi")
    newest = Window.partitionBy("deviceid").orderBy(F.desc("ts"))
    older = (known.where(F.col("day") < F.lit(first_day)).select("deviceid", "ts").withColumn("__n", F.row_number().over(newest))
             .where(F.col("__n") <= max(config.GAP_OFFSETS)).select(F.lit(None).cast("long").alias("id"), "deviceid", "ts"))
    seen = known.where(F.col("day") >= F.lit(first_day)).select("id", "deviceid", "ts").union(older).checkpoint()
    before = _prev_gaps(seen).select(F.col("id").alias("__id"), F.struct(*PREV_GAPS).alias("__before"))
    after = _prev_gaps(seen.union(fresh.select("id", "deviceid", "ts")))
    same = F.col("__id").isNotNull() & F.col("__before").eqNullSafe(F.struct(*PREV_GAPS))
    before = copied_if_small(before, seen.count() * ENTRY_BYTES * 2)
    return after.join(before, F.col("id") == F.col("__id"), "left").where(~same).select("id", *PREV_GAPS)


def streaming_device_prev_gaps(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """(id, gaps) of every impression of both logs, equal to the previous gaps of the batch job.

    A repeated delivery counts once. An impression without a time has no gaps, one without an id is left out.
    """
    target = out_dir or new_work_dir(spark, "stream_prev_gaps")
    times_dir, gaps_dir = os.path.join(target, "times"), os.path.join(target, "gaps")

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where("id IS NOT NULL").withColumn("day", local_date("ts"))
        first_day = arrived.agg(F.min("day")).first()[0]
        stored = read_committed(spark, times_dir, TIMES_SCHEMA, before_batch=batch_id)
        # Repeated deliveries are exact copies, so they fall on the same days.
        fresh = stored_copy(tables.dedupe_by_id(arrived, stored.where(F.col("day") >= F.lit(first_day))), "times")
        write_batch(changed_gaps(fresh, stored, first_day), gaps_dir, batch_id)
        # Times are written last: they are the state that later batches read.
        write_batch(fresh, times_dir, batch_id, by=("day",))

    logs = [file_stream(spark, tables.table_path(base_dir, name), schemas.SCHEMAS[name], max_files_per_trigger).select("id", "deviceid", "ts")
            for name in ("train_impressions", "test_impressions")]
    run_to_end(logs[0].union(logs[1]), handle, os.path.join(target, "_checkpoint"))
    return read_latest(spark, gaps_dir, GAPS_SCHEMA, "id")
