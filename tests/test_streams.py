"""Streams that correct what they have written: late impressions, early and late clicks, restarts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickforge.sources.schemas import TEST_IMPRESSIONS, TRAIN_IMPRESSIONS
from clickforge.streaming.gaps import PREV_GAPS, streaming_device_prev_gaps
from clickforge.operators.gaps import exposure_gaps

HOUR = 3_600_000


def test_late_impressions_correct_gaps(spark, tmp_path):
    rng = random.Random(8)
    # Made-up log over six days; few times, so that many impressions share one.
    rows = [(i, rng.choice(["a", "a", "b", None]), 1_741_400_000_000 + rng.randrange(140) * HOUR) for i in range(120)]
    rows += [(120, "a", None), (121, "c", rows[0][2])]
    whole = spark.createDataFrame(rows, "id long, deviceid string, ts long")
    want = {tuple(r) for r in exposure_gaps(whole, ["deviceid"]).select("id", *PREV_GAPS).collect()}
    log = lambda part, schema: spark.createDataFrame(part, "id long, deviceid string, ts long").select(
        *[F.col(f.name) if f.name in ("id", "deviceid", "ts") else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).coalesce(1)
    rng.shuffle(rows)
    train, test, out = str(tmp_path / "train_impressions.parquet"), str(tmp_path / "test_impressions.parquet"), str(tmp_path / "out")
    log(rows[:40] + rows[:5], TRAIN_IMPRESSIONS).write.parquet(train)
    log(rows[40:60], TEST_IMPRESSIONS).write.parquet(test)
    first = streaming_device_prev_gaps(spark, str(tmp_path), out)
    assert first.count() == 60
    # More of the log arrives after the stream has stopped: earlier, later and repeated rows.
    for a, b in ((55, 90), (90, 122)):
        log(rows[a:b] if a > 60 else rows[:10] + rows[60:b], TRAIN_IMPRESSIONS).write.mode("append").parquet(train)
    got = streaming_device_prev_gaps(spark, str(tmp_path), out, max_files_per_trigger=1).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want
