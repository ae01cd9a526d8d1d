"""Quarantine rules of batch and stream ingest, CSV deliveries, and gaps of busy keys.

All rows here are made up for the tests, the broken ones on purpose.
"""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from clickforge.operators.gaps import exposure_gaps
from clickforge.operators.quantiles import interpolated_quantiles, nearest_rank_quantiles
from clickforge.plans import ingest_jobs, report_jobs
from clickforge.sources import ingest, schemas, tables
from clickforge.sources.delivery import read_delivery
from clickforge.sources.ingest import validate_impressions
from clickforge.streaming import jobs as stream_jobs

TS = 1_741_400_000_000


def log(spark, rows, schema=schemas.TRAIN_IMPRESSIONS):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def row(id, **other):
    return {"id": id, "ts": TS, "deviceid": "d", "target": 0} | other


def test_each_rejection_reason(spark):
    train = log(spark, [row(1), row(1), row(None), row(2, ts=None), row(3, deviceid=None), row(4, target=2),
                        row(5, lng=5.0), row(5, lat=5.0), row(6)])
    test = log(spark, [row(6), row(7)], schemas.TEST_IMPRESSIONS)
    accepted, rejected = validate_impressions(train, test)
    assert sorted(r.id for r in accepted.collect()) == [1, 7]
    assert {(r.id, r.reason) for r in rejected.collect()} == {
        (None, "null id"), (2, "null ts"), (3, "null deviceid"), (4, "target not 0 or 1"),
        (5, "id with different rows"), (6, "id in both logs")}


def test_stream_rejects_what_the_batch_rejects_and_resumes(spark, tmp_path):
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    folder = os.path.join(base, "train_impressions.parquet")
    log(spark, [row(1), row(2), row(3)]).coalesce(1).write.parquet(folder)
    first = stream_jobs.streaming_impression_ingest(spark, base, out)
    assert sorted(r.id for r in first.collect()) == [1, 2, 3]
    # A later file repeats row 1, contradicts row 2 and breaks row 3.
    log(spark, [row(1), row(2, pos=9), row(3, target=None), row(4)]).coalesce(1).write.mode("append").parquet(folder)
    second = stream_jobs.streaming_impression_ingest(spark, base, out)
    log(spark, [], schemas.TEST_IMPRESSIONS).write.parquet(os.path.join(base, "test_impressions.parquet"))
    batch = ingest_jobs.impression_ingest(spark, base, str(tmp_path / "batch"))
    assert sorted(r.id for r in second.collect()) == sorted(r.id for r in batch.collect()) == [1, 4]


def test_csv_keeps_values_and_sets_broken_records_aside(spark, tmp_path):
    folder = tmp_path / "x.csv"
    folder.mkdir()
    (folder / "a.csv").write_text('applist,deviceid\n" [app_1, ""x""]\nb ",é\n"",e\n,f\n1,2,3\n')
    good, broken = read_delivery(spark, str(folder), schemas.APP_LISTS)
    assert sorted(map(tuple, good.collect())) == [("e", ""), ("f", None), ("é", ' [app_1, "x"]\nb ')]
    assert [r.record for r in broken.collect()] == ["1,2,3"]


def test_job_reads_csv_like_parquet(spark, sf0001, tmp_path):
    from_parquet = report_jobs.position_ctr_report(spark, sf0001).orderBy("pos").collect()
    rows = spark.read.parquet(os.path.join(sf0001, "train_impressions.parquet"))
    broken = rows.limit(3).withColumn("ts", F.lit("n/a"))
    rows.withColumn("ts", F.col("ts").cast("string")).unionByName(broken).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
        str(tmp_path / "train_impressions.csv"))
    spark.conf.set("spark.clickforge.inputFormat", "csv")
    try:
        assert report_jobs.position_ctr_report(spark, str(tmp_path)).orderBy("pos").collect() == from_parquet
    finally:
        spark.conf.unset("spark.clickforge.inputFormat")


def test_gaps_with_many_impressions_in_one_millisecond(spark):
    rows = spark.range(1000).select("id", F.lit("bot").alias("deviceid"), F.when(F.col("id") < 2, F.col("id"))
                                    .when(F.col("id") == 999, 50).otherwise(7).cast("long").alias("ts"))
    for bucket in (5, 1000):
        got = {tuple(r) for r in exposure_gaps(rows, ["deviceid"], (1, 2), bucket, carry=("ts",)).collect()}
        assert got == {(0, None, 1, None, 7), (1, 1, 6, None, 6), (7, 6, 0, 7, 0), (50, 43, None, 43, None)}


def test_quantiles_across_bins(spark):
    rows = spark.range(1, 101).select(F.lit("g").alias("g"), (F.col("id") * 10).alias("v"))
    for width in (7, 100_000):
        assert [tuple(r) for r in nearest_rank_quantiles(rows, "g", "v", (1, 50, 99), width).collect()] == [
            ("g", 100, 10, 500, 990)]


def test_interpolated_quantiles(spark):
    rng = random.Random(5)
    values = {"a": [rng.choice([1.5, 2.0, 7.25, -3.0]) for _ in range(101)], "b": [rng.random() * 1e9 for _ in range(98)], "c": [4.0], "d": [0.1] * 6}
    rows = spark.createDataFrame([(s, v) for s, own in values.items() for v in own], "source string, v double")
    counts = rows.groupBy("source", "v").agg(F.count(F.lit(1)).alias("__c"))
    for bins in (2, 1 << 14):
        for r in interpolated_quantiles(counts, {"q1": 0.25, "q3": 0.75}, bins).collect():
            own = values[r.source]
            assert (r.n, r.mn, r.mx) == (len(own), min(own), max(own))
            assert np.allclose([r.q1, r.q3], np.quantile(own, [0.25, 0.75]), rtol=1e-12)


def test_sound_rows_are_not_shuffled(spark, sf0001):
    """Only rows whose id comes more than once are brought together to drop copies."""
    accepted, quarantined = validate_impressions(*[tables.read_table(spark, sf0001, f"{t}_impressions") for t in ("train", "test")])
    plan = quarantined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Window" not in plan
    assert accepted.count() == accepted.select("id").distinct().count()


def test_only_rows_with_repeated_ids_are_compared(spark, monkeypatch):
    hashed, with_hash = [], ingest.with_hash
    monkeypatch.setattr(ingest, "with_hash", lambda frame: hashed.append(frame.count()) or with_hash(frame))
    train = log(spark, [row(i) for i in range(50)] + [row(3), row(4, lng=1.0)]).selectExpr("*", "'train' AS split")
    fresh, rejected = ingest.checked_rows(train.select(*schemas.STACKED_COLUMNS), earlier=log(spark, [row(7), row(60)]).selectExpr(
        "*", "'train' AS split"))
    assert sorted(r.id for r in fresh.collect()) == [i for i in range(50) if i not in (4, 7)]
    assert [r.id for r in rejected.collect()] == [4, 4] and hashed == [5, 1]
