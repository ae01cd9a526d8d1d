"""Sums and comparisons that must hold for counts and rows that small samples don't have."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickforge.plans.profile_jobs import _mean
from clickforge.sources.sinks import with_ordinal


def test_mean_of_many_epoch_values(spark):
    rows = spark.range(6_000_000).select((F.lit(1_741_400_000_000) + F.col("id") % 2).alias("ts"))
    assert rows.agg(_mean(rows, "ts").alias("m")).first().m == 1_741_400_000_000.5


def test_template_order_follows_files(spark, tmp_path):
    for n, rows in enumerate((3, 4000, 20)):  # the largest file is read first
        spark.range(n * 10_000, n * 10_000 + rows).coalesce(1).write.parquet(f"{tmp_path}/t/part={n}")
    template = spark.read.parquet(f"{tmp_path}/t")
    ids = [r.id for r in with_ordinal(template).orderBy("__ord").select("id").collect()]
    assert ids == sorted(ids) and len(ids) == 4023
