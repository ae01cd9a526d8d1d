"""Replacing days of the stored impression table, and batch jobs on CSV input. Rows are made up."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from clickforge.plans import ingest_jobs, profile_jobs
from clickforge.sources import tables
from clickforge.sources.day_table import read_days, replace_days
from clickforge.sources.schemas import SCHEMAS
from clickforge.sources.sinks import write_prediction_files

D8, D9 = datetime.date(2025, 3, 8), datetime.date(2025, 3, 9)


def rows(spark, *some):
    return spark.createDataFrame(list(some), "id long, split string, day date")


def stored(spark, path):
    return sorted((r.id, r.split, r.day) for r in read_days(spark, path).collect())


def test_replaces_only_the_named_days(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_days(rows(spark, (1, "train", D8), (2, "train", D9), (3, "test", D9)), path)
    for _ in range(2):
        replace_days(rows(spark, (4, "train", D9), (5, "train", D9)), path, [("train", D9)])
        assert stored(spark, path) == [(1, "train", D8), (3, "test", D9), (4, "train", D9), (5, "train", D9)]
    # A load that stopped before it was listed leaves files that no reader sees.
    rows(spark, (9, "train", D8)).withColumn("load", F.lit("half")).write.mode("append").partitionBy("split", "day", "load").parquet(f"{path}/rows")
    assert (9, "train", D8) not in stored(spark, path)
    with pytest.raises(Exception, match="days to replace"):
        replace_days(rows(spark, (6, "train", D8)), path, [("train", D9)])
    replace_days(rows(spark), path, [("train", D9)])
    assert stored(spark, path) == [(1, "train", D8), (3, "test", D9)]


def test_jobs_on_csv_input(spark, sf0001, tmp_path):
    folder = str(tmp_path / "csv")
    for name in SCHEMAS:
        rows = spark.read.parquet(tables.table_path(sf0001, name))
        rows.coalesce(1).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
            tables.table_path(folder, name, "csv"))
    told = sorted(map(tuple, profile_jobs.table_column_profile(spark, sf0001).collect()))
    ids = [r.id for r in spark.read.parquet(tables.table_path(sf0001, "submission_template")).collect()]
    spark.conf.set("spark.clickforge.inputFormat", "csv")
    try:
        assert sorted(map(tuple, profile_jobs.table_column_profile(spark, folder).collect())) == told
        template = tables.read_table(spark, folder, "submission_template")
        scored = tables.test_rows(spark, folder).select("id", F.lit(0.5).alias("probability"))
        write_prediction_files(template, scored, 0.4, 0.7, 0.5, str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.clickforge.inputFormat")
    out, = [n for n in os.listdir(tmp_path / "out") if n.startswith("sub_prob")]
    files = sorted(n for n in os.listdir(tmp_path / "out" / out) if n.endswith(".csv"))
    lines = [line for n in files for line in (tmp_path / "out" / out / n).read_text().splitlines()[1:]]
    assert [int(line.split(",")[0]) for line in lines] == ids


def test_quarantine_keeps_raw_text(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        (tmp_path / f"{name}.csv").write_text(",".join(reversed(schema.names)) + "\n")
    (tmp_path / "submission_template.csv").write_text('id\n5\n"x, y"\n 6\n7,8\n')
    ingest_jobs.load_delivery(spark, str(tmp_path), str(tmp_path / "out"))
    good = spark.read.parquet(str(tmp_path / "out" / "submission_template.parquet"))
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).where("table = 'submission_template'")
    assert [r.id for r in good.collect()] == [5] and sorted(r.record for r in bad.collect()) == [' 6', '"x, y"', "7,8"]


def test_rows_are_stored_by_the_tasks_that_hold_them(spark, tmp_path):
    path = str(tmp_path / "t")
    frame = spark.range(300, numPartitions=3).withColumns({"split": F.lit("train"), "day": F.lit(D8)})
    replace_days(frame, path)
    assert read_days(spark, path).select("_metadata.file_path").distinct().count() == 3 and read_days(spark, path).count() == 300
