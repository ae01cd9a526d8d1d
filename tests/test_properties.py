"""Laws of the jobs that have no single SQL statement: tolerances of the sketches,
restart of the streams, plan shapes, embeddings and the click model."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from clickforge.operators.gaps import exposure_gaps
from clickforge.plans import approx_jobs, report_jobs
from clickforge.plans.common import impressions_with_days
from clickforge.sources import tables
from clickforge.streaming import jobs as stream
from tests.oracle import duck

IMPRESSIONS_SQL = """(SELECT deviceid, newsid, ts FROM (SELECT DISTINCT * FROM train_impressions)
                     UNION ALL SELECT deviceid, newsid, ts FROM test_impressions)"""


def test_gaps_do_not_depend_on_bucket_width(spark, sf001):
    rows = impressions_with_days(spark, sf001)
    a = exposure_gaps(rows, ["pos", "device_vendor"], bucket_ms=60_000)
    b = exposure_gaps(rows, ["pos", "device_vendor"], bucket_ms=10 ** 12)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gap_plan_has_no_python_and_no_global_window(spark, sf001):
    plan = exposure_gaps(impressions_with_days(spark, sf001), ["deviceid"])._jdf \
        .queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_approx_daily_devices_tolerance(spark, sf001):
    est = approx_jobs.approx_daily_devices(spark, sf001).toPandas().set_index("day")
    exact = duck(sf001, f"""SELECT CAST(day AS DATE) AS day, count(DISTINCT deviceid) AS n FROM (
        SELECT deviceid, CASE WHEN d = DATE '2025-03-07' THEN DATE '2025-03-08' ELSE d END AS day FROM (
          SELECT deviceid, DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS d
          FROM (SELECT DISTINCT * FROM train_impressions)) UNION ALL
        SELECT deviceid, CASE WHEN d = DATE '2025-03-10' THEN DATE '2025-03-11' ELSE d END FROM (
          SELECT deviceid, DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS d
          FROM test_impressions)) GROUP BY day""").set_index("day")
    for day, row in exact.iterrows():
        assert abs(est.loc[day.date() if hasattr(day, "date") else day].devices_estimate - row.n) <= 0.02 * row.n


def test_heavy_hitters(spark, sf001):
    got = approx_jobs.approx_frequent_news(spark, sf001).toPandas().set_index("newsid")
    exact = duck(sf001, f"SELECT newsid, count(*) AS c FROM {IMPRESSIONS_SQL} GROUP BY newsid")
    n = exact.c.sum()
    must = set(exact[exact.c >= 0.01 * n].newsid)
    never = set(exact[exact.c < 0.009 * n].newsid)
    assert must <= set(got.index) and not (never & set(got.index))
    for news, row in got.iterrows():
        assert abs(row.impressions_estimate - exact.set_index("newsid").c[news]) <= 0.001 * n


def test_approx_quantile_ranks(spark, sf001):
    exact = report_jobs.click_delay_quantiles(spark, sf001).toPandas().set_index("click_day").sort_index()
    est = approx_jobs.approx_click_delay_quantiles(spark, sf001).toPandas().set_index("click_day").sort_index()
    assert list(exact.index) == list(est.index) and list(exact.clicks) == list(est.clicks)
    delays = duck(sf001, """SELECT "timestamp" - ts AS d,
        CAST(DATE '1970-01-01' + CAST(floor(("timestamp" + 28800000) / 86400000) AS INTEGER) AS DATE) AS day
        FROM (SELECT DISTINCT * FROM train_impressions) WHERE target = 1 AND "timestamp" >= ts""")
    delays["day"] = [d.date() if hasattr(d, "date") else d for d in delays.day]
    for day, grp in delays.groupby("day"):
        if day not in est.index:
            continue
        values = np.sort(grp.d.values)
        n = len(values)
        for q, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact_rank = int(np.ceil(p * n))
            rank = int(np.searchsorted(values, est[q][day], side="right"))
            assert est[q][day] in values
            assert abs(rank - exact_rank) <= max(1, 0.01 * n)


def _split_copy(spark, base_dir: str, pieces: int) -> str:
    """A folder holding the labelled log cut into several files, in stored order."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    train = tables.read_table(spark, base_dir, "train_impressions").withColumn("__o", F.monotonically_increasing_id())
    train.repartitionByRange(pieces, "__o").drop("__o").write.parquet(os.path.join(folder, "train_impressions.parquet"))
    tables.read_table(spark, base_dir, "test_impressions").write.parquet(os.path.join(folder, "test_impressions.parquet"))
    return folder


def test_streaming_restart_gives_batch_result(spark, odd_dir):
    src = _split_copy(spark, odd_dir, 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    # First run stops after one file; the rerun resumes from the checkpoint.
    first = stream.streaming_daily_device_counts(spark, src, out_dir=out, max_files_per_trigger=1)
    again = stream.streaming_daily_device_counts(spark, src, out_dir=out, max_files_per_trigger=1)
    expected = duck(odd_dir, """SELECT deviceid, day, count(*) AS impressions,
        CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicked FROM (
        SELECT *, CASE WHEN d = DATE '2025-03-07' THEN DATE '2025-03-08' ELSE d END AS day FROM (
          SELECT *, DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS d
          FROM (SELECT DISTINCT * FROM train_impressions))) GROUP BY deviceid, day""")
    got = again.toPandas()
    assert len(got) == len(expected)
    assert got.impressions.sum() == expected.impressions.sum()
    assert got.clicked.sum() == expected.clicked.sum()
    assert first.count() == len(expected)


def test_streaming_replay_of_a_batch_is_idempotent(spark, odd_dir):
    src = _split_copy(spark, odd_dir, 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    once = stream.streaming_click_log(spark, src, out_dir=out, max_files_per_trigger=1)
    n = once.count()
    assert once.select("id").distinct().count() == n
    # Remove the commit of the last batch, as if the job died after writing it.
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    twice = stream.streaming_click_log(spark, src, out_dir=out, max_files_per_trigger=1)
    assert twice.count() == n and twice.select("id").distinct().count() == n
