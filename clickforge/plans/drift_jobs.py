"""Do the logs to score look like the labelled ones? Shifts of category values and of the
time to a device's next impression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge import config
from clickforge.functions.keys import location_text
from clickforge.functions.stats import ratio
from clickforge.operators.gaps import exposure_gaps
from clickforge.operators.quantiles import nearest_rank_quantiles
from clickforge.plans.common import impressions_with_days, narrow_impressions, stacked_impressions_sql

PERCENTS = (10, 25, 50, 75, 90, 99)


def gap_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per split and day: impressions, those without a next one, and quantiles of the
    milliseconds to the device's next impression."""
    rows = narrow_impressions(spark, base_dir, "split", "day", "ts", "deviceid")
    gap = "deviceid_next1_exposure_ts_gap"
    gaps = exposure_gaps(rows, ["deviceid"], (1,), carry=("split", "day")).select("split", "day", gap).checkpoint()
    totals = gaps.groupBy("split", "day").agg(F.count(F.lit(1)).alias("impressions"),
                                              F.count_if(F.col(gap).isNull()).alias("no_next"))
    quantiles = nearest_rank_quantiles(gaps, ("split", "day"), gap, PERCENTS)
    return totals.join(quantiles, ["split", "day"], "left").select(
        "split", "day", "impressions", "no_next", *[f"p{q}" for q in PERCENTS])


def category_shift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category column: distinct values in each log, impressions to score whose value
    was never seen in training, and the total variation distance between both logs."""
    rows = impressions_with_days(spark, base_dir)
    texts = {c: F.col(c).cast("string") for c in config.CATEGORY_COLUMNS}
    texts["lng_lat"] = F.when(F.col("lng_lat").isNotNull(), location_text())
    values = rows.select("split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in texts.items()])).alias("v"))
    per_value = values.groupBy("v.column_name", "v.value").agg(
        F.count_if(F.col("split") == "train").alias("a"), F.count_if(F.col("split") == "test").alias("b"))
    # One row per column: both logs' totals.
    totals = per_value.groupBy("column_name").agg(F.sum("a").alias("train"), F.sum("b").alias("test"))
    share = lambda part, total: F.coalesce(ratio(F.col(part), F.col(total)), F.lit(0.0))
    unseen = F.sum(F.when(F.col("a") == 0, F.col("b")).otherwise(0))
    return per_value.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.count_if(F.col("a") > 0).alias("train_values"), F.count_if(F.col("b") > 0).alias("test_values"),
        unseen.alias("unseen_impressions"), ratio(unseen, F.first("test")).alias("unseen_share"),
        (F.sum(F.abs(share("a", "train") - share("b", "test"))) / 2).alias("distance"))


_QUANTILES = ", ".join(f"min(CASE WHEN gap IS NOT NULL AND k * 100 >= n * {q} THEN gap END) AS p{q}" for q in PERCENTS)
GAP_FEATURE_DRIFT_SQL = f"""WITH {stacked_impressions_sql()},
t AS (SELECT split, day, ts, deviceid, rank() OVER (PARTITION BY deviceid ORDER BY ts) AS r FROM imp),
l AS (SELECT deviceid, list(ts ORDER BY ts) AS lst FROM imp GROUP BY deviceid),
g AS (SELECT split, day, l.lst[t.r + 1] - t.ts AS gap FROM t JOIN l ON t.deviceid = l.deviceid),
q AS (SELECT *, row_number() OVER (PARTITION BY split, day, gap IS NULL ORDER BY gap) AS k,
             count(gap) OVER (PARTITION BY split, day) AS n FROM g)
SELECT split, day, count(*) AS impressions, count(*) - count(gap) AS no_next, {_QUANTILES}
FROM q GROUP BY split, day"""

_VALUES = " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, split FROM imp"
                             for c in config.CATEGORY_COLUMNS)
CATEGORY_SHIFT_REPORT_SQL = f"""WITH {stacked_impressions_sql()},
v AS ({_VALUES}),
c AS (SELECT column_name, value, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b
      FROM v GROUP BY column_name, value),
s AS (SELECT *, sum(a) OVER (PARTITION BY column_name) AS na, sum(b) OVER (PARTITION BY column_name) AS nb FROM c)
SELECT column_name, count(*) FILTER (a > 0) AS train_values, count(*) FILTER (b > 0) AS test_values,
       CAST(sum(CASE WHEN a = 0 THEN b ELSE 0 END) AS BIGINT) AS unseen_impressions,
       sum(CASE WHEN a = 0 THEN b ELSE 0 END) / max(nb) AS unseen_share, sum(abs(a / na - b / nb)) / 2 AS distance
FROM s GROUP BY column_name"""
