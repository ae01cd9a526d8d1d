"""Sketch-based jobs for very large logs: distinct counts, quantiles and heavy hitters.

Every sketch here is a mergeable aggregate, so partial sketches are built map-side and a
hot key costs no more than a cold one in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.plans.common import clicks, impressions_with_days


def approx_click_delay_quantiles(spark: SparkSession, base_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles: rank error at most clicks / ``accuracy``."""
    q = clicks(spark, base_dir).groupBy("click_day").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy).alias("__q"))
    return q.select("click_day", "clicks", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def approx_daily_devices(spark: SparkSession, base_dir: str, relative_sd: float = 0.004) -> DataFrame:
    """HyperLogLog++ distinct devices per day, next to exact impression counts."""
    rows = impressions_with_days(spark, base_dir)
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.approx_count_distinct("deviceid", relative_sd).cast("long").alias("devices_estimate"))


def approx_frequent_news(spark: SparkSession, base_dir: str, share: float = 0.01,
                         slack: float = 0.001) -> DataFrame:
    """Articles holding at least ``share`` of all impressions.

    A frequent-items sketch with support ``share - slack`` returns every article above the
    support (and possibly a few below), at most 1 / (share - slack) candidates. Those
    candidates, a bounded set, are then counted exactly with a broadcast semi-join and
    filtered at ``share``, so no report carries a false positive.
    """
    rows = impressions_with_days(spark, base_dir).select("newsid")
    support = share - slack
    candidates = rows.freqItems(["newsid"], support).select(
        F.explode("newsid_freqItems").alias("newsid"))
    total = rows.agg(F.count(F.lit(1)).alias("__n"))
    counts = (rows.join(F.broadcast(candidates), "newsid", "left_semi")
              .groupBy("newsid").agg(F.count(F.lit(1)).alias("impressions_estimate")))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("impressions_estimate") >= F.lit(share) * F.col("__n"))
            .select("newsid", "impressions_estimate"))
