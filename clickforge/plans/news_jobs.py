"""Article jobs that grow day by day: how many devices an article has reached, and what else
the readers of an article clicked."""

from __future__ import annotations

import datetime
import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.functions.keys import hashed_key
from clickforge.operators.encoding import dense_codes
from clickforge.plans.common import stacked_impressions_sql
from clickforge.plans.reload_jobs import store_impressions
from clickforge.session import new_work_dir
from clickforge.sources import tables
from clickforge.sources.day_table import read_days

SKETCH_LOG_SIZE = 13   # 2**13 registers: estimates are off by 1.2% on average; small sets are exact
RELATED = 10


def add_reach_day(rows: DataFrame, day: datetime.date, path: str) -> DataFrame:
    """Add a day's impressions (newsid, deviceid) to the reach stored at ``path``.

    Keeps impressions and a sketch of the devices per article of that day. Returns the day's
    (newsid, day, impressions_to_date, devices_estimate), merged from what earlier days kept.
    """
    spark = rows.sparkSession
    own = os.path.join(path, f"day={day}")
    rows.groupBy("newsid").agg(F.count(F.lit(1)).alias("impressions"),
                               F.hll_sketch_agg("deviceid", SKETCH_LOG_SIZE).alias("devices")).write.parquet(own)
    kept = spark.read.parquet(path).where(F.col("day") <= F.lit(day))
    today = spark.read.parquet(own).select(F.col("newsid").alias("__news"))
    return (kept.join(today, F.col("newsid").eqNullSafe(F.col("__news")), "left_semi").groupBy("newsid")
            .agg(F.sum("impressions").alias("impressions_to_date"), F.hll_union_agg("devices").alias("devices"))
            .select("newsid", F.lit(day).alias("day"), "impressions_to_date", F.hll_sketch_estimate("devices").alias("devices_estimate")))


def news_reach_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per article and day with impressions, its impressions and about how many devices it reached so far."""
    work = new_work_dir(spark, "news_reach")
    logs, kept = os.path.join(work, "logs"), os.path.join(work, "reach")
    store_impressions(spark, base_dir, logs)
    stored = read_days(spark, logs)
    out = None
    for r in stored.select("day").distinct().orderBy("day").collect():
        reached = add_reach_day(stored.where(F.col("day") == F.lit(r.day)).select("newsid", "deviceid"), r.day, kept)
        out = reached if out is None else out.union(reached)
    return out if out is not None else spark.createDataFrame([], "newsid string, day date, impressions_to_date long, devices_estimate long")


NEWS_REACH_EXACT_SQL = f"""WITH {stacked_impressions_sql()},
days AS (SELECT DISTINCT newsid, day FROM imp)
SELECT d.newsid, d.day, count(*) AS impressions_to_date, count(DISTINCT i.deviceid) AS devices_estimate
FROM days d JOIN imp i ON i.newsid IS NOT DISTINCT FROM d.newsid AND i.day <= d.day GROUP BY ALL"""


def _clicked_together(clicks: DataFrame, block: int, task_pairs: int) -> DataFrame:
    """(a, b, shared_devices) with a < b: on how many devices two articles were clicked, from distinct (device, article).

    A device with n articles has n * n / 2 pairs. Its articles are dealt into blocks, and each two
    blocks are paired on their own, in as many tasks as the number of pairs asks for.
    """
    sizes = clicks.groupBy("device").agg(F.count(F.lit(1)).alias("n"))
    pairs = sizes.agg(F.sum(F.col("n") * F.col("n") / 2)).first()[0] or 0
    tasks = math.ceil(pairs / task_pairs) or 1
    dealt = clicks.join(sizes, "device").withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("article"), F.col("blocks")).cast("int"))
    left = dealt.select("device", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"), F.col("article").alias("a"))
    right = dealt.select("device", F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"), F.col("article").alias("b"))
    met = left.repartition(tasks, "device", "i", "j").join(right.repartition(tasks, "device", "i", "j"), ["device", "i", "j"])
    return (met.where((F.col("i") < F.col("j")) | (F.col("a") < F.col("b")))
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("shared_devices")))


def related_articles(spark: SparkSession, base_dir: str, k: int = RELATED, block: int = 1000, task_pairs: int = 2_000_000) -> DataFrame:
    """(newsid, rank, related_newsid, shared_devices, share): the ``k`` articles most often clicked on the same devices.

    Pairs are counted where they are made, so only one row per pair and task is shuffled.
    """
    clicked = (tables.train_rows(spark, base_dir, dedupe=False).where((F.col("target") == 1) & F.col("newsid").isNotNull())
               .select("deviceid", "newsid").distinct().checkpoint())
    # Articles become numbers in text order, and bring their readers along.
    readers = dense_codes(clicked.groupBy("newsid").agg(F.count(F.lit(1)).alias("readers")), ["newsid"]).checkpoint()
    clicks = clicked.where("deviceid IS NOT NULL").join(readers, "newsid").select(
        hashed_key(["deviceid"]).alias("device"), F.struct("code", "readers").alias("article"))
    both_ways = F.inline(F.array(F.struct(F.col("a.code").alias("code"), F.col("b").alias("other")), F.struct(F.col("b.code").alias("code"), F.col("a").alias("other"))))
    best = Window.partitionBy("code").orderBy(F.desc("shared_devices"), "other.readers", "other.code")
    top = (_clicked_together(clicks, block, task_pairs).select("shared_devices", both_ways)
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    related = readers.select(F.col("code").alias("__code"), F.col("newsid").alias("related_newsid"))
    return (top.join(readers, "code").join(related, F.col("other.code") == F.col("__code"))
            .select("newsid", "rank", "related_newsid", "shared_devices", (F.col("shared_devices") / F.col("readers")).alias("share")))


RELATED_ARTICLES_SQL = """
WITH c AS (SELECT DISTINCT deviceid, newsid FROM train_impressions WHERE target = 1 AND newsid IS NOT NULL),
n AS (SELECT newsid, count(*) AS readers FROM c GROUP BY newsid),
s AS (SELECT a.newsid, b.newsid AS related_newsid, count(*) AS shared_devices FROM c a JOIN c b USING (deviceid)
      WHERE a.newsid <> b.newsid GROUP BY ALL),
r AS (SELECT s.*, row_number() OVER (PARTITION BY s.newsid ORDER BY shared_devices DESC, n.readers, related_newsid) AS rank
      FROM s JOIN n ON n.newsid = related_newsid)
SELECT newsid, rank, related_newsid, shared_devices, shared_devices / n.readers AS share FROM r JOIN n USING (newsid) WHERE rank <= 10"""
