"""An impression table stored by split and day, of which single days can be replaced.

Each load writes new folders ``split=/day=/load=`` and, once they are complete, one row per day
to the list of loads. Readers take the latest listed load of each day, so a load that stopped
midway is never seen and can be repeated, and no stored file is changed or deleted.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.streaming.microbatch import is_directory

LOADS = "split string, day date, number long, load string"


def _loads(spark: SparkSession, path: str) -> DataFrame:
    listed = os.path.join(path, "loads")
    return spark.read.schema(LOADS).parquet(listed) if is_directory(spark, listed) else spark.createDataFrame([], LOADS)


def replace_days(rows: DataFrame, path: str, days: list[tuple[str, datetime.date]] | None = None) -> None:
    """Store ``rows`` in place of the given (split, day) pairs, by default those that the rows have.

    A given day without rows is empty afterwards. Rows of other days stop the load.
    """
    spark, load = rows.sparkSession, uuid.uuid4().hex
    stored = os.path.join(path, "rows")
    if days is not None:
        named = F.lit(False)
        for split, day in days:
            named = named | ((F.col("split") == split) & (F.col("day") == F.lit(day)))
        rows = rows.withColumn("day", F.when(F.coalesce(named, F.lit(False)), F.col("day")).otherwise(
            F.raise_error(F.lit("a row isn't of the days to replace")).cast("date")))
    # Each task writes what it holds of each day: days are few, so rows needn't be moved for it.
    rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy("split", "day", "load").parquet(stored)
    if days is None:
        days = [tuple(r) for r in spark.read.parquet(stored).where(F.col("load") == load).select("split", "day").distinct().collect()]
    last = _loads(spark, path).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(*d, last + 1, load) for d in days], LOADS).coalesce(1).write.mode("append").parquet(os.path.join(path, "loads"))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The rows stored now. Folders of replaced loads aren't read."""
    latest = _loads(spark, path).groupBy("split", "day").agg(F.max_by("load", "number").alias("load")).collect()   # one row per day
    current = F.lit(False)
    for load in {r["load"] for r in latest}:
        own = [r for r in latest if r["load"] == load]
        for split in {r["split"] for r in own}:
            current = current | ((F.col("load") == load) & (F.col("split") == split) & F.col("day").isin([r["day"] for r in own if r["split"] == split]))
    return spark.read.parquet(os.path.join(path, "rows")).where(current).drop("load")
