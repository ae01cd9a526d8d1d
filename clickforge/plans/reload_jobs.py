"""The impression table stored by day, and the reload of a day whose log was delivered again."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators.clicks import impression_day, train_day
from clickforge.sources import tables
from clickforge.sources.day_table import read_days, replace_days


def store_impressions(spark: SparkSession, base_dir: str, path: str) -> None:
    """Store the rows of both logs by split and day, an exact repeat once."""
    replace_days(tables.impressions(spark, base_dir).withColumn("day", impression_day()), path)


def reload_day(spark: SparkSession, path: str, delivery: DataFrame, day: datetime.date) -> DataFrame:
    """Replace the labelled rows of ``day`` by a corrected log of that day; returns the stored table.

    Other days keep their rows. The same delivery can be applied again at any time.
    """
    rows = tables.dedupe_by_id(delivery).withColumns({"split": F.lit("train"), "day": train_day()})
    replace_days(rows, path, [("train", day)])
    return read_days(spark, path)
