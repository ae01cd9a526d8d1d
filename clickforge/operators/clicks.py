"""Impression days and the click log.

Impressions are dated by their impression time; clicks by their click time. A click after
midnight therefore counts on the next day, which may have no impression of that key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge import config
from clickforge.functions import timefn


def impression_day(split_col: str = "split",
                   train_fold: Mapping[_dt.date, _dt.date] = config.TRAIN_DAY_FOLD,
                   test_fold: Mapping[_dt.date, _dt.date] = config.TEST_DAY_FOLD,
                   offset_ms: int = config.LOCAL_UTC_OFFSET_MS) -> Column:
    """Local date of ``ts`` with the split's stray dates folded."""
    day = timefn.local_date("ts", offset_ms)
    return F.when(F.col(split_col) == "test", timefn.fold_days(day, test_fold)) \
            .otherwise(timefn.fold_days(day, train_fold))


def train_day(train_fold: Mapping[_dt.date, _dt.date] = config.TRAIN_DAY_FOLD,
              offset_ms: int = config.LOCAL_UTC_OFFSET_MS) -> Column:
    return timefn.fold_days(timefn.local_date("ts", offset_ms), train_fold)


def with_time_parts(rows: DataFrame, offset_ms: int = config.LOCAL_UTC_OFFSET_MS,
                    train_fold=config.TRAIN_DAY_FOLD, test_fold=config.TEST_DAY_FOLD) -> DataFrame:
    """Add day, hour and minute. Folds move the day only, never the hour or minute."""
    return rows.withColumns({
        "day": impression_day("split", train_fold, test_fold, offset_ms),
        "hour": timefn.local_hour("ts", offset_ms),
        "minute": timefn.local_minute("ts", offset_ms),
    })


def click_log(train: DataFrame, fold: Mapping[_dt.date, _dt.date] = config.TRAIN_DAY_FOLD,
              offset_ms: int = config.LOCAL_UTC_OFFSET_MS) -> DataFrame:
    """Clicked impressions with a usable click time, dated by the click.

    A null click time or one before the impression leaves the log (the label stays 1 in
    the impression table); a delay of 0 is kept. Unclicked rows never enter, even when
    they carry a click time.
    """
    clicked = train.where((F.col("target") == 1) & F.col("timestamp").isNotNull()
                          & (F.col("timestamp") >= F.col("ts")))
    return clicked.withColumns({
        "delay_ms": F.col("timestamp") - F.col("ts"),
        "click_day": timefn.fold_days(timefn.local_date("timestamp", offset_ms), fold),
    })


CLICK_LOG_COLUMNS = ("id", "ts", "timestamp", "delay_ms", "click_day", "deviceid", "newsid",
                     "pos", "app_version", "device_vendor", "netmodel", "osversion",
                     "device_version", "lng", "lat")
