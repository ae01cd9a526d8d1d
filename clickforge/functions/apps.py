"""Parsing of installed-app lists such as '[app_12 app_873 app_5]'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of digits, optionally followed by a point and more digits.
NUMBER_PATTERN = r"[0-9]+(\.[0-9]+)?"


def app_ids(applist: str | Column = "applist") -> Column:
    """Every integer app id of a list, repeats kept; tokens with a point (versions) skipped.

    A null list gives an empty array.
    """
    text = F.col(applist) if isinstance(applist, str) else applist
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(NUMBER_PATTERN), 0)
    ints = F.filter(runs, lambda r: ~r.contains("."))
    return F.filter(F.transform(ints, lambda r: r.try_cast("long")), lambda x: x.isNotNull())
