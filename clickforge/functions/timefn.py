"""Local calendar time from epoch milliseconds.

Days, hours and minutes are taken at a fixed UTC offset with integer arithmetic, so the
result does not depend on the session time zone and stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickforge.config import LOCAL_UTC_OFFSET_MS

DAY_MS = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_ms(ms: str | Column, offset_ms: int = LOCAL_UTC_OFFSET_MS) -> Column:
    return _col(ms) + F.lit(offset_ms)


def local_date(ms: str | Column, offset_ms: int = LOCAL_UTC_OFFSET_MS) -> Column:
    """Calendar date of an epoch-ms instant at the given UTC offset."""
    days = F.floor(local_ms(ms, offset_ms) / F.lit(DAY_MS)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ms: str | Column, offset_ms: int = LOCAL_UTC_OFFSET_MS) -> Column:
    return F.floor(F.pmod(local_ms(ms, offset_ms), F.lit(DAY_MS)) / F.lit(3_600_000)).cast("int")


def local_minute(ms: str | Column, offset_ms: int = LOCAL_UTC_OFFSET_MS) -> Column:
    return F.floor(F.pmod(local_ms(ms, offset_ms), F.lit(3_600_000)) / F.lit(60_000)).cast("int")


def fold_days(day: Column, fold: Mapping[_dt.date, _dt.date]) -> Column:
    """Move stray dates onto another date, e.g. the last hour of the previous day."""
    out = day
    for src, dst in fold.items():
        out = F.when(day == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def local_text(ms: str | Column, offset_ms: int = LOCAL_UTC_OFFSET_MS) -> Column:
    """'YYYY-MM-DD HH:MM:SS.mmm' at the given offset, independent of the session zone."""
    shifted = local_ms(ms, offset_ms)
    millis = F.pmod(shifted, F.lit(DAY_MS))
    return F.format_string(
        "%s %02d:%02d:%02d.%03d",
        local_date(ms, offset_ms).cast("string"),
        F.floor(millis / 3_600_000).cast("int"),
        F.floor(F.pmod(millis, F.lit(3_600_000)) / 60_000).cast("int"),
        F.floor(F.pmod(millis, F.lit(60_000)) / 1000).cast("int"),
        F.pmod(millis, F.lit(1000)).cast("int"),
    )
