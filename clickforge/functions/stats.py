"""Numeric helpers: safe ratios and entropy from grouped counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def entropy_from_sums(total: Column, sum_n_log_n: Column, distinct: Column) -> Column:
    """Shannon entropy in nats of a distribution given by counts n_i.

    With N = sum n_i, H = ln N - sum(n_i ln n_i) / N. A single value gives exactly 0, and
    rounding noise never makes the result negative.
    """
    raw = F.log(total.cast("double")) - sum_n_log_n / total.cast("double")
    return F.when(distinct <= 1, F.lit(0.0)).otherwise(F.greatest(raw, F.lit(0.0)))
