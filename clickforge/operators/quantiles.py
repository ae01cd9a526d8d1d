"""Exact and approximate quantiles over grouped values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_quantiles(values: DataFrame, group: str | Sequence[str], value: str,
                           percents: Sequence[int], width: int = 60_000) -> DataFrame:
    """Per group: n and, for each q in ``percents``, the smallest value d such that at
    least q% of the group's values are <= d (columns ``p{q}``). Null values don't count.

    Values are counted and put into bins of ``width``. A running count over a group's bins
    tells which bins the wanted ranks fall in, and only those are sorted, each on its own.
    """
    groups = [group] if isinstance(group, str) else list(group)
    counts = (values.where(F.col(value).isNotNull())
              .groupBy(F.struct(*groups).alias("__g"), F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
              .withColumn("__bin", F.floor(F.col("__v") / F.lit(width))))
    per_group = Window.partitionBy("__g")
    upto = per_group.orderBy("__bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = counts.groupBy("__g", "__bin").agg(F.sum("__c").alias("__in")).select(
        "__g", "__bin", F.sum("__in").over(per_group).alias("n"), (F.sum("__in").over(upto) - F.col("__in")).alias("__before"),
        F.sum("__in").over(upto).alias("__upto"))

    def reached(count: str, q: int):
        return F.col(count) * 100 >= F.col("n") * q

    wanted = bins.where(reduce(or_, [~reached("__before", q) & reached("__upto", q) for q in percents]))
    running = F.sum("__c").over(Window.partitionBy("__g", "__bin").orderBy("__v"))
    ranked = counts.join(wanted, ["__g", "__bin"]).withColumn("__rank", F.col("__before") + running)
    return ranked.groupBy("__g").agg(F.max("n").alias("n"), *[
        F.min(F.when(~reached("__before", q) & reached("__rank", q), F.col("__v"))).alias(f"p{q}")
        for q in percents]).select("__g.*", "n", *[f"p{q}" for q in percents])


def interpolated_quantiles(counts: DataFrame, shares: dict[str, float], bins: int = 1 << 14) -> DataFrame:
    """Exact quantiles of (source, v, __c), ``__c`` rows with value ``v``: (source, n, mn, mx, a column per share).

    Between two ranks, values are interpolated linearly. A running count over equal bins finds the
    bins that the wanted ranks fall in, and only those are sorted, each on its own.
    """
    span = counts.groupBy("source").agg(F.sum("__c").alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx"))
    part = F.coalesce(F.try_divide((F.col("v") - F.col("mn")) * F.lit(float(bins)), F.col("mx") - F.col("mn")), F.lit(0.0))
    placed = counts.join(F.broadcast(span), "source").withColumn("__bin", F.floor(part))   # one row per source
    upto = Window.partitionBy("source").orderBy("__bin")
    totals = placed.groupBy("source", "n", "__bin").agg(F.sum("__c").alias("__in")).withColumn("__upto", F.sum("__in").over(upto))

    place = {name: (F.col("n") - 1) * F.lit(share) for name, share in shares.items()}
    ranks = {(name, end): rank(place[name]) + 1 for name in shares for end, rank in (("low", F.floor), ("high", F.ceil))}
    before = F.col("__upto") - F.col("__in")
    wanted = totals.where(reduce(or_, [(before < r) & (F.col("__upto") >= r) for r in ranks.values()])).select(
        "source", "__bin", before.alias("__before"))
    running = F.sum("__c").over(Window.partitionBy("source", "__bin").orderBy("v"))
    ranked = placed.join(F.broadcast(wanted), ["source", "__bin"]).withColumn("__rank", F.col("__before") + running)
    holds = lambda r: (F.col("__rank") >= r) & (F.col("__rank") - F.col("__c") < r)
    found = ranked.groupBy("source", "n", "mn", "mx").agg(*[
        F.max(F.when(holds(r), F.col("v"))).alias(f"__{name}_{end}") for (name, end), r in ranks.items()])
    share_of_high = {name: p - F.floor(p) for name, p in place.items()}
    return found.select("source", "n", "mn", "mx", *[
        ((1 - f) * F.col(f"__{name}_low") + f * F.col(f"__{name}_high")).alias(name) for name, f in share_of_high.items()])
