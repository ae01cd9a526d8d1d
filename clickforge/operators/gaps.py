"""Exposure gaps: time since the k-th previous and until the k-th next impression of a key.

Semantics. For a group (the values of the key columns, null being a value), let T be the
ascending list of the group's impression times, one entry per impression, and r the rank of
an impression (1 + the number of the group's impressions with a smaller time). Then

    prev_k = ts - T[r - k]   (null when r - k < 1)
    next_k = T[r + k] - ts   (null when r + k exceeds the group size)

so impressions that share a group and a time share their values, prev gaps are never 0,
and a next gap is 0 when more than k impressions share the time. Next gaps look ahead:
they suit offline scoring only.

Plan. Most keys have few impressions. They are moved once, to a plain window partitioned by the
key. That would put a busy key (a bot device, a position and vendor pair) into one task, so
busy keys go another way: impressions are first counted per (key, time), since those
that share both share their gaps, and no gap looks past K + 1 copies of a time. Windows run
over (key, time bucket), so one holds at most ``bucket_ms`` times, K + 1 entries each,
whatever the traffic. Offsets that run past a bucket's edge are answered from a halo: the
last K times before the bucket and the first K after it, gathered from the neighbouring
non-empty buckets with a small window over buckets (one row per key and bucket). The gaps
of a (key, time) are then joined to its impressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickforge import config
from clickforge.functions.keys import hashed_key, key_prefix

SLOTS = 1 << 16        # keys are counted by so many slots of their hash
WHOLE_ROWS = 250_000   # a key is busy if its slot has more rows
TASK_ROWS = 200_000    # rows of a task that adds the gaps of several key sets


def gap_columns(keys: Sequence[str], offsets: Iterable[int] = config.GAP_OFFSETS) -> list[str]:
    prefix = key_prefix(keys)
    names = []
    for k in offsets:
        names += [f"{prefix}_prev{k}_exposure_ts_gap", f"{prefix}_next{k}_exposure_ts_gap"]
    return names


def _gap_core(long: DataFrame, offsets: Sequence[int], bucket_ms: int,
              carry: Sequence[str]) -> DataFrame:
    """Gaps over ``long`` rows (carry..., ts, __ks, __gk): one group per (__ks, __gk).

    Returns carry..., __ks and generic columns __prev{k} / __next{k}.
    """
    kmax = max(offsets)
    part = ["__ks", "__gk", "__b"]
    counts = long.where(F.col("ts").isNotNull()).groupBy("__ks", "__gk", "ts").agg(F.count(F.lit(1)).alias("__c"))
    entries = counts.select("__ks", "__gk", F.floor(F.col("ts") / F.lit(bucket_ms)).alias("__b"), "ts", F.explode(
        F.sequence(F.lit(1), F.least("__c", F.lit(kmax + 1)).cast("int"))).alias("__copy"))

    w = Window.partitionBy(*part).orderBy("ts", "__copy")
    numbered = {"__rn": F.row_number().over(w), "__n": F.count(F.lit(1)).over(Window.partitionBy(*part))}
    for k in offsets:
        numbered[f"__p{k}"] = F.lag("ts", k).over(w)
        numbered[f"__q{k}"] = F.lead("ts", k).over(w)
    inside = entries.withColumns(numbered)

    # Halo: first and last kmax times of each bucket, then the neighbours' times.
    first, last = F.col("__rn") <= kmax, F.col("__rn") > F.col("__n") - kmax
    edges = (inside.where(first | last).groupBy(*part)
             .agg(F.array_sort(F.collect_list(F.when(first, F.col("ts")))).alias("__head"),
                  F.array_sort(F.collect_list(F.when(last, F.col("ts")))).alias("__tail")))
    wb = Window.partitionBy("__ks", "__gk").orderBy("__b")
    before_times = F.array_sort(F.flatten(F.collect_list("__tail").over(wb.rowsBetween(-kmax, -1))))
    after_times = F.array_sort(F.flatten(F.collect_list("__head").over(wb.rowsBetween(1, kmax))))
    halo = edges.select(
        *part,
        F.slice(F.reverse(before_times), 1, kmax).alias("__prev_ctx"),  # nearest first
        F.slice(after_times, 1, kmax).alias("__next_ctx"),              # nearest first
    )

    # The first copy of a time stands at rank r, so its k-th neighbours are T[r-k] and T[r+k].
    gaps = {}
    for k in offsets:
        prev_t = F.coalesce(f"__p{k}", F.try_element_at("__prev_ctx", (F.lit(k + 1) - F.col("__rn")).cast("int")))
        next_t = F.coalesce(f"__q{k}", F.try_element_at("__next_ctx", (F.col("__rn") + k - F.col("__n")).cast("int")))
        gaps[f"__prev{k}"] = (F.col("ts") - prev_t).cast("long")
        gaps[f"__next{k}"] = (next_t - F.col("ts")).cast("long")
    per_time = (inside.where("__copy = 1").join(halo, part, "left")
                .select("__ks", "__gk", "ts", *[v.alias(n) for n, v in gaps.items()]))
    return long.join(per_time, ["__ks", "__gk", "ts"], "left").select(*carry, "__ks", *gaps)


def _busy_apart(rows: DataFrame, key: str, whole_rows: int) -> tuple[DataFrame, DataFrame | None, int]:
    """(rows of all other keys, rows of busy keys or None, number of rows) by the hashed ``key``."""
    slot = F.pmod(F.col(key)["h1"], F.lit(SLOTS))
    sizes = rows.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    total, busy = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.collect_list(F.when(F.col("n") > whole_rows, F.col("slot")))).first()
    if not busy:
        return rows, None, total
    return rows.where(~slot.isin(busy)), rows.where(slot.isin(busy)), total


def _with_gaps(rows: DataFrame, keys: Sequence[str], offsets: Sequence[int], names: Sequence[str]) -> DataFrame:
    """``rows`` with the gaps of the hashed ``keys``, in windows over whole keys; ``names`` as in ``gap_columns``."""
    part = [*[F.col(k) for k in keys], F.col("ts").isNull()]   # rows without a time are nobody's neighbours
    in_order, same_time = Window.partitionBy(*part).orderBy("ts"), Window.partitionBy(*part, "ts")
    near = {"__first": F.row_number().over(in_order) == F.rank().over(in_order)}
    for k in offsets:
        near |= {f"__p{k}": F.col("ts") - F.lag("ts", k).over(in_order), f"__q{k}": F.lead("ts", k).over(in_order) - F.col("ts")}
    # The first copy of a time has the gaps of all its copies.
    generic = [f"__{d}{k}" for k in offsets for d in "pq"]
    shared = {name: F.max(F.when(F.col("__first"), F.col(g))).over(same_time) for name, g in zip(names, generic)}
    return rows.withColumns(near).withColumns(shared).drop(*near)


def exposure_gaps(rows: DataFrame, keys: Sequence[str],
                  offsets: Sequence[int] = config.GAP_OFFSETS,
                  bucket_ms: int = config.GAP_BUCKET_MS,
                  carry: Sequence[str] = ("id",), whole_rows: int = WHOLE_ROWS) -> DataFrame:
    """Return ``carry`` columns plus the prev/next gaps of ``keys`` for every row."""
    offsets = sorted(set(int(k) for k in offsets))
    names = gap_columns(keys, offsets)
    long = rows.select(*[F.col(c) for c in carry if c != "ts"], F.col("ts"), hashed_key(keys).alias("__gk"))
    whole, busy, _ = _busy_apart(long, "__gk", whole_rows)
    out = _with_gaps(whole, ["__gk"], offsets, names).select(*carry, *names)
    if busy is None:
        return out
    generic = [f"__{d}{k}" for k in offsets for d in ("prev", "next")]
    return out.union(_gap_core(busy.withColumn("__ks", F.lit(0)), offsets, bucket_ms, carry).select(*carry, *generic))


def shared_columns(key_sets: Sequence[Sequence[str]], anchors: Sequence[str] = config.GAP_ANCHORS) -> list[list[Sequence[str]]]:
    """The key sets in groups that share one of the ``anchors``; those without any stand alone."""
    groups = {}
    for ks in key_sets:
        groups.setdefault(next((a for a in anchors if a in ks), tuple(ks)), []).append(ks)
    return list(groups.values())


def exposure_gaps_many(rows: DataFrame, key_sets: Sequence[Sequence[str]],
                       offsets: Sequence[int] = config.GAP_OFFSETS,
                       bucket_ms: int = config.GAP_BUCKET_MS, whole_rows: int = WHOLE_ROWS) -> DataFrame:
    """(id, gaps of every key set); ids must be unique.

    Impressions are moved once for all key sets that share a column such as the device, and
    sorted for each where they are.
    """
    offsets = sorted(set(int(k) for k in offsets))
    parts = [_anchored_gaps(rows, group, offsets, bucket_ms, whole_rows) for group in shared_columns(key_sets)]
    out = reduce(lambda left, right: left.join(right.withColumnRenamed("id", "__id"), F.col("id").eqNullSafe(F.col("__id"))).drop("__id"), parts)
    return out.select("id", *[c for ks in key_sets for c in gap_columns(ks, offsets)])


def _anchored_gaps(rows: DataFrame, key_sets: Sequence[Sequence[str]], offsets: Sequence[int], bucket_ms: int,
                   whole_rows: int) -> DataFrame:
    """(id, gaps) of key sets that share columns; rows are kept together by these."""
    common = [c for c in key_sets[0] if all(c in ks for ks in key_sets)]
    others = list(dict.fromkeys(c for ks in key_sets for c in ks if c not in common))
    keyed = rows.select("id", "ts", hashed_key(common).alias("__common"), *[hashed_key([c]).alias(f"__key_{c}") for c in others])
    whole, busy, total = _busy_apart(keyed, "__common", whole_rows)
    out = whole.repartition(math.ceil(total / TASK_ROWS) or 1, "__common")
    for ks in key_sets:
        out = _with_gaps(out, ["__common", *[f"__key_{c}" for c in ks if c not in common]], offsets, gap_columns(ks, offsets))
    names = ["id", *[c for ks in key_sets for c in gap_columns(ks, offsets)]]
    return out.select(*names) if busy is None else out.select(*names).union(_stacked_gaps(busy, key_sets, common, offsets, bucket_ms).select(*names))


def _stacked_gaps(keyed: DataFrame, key_sets: Sequence[Sequence[str]], common: Sequence[str], offsets: Sequence[int],
                  bucket_ms: int) -> DataFrame:
    """(id, gaps of every key set) of busy keys, all key sets in one stacked pass.

    Each impression is repeated once per key set, with the key set's number and a 128-bit
    hash of its key values. The per-key-set results are then gathered into one row per id.
    """
    entries = []
    for i, ks in enumerate(key_sets):
        entries.append(F.struct(F.lit(i).alias("__ks"), hashed_key(["__common", *[f"__key_{c}" for c in ks if c not in common]]).alias("__gk")))
    long = keyed.select("id", "ts", F.inline(F.array(*entries)))
    out = _gap_core(long, offsets, bucket_ms, ("id",))
    # One list per id holds the gaps of each key set, in the order of the key sets.
    generic = [f"__{d}{k}" for k in offsets for d in ("prev", "next")]
    gaps = F.struct("__ks", F.array(*generic).alias("gaps"))
    wide = out.groupBy("id").agg(F.array_sort(F.collect_list(gaps)).alias("__sets"))
    return wide.select("id", *[F.get(F.get("__sets", F.lit(i)).getField("gaps"), F.lit(j)).alias(name)
                               for i, ks in enumerate(key_sets) for j, name in enumerate(gap_columns(ks, offsets))])
