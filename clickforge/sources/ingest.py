"""Impression ingest: validate both logs, quarantine bad rows, write one stacked table.

A row is quarantined with a reason when its id, ts or deviceid is null, when a train row's
target is not 0 or 1, when its id carries two different rows, or when its id occurs in
both logs. Exact repeated rows are written once. A table is written to a new folder; one
that exists is never appended to or replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.operators.clicks import with_time_parts
from clickforge.operators.encoding import ENTRY_BYTES, copied_if_small
from clickforge.session import stored_copy
from clickforge.sources.schemas import STACKED_COLUMNS

INGESTED_COLUMNS = (*STACKED_COLUMNS, "day", "hour", "minute")


def with_hash(frame: DataFrame) -> DataFrame:
    # The hash skips nulls, so which columns are null goes in as well.
    return frame.withColumn("hash", F.xxhash64(*STACKED_COLUMNS, *[F.col(c).isNull() for c in STACKED_COLUMNS]))


def validate_impressions(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (accepted, quarantined). Accepted rows have day, hour and minute; the
    quarantine holds every stored copy of a rejected row with its ``reason``."""
    stacked = (train.withColumn("split", F.lit("train"))
               .unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True)
               .select(*STACKED_COLUMNS))
    return checked_rows(stacked)


def checked_rows(stacked: DataFrame, earlier: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """As ``validate_impressions``, for stacked rows. Rows that ``earlier`` holds already aren't accepted again."""
    basic = (F.when(F.col("id").isNull(), "null id")
             .when(F.col("ts").isNull(), "null ts")
             .when(F.col("deviceid").isNull(), "null deviceid")
             .when((F.col("split") == "train") & (F.col("target").isNull() | ~F.col("target").isin(0, 1)),
                   "target not 0 or 1"))
    # Only ids are moved, to find those that come more than once. Splits and hashes are compared,
    # and whole rows are moved, for these alone.
    sources = [stacked.where("id is not null").withColumn("earlier", F.lit(False))]
    if earlier is not None:
        sources.append(earlier.select(*STACKED_COLUMNS).withColumn("earlier", F.lit(True)))
    ids = reduce(DataFrame.union, [s.select("id", "earlier") for s in sources])
    several = stored_copy(ids.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), F.min("earlier").alias("gone"))
                          .where("copies > 1 AND NOT gone").select("id"), "several_ids")
    known = copied_if_small(several, several.count() * ENTRY_BYTES)
    seen = reduce(DataFrame.union, [with_hash(s.join(known, "id", "left_semi")).select("id", "split", "hash", "earlier") for s in sources])
    differ = lambda c: F.min(c) != F.max(c)
    repeated = stored_copy(seen.groupBy("id").agg(differ("split").alias("__splits"), differ("hash").alias("__variants"),
                                                  F.max("earlier").alias("__earlier")), "repeated_ids")
    reason = (F.when(F.col("__basic").isNotNull(), F.col("__basic"))
              .when(F.col("__splits"), "id in both logs")
              .when(F.col("__variants"), "id with different rows"))
    checked = (stacked.withColumn("__basic", basic)
               .join(copied_if_small(repeated, repeated.count() * ENTRY_BYTES), "id", "left").withColumn("reason", reason))
    quarantined = checked.where(F.col("reason").isNotNull()).select(*STACKED_COLUMNS, "reason")
    sound, once = checked.where(F.col("reason").isNull()), F.col("__splits").isNull()
    accepted = sound.where(once).select(*STACKED_COLUMNS).union(
        sound.where(~once & ~F.col("__earlier")).select(*STACKED_COLUMNS).dropDuplicates(["id"]))
    return with_time_parts(accepted).select(*INGESTED_COLUMNS), quarantined


def write_table(frame: DataFrame, path: str) -> None:
    """Write ``frame`` to ``path``, which must not exist."""
    frame.write.parquet(path)
