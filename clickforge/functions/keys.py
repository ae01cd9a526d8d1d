"""Key expressions: the location pair and null-safe group keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCATION = "lng_lat"


def location_key(lng: str = "lng", lat: str = "lat") -> Column:
    """The reported location as one exact key; null when either coordinate is null."""
    return F.when(F.col(lng).isNotNull() & F.col(lat).isNotNull(),
                  F.struct(F.col(lng).alias("lng"), F.col(lat).alias("lat")))


def location_text(key: str = LOCATION) -> Column:
    """The location as text 'lng_lat'. Callers handle null locations."""
    return F.concat_ws("_", F.col(f"{key}.lng").cast("string"), F.col(f"{key}.lat").cast("string"))


def location_token(key: str = LOCATION) -> Column:
    """The location as a token for sequences; all unknown ones share the token 'missing'."""
    return F.when(F.col(key).isNotNull(), location_text(key)).otherwise("missing")


def with_location(frame: DataFrame, name: str = LOCATION) -> DataFrame:
    if name in frame.columns:
        return frame
    return frame.withColumn(name, location_key())


def group_key(keys: Sequence[str]) -> Column:
    """A non-null struct of the key columns.

    Struct equality treats null fields as equal, so joins and window partitions on this
    column make null a group of its own while keeping plain hash partitioning.
    """
    return F.struct(*[F.col(k) for k in keys])


def hashed_key(keys: Sequence[str]) -> Column:
    """A 128-bit hash of the key columns, never null; shorter to move than long texts.

    Among 10^12 keys, the odds that any two share a hash are about 1 in 10^15.
    """
    # The hash skips nulls, so which columns are null goes in as well.
    values = [*[F.col(k) for k in keys], *[F.col(k).isNull() for k in keys]]
    return F.struct(F.xxhash64(F.lit(1), *values).alias("h1"), F.xxhash64(F.lit(2), *values).alias("h2"))


def key_prefix(keys: Sequence[str]) -> str:
    return "_".join(keys)
