"""Readers of the input tables.

Tables live in one folder as ``<name>.parquet``, or as ``<name>.csv`` in sessions that say so. Every read declares its schema, so Parquet column pruning and filter pushdown
reach the scan and no job depends on type inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators.encoding import ENTRY_BYTES, copied_if_small
from clickforge.session import stored_copy
from clickforge.sources import schemas
from clickforge.sources.delivery import read_delivery


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


def input_format(spark: SparkSession) -> str:
    """``parquet``, or ``csv`` where the session sets ``spark.clickforge.inputFormat`` so."""
    return spark.conf.get("spark.clickforge.inputFormat", "parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; broken CSV records are left out."""
    schema = schemas.SCHEMAS[name]
    path = table_path(base_dir, name, input_format(spark))
    if input_format(spark) == "csv":
        return read_delivery(spark, path, schema)[0]
    frame = spark.read.parquet(path)
    # Cast to the declared types by name; a file with extra columns keeps only ours.
    return frame.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stored_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """An input table with the types it is stored in; CSV files have the declared ones."""
    if input_format(spark) == "csv":
        return read_table(spark, base_dir, name)
    return spark.read.parquet(table_path(base_dir, name))


def stored_files(spark: SparkSession, base_dir: str, *names: str) -> frozenset:
    """Path, size and time of the tables' files: equal as long as no file changes."""
    facts = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    return frozenset(tuple(r) for n in names
                     for r in spark.read.format("text" if input_format(spark) == "csv" else "parquet")
                     .load(table_path(base_dir, n, input_format(spark))).select(*facts).distinct().collect())


def dedupe_by_id(frame: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Keep one row per id, and none whose id ``earlier`` holds. Rows that share an id are exact
    copies (repeated deliveries).

    Only ids are grouped, to find those that come more than once. Whole rows are moved for
    these alone.
    """
    ids = frame.select(F.col("id").alias("__id"), F.lit(False).alias("__earlier"))
    if earlier is not None:
        ids = ids.union(earlier.select("id", F.lit(True)))
    repeated = stored_copy(ids.groupBy("__id").agg(F.count(F.lit(1)).alias("copies"), F.max("__earlier").alias("__earlier"), F.min("__earlier").alias("gone"))
                           .where("copies > 1 AND NOT gone").select("__id", "__earlier"), "repeated_ids")
    n = repeated.count()
    if not n:
        return frame
    known, same = copied_if_small(repeated, n * ENTRY_BYTES), F.col("id").eqNullSafe(F.col("__id"))
    return frame.join(known, same, "left_anti").union(
        frame.join(known.where("NOT __earlier"), same, "left_semi").dropDuplicates(["id"]))


def train_rows(spark: SparkSession, base_dir: str, dedupe: bool = True) -> DataFrame:
    frame = read_table(spark, base_dir, "train_impressions")
    return dedupe_by_id(frame) if dedupe else frame


def test_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    # Ids of the unlabelled log are unique, so no deduplication is needed.
    return read_table(spark, base_dir, "test_impressions")


def stack_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both logs by name with a ``split`` column; test rows get null labels."""
    train = train.withColumn("split", F.lit("train"))
    test = test.withColumn("split", F.lit("test"))
    stacked = train.unionByName(test, allowMissingColumns=True)
    return stacked.select(*schemas.STACKED_COLUMNS)


def impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both logs stacked, one row per impression."""
    return stack_splits(train_rows(spark, base_dir), test_rows(spark, base_dir))
