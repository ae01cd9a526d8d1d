"""The impression ingest job: declared schemas, validation, quarantine and one stacked
impression table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickforge.session import new_work_dir
from clickforge.sources import tables
from clickforge.sources.delivery import read_delivery
from clickforge.sources.ingest import validate_impressions, write_table
from clickforge.sources.schemas import SCHEMAS
from clickforge.plans.common import stacked_impressions_sql


def impression_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``impressions`` and ``quarantine`` under ``out_dir``; return the written table."""
    train = tables.read_table(spark, base_dir, "train_impressions")
    test = tables.read_table(spark, base_dir, "test_impressions")
    accepted, quarantined = validate_impressions(train, test)
    target = out_dir or new_work_dir(spark, "impression_ingest")
    write_table(accepted, os.path.join(target, "impressions"))
    write_table(quarantined, os.path.join(target, "quarantine"))
    return spark.read.parquet(os.path.join(target, "impressions"))


IMPRESSION_INGEST_SQL = f"""WITH {stacked_impressions_sql()}
SELECT id, split, target, "timestamp", ts, deviceid, newsid, guid, pos, app_version, device_vendor,
       netmodel, osversion, device_version, lng, lat, day,
       CAST(floor(((ts + 28800000) % 86400000) / 3600000) AS INTEGER) AS hour,
       CAST(floor(((ts + 28800000) % 3600000) / 60000) AS INTEGER) AS minute
FROM imp"""


def load_delivery(spark: SparkSession, delivery_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a delivery of all five inputs, ``<name>.csv`` each, into typed Parquet tables.

    Writes ``<name>.parquet`` for each table, so that ``out_dir`` serves every batch job as its
    input folder, and ``quarantine`` with the raw text of broken records by table. Returns the
    sound records of both logs, exact repeats kept.
    """
    target = out_dir or new_work_dir(spark, "delivery")
    for name, schema in SCHEMAS.items():
        rows, broken = read_delivery(spark, tables.table_path(delivery_dir, name, "csv"), schema)
        write_table(rows, tables.table_path(target, name))
        write_table(broken, os.path.join(target, "quarantine", f"table={name}"))
    logs = [spark.read.parquet(tables.table_path(target, name)) for name in ("train_impressions", "test_impressions")]
    return tables.stack_splits(*logs)
