"""The labelled log from a stream of impressions and a stream of clicks.

Both streams meet in one aggregate by impression id, whose state holds what is known of each
id so far. Every micro-batch writes the rows that it changed, and readers take the last one of
each id. So a click counts before its impression, hours after it, or twice. As a click may come
however late, no state expires; it is split by id, and for long logs the session should keep it
in RocksDB (``spark.sql.streaming.stateStore.providerClass``), outside the heap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.sources.schemas import TEST_IMPRESSIONS, TRAIN_IMPRESSIONS
from clickforge.streaming.microbatch import read_latest, run_to_end, write_batch

SHOWN = [c for c in TEST_IMPRESSIONS.names if c != "id"]


def label_impressions(impressions: DataFrame, clicks: DataFrame, out_dir: str) -> DataFrame:
    """Label all ``impressions`` that have arrived by the ``clicks`` (id, timestamp) that have.

    Both are streams. A new run with the same ``out_dir`` goes on where the last one ended. Returns one row
    per impression id with the columns of the labelled log; ``target`` is 1 if a click with its id arrived.
    Of several clicks, the latest time counts. Clicks without an impression wait for it; rows without an id are left out.
    """
    shown, click = F.struct(*SHOWN).alias("shown"), F.struct("timestamp").alias("click")
    both = impressions.select("id", shown).unionByName(clicks.select("id", click), allowMissingColumns=True)
    known = both.where("id IS NOT NULL").groupBy("id").agg(F.max("shown").alias("shown"), F.max("click").alias("click"))
    log = os.path.join(out_dir, "labelled")

    def handle(batch: DataFrame, batch_id: int) -> None:
        labelled = batch.where("shown IS NOT NULL").select(
            "id", F.col("click").isNotNull().cast("int").alias("target"), "click.timestamp", "shown.*")
        write_batch(labelled.select(*TRAIN_IMPRESSIONS.names), log, batch_id)

    run_to_end(known, handle, os.path.join(out_dir, "_checkpoint"), mode="update")
    return read_latest(impressions.sparkSession, log, TRAIN_IMPRESSIONS, "id")
