"""Prediction outputs: the template filled with probabilities and 0/1 decisions.

Each output is a folder of CSV part files whose name carries the validation AUC, the best
F1 and the mean of the written column, e.g. ``sub_prob_0.71_0.55_0.31``. Rows follow the
template's stored order: an ordinal taken at read time is carried through the join and
used to range-sort the output, so no single task has to hold the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_ordinal(template: DataFrame, name: str = "__ord") -> DataFrame:
    """Tag rows of a table just read with their file, their part of it and a number that grows along it."""
    return template.select("*", F.struct("_metadata.file_path", "_metadata.file_block_start",
                                         F.monotonically_increasing_id().alias("row")).alias(name))


def fill_template(template: DataFrame, scored: DataFrame, threshold: float) -> DataFrame:
    """(ordinal, id, probability, decision); a template id without a score gets a null
    probability and decision 0."""
    tagged = with_ordinal(template)
    joined = tagged.join(scored.select("id", "probability"), "id", "left")
    return joined.select("__ord", "id", F.col("probability").cast("double"),
                         F.when(F.col("probability") >= F.lit(threshold), 1).otherwise(0)
                         .cast("int").alias("decision"))


def write_prediction_files(template: DataFrame, scored: DataFrame, threshold: float,
                           auc: float | None, f1: float | None, out_dir: str) -> DataFrame:
    """Write both outputs under ``out_dir`` and return (id, probability, decision).

    An output that already exists is left alone and stops the job.
    """
    filled = fill_template(template, scored, threshold).checkpoint(eager=True)
    means = filled.agg(F.avg("probability").alias("p"), F.avg("decision").alias("d")).first()
    ordered = filled.orderBy("__ord")
    prob_dir = os.path.join(out_dir, f"sub_prob_{auc}_{f1}_{means['p']}")
    dec_dir = os.path.join(out_dir, f"sub_{auc}_{f1}_{means['d']}")
    ordered.select("id", F.col("probability").alias("target")).write \
        .option("header", True).csv(prob_dir)
    ordered.select("id", F.col("decision").alias("target")).write \
        .option("header", True).csv(dec_dir)
    return filled.select("id", "probability", "decision")
