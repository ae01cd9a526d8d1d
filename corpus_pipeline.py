"""A corpus pipeline: clean, deduplicate, decontaminate and mix documents for training.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's input. ``sf_dir`` holds the side tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import decontamination, line_dedup, mixing, near_duplicates, toxicity
from clickforge.llm.common import like_documents, table, text_key
from clickforge.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under the threshold."""
    labelled = toxicity.labelled_texts(docs, table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, labelled, "__toxicity")
    return like_documents(scored.where(F.col("__toxicity") < toxicity.THRESHOLD), docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated passages; those that held nothing else go."""
    cut = line_dedup.remove_repeated_lines(docs)
    left = cut.where((F.col("n_lines_removed") == 0) | (F.trim("text") != ""))
    changed = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return like_documents(left.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of near duplicates: one with the smallest id, null ids last."""
    row_key = lambda key: F.concat(key, F.coalesce(F.concat(F.lit(":"), F.col("doc_id").cast("string")), F.lit("")))
    classes = near_duplicates.near_duplicate_classes(docs.select("doc_id", "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    kept = classes.groupBy("class_key").agg(first).select("first.*").select(row_key(F.col("text_key")).alias("__row"))
    # Rows that repeat id and text are one.
    once = docs.withColumn("__row", row_key(text_key())).dropDuplicates(["__row"])
    return like_documents(once.join(kept, "__row", "left_semi"), docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs.select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    keys = leaks.select(F.col("text_key").alias("__key")).distinct()
    return like_documents(docs.join(keys, text_key() == F.col("__key"), "left_anti"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, source by source."""
    return mixing.mix_documents(docs)[1]


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last one's result."""
    folder, docs = new_work_dir(spark, "corpus"), table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
