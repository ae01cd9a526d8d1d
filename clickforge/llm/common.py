"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def text_key(text: str = "text") -> Column:
    """A key of a text's content (null counts as empty)."""
    return F.md5(F.coalesce(F.col(text), F.lit("")))


def like_documents(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """``kept`` with exactly the columns of ``docs``, in their order."""
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
