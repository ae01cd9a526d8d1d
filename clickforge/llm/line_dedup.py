"""Removal of repeated passages, found as overlapping windows of three lines.

Every three consecutive lines of a text make a window. A window that also occurs earlier
(in a document with a smaller id, or higher up in the same one) is a repeat, and the lines
under repeated windows are removed, except for lines that also lie under the first place of a
window with repeats. A passage of three lines or more therefore stays whole where it first
occurs, even if a copy overlaps it, and goes everywhere else. Single common lines are left alone.

Windows travel as two 64-bit hashes. Their first places come from an aggregate that
combines before the shuffle, so a window shared by a third of the corpus is one row per
task. Only the join back sees all places, and adaptive execution splits its hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.common import table, text_key


def _windows(lines):
    """Array of (pos, a, b) of all three-line windows that hold more than blanks."""
    hashes = F.transform(lines, lambda line: F.xxhash64(F.trim(line)))
    blank = F.xxhash64(F.lit(""))

    def window(h, i):
        three = [F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)]
        return F.when(~((three[0] == blank) & (three[1] == blank) & (three[2] == blank)),
                      F.struct(i.alias("pos"), F.xxhash64(*three).alias("a"),
                               F.xxhash64(F.lit(3), *reversed(three)).alias("b")))

    # The one-element array binds the hashes to a name, so that they are computed once.
    bound = F.transform(F.array(hashes), lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - 3), lambda i: window(h, i)))
    return F.when(F.size(lines) >= 3, F.get(bound, F.lit(0)))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, runs) of texts that repeat earlier lines.

    ``runs`` are line ranges [start, stop): repeats, and with ``first`` the first places of
    windows with repeats, which stay.
    """
    places = (docs.select("doc_id", text_key().alias("text_key"),
                          F.explode(_windows(F.split("text", "\n"))).alias("w"))
              .where(F.col("w").isNotNull())
              .select("doc_id", "text_key", "w.pos", "w.a", "w.b"))
    # A missing id comes after all others.
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key", "pos")
    first = (places.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where(F.col("first") != F.col("last")).select("a", "b", "first"))
    found = places.join(first, ["a", "b"]).select("doc_id", "text_key", "pos", (place == F.col("first")).alias("first")).distinct()
    own = Window.partitionBy("doc_id", "text_key", "first").orderBy("pos")
    return (found.withColumn("island", F.col("pos") - F.row_number().over(own))
            .groupBy("doc_id", "text_key", "first", "island")
            .agg(F.min("pos").alias("start"), (F.max("pos") + 3).alias("stop"))
            .groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("start", "stop", "first")).alias("runs"))
            .where(F.exists("runs", lambda r: ~r["first"])))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with (n_lines, n_lines_removed) added and repeated lines cut from ``text``.

    Needs ``doc_id`` and ``text``; other columns pass through. Texts of under three lines
    and null or empty texts come back as they are. Rows that repeat both id and text are
    one document and keep their text alike; with equal ids and different texts, the order
    of the texts' hashes decides which is earlier.
    """
    runs = repeated_runs(docs.select("doc_id", "text")).withColumnsRenamed(
        {"doc_id": "__run_doc", "text_key": "__run_key", "runs": "__runs"})
    joined = docs.join(runs, docs["doc_id"].eqNullSafe(runs["__run_doc"])
                       & (text_key() == runs["__run_key"]), "left")
    lines = F.split("text", "\n")
    under = lambda i, first: F.exists("__runs", lambda r: (r["first"] == first) & (i >= r.start) & (i < r.stop))
    kept = F.filter(lines, lambda _, i: under(i, True) | ~under(i, False))
    cut = F.col("__runs").isNotNull()
    return (joined.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)),
        "__kept": F.when(cut, kept)})
        .withColumns({
            "n_lines_removed": F.when(cut, F.col("n_lines") - F.size("__kept")).otherwise(0),
            "text": F.when(cut, F.array_join("__kept", "\n")).otherwise(F.col("text"))})
        .select(*docs.columns, "n_lines", "n_lines_removed"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated passages removed, and how many lines went."""
    return remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
