"""Removal of passages that occur in earlier documents, found by doubling window lengths.

A word goes if a window of 50 words over it also starts in a document with a smaller id. What
counts is the input, not what is left of it, and a document's own repeats stay.

Windows are compared level by level. A short one that occurs in one document only rules out
every longer window over it, so only windows that repeat at one length are extended to twice
that length, until the asked length is reached or no candidates survive. On the lower levels
each full-length window is stood for by the least hash among the short windows inside. That
choice depends on its words alone, so equal windows choose alike, and neighbours mostly share
it: a level sends one row for about a dozen windows.

A window's first document comes from an aggregate that combines before the shuffle, and
adaptive execution splits hot keys in the join back. Whole copies of a text leave the search
after the first level, since all their windows repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.common import table, text_key
from clickforge.llm.words import mix
from clickforge.session import new_work_dir

LENGTH = 50
SHORTEST = 25                # windows of the first level have at most so many words
NO_ID = (1 << 63) - 1        # a missing id counts as the largest
_RUN_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(raw: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about a megabyte at a time; only space and tab to return part words."""
    at = 0
    while at < len(raw):
        gap = _SPACE.search(raw, at + _RUN_BYTES)
        stop = gap.start() if gap else len(raw)
        yield raw[at:stop].split()
        at = stop


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive values, built from the hashes of its two halves."""
    if length == 1:
        return words
    half = (length + 1) // 2
    short = window_hashes(words, half)
    shift = length - half
    return mix(short[:len(short) - shift] * np.uint64(0x9E3779B97F4A7C15) + short[shift:], length)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    if width == 1:
        return values
    half = (width + 1) // 2
    short = _least(values, half)
    return np.minimum(short[:len(short) - width + half], short[width - half:])


def _text_hashes(texts: list) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, words per text) of runs of texts with about a megabyte."""
    row, held, counts, size = 0, [], [], 0
    hashed = lambda words: pd.util.hash_array(np.fromiter(words, object), categorize=True)
    for n, text in enumerate(texts):
        raw = (text or "").encode()
        parts = list(map(hashed, word_blocks(raw))) if len(raw) > _RUN_BYTES else None
        held.append(np.concatenate(parts) if parts else raw.split())
        counts.append(len(held[-1]))
        size += len(raw)
        if size >= _RUN_BYTES or n == len(texts) - 1:
            plain = hashed(chain.from_iterable(h for h in held if isinstance(h, list)))
            at, out = 0, []
            for h in held:
                out.append(h if isinstance(h, np.ndarray) else plain[at:at + len(h)])
                at += len(h) if isinstance(h, list) else 0
            yield row, np.concatenate(out).astype(np.uint64), np.array(counts)
            row, held, counts, size = n + 1, [], [], 0


def _windows(level: int, length: int):
    """Rows (key, check, doc, tie, low, high): full-length windows starting in [low, high) under one key.

    With a column of ranges, only windows that start in one of them count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column("ranges").to_pylist() if "ranges" in batch.schema.names else None
            for row, words, counts in _text_hashes(batch.column("text").to_pylist()):
                if len(words) < length:
                    continue
                first = np.cumsum(counts) - counts
                inside = np.zeros(len(words) + 1, np.int64)
                for n in np.flatnonzero(counts >= length):
                    last = counts[n] - length + 1
                    for r in ranges[row + n] if ranges else [{"low": 0, "high": last}]:
                        inside[first[n] + r["low"]] += 1
                        inside[first[n] + r["high"]] -= 1
                inside = np.cumsum(inside)[:len(words) - length + 1] > 0
                key = _least(window_hashes(words, level), length - level + 1)
                new = np.ones(len(key), bool)
                text = np.repeat(np.arange(len(counts)), counts)[:len(key)]
                new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
                low = np.flatnonzero(new)
                high = np.append(low[1:], len(key))
                low, high = low[inside[low]], high[inside[low]]
                owner = np.searchsorted(first, low, "right") - 1
                place = pa.array(owner + row)
                check = np.zeros(len(low), np.uint64)
                if level == length:  # a second hash makes 95 bits of the keys that decide
                    check = window_hashes(words ^ np.uint64(0x5851F42D4C957F2D), length)[low] >> np.uint64(33)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[low].view(np.int64)), pa.array(check.astype(np.int32)), batch.column("doc").take(place),
                     batch.column("tie").take(place), pa.array((low - first[owner]).astype(np.int32)),
                     pa.array((high - first[owner]).astype(np.int32))], ["key", "check", "doc", "tie", "low", "high"])
    return lambda docs: docs.mapInArrow(run, "key long, check int, doc long, tie long, low int, high int")


def _levels(length: int) -> list[int]:
    """Window lengths, each half of the next, rounded up."""
    levels = [length]
    while levels[0] > SHORTEST:
        levels.insert(0, (levels[0] + 1) // 2)
    return levels


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, tie, runs, whole) of the texts (doc, tie, text) that repeat an earlier document.

    ``runs`` are ranges [low, high) of window starts; ``whole`` marks copies of a whole text.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "passages")
    own = docs.select("doc", "tie", text_key().alias("text_key"))
    firsts = own.groupBy("text_key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    alike = F.struct("text_key").alias("alike")   # not the aggregate's own key, so that hot texts can be split
    copies = (own.select("doc", "tie", alike).join(firsts.select(alike, "first"), "alike")
              .where("doc > first").select("doc", "tie").distinct())
    alive = None
    for level in _levels(length):
        texts = docs if alive is None else docs.join(alive, ["doc", "tie"])
        windows = _windows(level, length)(texts)
        shared = windows.groupBy("key", "check").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
        # Joined on one column of both, the aggregate is dealt anew, and hot keys can be split.
        both = F.struct("key", "check").alias("both")
        found = windows.select(both, "doc", "tie", "low", "high").join(shared.select(both, "first"), "both")
        if level == length:
            found = found.where("doc > first")
        runs = found.groupBy("doc", "tie").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
        if alive is None:
            runs = runs.join(copies, ["doc", "tie"], "left_anti")
        runs.write.parquet(f"{folder}/{level}")
        alive = spark.read.parquet(f"{folder}/{level}")
        if alive.isEmpty():
            break
    return alive.select("doc", "tie", F.col("ranges").alias("runs"), F.lit(False).alias("whole")).union(
        copies.select("doc", "tie", F.lit(None), F.lit(True)))


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, runs, whole in zip(batch.column("text"), batch.column("runs").to_pylist(), batch.column("whole").to_pylist()):
                blocks = list(word_blocks((text.as_py() or "").encode()))
                n = sum(map(len, blocks))
                gone = np.zeros(n + 1, np.int64)
                if whole and n >= length:
                    runs = [{"low": 0, "high": n - length + 1}]
                for r in runs or []:
                    gone[r["low"]] += 1
                    gone[r["high"] + length - 1] -= 1
                stay = (np.cumsum(gone[:-1]) == 0).tolist() if runs else None
                if stay:
                    blocks = [[w for w, s in zip(chain.from_iterable(blocks), stay) if s]]
                kept.append(b" ".join(map(b" ".join, filter(None, blocks))).decode())
                total.append(n)
                removed.append(n - sum(stay) if stay else 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                                              pa.array(removed, pa.int64())], ["doc_id", "kept", "n_words", "n_removed"])
    return run


def remove_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, kept, n_words, n_removed) of each row of (doc_id, text); other columns are left out.

    ``kept`` has the remaining words, joined by one space. Null texts have no words, and texts
    of fewer than ``length`` words stay whole. Rows with equal ids never repeat each other.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie"), "text")
    runs = repeated_windows(keyed.select("doc", "tie", "text"), length)
    return (keyed.join(runs, ["doc", "tie"], "left").select("doc_id", "text", "runs", "whole")
            .mapInArrow(_cut(length), "doc_id long, kept string, n_words long, n_removed long"))


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as numbers of words and a digest."""
    return remove_passages(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
