"""Benchmark items inside documents, found through an edit-tolerant embedding.

Texts are sequences of words. The random walk of Chakraborty, Goldenberg and Koucky maps a
window of words to a longer string such that windows a few edits apart differ in few places
of their strings. Some places sampled from it make a signature; repeating walk and sample
brings an edited copy to at least one equal signature with the target probability. Windows
are as long as the items: a few sizes cover all, each item using the largest that fits its
beginning. Items that share a signature with a document are then aligned with it exactly.

A window within the allowed edits of an item must share most of its word pairs with it.
Windows that fail this against a fixed-size bit table of all items' word pairs can't match
and are left out before the embedding, which is where nearly all text ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.common import table, text_key
from clickforge.llm.words import mix, split_words, text_runs

EDIT_SHARE = 0.2      # word edits allowed, as a share of the item's words
MIN_WORDS = 5         # shorter items are phrases that any text may hold
SAMPLED = 4           # places of the embedding in a signature
RECALL = 0.99
# Share of embedding places that agree at the allowed edits, for windows up to a size; set from
# simulated substitutions in items of up to 240 words. Longer windows agree less often.
AGREEMENT = ((22, 0.68), (33, 0.64), (73, 0.57), (math.inf, 0.5))
PAIR_BITS = 22
_STRETCH = 64         # starts of windows that share one row


def repeats(size: int, recall: float = RECALL) -> int:
    """How many signatures a window of ``size`` words needs."""
    agreement = next(share for largest, share in AGREEMENT if size <= largest)
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement ** SAMPLED))


def window_size(words: int) -> int:
    """The largest of 5, 7, 10, 15, 22, 33, ... that is at most ``words``."""
    size = MIN_WORDS
    while size * 3 // 2 <= words:
        size = size * 3 // 2
    return size


def signatures(hashes: np.ndarray, starts: np.ndarray, size: int, rounds: int) -> np.ndarray:
    """One signature per start and repeat of the windows of ``size`` words."""
    out = np.empty((len(starts), rounds), np.uint64)
    padded = np.append(hashes, np.uint64(0))
    for r in range(rounds):
        places = set(np.random.default_rng(r * 7919 + size).choice(3 * size, SAMPLED, replace=False).tolist())
        walked, label = np.zeros(len(starts), np.int64), np.full(len(starts), r * 1000 + size, np.uint64)
        for step in range(max(places) + 1):
            symbol = np.where(walked < size, padded[np.minimum(starts + walked, len(hashes))], np.uint64(0))
            if step in places:
                label = mix(label * np.uint64(0x9E3779B97F4A7C15) + symbol)
            # The walk moves on if the symbol's random bit for this step is set.
            walked += (mix(symbol, r * 4096 + step) & np.uint64(1)).astype(np.int64) * (walked < size)
        out[:, r] = label
    return out


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes[:-1] * np.uint64(3) + hashes[1:] * np.uint64(5)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """(fewest word edits between ``item`` and any part of ``text``, end of that part)."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for n, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = n
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(new - places) + places
    return int(row.min()), int(row.argmin())


def _items(recall: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, sizes, labels, pairs = batch.column("item_id"), [], [], [], []
            for _, data, offsets in text_runs(batch.column("text")):
                words = split_words(data, offsets)
                for a, b in zip(words.first[:-1], words.first[1:]):
                    own = words.hash[a:b]
                    size = window_size(len(own)) if len(own) >= MIN_WORDS else 0
                    hashes.append(own.tobytes())
                    sizes.append(size)
                    labels.append(signatures(own, np.zeros(1, np.int64), size, repeats(size, recall))[0].view(np.int64) if size else [])
                    pairs.append(_pairs(own) if size else [])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(hashes, pa.binary()), pa.array(sizes, pa.int32()), pa.array(labels, pa.list_(pa.int64())),
                 pa.array(pairs, pa.list_(pa.int64()))], ["item_id", "words", "size", "labels", "pairs"])
    return run


def _stretches(sizes: list[tuple[int, int]], known, recall: float):
    """Rows of neighbouring windows that may match an item, with the words around them.

    ``sizes`` has each window size with the words of its longest item, since all edits of an
    item may lie in its window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table_of_pairs = np.unpackbits(np.frombuffer(known.value, np.uint8)).view(bool)
        for batch in batches:
            rows: list[tuple] = []
            for row, data, offsets in text_runs(batch.column("text")):
                words = split_words(data, offsets)
                if len(words.hash) < MIN_WORDS:
                    continue
                hits = np.zeros(len(words.hash) + 1, np.int32)
                np.cumsum(table_of_pairs[_pairs(words.hash)], out=hits[1:-1])
                hits[-1] = hits[-2]
                owner = None
                for size, longest in sizes:
                    needed = size - 1 - 2 * int(EDIT_SHARE * longest)
                    starts = np.flatnonzero(hits[size - 1:-1] - hits[:-size] >= needed)
                    if not len(starts):
                        continue
                    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first)) if owner is None else owner
                    starts = starts[owner[starts] == owner[starts + size - 1]]
                    if not len(starts):
                        continue
                    labels = signatures(words.hash, starts, size, repeats(size, recall)).view(np.int64)
                    cuts = [0, *(np.flatnonzero((np.diff(starts) > 1) | (np.diff(owner[starts]) > 0)) + 1), len(starts)]
                    for a, b in zip(cuts[:-1], cuts[1:]):
                        for at in range(a, b, _STRETCH):
                            stop, text = min(b, at + _STRETCH), owner[starts[at]]
                            low = max(words.first[text], starts[at] - size)
                            high = min(words.first[text + 1], starts[stop - 1] + 2 * size + 2)
                            rows.append((row + text, int(low - words.first[text]), size, words.hash[low:high].tobytes(),
                                         np.unique(labels[at:stop])))
            if rows:
                at, first, size, near, labels = zip(*rows)
                at = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array(first, pa.int64()),
                     pa.array(size, pa.int32()), pa.array(near, pa.binary()), pa.array(labels, pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "first_word", "size", "near", "labels"])
    return run


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edits, ends, counts = [], [], []
        for item, near, first in zip(*(batch.column(c).to_pylist() for c in ("words", "near", "first_word"))):
            item, near = np.frombuffer(item, np.uint64), np.frombuffer(near, np.uint64)
            fewest, end = int((~np.isin(item, near)).sum()), 0  # each word that isn't there is an edit
            if fewest <= EDIT_SHARE * len(item):
                fewest, end = edit_distance_within(item, near)
            edits.append(fewest)
            ends.append(first + end)
            counts.append(len(item))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), batch.column("item_id"), pa.array(edits, pa.int32()),
             pa.array(counts, pa.int32()), pa.array(ends, pa.int64())],
            ["doc_id", "text_key", "item_id", "edits", "item_words", "end_word"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, recall: float = RECALL) -> DataFrame:
    """(doc_id, text_key, item_id, edits, item_words, end_word): items that documents hold.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text). A document holds an item if
    some part of it is at most a fifth of the item's words away from it, in word edits.
    Items of under five words, null and empty ones too, are not looked for. Repeated rows
    of documents or items give one result.
    """
    spark = docs.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = (benchmark.select("item_id", "text").distinct().mapInArrow(
        _items(recall), f"item_id {id_type}, words binary, size int, labels array<bigint>, pairs array<bigint>")
        .where("size > 0").checkpoint())
    # Sizes grow by half each, so even long items need few. The table has 64 K rows at most.
    longest = F.max(F.octet_length("words") / 8).cast("int")
    sizes = sorted(tuple(r) for r in items.groupBy("size").agg(longest).collect())
    slots = items.select(F.explode("pairs").alias("p")).groupBy(F.floor(F.col("p") / 64).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits")).collect()
    bits = np.zeros(1 << (PAIR_BITS - 6), np.int64)
    for r in slots:
        bits[r.slot] = r.bits
    known = spark.sparkContext.broadcast(np.packbits(np.unpackbits(bits.view(np.uint8), bitorder="little")).tobytes())

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    stretches = docs.select("doc_id", "text", text_key().alias("text_key")).mapInArrow(
        _stretches(sizes, known, recall), f"doc_id {doc_type}, text_key string, first_word bigint, size int, near binary, "
        "labels array<bigint>").checkpoint()
    place = ["text_key", "first_word", "size"]
    met = (stretches.select(*place, F.explode("labels").alias("label"))
           .join(items.select("item_id", F.explode("labels").alias("label")), "label").select(*place, "item_id").distinct())
    pairs = stretches.drop("labels").join(met, place).join(items.select("item_id", "words"), "item_id")
    found = pairs.select("doc_id", "text_key", "item_id", "words", "near", "first_word").mapInArrow(
        _aligned, f"doc_id {doc_type}, text_key string, item_id {id_type}, edits int, item_words int, end_word bigint")
    best = F.min(F.struct("edits", "end_word", "item_words")).alias("b")
    return (found.where(F.col("edits") <= F.lit(EDIT_SHARE) * F.col("item_words")).groupBy("doc_id", "text_key", "item_id").agg(best)
            .select("doc_id", "text_key", "item_id", "b.edits", "b.item_words", "b.end_word"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_key")
