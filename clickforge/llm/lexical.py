"""Ranked lexical search of many texts against a whole corpus, by best positions.

A term weighs the more the fewer documents hold it, and a document's share grows with the
term's occurrences and shrinks with its length. All scores are integers, so they don't depend
on the order of additions.

Each task holds lists of some documents per term, ordered by impact. A search reads them from
the top in parallel, and looks up every document it meets in the other lists directly. Both
kinds of access mark positions as seen. The best position of a list is the last one before a
gap; what follows these in all lists bounds the score of any document not met yet. A search
stops once that bound is strictly below its k-th score, which it carries from the documents a
task has seen before. The best of all tasks are merged by a window.

The texts searched for are taken in blocks of bounded size, each with a pass over the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.common import table
from clickforge.session import new_work_dir

RESULTS = 20
BLOCK_BYTES = 8 << 20        # texts searched for at once
SHARD_POSTINGS = 2_000_000   # term and document pairs in memory at once
FIRST_READ = 64              # positions read of each list at first; twice as many each time after
NO_ID = (1 << 63) - 1        # a missing id sorts last
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any character beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term says that ``holding`` of ``documents`` documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _count_terms(slots):
    """Per document: its number of terms, and which of the searched terms it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = slots.value
        for batch in batches:
            sizes, names, times = [], [], []
            for text in batch.column("text"):
                own = terms(text.as_py())
                found = Counter(map(slot.get, own))
                found.pop(None, None)
                sizes.append(len(own))
                names.append(np.fromiter(found, np.int32, len(found)).tobytes())
                times.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                                              pa.array(times, pa.binary())], ["doc_id", "n", "slots", "times"])
    return run


def _count_holders(n_slots: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_slots, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("slots").to_pylist()), np.int32)
            total += np.bincount(held, minlength=n_slots)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["slot", "n"])
    return run


class ImpactList(NamedTuple):
    """The documents of one term, by number and by impact."""

    documents: np.ndarray    # ascending
    impacts: np.ndarray      # of these documents
    places: np.ndarray       # position of each of these documents by impact, highest first
    order: np.ndarray        # index of the document at each position


def impact_lists(slots: np.ndarray, documents: np.ndarray, impacts: np.ndarray) -> dict[int, ImpactList]:
    """One list per slot; ``documents`` ascend within a slot."""
    by_slot = np.argsort(slots, kind="stable")
    slots, documents, impacts = slots[by_slot], documents[by_slot], impacts[by_slot]
    edges = np.flatnonzero(np.diff(slots, prepend=-1, append=-1))
    lists = {}
    for a, b in zip(edges[:-1], edges[1:]):
        order = np.argsort(-impacts[a:b], kind="stable")
        places = np.empty(b - a, np.int64)
        places[order] = np.arange(b - a)
        lists[int(slots[a])] = ImpactList(documents[a:b], impacts[a:b], places, order)
    return lists


def search(lists: list[tuple[int, ImpactList]], n_documents: int, least: int, k: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) that hold the best ``k`` with at least the score ``least``.

    ``lists`` has each term's occurrences in the text searched for. The first read takes ``step`` positions.
    """
    met = np.zeros(n_documents, bool)
    seen = [np.zeros(len(own.order) + 1, bool) for _, own in lists]   # a gap closes each list
    best = [0] * len(lists)
    found, scores = [], []
    at = 0
    while True:
        new = np.zeros(n_documents, bool)
        for _, own in lists:
            new[own.documents[own.order[at:at + step]]] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        score = np.zeros(len(new), np.int64)
        bound = 0
        for n, (times, own) in enumerate(lists):
            slot = np.minimum(np.searchsorted(own.documents, new), len(own.documents) - 1)
            hit = own.documents[slot] == new
            score[hit] += times * own.impacts[slot[hit]]
            seen[n][own.places[slot[hit]]] = True
            best[n] += int(np.argmin(seen[n][best[n]:]))
            if best[n] < len(own.order):
                bound += times * int(own.impacts[own.order[best[n]]])
        found.append(new)
        scores.append(score)
        have = np.concatenate(scores)
        if len(have) >= k:
            least = max(least, int(np.partition(have, len(have) - k)[len(have) - k]))
        if bound < max(least, 1):
            keep = have >= max(least, 1)
            return np.concatenate(found)[keep], have[keep]
        at, step = at + step, step * 2


def _search_shards(items: list[dict[int, int]], weights: np.ndarray, n_documents: int, n_terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        held, size = [], 0

        def shard() -> None:
            ids = np.concatenate([b.column("doc_id").fill_null(NO_ID).to_numpy() for b in held])
            n = np.concatenate([b.column("n").to_numpy() for b in held])
            slots, times = (np.frombuffer(b"".join(x for b in held for x in b.column(c).to_pylist()), np.int32).astype(np.int64)
                            for c in ("slots", "times"))
            counts = np.concatenate([np.fromiter(map(len, b.column("slots").to_pylist()), np.int64, b.num_rows) // 4 for b in held])
            owner = np.repeat(np.arange(len(ids)), counts)
            length = 75 + 25 * n * n_documents // n_terms
            lists = impact_lists(slots, owner, weights[slots] * (1_000_000_000 * times // (1000 * times + 12 * length[owner])))
            for i, wanted in enumerate(items):
                own = [(times, lists[slot]) for slot, times in wanted.items() if slot in lists]
                if not own:
                    continue
                least = int(top[i][0][-1]) if len(top[i][0]) == k else 0
                found, scores = search(own, len(ids), least, k, FIRST_READ)
                scores, found = np.concatenate([top[i][0], scores]), np.concatenate([top[i][1], ids[found]])
                order = np.lexsort((found, -scores))[:k]
                top[i] = scores[order], found[order]

        for batch in filter(len, batches):
            held.append(batch)
            size += sum(map(len, batch.column("slots").to_pylist())) // 4
            if size >= SHARD_POSTINGS:
                shard()
                held, size = [], 0
        if held:
            shard()
        counts = [len(scores) for scores, _ in top]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(items)), counts)), pa.array(np.concatenate([d for _, d in top])),
                                          pa.array(np.concatenate([s for s, _ in top]))], ["item", "doc", "score"])
    return run


def _search_block(docs: DataFrame, rows: list, k: int) -> DataFrame:
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "lexical")
    wanted = [Counter(terms(r.text)) for r in rows]
    slot = {term: n for n, term in enumerate(sorted(set().union(*wanted)))}
    items = [{slot[term]: times for term, times in own.items()} for own in wanted]
    docs.mapInArrow(_count_terms(spark.sparkContext.broadcast(slot)), "doc_id long, n long, slots binary, times binary") \
        .where("n > 0").write.parquet(folder)
    counted = spark.read.parquet(folder)
    total = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    holders = counted.select("slots").mapInArrow(_count_holders(len(slot)), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    weights = np.zeros(len(slot), np.int64)
    for r in holders.collect():   # at most one row per term searched for
        weights[r.slot] = term_weight(total.documents, r.n)
    found = counted.mapInArrow(_search_shards(items, weights, total.documents, total.terms or 1, k), "item long, doc long, score long")
    ids = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(rows)], "item long, item_id long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(F.broadcast(ids), "item")
            .select("item_id", "rank", F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "score"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents (doc_id, text) for each item (item_id, text).

    Only scores above 0 count; equal ones rank by ascending id, a missing one last. Null texts
    hold no terms. A repeated item counts once, whereas each row of ``docs`` is a document.
    """
    docs, items = docs.select(F.col("doc_id").cast("long"), "text"), items.select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(docs, rows, k) for b in range(blocks) if (rows := items.where(place == b).orderBy("item_id", "text").collect())]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    return whole


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents nearest in wording to each benchmark item."""
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
