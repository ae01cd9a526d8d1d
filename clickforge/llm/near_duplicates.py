"""Near-duplicate texts: a Jaccard join on word shingles by a MinHash LSH forest.

Each distinct text gets one label of minimum hashes per tree. Labels sorted by prefix form a
trie, and texts under one node of it are compared. Prefixes start at their full length and
are shortened until a pair at the threshold shares a node in some tree with the target
probability. Every comparison is exact, on the whole shingle sets.

Copies of a text are compared once. Nodes that hold the same texts as one in an earlier tree
are skipped, and a pair counts only in the first tree that joins it. The texts of a node
are dealt into blocks that meet two at a time, so no task holds a large group; a task gives
back a number of links and one root per text instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.common import table, text_key
from clickforge.llm.components import connected_components
from clickforge.llm.words import mix, shingles, split_words, text_runs

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.99
TREES, LONGEST_PREFIX = 10, 8
BLOCK = 256


def prefix_length(similarity: float, trees: int, longest: int, recall: float) -> int:
    """The longest prefix at which two texts of ``similarity`` meet with ``recall``."""
    for length in range(longest, 1, -1):
        if 1 - (1 - similarity ** length) ** trees >= recall:
            return length
    return 1


def _forest_nodes(grams: np.ndarray, first: np.ndarray, trees: int, length: int) -> np.ndarray:
    """The trie node of each text in each tree; texts must have shingles."""
    nodes = np.empty((len(first) - 1, trees), np.uint64)
    for tree in range(trees):
        label = np.full(len(first) - 1, tree + 1, np.uint64)
        for level in range(length):
            odd = int(mix(np.array([tree * 64 + level + 1], np.uint64))[0]) | 1
            least = np.minimum.reduceat(grams * np.uint64(odd), first[:-1])
            label = mix(label * np.uint64(0x9E3779B97F4A7C15) + least)
        nodes[:, tree] = label
    return nodes


def _signatures(trees: int, length: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key")
            for row, data, offsets in text_runs(batch.column("text")):
                grams, first = shingles(split_words(data, offsets), words)
                some = np.flatnonzero(np.diff(first))
                if len(some):
                    nodes = _forest_nodes(grams, np.append(first[some], first[-1]), trees, length)
                    flat = pa.array(nodes.reshape(-1).view(np.int64))
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * trees), flat)
                    yield pa.RecordBatch.from_arrays([keys.take(pa.array(row + some)), lists], ["text_key", "nodes"])
    return run


def _shingle_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_runs(batch.column("text")):
                grams, first = shingles(split_words(data, offsets), words)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").slice(row, len(sets)), pa.array(sets, pa.binary())], ["text_key", "grams"])
    return run


def overlaps(sets: list[np.ndarray], step: int = 1 << 21) -> np.ndarray:
    """Matrix of the numbers of values that any two sets share."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, (names, column) = owner[shared], np.unique(column[shared], return_inverse=True)
    out, width = np.zeros((len(sets), len(sets)), np.float64), max(1, step // len(sets))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for at in range(0, len(names), width):
        a, b = np.searchsorted(column, [at, at + width])
        held = np.zeros((len(sets), min(width, len(names) - at)), np.float32)
        held[owner[a:b], column[a:b] - at] = 1
        out += held @ held.T
    return out


def _linked(keys: list, side: np.ndarray, nodes: np.ndarray, sets: list[np.ndarray], tree: int, across: bool,
            similarity: float) -> list[tuple]:
    """(text_key, links, root) of the texts of one comparison that have links."""
    fits = side[:, None] != side[None, :] if across else ~np.eye(len(keys), dtype=bool)
    for earlier in range(tree):
        fits &= nodes[:, earlier, None] != nodes[None, :, earlier]
    if not fits.any():
        return []
    sizes = np.array([len(s) for s in sets])
    both = overlaps(sets)
    linked = fits & (both >= similarity * (sizes[:, None] + sizes - both) - 1e-9)
    root, near = np.arange(len(keys)), linked | np.eye(len(keys), dtype=bool)
    while True:
        new = np.where(near, root[None, :], len(keys)).min(axis=1)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return [(keys[i], int(linked[i].sum()), keys[root[i]]) for i in np.flatnonzero(linked.any(axis=1))]


def _compare(similarity: float):
    """Compares the texts of each (node, i, j); rows arrive sorted by these."""
    def flush(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in
                                           enumerate((pa.string(), pa.int64(), pa.string()))], ["text_key", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members, out = None, [], []

        def done() -> None:
            if len(members) > 1:
                keys, side, nodes, grams = zip(*members)
                out.extend(_linked(list(keys), np.array(side), np.array(nodes), [np.frombuffer(g, np.uint64) for g in grams],
                                   group[3], group[1] != group[2], similarity))

        for batch in batches:
            at = [batch.column(c).to_pylist() for c in ("node", "i", "j", "tree")]
            rest = [batch.column(c) for c in ("text_key", "side", "nodes", "grams")]
            for n, name in enumerate(zip(*at)):
                if name != group:
                    done()
                    group, members = name, []
                members.append(tuple(c[n].as_py() for c in rest))
            if out:
                yield flush(out)
                out = []
        done()
        if out:
            yield flush(out)
    return run


def near_duplicate_links(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, words: int = WORDS,
                         trees: int = TREES, longest_prefix: int = LONGEST_PREFIX, block: int = BLOCK) -> DataFrame:
    """(text_key, links, root): partial counts of links per distinct text, and a linked text."""
    length = prefix_length(similarity, trees, longest_prefix, recall)
    texts = docs.select("doc_id", "text", text_key().alias("text_key"))
    nodes = (texts.select("text_key", "text").mapInArrow(_signatures(trees, length, words), "text_key string, nodes array<bigint>")
             .groupBy("text_key").agg(F.first("nodes").alias("nodes")).checkpoint())
    places = nodes.select("text_key", F.posexplode("nodes").alias("tree", "node"))
    crowded = (places.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("tree").alias("tree"),
                                          F.bit_xor(F.xxhash64("text_key")).alias("x"),
                                          F.bit_xor(F.xxhash64(F.lit(1), "text_key")).alias("y")).where("n > 1")
               .groupBy("n", "x", "y").agg(F.min(F.struct("tree", "node")).alias("f"))
               .select("f.node", "f.tree", "n"))
    members = places.drop("tree").join(crowded, "node").checkpoint()
    # One document stands for all copies of a text.
    some = members.select("text_key").distinct()
    shown = (texts.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).join(some, "text_key")
             .withColumnsRenamed({"text_key": "k", "doc_id": "d"}))
    sets = (texts.join(shown, (F.col("text_key") == F.col("k")) & F.col("doc_id").eqNullSafe(F.col("d")))
            .select("text_key", "text").mapInArrow(_shingle_sets(words), "text_key string, grams binary")
            .dropDuplicates(["text_key"]))
    blocks = F.ceil(F.col("n") / block).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.withColumn("blocks", blocks)
             .withColumn("side", F.pmod(F.xxhash64(F.lit(2), "text_key"), "blocks").cast("int")).withColumn("o", other)
             .select("text_key", "node", "tree", "side", F.least("side", "o").alias("i"), F.greatest("side", "o").alias("j"))
             .join(nodes, "text_key").join(sets, "text_key"))
    return (dealt.repartition("node", "i", "j").sortWithinPartitions("node", "i", "j")
            .select("node", "i", "j", "tree", "text_key", "side", "nodes", "grams")
            .mapInArrow(_compare(similarity), "text_key string, links bigint, root string"))


def near_duplicate_classes(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, text_key, class_key, class_id, n_links, n_copies), a row per row of (doc_id, text).

    Texts with a Jaccard similarity of 0.8 or more on five-word shingles are linked, and
    linked texts and their copies form a class, named by its smallest ``doc_id`` (null if
    none has one); ``class_key`` tells classes apart even so. ``n_links`` counts the different texts linked to this one, ``n_copies``
    the rows with exactly this text. A text of fewer than five words equals only texts with
    the same words. Texts without words, null ones too, are alike only as exact copies.
    """
    links = near_duplicate_links(docs, **options).checkpoint()
    counts = links.groupBy("text_key").agg(F.sum("links").alias("n_links"))
    roots = connected_components(links.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    own = docs.select("doc_id", text_key().alias("text_key"))
    texts = (own.groupBy("text_key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n_copies"))
             .join(roots.withColumnRenamed("node", "text_key"), "text_key", "left").join(counts, "text_key", "left")
             .withColumn("root", F.coalesce("root", "text_key")))
    # The second key gives the join exchanges of its own, so that a very large class can be split over tasks.
    named = texts.groupBy("root").agg(F.min("least").alias("class_id")).withColumn("h", F.xxhash64("root"))
    return (own.join(texts.withColumn("h", F.xxhash64("root")).join(named, ["root", "h"]), "text_key")
            .select("doc_id", "text_key", F.col("root").alias("class_key"), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class, links and copies of every document."""
    return near_duplicate_classes(table(spark, folder, "documents")).drop("text_key", "class_key")
