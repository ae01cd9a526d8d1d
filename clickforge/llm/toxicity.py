"""Toxicity scores of texts, after undoing disguised spelling.

Writers hide insults by look-alike characters, letters set apart and letters repeated. Each
such token is a lattice: every character may stand for several letters or for none. Viterbi
decoding under a character model, counted over all documents, restores the likeliest word.

Scores rest on beginnings of words that are frequent in toxic texts and rare in others. A
text's strongest ones go into a logistic model that is fitted on texts the word list has
not seen.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.common import table
from clickforge.llm.words import CODES, split_words, text_runs

PREFIXES = (4, 5, 6)           # bytes of a word's beginning
MAX_LABELLED = 50_000          # labelled rows that the model is fitted on
THRESHOLD = 0.3
RUN_BYTES = 1 << 20             # text that a task works on at once
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "il"}
BOUNDARY = 3.0                 # cost of a gap that ends a word; letters set apart have more gaps inside words
_KINDS = 28                    # gap, a to z, any other letter
_LEET = np.zeros(256, bool)
_LEET[[ord(c) for c in LOOK_ALIKES]] = True
_KIND = np.where((CODES >= 97) & (CODES <= 122), CODES - 96, np.where(CODES >= 128, 27, 0)).astype(np.int32)
_REPEATED = re.compile(r"(\S)\1+")
_CACHED = 40                   # characters of a token that is remembered with its words


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_KINDS ** 3, np.int64)
    for batch in batches:
        for _, data, _ in text_runs(batch.column("text"), RUN_BYTES):
            kind = _KIND[data]
            total += np.bincount(kind[:-2] * _KINDS ** 2 + kind[1:-1] * _KINDS + kind[2:], minlength=len(total))
    slots = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after two others, over all texts."""
    rows = docs.select("text").mapInArrow(_count_letters, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    counts = np.full(_KINDS ** 3, 0.1)
    for r in rows:  # 21,952 rows at most
        counts[r.slot] += r.n
    counts = counts.reshape(_KINDS, _KINDS, _KINDS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(token: str, model: np.ndarray, shorten: bool = True) -> str:
    """The likeliest words behind a disguised token or a run of letters set apart.

    With ``shorten``, characters that repeat the one before may stand for nothing.
    """
    paths = {(0, 0): (0.0, None)}  # best score and text for each last two letters; texts are linked backwards
    last = ""
    for ch in token:
        if ch.isalpha():
            options = [(ch, 0.0)]
        else:  # a look-alike, or a gap that sets letters apart or ends a word
            options = [(c, 1.0) for c in LOOK_ALIKES.get(ch, "")] or [("", 0.5), (" ", BOUNDARY)]
        if shorten and ch == last:
            options.append(("", 1.0))
        last, new = ch, {}
        for (a, b), (score, text) in paths.items():
            for letter, cost in options:
                if not letter or letter == " " and b == 0:
                    key, value = (a, b), (score - cost, text)
                else:
                    kind = 0 if letter == " " else ord(letter) - 96 if "a" <= letter <= "z" else 27
                    key, value = (b, kind), (score + model[a, b, kind] - cost, (text, letter))
                if key not in new or value[0] > new[key][0]:
                    new[key] = value
        paths = new
    _, text = max(((score + (model[a, b, 0] if b else 0.0), text) for (a, b), (score, text) in paths.items()), key=lambda p: p[0])
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters)).strip()


def readings(token: str, model: np.ndarray) -> str:
    """The restored words; where characters repeat, also with each pair kept, as in 'f00l'."""
    found = restore(token, model)
    pairs = _REPEATED.sub(r"\1\1", token)
    return f"{found} {restore(pairs, model, False)}" if _REPEATED.search(token) else found


def disguised(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of the texts that may be disguised words.

    These are tokens that mix letters and look-alikes or repeat a letter three times, and runs
    of three or more letters and look-alikes that are set apart by one mark each.
    """
    kind = _KIND[data]
    letter, leet = kind > 0, _LEET[data]
    hit = leet.copy()
    hit[2:] |= letter[2:] & (kind[2:] == kind[1:-1]) & (kind[2:] == kind[:-2]) & (kind[2:] < 27)
    at = np.flatnonzero(hit)
    edges = np.unique(np.concatenate([[-1], np.flatnonzero(data <= 32), [len(data)]]))
    after = np.searchsorted(edges, at)
    text = np.searchsorted(offsets, at, "right") - 1
    low, high = np.maximum(edges[after - 1] + 1, offsets[text]), np.minimum(edges[after], offsets[text + 1])
    letters = np.concatenate([[0], np.cumsum(letter)])
    mixed = letters[high] > letters[low]
    ranges = set(zip(low[mixed].tolist(), high[mixed].tolist()))

    solid = (CODES[data] > 0) | leet
    before, behind = np.append(False, solid[:-1]), np.append(solid[1:], False)
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], behind[inner - 1] = False, False
    single = np.flatnonzero((leet | letter & (kind < 27)) & ~before & ~behind)
    text = np.searchsorted(offsets, single, "right") - 1
    cuts = np.flatnonzero((np.diff(single) != 2) | (np.diff(text) > 0)) + 1
    first, last = np.append(0, cuts), np.append(cuts, len(single)) - 1
    for a, b in zip(first[last - first >= 2], last[last - first >= 2]):
        if letters[single[b] + 1] > letters[single[a]]:
            ranges.add((int(single[a]), int(single[b]) + 1))
    return sorted(ranges)


def _features(model: np.ndarray):
    """A function from a run of texts to (text number, three hashes) of its words, restored ones too."""
    remembered = lru_cache(1 << 16)(lambda token: readings(token, model))
    decode = lambda token: remembered(token) if len(token) <= _CACHED else readings(token, model)

    def run(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(data, offsets, PREFIXES)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        hashes = np.stack(words.prefixes)
        ranges = disguised(data, offsets) if len(data) > 2 else []
        if ranges:
            raw = data.tobytes()
            tokens = [decode(raw[a:b].decode("utf-8", "ignore").lower()).encode() for a, b in ranges]
            more = split_words(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]), PREFIXES)
            from_text = np.searchsorted(offsets, [a for a, _ in ranges], "right") - 1
            owner = np.concatenate([owner, np.repeat(from_text, np.diff(more.first))])
            hashes = np.concatenate([hashes, np.stack(more.prefixes)], axis=1)
            order = np.argsort(owner, kind="stable")
            owner, hashes = owner[order], hashes[:, order]
        return np.searchsorted(owner, np.arange(len(offsets))), hashes
    return run


def _count_beginnings(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _features(model.value)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy() > 0
            for row, data, offsets in text_runs(batch.column("text"), RUN_BYTES):
                first, hashes = features(data, offsets)
                own = [np.unique(hashes[:, a:b]) for a, b in zip(first[:-1], first[1:])]
                here = np.repeat(toxic[row:row + len(own)], [len(x) for x in own])
                names, at = np.unique(np.concatenate(own), return_inverse=True)
                bad = np.bincount(at, here, len(names)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(names)) - bad)],
                                                 ["name", "toxic", "clean"])
    return run


def _evidence(model, names, weights):
    """A function from an Arrow array of texts to three numbers each: the strongest entry, the
    mean of three, how many are strong."""
    features = _features(model.value)
    listed, value = names.value, weights.value
    maybe = np.zeros(1 << 20, bool)
    maybe[listed & np.uint64((1 << 20) - 1)] = True

    def run(texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), 3))
        for row, data, offsets in text_runs(texts, RUN_BYTES):
            first, hashes = features(data, offsets)
            best = np.zeros(hashes.shape[1])
            for own in hashes:
                at = np.flatnonzero(maybe[own & np.uint64((1 << 20) - 1)])
                slot = np.minimum(np.searchsorted(listed, own[at]), max(len(listed) - 1, 0))
                good = listed[slot] == own[at] if len(listed) else np.zeros(len(at), bool)
                best[at[good]] = np.maximum(best[at[good]], value[slot[good]])
            hit = np.flatnonzero(best)
            text = np.searchsorted(first, hit, "right") - 1
            for a, b in _runs(text):
                _, one = np.unique(hashes[-1, hit[a:b]], return_index=True)  # a word counts once
                top = np.sort(best[hit[a:b]][one])[::-1]
                out[row + text[a]] = top[0], top[:3].sum() / 3, math.log1p((top > 4).sum())
        return out
    return run


def _labelled_evidence(model, names, weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = _evidence(model, names, weights)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.float64()), *map(pa.array, weigh(batch.column("text")).T)],
                                             ["toxic", "top", "three", "many"])
    return run


def _runs(values: np.ndarray) -> zip:
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1), len(values)] if len(values) else [0]
    return zip(cuts[:-1], cuts[1:])


def _fit_logistic(x: np.ndarray, y: np.ndarray, turns: int = 30) -> np.ndarray:
    """Newton's method with a weak penalty; with one class only, its smoothed share."""
    x, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(beta)) * 0.1, x.T @ (y - p) - 0.1 * beta)
    return beta


def in_fold(doc_id: str = "doc_id"):
    """The quarter of the documents, 0 to 3, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4


def score_toxicity(docs: DataFrame, labelled: DataFrame, score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; higher means likelier toxic.

    ``labelled`` has (doc_id, text, toxic, fold) with folds 0 to 3: 0 and 1 teach the word
    list, 3 the logistic model. Null and empty texts get the score of a text without
    evidence. All columns pass through, and repeated rows are scored alike.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(letter_model(docs))
    labelled = labelled.where("toxic is not null")
    teach, tune = labelled.where("fold < 2").select("text", "toxic"), labelled.where("fold = 3").select("text", "toxic")
    counted = teach.mapInArrow(_count_beginnings(model), "name long, toxic long, clean long") \
                   .groupBy("name").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    n = teach.agg(F.sum(F.lit(1) * F.col("toxic")).alias("t"), F.count(F.lit(1)).alias("all")).first()
    bad, good = (n.t or 0) + 1, n["all"] - (n.t or 0) + 1
    # The last term holds back beginnings seen in few toxic texts.
    weight = F.log((F.col("t") + 0.5) / bad) - F.log((F.col("c") + 0.5) / good) - 1 / F.sqrt("t")
    entries = counted.where("t > 2").withColumn("w", weight).where("w > 2").collect()  # bounded by the labelled rows
    entries = np.array(sorted((e.name & (1 << 64) - 1, e.w) for e in entries), [("n", np.uint64), ("w", float)])
    names, weights = (spark.sparkContext.broadcast(entries[c].copy()) for c in "nw")

    seen = tune.mapInArrow(_labelled_evidence(model, names, weights), "toxic double, top double, three double, many double")
    seen = np.array(seen.collect(), float).reshape(-1, 4)  # MAX_LABELLED rows at most
    beta = _fit_logistic(seen[:, 1:], seen[:, 0])

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weigh = _evidence(model, names, weights)
        for some in texts:
            yield pa.array(1 / (1 + np.exp(-(beta[0] + weigh(some) @ beta[1:]))))

    return docs.withColumn(score_col, score("text"))


def labelled_texts(docs: DataFrame, labels: DataFrame, held_out: int = 2, limit: int = MAX_LABELLED) -> DataFrame:
    """(text, toxic, fold) of at most ``limit`` labelled rows outside the held-out quarter."""
    known = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .withColumn("fold", in_fold()).where(F.col("fold") != held_out)
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # The limit bounds what is broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic", "fold")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, labelled_texts(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", F.coalesce(in_fold() == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
