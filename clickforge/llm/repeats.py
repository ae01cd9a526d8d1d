"""Removal of every repeated string of 100 bytes, with suffix arrays over shards.

A byte goes if a 100-byte string over it also starts earlier: in a document with a smaller
id, or earlier in the same one. What counts is the input, not what is left of it.

Equal strings must meet in one shard. So each start of a 100-byte string gets a key, the
least hash among the 37-byte strings inside, which depends on these 100 bytes alone.
Neighbouring starts mostly share a key, and the text under them makes a piece. A first scan
finds the keys that occur more than once; a second one cuts the pieces under those and
deals them out by key. In a task they arrive sorted, so copies of a piece stream past and
only the first is held. Each shard's suffix array then finds the strings that different
pieces share. Strings under keys with very many pieces never meet: their first places come from
an aggregate that combines before the shuffle, and are joined back.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.common import table
from clickforge.llm.suffixes import earlier_repeat, suffix_array
from clickforge.llm.words import _INVERSE, _POWER, CHUNK_BYTES, mix, text_runs

LENGTH, GRAM = 100, 37   # the 64 grams of a string are halved six times to their least hash
KEY_BITS = 27            # of the tables of repeated and crowded keys: 16 MB each whatever the input
KEYS_AT_ONCE = 1 << 20   # keys that a task combines before it sends them
SHARD_BYTES = 4 << 20
CROWDED = 20_000         # pieces of one key from which only places and digests of its strings are sent


def _least_grams(grams: np.ndarray) -> np.ndarray:
    """The least of each 64 neighbouring values."""
    for step in (1, 2, 4, 8, 16, 32):
        grams = np.minimum(grams[:-step], grams[step:])
    return grams


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(key, first start, last start + 1, text number, tied) of the pieces, about a MB at a time.

    In a tied piece the least gram stands twice, as it does where text repeats itself within
    a piece: either in one string, or in more than the 64 starts that one gram can serve.
    """
    ends = offsets[1:]
    room = CHUNK_BYTES - LENGTH
    for at in range(0, len(data) - LENGTH + 1, room):
        part = data[at:at + room + LENGTH - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _POWER[:len(part)], out=total[1:])
        # The low seven bits hold the place, from either side, to see whether the least is unique.
        grams = mix((total[GRAM:] - total[:-GRAM]) * _INVERSE[:len(part) - GRAM + 1]) & ~np.uint64(127)
        least = _least_grams(grams)
        place = np.arange(len(grams), dtype=np.uint64) & np.uint64(127)
        twice = ((_least_grams(grams | place) + _least_grams(grams | (np.uint64(127) - place))) & np.uint64(127)) != 127
        text = np.searchsorted(ends, np.arange(at, at + len(least), 64), "right")
        text = np.repeat(text, 64)[:len(least)]
        crossing = np.flatnonzero(ends[np.minimum(text, len(ends) - 1)] <= np.arange(at, at + len(least)))
        text[crossing] = np.searchsorted(ends, crossing + at, "right")
        whole = ends[text] - np.arange(at, at + len(least)) >= LENGTH
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(least))
        good = whole[first]
        first, last = first[good], last[good]
        if len(first):
            tied = np.logical_or.reduceat(np.append(twice, False), np.stack([first, last], axis=1).ravel())[::2]
            tied |= last - first > 64
            yield mix(least[first], 9), first + at, last + at, text[first], tied


def _keys(ranges: int):
    """Blobs of keys by range. A key that a task has seen again, or whose piece may repeat itself, is
    there twice; ``more`` has such keys, each followed by the number of times that are left out."""
    edges = np.arange(ranges, dtype=np.uint64) << np.uint64(64 - ranges.bit_length() + 1)

    def blobs(found: list[np.ndarray]) -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(found), return_counts=True)
        often = times > 2
        more = np.stack([keys[often], times[often].astype(np.uint64) - np.uint64(2)], axis=1)
        keys = np.repeat(keys, np.minimum(times, 2))
        columns = [pa.array(np.arange(ranges), pa.int64())]
        for rows, order in ((keys, keys), (more, more[:, 0])):
            at = np.append(np.searchsorted(order, edges), len(rows))
            columns.append(pa.array([rows[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()))
        return pa.RecordBatch.from_arrays(columns, ["range", "keys", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for _, data, offsets in text_runs(batch.column("text")):
                for key, _, _, _, tied in _pieces(data, offsets):
                    found += [key, key[tied]]
                    size += len(key)
                if size >= KEYS_AT_ONCE:
                    yield blobs(found)
                    found, size = [], 0
        if found:
            yield blobs(found)
    return run


def _repeated_bits(ranges: int):
    def run(group: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.frombuffer(b, np.uint64) for b in group.column("keys").to_pylist()]))
        more = np.concatenate([np.frombuffer(b, np.uint64) for b in group.column("more").to_pylist()]).reshape(-1, 2)
        names, times = np.unique(keys[1:][keys[1:] == keys[:-1]], return_counts=True)
        np.add.at(times, np.searchsorted(names, more[:, 0]), more[:, 1].astype(np.int64))
        tables = []
        for chosen in (names, names[times + 1 >= CROWDED]):
            bits = np.zeros((1 << KEY_BITS) // ranges, bool)
            bits[(chosen >> np.uint64(64 - KEY_BITS)).astype(np.int64) % len(bits)] = True
            tables.append(pa.array([np.packbits(bits).tobytes()], pa.binary()))
        return pa.table({"range": group.column("range").slice(0, 1), "repeated": tables[0], "crowded": tables[1]})
    return run


def _marked(table_of_bits: bytes, keys: np.ndarray) -> np.ndarray:
    slot = (keys >> np.uint64(64 - KEY_BITS)).astype(np.int64)
    return np.frombuffer(table_of_bits, np.uint8)[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1 > 0


def _cut_pieces(repeated, crowded):
    """The pieces under repeated keys that aren't crowded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_runs(batch.column("text")):
                raw = data.tobytes()
                for key, first, last, text, tied in _pieces(data, offsets):
                    hit = np.flatnonzero(_marked(repeated.value, key) & ~_marked(crowded.value, key))
                    low, high, text = first[hit], last[hit] + LENGTH - 1, text[hit]
                    at = pa.array(text + row)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(at), batch.column("tie").take(at), pa.array(low - offsets[text]),
                         pa.array(key[hit].view(np.int64)), pa.array(tied[hit]),
                         pa.array([raw[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())],
                        ["doc_id", "tie", "start", "key", "tied", "piece"])
    return run


def _crowded_strings(crowded):
    """Place and 128-bit digest of each string under a crowded key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_runs(batch.column("text")):
                raw = data.tobytes()
                for key, first, last, text, _ in _pieces(data, offsets):
                    hit = _marked(crowded.value, key)
                    sizes = (last - first)[hit]
                    low = np.repeat(first[hit] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    text = np.repeat(text[hit], sizes)
                    digests = b"".join([blake2b(raw[a:a + LENGTH], digest_size=16).digest() for a in low.tolist()])
                    a, b = np.frombuffer(digests, np.int64).reshape(-1, 2).T
                    at = pa.array(text + row)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), batch.column("tie").take(at), pa.array(low - offsets[text]),
                                                      pa.array(a.copy()), pa.array(b.copy())], ["doc_id", "tie", "start", "a", "b"])
    return run


def _later_places(strings: DataFrame) -> DataFrame:
    """(doc_id, tie, low, high) of the strings that aren't at their first place."""
    strings = strings.withColumn("place", F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"), "tie", "start"))
    # The third key gives the join exchanges of its own, so that a very common string can be split over tasks.
    firsts = strings.groupBy("a", "b").agg(F.min("place").alias("first")).withColumn("h", F.xxhash64("a", "b"))
    return (strings.withColumn("h", F.xxhash64("a", "b")).join(firsts, ["a", "b", "h"]).where("place > first")
            .select("doc_id", "tie", F.col("start").alias("low"), (F.col("start") + LENGTH).alias("high")))


def _shard_repeats(shard: pa.Table) -> pa.RecordBatch:
    """Runs of starts whose string also starts earlier in another place of the shard."""
    ids = shard["doc_id"].fill_null(0).to_numpy()
    none, tie, start = shard["doc_id"].is_null().to_numpy(), shard["tie"].to_numpy(), shard["start"].to_numpy()
    order = np.lexsort((tie, ids, none))
    change = (np.diff(ids[order]) != 0) | (np.diff(tie[order]) != 0) | (np.diff(none[order].astype(np.int8)) != 0)
    document = np.empty(len(order), np.int64)
    document[order] = np.concatenate([[0], np.cumsum(change)])
    pieces = shard["piece"].to_pylist()
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.arange(len(text)) - begin[owner]
    suffixes = suffix_array(text)
    suffixes = suffixes[inside[suffixes] + LENGTH <= sizes[owner[suffixes]]]
    group = np.flatnonzero(np.concatenate([[True], ~earlier_repeat(text, suffixes, LENGTH)]))
    place = (document[owner[suffixes]] << 36) + start[owner[suffixes]] + inside[suffixes]
    first = np.repeat(np.minimum.reduceat(place, group), np.diff(np.append(group, len(place))))
    again = np.sort(suffixes[place > first])
    new = np.concatenate([[True], (np.diff(again) > 1) | (np.diff(owner[again]) > 0)]) if len(again) else np.zeros(0, bool)
    low, high = again[new], again[np.append(new[1:], True)] if len(again) else again
    at = owner[low]
    return pa.RecordBatch.from_arrays(
        [shard["doc_id"].take(pa.array(at)).combine_chunks(), pa.array(tie[at]), pa.array(start[at] + inside[low]),
         pa.array(start[at] + inside[high] + LENGTH)], ["doc_id", "tie", "low", "high"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of pieces that arrive sorted by key, content and place.

    A piece equal to the one before repeats as a whole. Only first ones are held, and only
    under keys with several contents or in tied pieces can they repeat in part.
    """
    held, size, last = [], 0, None
    for batch in filter(len, batches):
        key, piece = batch.column("key").to_numpy(), batch.column("piece")
        place = np.stack([batch.column("doc_id").fill_null(-1).to_numpy(), batch.column("tie").to_numpy(), batch.column("start").to_numpy()])
        same, copied = np.zeros(len(key), bool), np.zeros(len(key), bool)
        same[1:] = (key[1:] == key[:-1]) & pc.equal(piece[1:], piece[:-1]).to_numpy(zero_copy_only=False)
        copied[1:] = same[1:] & (place[:, 1:] == place[:, :-1]).all(axis=0)  # from a repeated row: no new place
        if last and last[:2] == (key[0], piece[0].as_py()):
            same[0], copied[0] = True, last[2] == place[:, 0].tolist()
        last = key[-1], piece[-1].as_py(), place[:, -1].tolist()
        again = batch.filter(pa.array(same & ~copied))
        low = again.column("start").to_numpy()
        yield pa.RecordBatch.from_arrays([again.column("doc_id"), again.column("tie"), pa.array(low),
                                          pa.array(low + pc.binary_length(again.column("piece")).to_numpy())], ["doc_id", "tie", "low", "high"])
        new = batch.filter(pa.array(~same))
        if not len(new):
            continue
        key = new.column("key").to_numpy()
        begin = 0
        if size > SHARD_BYTES:  # cut where a new key starts
            fresh = np.flatnonzero(np.concatenate([[held[-1].column("key")[-1].as_py() != key[0]], np.diff(key) != 0]))
            if len(fresh):
                begin = int(fresh[0])
                yield from _with_company([*held, new.slice(0, begin)])
                held, size = [], 0
        held.append(new.slice(begin))
        size += held[-1].nbytes
    if held:
        yield from _with_company(held)


def _with_company(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = pa.Table.from_batches(rows)
    key = shard["key"].to_numpy()
    near = np.concatenate([[False], key[1:] == key[:-1], [False]])
    shard = shard.filter(pa.array(near[1:] | near[:-1] | shard["tied"].to_numpy()))
    if len(shard):
        yield _shard_repeats(shard.combine_chunks())


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the repeated ranges out of each text."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
            raw = (text.as_py() or "").encode()
            parts, end, gone, n = [], 0, 0, 0
            for r in sorted(runs or [], key=lambda r: r["low"]):
                if r["low"] > end or not n:
                    parts.append(raw[end:r["low"]])
                    end, n = r["low"], n + 1
                gone += max(0, r["high"] - end)
                end = max(end, r["high"])
            kept.append(b"".join([*parts, raw[end:]]))
            removed.append(gone)
            spans.append(n)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                          pa.array(spans, pa.int64())], ["doc_id", "kept", "n_removed", "n_spans"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc_id, tie, low, high): byte ranges of (doc_id, tie, text) that repeat earlier text."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 << min(20, max(6, (size >> 28).bit_length()))
    blobs = docs.select("text").mapInArrow(_keys(ranges), "range long, keys binary, more binary")
    found = blobs.groupBy("range").applyInArrow(_repeated_bits(ranges), "range long, repeated binary, crowded binary").collect()
    bits = np.zeros((2, ranges, (1 << KEY_BITS) // ranges // 8), np.uint8)
    for r in found:
        bits[:, r["range"]] = np.frombuffer(r.repeated, np.uint8), np.frombuffer(r.crowded, np.uint8)
    repeated, crowded = [spark.sparkContext.broadcast(b.tobytes()) for b in bits]

    rows = docs.select("doc_id", "tie", "text")
    pieces = rows.mapInArrow(_cut_pieces(repeated, crowded), "doc_id long, tie long, start long, key long, tied boolean, piece binary")
    order = ["key", "piece", F.col("doc_id").isNull(), "doc_id", "tie", "start"]
    ranges_found = pieces.repartition("key").sortWithinPartitions(*order).mapInArrow(_shards, "doc_id long, tie long, low long, high long")
    if not bits[1].any():
        return ranges_found
    strings = rows.mapInArrow(_crowded_strings(crowded), "doc_id long, tie long, start long, a long, b long").checkpoint()
    return ranges_found.union(_later_places(strings))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_removed, n_spans) of each row of (doc_id, text).

    ``kept`` has the remaining UTF-8 bytes, which may start or end inside a character.
    Null texts are empty. A null id counts as the largest. Rows that repeat id and text are
    one document; with equal ids and different texts, a hash of the text decides the order.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie"))
    runs = (repeated_ranges(keyed).groupBy("doc_id", "tie").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
            .withColumnsRenamed({"doc_id": "d", "tie": "t"}))
    joined = keyed.join(runs, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("tie") == F.col("t")), "left")
    return joined.select("doc_id", "text", "runs").mapInArrow(_without, "doc_id long, kept binary, n_removed long, n_spans long")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as sizes and a digest."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
