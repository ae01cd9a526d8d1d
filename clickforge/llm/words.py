"""Vectorised access to the words of an Arrow text column.

Python tasks of this package read whole batches of texts as one byte buffer and work on
NumPy arrays over it. A word is a run of letters and digits; ASCII letters and the accented
Latin-1 letters are compared without regard to case. Work arrays cover about a megabyte of
text at a time, so memory stays flat however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _byte_codes() -> np.ndarray:
    codes = np.zeros(256, np.uint8)
    for b in range(256):
        if chr(b).isalnum() and b < 128:
            codes[b] = ord(chr(b).lower())
        elif b >= 128:
            codes[b] = b
    return codes


CODES = _byte_codes()


def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


# Powers of an odd base and of its inverse modulo 2**64, for position-free word hashes.
_POWER = _powers(CHUNK_BYTES + 1, _ODD)
_INVERSE = _powers(CHUNK_BYTES + 1, pow(_ODD, -1, 1 << 64))


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x ^ np.uint64((salt * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of a run of texts, in order."""

    start: np.ndarray       # first byte of each word in the buffer
    end: np.ndarray         # byte after each word
    hash: np.ndarray        # 64-bit hash of each word
    prefixes: list          # for each asked length: hash of the word's first bytes
    first: np.ndarray       # for each text: index of its first word; one more entry at the end


def text_runs(column: pa.Array, limit: int = 8 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows with about ``limit`` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        stop = min(stop, len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def split_words(data: np.ndarray, offsets: np.ndarray, prefix_lengths: tuple[int, ...] = ()) -> Words:
    """The words of the texts that ``offsets`` marks in ``data``."""
    parts: list[tuple] = []
    at, size = 0, len(data)
    while at < size:
        stop = min(size, at + CHUNK_BYTES)
        codes = CODES[data[at:stop]]
        if stop < size and codes[-1] and CODES[data[stop]]:
            gaps = np.flatnonzero(codes == 0)
            if len(gaps):  # end between words; a single word of a whole chunk is cut
                stop = at + int(gaps[-1]) + 1
                codes = codes[:stop - at]
        parts.append(_chunk_words(codes, data[at:stop], at, offsets, prefix_lengths))
        at = stop
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), [none.astype(np.uint64)] * len(prefix_lengths),
                     np.zeros(len(offsets), np.int64))
    start, end, hashed = (np.concatenate([p[i] for p in parts]) for i in range(3))
    prefixes = [np.concatenate([p[3][i] for p in parts]) for i in range(len(prefix_lengths))]
    return Words(start, end, hashed, prefixes, np.searchsorted(start, offsets))


def _chunk_words(codes: np.ndarray, raw: np.ndarray, at: int, offsets: np.ndarray, lengths) -> tuple:
    # 0xC3 0x80..0x9E are the capitals of 0xC3 0xA0..0xBE.
    capital = np.flatnonzero(raw[:-1] == 0xC3) + 1
    capital = capital[(raw[capital] >= 0x80) & (raw[capital] <= 0x9E)]
    codes[capital] = raw[capital] + 0x20
    inside = codes != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, at + len(codes))] - at
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _POWER[:len(codes)], out=total[1:])
    base, unshift = total[start], _INVERSE[start]
    prefixes = []
    for n in lengths:
        cut = np.minimum(start + n, end)
        short = (end - start < n).astype(np.uint64)  # a shorter word counts whole, with its end
        prefixes.append(mix((total[cut] - base) * unshift + short, n))
    return start + at, end + at, mix((total[end] - base) * unshift), prefixes


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of ``size`` words, first index per text).

    A text with fewer words has one shingle, made of all of them; without words, none.
    """
    count = np.diff(words.first)
    total = np.zeros(len(words.hash) + size, np.uint64)
    for k in range(size):  # the word's place in the shingle salts its hash
        later = words.hash[k:]
        total[:len(later)] += later * _POWER[k + 1]
    keep = np.zeros(len(words.hash), bool)
    marks = np.zeros(len(words.hash) + 1, np.int64)
    full = count >= size
    np.add.at(marks, words.first[:-1][full], 1)
    np.add.at(marks, words.first[1:][full] - size + 1, -1)
    keep |= np.cumsum(marks[:-1]) > 0
    for text in np.flatnonzero((count > 0) & ~full):
        at = words.first[text]
        own = words.hash[at:at + count[text]]
        total[at] = np.sum(own * _POWER[1:len(own) + 1], dtype=np.uint64)
        keep[at] = True
    number = np.zeros(len(words.first), np.int64)
    number[1:] = np.cumsum(np.where(full, count - size + 1, np.minimum(count, 1)))
    return mix(total[:len(words.hash)][keep], 5), number
