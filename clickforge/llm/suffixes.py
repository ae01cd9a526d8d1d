"""Suffix arrays by induced sorting, on NumPy arrays.

Suffixes smaller than their right neighbour are S, the others L; an S suffix after an L one
starts a leftmost-smaller (LMS) substring. Sorted LMS suffixes induce the order of all L
suffixes in one pass over the buckets from the left, and these induce all S suffixes in one
pass from the right. A pass takes a bucket's known entries as one array operation, so its
number of steps depends on the alphabet and on runs of one byte, not on the text's length.
"""

from __future__ import annotations

import numpy as np


def _is_small(text: np.ndarray) -> np.ndarray:
    """Which suffixes are S; the last one is L, as the end sorts before every byte."""
    n = len(text)
    change = np.flatnonzero(text[:-1] != text[1:])
    up = np.append(text[change] < text[change + 1], False)
    return np.repeat(up, np.diff(np.concatenate([[-1], change, [n - 1]])))


def _spread(items: np.ndarray, chars: np.ndarray, out: np.ndarray, free: np.ndarray, step: int) -> None:
    """Append ``items`` to the buckets of ``chars``, in order, from ``free`` on by ``step``."""
    order = np.argsort(chars, kind="stable")
    sizes = np.bincount(chars, minlength=len(free))
    rank = np.arange(len(items)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[free[chars[order]] + step * rank] = items[order]
    free += step * sizes


def _induce(text: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the LMS suffixes in order."""
    n, sizes = len(text), np.bincount(text, minlength=256)
    high = np.cumsum(sizes)
    low = high - sizes
    out = np.empty(n, np.int64)

    def before(batch: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray]:
        left = batch[batch > 0] - 1
        left = left[small[left] == kind]
        return left, text[left]

    free = low.copy()
    _spread(np.array([n - 1]), text[-1:], out, free, 1)
    edges = np.searchsorted(text[lms], np.arange(257))  # LMS suffixes are in order of their first byte
    for c in np.flatnonzero(sizes):
        done = low[c]
        while done < free[c]:
            batch, done = out[done:free[c]].copy(), free[c]
            _spread(*before(batch, False), out, free, 1)
        _spread(*before(lms[edges[c]:edges[c + 1]], False), out, free, 1)
    larges, free = free, high - 1
    for c in np.flatnonzero(sizes)[::-1]:
        done = high[c] - 1
        while done > free[c]:
            batch, done = out[free[c] + 1:done + 1][::-1].copy(), free[c]
            _spread(*before(batch, True), out, free, -1)
        _spread(*before(out[low[c]:larges[c]][::-1], True), out, free, -1)
    return out


def _ranked(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of names, each turn doubling the names compared."""
    rank, width = names.astype(np.int64), 1
    while True:
        key = (rank + 1) * (len(rank) + 2)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[-1] == len(rank) - 1:
            return order
        rank[order] = new
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes) in order."""
    if len(text) < 2:
        return np.arange(len(text))
    small = _is_small(text)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lms) > 1:
        # A first pass from LMS suffixes in order of their first byte sorts LMS substrings.
        order = _induce(text, small, lms[np.argsort(text[lms], kind="stable")])
        is_lms = np.zeros(len(text), bool)
        is_lms[lms] = True
        order = order[is_lms[order]]
        names = np.empty(len(text), np.int64)
        names[order] = _names(text, lms, order)
        lms = lms[_ranked(names[lms])]
    return _induce(text, small, lms)


def _names(text: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Numbers for LMS substrings in ``order``; equal ones share a number."""
    length = np.empty(len(text), np.int64)
    length[lms] = np.diff(np.append(lms, len(text) - 1)) + 1
    size = length[order]
    same = size[1:] == size[:-1]
    pairs, at = np.flatnonzero(same), 0
    while len(pairs):
        equal = text[order[pairs] + at] == text[order[pairs + 1] + at]
        same[pairs[~equal]] = False
        at += 1
        pairs = pairs[equal & (size[pairs] > at)]
    # The last substring ends with the text and equals no other.
    last = np.flatnonzero(order == lms[-1])[0]
    same[max(last - 1, 0):last + 1] = False
    return np.concatenate([[0], np.cumsum(~same)])


def earlier_repeat(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """For each suffix after the first: whether it shares ``length`` bytes with the one before.

    Common prefixes are compared in text order, eight bytes at once and only as far as
    needed; suffixes must have ``length`` bytes.
    """
    order = np.argsort(suffixes[1:], kind="stable")
    a, b = suffixes[1:][order], suffixes[:-1][order]
    eight = np.lib.stride_tricks.sliding_window_view(text, 8) if len(text) >= 8 else None
    left = np.arange(len(a))
    for at in [*range(0, length - 7, 8), length - 8]:
        left = left[(eight[a[left] + at] == eight[b[left] + at]).all(axis=1)]
    out = np.zeros(len(a), bool)
    out[order[left]] = True
    return out
