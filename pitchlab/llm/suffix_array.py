"""Suffix arrays by induced sorting, on whole numpy arrays."""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray, n: int) -> np.ndarray:
    """The eight bytes from each of the first ``n`` positions as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((n,), dtype="<u8", buffer=padded.data, strides=(1,))


def _classify(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes are smaller than the next one, and where such a run begins on the left."""
    n = len(text)
    change = np.where(text[:-1] != text[1:], np.arange(n - 1), n)
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = np.zeros(n, bool)
    inside = change < n
    smaller[:-1][inside] = text[change[inside] + 1] > text[change[inside]]
    return smaller, np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1


def _deal(out: np.ndarray, at: np.ndarray, symbols: np.ndarray, items: np.ndarray, step: int) -> None:
    """Append ``items`` in order to the buckets of their symbols, upwards or downwards."""
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=256)
    used = np.flatnonzero(counts)
    inner = np.arange(len(items)) - np.repeat(np.cumsum(counts[used]) - counts[used], counts[used])
    out[np.repeat(at[used], counts[used]) + step * inner] = items[order]
    at[used] += step * counts[used]


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in the order that the ordered ``leftmost`` ones imply.

    Works on a whole bucket at a time. Only suffixes within a run of one byte
    induce others of their own bucket, so such a run takes a step per byte.
    """
    n = len(text)
    ends = np.cumsum(np.bincount(text, minlength=256))
    begins = ends - np.bincount(text, minlength=256)
    out = np.full(n, -1, np.int64)
    tails = ends - 1
    _deal(out, tails, text[leftmost[::-1]], leftmost[::-1], -1)

    heads = begins.copy()
    out_last = np.array([n - 1])
    _deal(out, heads, text[out_last], out_last, 1)
    for c in range(256):
        done = begins[c]
        while done < heads[c]:
            found, done = out[done:heads[c]] - 1, heads[c]
            found = found[found >= 0]
            found = found[~smaller[found]]
            _deal(out, heads, text[found], found, 1)
        found = out[tails[c] + 1:ends[c]] - 1
        found = found[~smaller[found]]
        _deal(out, heads, text[found], found, 1)

    tails = ends - 1
    for c in range(255, -1, -1):
        done = ends[c] - 1
        while done > tails[c]:
            found, done = out[tails[c] + 1:done + 1][::-1] - 1, tails[c]
            found = found[found >= 0]
            found = found[smaller[found]]
            _deal(out, tails, text[found], found, -1)
        found = out[begins[c]:heads[c]][::-1] - 1
        found = found[found >= 0]
        found = found[smaller[found]]
        _deal(out, tails, text[found], found, -1)
    return out


def same_prefix(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` bytes (8 or more) from each position in ``a`` equal those in ``b``."""
    words = words_at(np.concatenate([data, np.zeros(length, np.uint8)]), len(data) + length)
    alike = np.ones(len(a), bool)
    left = np.arange(len(a))
    for k in [*range(0, length - 8, 8), length - 8]:
        left = left[words[a[left] + k] == words[b[left] + k]]
    alike[:] = False
    alike[left] = True
    return alike


def _ranked(names: np.ndarray, reach: int) -> np.ndarray:
    """Ranks of the suffixes of ``names`` by their first ``reach`` entries: names of pairs, then of pairs of pairs."""
    step = 1
    while step < reach and names.max(initial=0) + 1 < len(names):
        after = np.zeros(len(names), np.int64)
        after[:-step] = names[step:] + 1
        names = np.unique(names * (len(names) + 2) + after, return_inverse=True)[1]
        step *= 2
    return names


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the suffixes of a byte array, ordered by their first ``depth`` bytes at least.

    Suffixes are classified by whether they are smaller than their right
    neighbour. The substrings between leftmost smaller suffixes are sorted by
    inducing and named, the string of names is sorted in turn, and its order
    induces that of all suffixes.
    """
    if len(text) < 2:
        return np.arange(len(text))
    smaller, leftmost = _classify(text)
    if len(leftmost) > 1:
        rank = np.full(len(text), -1, np.int64)
        rank[leftmost] = np.arange(len(leftmost))
        by_substring = _induce(text, smaller, leftmost)
        by_substring = by_substring[rank[by_substring] >= 0]
        lengths = np.diff(np.append(leftmost, len(text) + depth))
        size = np.minimum(lengths[rank[by_substring]] + 1, depth)
        fresh = np.ones(len(leftmost), np.int64)
        alike = size[1:] == size[:-1]
        a, b, size = by_substring[1:][alike], by_substring[:-1][alike], size[1:][alike]
        fresh[0] = 0
        fresh[np.flatnonzero(alike) + 1] = ~_same_sized(text, a, b, size)
        names = np.empty(len(leftmost), np.int64)
        names[rank[by_substring]] = np.cumsum(fresh)
        leftmost = leftmost[np.argsort(_ranked(names, depth // 2 + 1), kind="stable")]
    return _induce(text, smaller, leftmost)


def _same_sized(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether ``size`` bytes from ``a`` and ``b`` are equal, pair by pair."""
    if not len(a):
        return np.zeros(0, bool)
    words = words_at(np.concatenate([data, np.zeros(int(size.max()) + 8, np.uint8)]), len(data) + int(size.max()) + 1)
    alike = np.ones(len(a), bool)
    for k in range(0, int(size.max()), 8):
        left = np.flatnonzero(alike & (size > k))
        unused = (8 * np.maximum(0, 8 - (size[left] - k))).astype(np.uint64)
        alike[left] = ((words[a[left] + k] ^ words[b[left] + k]) << unused) == 0
    return alike


def repeated_from(text: np.ndarray, length: int) -> np.ndarray:
    """For each position the number of its class of equal ``length``-byte strings.

    Common prefixes with the preceding suffix are taken in text order, where
    neighbours in memory are compared one after another.
    """
    order = suffix_array(text, length)
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    alike = np.zeros(len(text), bool)
    alike[at] = same_prefix(text, at, before[at], length)
    classes = np.empty(len(text), np.int64)
    classes[order] = np.cumsum(~alike[order])
    return classes
