"""Whole Arrow batches of texts as byte arrays, cut into words and hashed without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
#: Words hashed at a time; each of their bytes takes several numbers meanwhile.
HASHED = 1 << 16

#: Bytes that end a word: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])

_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(33))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    a, b, shift = _MIX
    x = (x ^ (x >> shift)) * a
    x = (x ^ (x >> shift)) * b
    return x ^ (x >> shift)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def byte_table(inside: bytes) -> np.ndarray:
    """Which of the 256 byte values are in ``inside``."""
    found = np.zeros(256, dtype=bool)
    found[np.frombuffer(inside, dtype=np.uint8)] = True
    return found


WORD_BYTES = ~byte_table(SPACES)


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with at most ``limit`` bytes of text (one longer text stands alone).

    Yields the rows, the UTF-8 bytes of their texts in one array, and where each
    text begins in it (one entry more than rows). Null texts are empty.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=texts.offset + len(texts) + 1)[texts.offset:]
        data = texts.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at), data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
            at = to


def lower(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case; other bytes stay."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of every word in the texts; a word never runs over the end of a text."""
    mask = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.roll(mask, 1), np.roll(mask, -1)
    begins = np.flatnonzero(mask & (~before | edge[:-1])) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(mask & (~after | edge[1:])) + 1 if len(data) else np.zeros(0, np.int64)
    if not len(begins):
        return begins, ends, np.zeros(0, np.uint64)
    lengths = ends - begins
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _BASE | np.uint64(1)))
    hashes = lengths.astype(np.uint64)
    for i in range(0, len(begins), HASHED):
        some = lengths[i:i + HASHED]
        part = slice(begins[i], ends[i + len(some) - 1])
        firsts = np.cumsum(some) - some
        place = np.arange(int(some.sum())) - np.repeat(firsts, some)
        hashes[i:i + HASHED] += np.add.reduceat(_BYTE_VALUES[data[part][mask[part]]] * powers[place], firsts)
    return begins, ends, mix(hashes)


def runs_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive hashes."""
    n = max(len(hashes) - length + 1, 0)
    out = np.full(n, length, dtype=np.uint64)
    factors = np.cumprod(np.full(length, _BASE | np.uint64(1)))
    for k in range(length):
        out += hashes[k:k + n] * factors[k]
    return mix(out)
