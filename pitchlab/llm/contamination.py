"""Benchmark passages in training documents, found in a positional inverted index.

The index is split by documents: each row holds the postings of one block of
texts, that is every distinct word with the places where it occurs. A benchmark
window (ten consecutive words) is looked up from its rarest word on: the places
of each further word, shifted by its offset, are intersected with those left.
What remains are exact phrases. With some slack for each word's place the same
intersection finds near matches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.tables import table
from pitchlab.llm.text_blocks import blocks, byte_table, lower, words
from pitchlab.session import write_and_reload

WINDOW = 10
#: Digits, lower-case letters and all bytes of non-ASCII characters.
WORD_BYTES = byte_table(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
#: Benchmark windows that are looked up in one pass over the index.
WINDOWS_PER_PASS = 500_000

INDEX = pa.schema([
    ("docs", pa.list_(pa.int64())), ("ends", pa.binary()), ("terms", pa.binary()), ("counts", pa.binary()),
    ("places", pa.binary()), ("hits", pa.binary()), ("found", pa.binary()), ("near", pa.binary()),
])
INDEX_DDL = ("docs array<bigint>, ends binary, terms binary, counts binary, places binary, "
             "hits binary, found binary, near binary")


def _post(batches):
    """One index row per block of texts; hits and found items are still empty."""
    for rows, data, offsets in blocks(batches):
        begins, _, hashes = words(lower(data), offsets, WORD_BYTES)
        order = np.argsort(hashes, kind="stable")
        terms, counts = np.unique(hashes, return_counts=True)
        yield pa.RecordBatch.from_pydict({
            "docs": [rows.column("row_id").to_pylist()],
            "ends": [np.searchsorted(begins, offsets[1:]).astype(np.int32).tobytes()],
            "terms": [terms.tobytes()], "counts": [counts.astype(np.int32).tobytes()],
            "places": [order.astype(np.int32).tobytes()], "hits": [b""], "found": [b""], "near": [b""],
        }, INDEX)


def positional_index(docs: DataFrame) -> DataFrame:
    """Written postings of all words of ``docs`` (row_id, text)."""
    return write_and_reload(docs.mapInArrow(_post, INDEX_DDL), docs.sparkSession, "postings")


@dataclass
class Windows:
    """Benchmark windows with their words in search order."""

    item: np.ndarray
    length: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray


def _item_words(items: list[tuple[int, str]]) -> list[tuple[int, np.ndarray]]:
    """Word hashes of each item, by its number."""
    batch = pa.RecordBatch.from_pydict({"n": [n for n, _ in items], "text": [t for _, t in items]},
                                       pa.schema([("n", pa.int64()), ("text", pa.string())]))
    found = []
    for rows, data, offsets in blocks(iter([batch])):
        begins, _, hashes = words(lower(data), offsets, WORD_BYTES)
        at = np.searchsorted(begins, offsets)
        found += [(n, hashes[a:b]) for n, a, b in zip(rows.column("n").to_pylist(), at[:-1], at[1:]) if b > a]
    return found


def _term_counts(index: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """Postings in the whole index of each word of the benchmark."""

    def count(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for terms, counts in zip(batch.column("terms"), batch.column("counts")):
                terms, counts = np.frombuffer(terms.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.int32)
                if len(terms):
                    at = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
                    total += np.where(terms[at] == vocabulary, counts[at], 0)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary[used].view(np.int64)), pa.array(total[used])], ["term", "n"])

    rows = index.select("terms", "counts").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return {int(np.int64(r["term"]).view(np.uint64)): r["n"] for r in rows.collect()}


def _windows(items: list[tuple[int, np.ndarray]], counts: dict[int, int]) -> Windows:
    """All windows of the items, the words of each from the rarest to the most frequent."""
    item, length, terms = [], [], []
    for n, hashes in items:
        size = min(WINDOW, len(hashes))
        for k in range(len(hashes) - size + 1):
            item.append(n)
            length.append(size)
            terms.append(np.pad(hashes[k:k + size], (0, WINDOW - size)))
    terms, length = np.array(terms, np.uint64).reshape(-1, WINDOW), np.array(length, np.int64)
    often = np.array([counts.get(int(t), 0) for t in terms.ravel()], np.int64).reshape(terms.shape)
    often[np.arange(WINDOW) >= length[:, None]] = np.iinfo(np.int64).max
    order = np.argsort(often, axis=1, kind="stable")
    return Windows(np.array(item, np.int64), length, np.take_along_axis(terms, order, 1), order)


def _phrases(w: Windows, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, ends: np.ndarray, slack: int):
    """Window numbers and first places of all phrase matches in one index row."""
    lists = np.cumsum(counts) - counts
    keys = np.repeat(np.arange(len(terms)), counts).astype(np.int64) << 32 | places
    at = np.minimum(np.searchsorted(terms, w.terms), len(terms) - 1)
    known = (terms[at] == w.terms) | (np.arange(WINDOW) >= w.length[:, None])
    which = np.flatnonzero(known.all(axis=1))
    n = counts[at[which, 0]].astype(np.int64)
    entry = np.arange(n.sum()) + np.repeat(lists[at[which, 0]] - (np.cumsum(n) - n), n)
    which = np.repeat(which, n)
    start = places[entry].astype(np.int64) - w.offsets[which, 0]
    doc = np.searchsorted(ends, places[entry], side="right")
    first = np.append(0, ends)[doc]
    inside = (start >= first - slack) & (start + w.length[which] <= ends[doc] + slack)
    which, start, doc = which[inside], start[inside], doc[inside]
    for k in range(1, WINDOW):
        more = w.length[which] > k
        place = start + w.offsets[which, k]
        lowest = np.maximum(place - slack, np.append(0, ends)[doc])
        highest = np.minimum(place + slack, ends[doc] - 1)
        term = at[which, k].astype(np.int64) << 32
        next_ = np.searchsorted(keys, term | lowest)
        hit = ~more | ((next_ < len(keys)) & (keys[np.minimum(next_, len(keys) - 1)] <= (term | highest)) & (lowest <= highest))
        which, start, doc = which[hit], start[hit], doc[hit]
    return which, start, doc


def _look_up(shared, slack: int):
    """Adds the matches of one pass's windows to each index row."""

    def run(batches):
        w = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                terms, places = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["places"], np.int32)
                counts, ends = np.frombuffer(row["counts"], np.int32), np.frombuffer(row["ends"], np.int32).astype(np.int64)
                if len(terms) and len(w.item):
                    which, start, doc = _phrases(w, terms, counts, places, ends, 0)
                    change = np.zeros(len(places) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + w.length[which], -1)
                    hits = np.cumsum(change[:-1]) > 0
                    if row["hits"]:
                        hits |= np.unpackbits(np.frombuffer(row["hits"], np.uint8), count=len(places)).astype(bool)
                    row["hits"] = np.packbits(hits).tobytes()
                    row["found"] += np.unique(np.stack([doc, w.item[which]], 1), axis=0).astype(np.int64).tobytes()
                    which, _, doc = _phrases(w, terms, counts, places, ends, slack)
                    row["near"] += np.unique(np.stack([doc, w.item[which]], 1), axis=0).astype(np.int64).tobytes()
                yield pa.RecordBatch.from_pylist([row], INDEX)

    return run


def _report(names: list[str]):
    """Result rows of the documents in each index row."""

    def items(pairs: bytes, n_docs: int) -> list[list[str]]:
        out = [[] for _ in range(n_docs)]
        for doc, item in np.frombuffer(pairs, np.int64).reshape(-1, 2).tolist():
            out[doc].append(names[item])
        return [sorted(set(x)) for x in out]

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = row["docs"], np.frombuffer(row["ends"], np.int32).astype(np.int64)
                total = int(ends[-1])
                hits = np.unpackbits(np.frombuffer(row["hits"], np.uint8), count=total) if row["hits"] else np.zeros(total, np.uint8)
                so_far = np.append(0, np.cumsum(hits, dtype=np.int64))
                begins = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(ends - begins), pa.array(so_far[ends] - so_far[begins]),
                    pa.array(items(row["found"], len(ids)), pa.list_(pa.string())),
                    pa.array(items(row["near"], len(ids)), pa.list_(pa.string())),
                ], ["row_id", "n_words", "n_hit", "items", "near_items"])

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, slack: int = 2) -> DataFrame:
    """Words of each document that lie in a phrase of the benchmark.

    ``docs`` has ``row_id`` (long) and text, ``benchmark`` item_id and text.
    Returns row_id, n_words, n_hit, ``items`` (ids with an exact phrase, sorted as
    strings) and ``near_items`` (ids with a phrase whose words are off by at most
    ``slack`` places). A text of fewer than ten words is one phrase. Null and
    empty texts have no words and match nothing. Equal item ids count once.

    The benchmark is read in passes of bounded size; texts are read once.
    """
    spark = docs.sparkSession
    index = positional_index(docs.select("row_id", "text"))
    names, block, size = [], [], 0
    passes = []
    for r in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        names.append(r[0])
        block.append((len(names) - 1, r[1]))
        size += len(r[1] or "") // 2
        if size >= WINDOWS_PER_PASS:
            passes.append(block)
            block, size = [], 0
    found = index
    for block in [*passes, block]:
        items = _item_words(block)
        if items:
            vocabulary = np.unique(np.concatenate([h for _, h in items]))
            windows = _windows(items, _term_counts(index, vocabulary))
            found = found.mapInArrow(_look_up(spark.sparkContext.broadcast(windows), slack), INDEX_DDL)
    return found.mapInArrow(
        _report(names), "row_id bigint, n_words bigint, n_hit bigint, items array<string>, near_items array<string>")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that the benchmark holds too, and the items concerned."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("row_id"), "text")
    found = benchmark_matches(docs, table(spark, folder, "benchmark"))
    return found.select(
        F.col("row_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
