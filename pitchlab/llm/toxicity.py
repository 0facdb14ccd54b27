"""Toxic documents and the sentences that make them so.

Labels exist for documents only. A document is taken as a bag of sentences and
is toxic if at least one sentence is: the sentence scores are combined by
noisy-or, and the error of the combined score trains the weights of the words in
all sentences. The trained sentence scores then point at the offending ones.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.tables import table
from pitchlab.llm.text_blocks import WORD_BYTES, blocks, byte_table, lower, words

#: Punctuation ends a word, so that a word at the end of a clause is the same word.
LETTERS = WORD_BYTES & ~byte_table(string.punctuation.encode())
SENTENCE_ENDS = byte_table(b".!?\n")
FEATURES = 1 << 20
#: Most labelled documents that the model is fitted on; all others are scored only.
TRAINING_DOCS = 8_000


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature and sentence of each distinct word of a sentence; begin and document of each sentence."""
    begins, _, hashes = words(lower(data), offsets, LETTERS)
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(SENTENCE_ENDS[data]) + 1]))
    starts = starts[starts < len(data)]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    pairs = np.unique((np.searchsorted(starts, begins, side="right") - 1) * FEATURES + (hashes % np.uint64(FEATURES)).astype(np.int64))
    return (pairs % FEATURES).astype(np.int32), pairs // FEATURES, starts, owner


def _training_bags(batches):
    """Features of each labelled text with the number of their sentence."""
    for rows, data, offsets in blocks(batches):
        features, sentence, _, owner = _sentences(data, offsets)
        at = np.searchsorted(owner[sentence], np.arange(len(offsets)))
        yield pa.RecordBatch.from_arrays([
            rows.column("toxic"),
            pa.array([features[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
            pa.array([sentence[a:b].astype(np.int32).tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
        ], ["toxic", "features", "sentences"])


def combined(scores: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Noisy-or of the sentence scores of each of ``n`` documents."""
    return -np.expm1(np.bincount(owner, np.log1p(-np.minimum(scores, 1 - 1e-9)), minlength=n))


def fit(labels: np.ndarray, features: np.ndarray, sentence: np.ndarray, owner: np.ndarray,
        penalty: float = 1e-4, least_docs: int = 4, rate: float = 0.2, settled: float = 1e-2) -> np.ndarray:
    """Word weights, and the bias as last entry, that fit document labels through noisy-or.

    Words can only add to a sentence's toxicity, and each weight costs ``penalty``
    times its size, so most are zero: thousands of free weights would learn the
    documents by heart. Words in fewer than ``least_docs`` documents are left out
    for the same reason. Each round works on the words that have a weight or
    would gain one; rounds end when one lowers the loss by less than the share
    ``settled``.
    """
    out = np.zeros(FEATURES + 1, np.float32)
    toxic = labels.astype(bool)
    if toxic.all() or not toxic.any():
        out[-1] = 30.0 if len(toxic) and toxic.all() else -30.0
        return out
    seen = np.unique(owner[sentence].astype(np.int64) << 32 | features) & (FEATURES - 1)
    often = (np.bincount(seen, minlength=FEATURES) >= least_docs)[features]
    features, sentence = features[often], sentence[often]
    used, column = np.unique(features, return_inverse=True)
    weights, squares = np.zeros(len(used) + 1), np.full(len(used) + 1, 1e-8)
    # A document with the usual number of sentences starts at one half.
    weights[-1] = np.log(np.log(2) * len(labels) / len(owner))
    costs = np.append(np.full(len(used), penalty), 0.0)
    importance = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))

    def loss_and_gradient(column: np.ndarray, sentence: np.ndarray) -> tuple[float, np.ndarray]:
        z = np.bincount(sentence, weights[column], minlength=len(owner)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        whole = np.clip(combined(p, owner, len(labels)), 1e-6, 1 - 1e-9)
        slope = p * (np.where(toxic, -(1 - whole) / whole, 1.0) * importance)[owner] / len(labels)
        loss = -np.mean(importance * np.log(np.where(toxic, whole, 1 - whole))) + costs @ weights
        return loss, np.append(np.bincount(column, slope[sentence], minlength=len(used)), slope.sum())

    before = np.inf
    while True:
        loss, gradient = loss_and_gradient(column, sentence)
        if before - loss < settled * loss:
            break
        before = loss
        live = ((weights > 0) | (gradient < -costs))[column]
        live_column, live_sentence = column[live], sentence[live]
        for _ in range(100):
            gradient = loss_and_gradient(live_column, live_sentence)[1]
            squares += gradient ** 2
            weights -= rate * (gradient + costs) / np.sqrt(squares)
            weights[:-1] = np.maximum(weights[:-1], 0)
    out[used], out[-1] = weights[:-1], weights[-1]
    return out


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> np.ndarray:
    """Weights fitted on up to ``most`` labelled documents, half of each label, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1; rows without it are left out).
    """
    chosen = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    some = [chosen.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(most // 2) for label in (0, 1)]
    chosen = some[0].union(some[1])
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(
        _training_bags, "toxic int, features binary, sentences binary"
    ).collect()
    bags = [(r["toxic"], np.frombuffer(r["features"], np.int32), np.frombuffer(r["sentences"], np.int32)) for r in rows]
    bags = [b for b in bags if len(b[1])]
    if not bags:
        return fit(np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))
    doc = np.repeat(np.arange(len(bags)), [len(b[1]) for b in bags])
    key, sentence = np.unique(doc << 32 | np.concatenate([b[2] for b in bags]), return_inverse=True)
    return fit(np.array([b[0] for b in bags]), np.concatenate([b[1] for b in bags]), sentence, key >> 32)


def scored(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Toxicity of each document (doc_id, text) and its worst sentence.

    Returns doc_id, ``score``, and ``worst_begin``, ``worst_bytes`` (place of the
    highest-scoring sentence in the UTF-8 text) and ``worst_score``. A text
    without sentences scores 0 and has no worst one (null).
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        w = shared.value
        for rows, data, offsets in blocks(batches):
            features, sentence, starts, owner = _sentences(data, offsets)
            n = len(offsets) - 1
            filled = np.bincount(sentence, minlength=len(starts)) > 0
            z = np.bincount(sentence, w[features], minlength=len(starts)) + w[-1]
            p = np.where(filled, 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0.0)
            order = np.lexsort((-starts, p, owner))
            worst = order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)] if len(order) else order
            at = np.full(n, -1)
            at[owner[worst]] = worst
            none = at < 0
            ends = np.append(starts[1:], len(data))
            pick = lambda values: pa.array(values[at] if len(values) else np.zeros(n, values.dtype), mask=none)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(combined(p, owner, n)), pick(starts - offsets[owner]), pick(ends - starts), pick(p),
            ], ["doc_id", "score", "worst_begin", "worst_bytes", "worst_score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, score double, worst_begin bigint, worst_bytes bigint, worst_score double")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, folder, "documents").select("doc_id", "text")
    weights = train(docs, table(spark, folder, "labels").filter(~held_out))
    return scored(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_begin", "worst_bytes", "worst_score",
    )
