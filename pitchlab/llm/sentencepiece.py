"""SentencePiece encoding and decoding with a SentencePiece model's vocabulary.

An Aho-Corasick automaton over all pieces reads a text once. At each position
its output links name every piece that ends there, and each of them may improve
the best score of the text so far (Viterbi). Characters without a piece become
byte pieces, so decoding returns every text exactly.

Models trained by merging store merge ranks instead of probabilities. Their
pieces are scored by the usual law that frequency falls with rank.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from pitchlab.llm.tables import table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Stands for a space mark that the text itself has; no valid text contains it.
OWN_MARK = "\udc81"
UNKNOWN_PENALTY = 10.0
CACHED_SEGMENTS = 200_000
#: Marks that often end a word, and letters that they often follow: a text may be cut between them if no piece has both.
MARKS = ".,;:!?%&$#*|"
LETTER = "[A-Za-zß-öø-ÿ]"


@dataclass
class Vocabulary:
    """Pieces with their scores, and the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    bytes_: list[int]
    surface: list[bytes]
    unknown_score: float
    characters: frozenset[str]
    cache: dict[str, tuple[int, ...]] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces, bytes_, surface = {}, [0] * 256, []
        scores = [model.get_score(i) for i in range(len(model))]
        ranks = all(s == int(s) for s in scores)
        for i, score in enumerate(scores):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                bytes_[value] = i
                surface.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                surface.append(b"")
            else:
                pieces[piece] = (i, -math.log(2 - score) if ranks else score)
                surface.append(piece.replace(SPACE, " ").encode())
        return cls(pieces, bytes_, surface, min((s for _, s in pieces.values()), default=0.0) - UNKNOWN_PENALTY,
                   frozenset(p for p in pieces if len(p) == 1))

    def __getstate__(self):
        return self.__dict__ | {"cache": {}}

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, (number, score) in self.pieces.items():
            found.add_word(piece, (len(piece), number, score))
        found.make_automaton()
        return found

    def cuts(self) -> re.Pattern:
        """Splits a text where no piece can span; all of it is one segment if pieces span everything."""
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            return re.compile(r"(?s).+")
        line = "" if any("\n" in p for p in self.pieces) else "\n"
        after_letter = {b for p in self.pieces for a, b in zip(p, p[1:]) if re.match(LETTER, a)}
        marks = re.escape("".join(c for c in MARKS if c not in after_letter))
        word = f"{SPACE}*+{LETTER}++(?=[{marks}])|" if marks else ""
        return re.compile(f"{word}{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + (f"|{line}" if line else ""))


def best_pieces(text: str, automaton: ahocorasick.Automaton, vocabulary: Vocabulary) -> tuple[int, ...]:
    """Ids of the pieces of ``text`` with the highest sum of scores."""
    n = len(text)
    best = [0.0] + [-math.inf] * n
    back: list[tuple[int, int, float]] = [(1, -1, vocabulary.unknown_score)] * (n + 1)
    known = vocabulary.characters.issuperset(text)
    reached = 0

    def unknown(until: int) -> None:
        """Characters up to ``until`` that have no piece of their own may fall back to bytes."""
        nonlocal reached
        while reached < until:
            reached += 1
            total = best[reached - 1] + vocabulary.unknown_score
            if text[reached - 1] not in vocabulary.characters and total > best[reached]:
                best[reached], back[reached] = total, back[0]

    for last, piece in automaton.iter(text):
        if not known:
            unknown(last)
        end = last + 1
        total = best[end - piece[0]] + piece[2]
        if total > best[end]:
            best[end] = total
            back[end] = piece
    if not known:
        unknown(n)
    ids: list[int] = []
    while n:
        length, number, _ = back[n]
        if number >= 0:
            ids.append(number)
        else:
            raw = (SPACE if text[n - 1] == OWN_MARK else text[n - 1]).encode()
            ids.extend(vocabulary.bytes_[b] for b in reversed(raw))
        n -= length
    return tuple(reversed(ids))


def encode_texts(vocabulary: Vocabulary, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Piece ids of each text; segments between spaces are solved once and remembered.

    Only one text at a time is a Python string, and the ids of a batch lie in one array.
    """
    automaton, cuts, cache = vocabulary.automaton(), vocabulary.cuts(), vocabulary.cache
    for batch in batches:
        ids, ends = array("i"), [0]
        for value in batch:
            text = value.as_py()
            segments = cuts.findall(SPACE + text.replace(SPACE, OWN_MARK).replace(" ", SPACE)) if text else []
            for s in segments:
                if s not in cache:
                    if len(cache) >= CACHED_SEGMENTS:
                        cache.clear()
                        for again in segments:
                            cache[again] = best_pieces(again, automaton, vocabulary)
                    cache[s] = best_pieces(s, automaton, vocabulary)
            ids.extend(chain.from_iterable(map(cache.__getitem__, segments)))
            ends.append(len(ids))
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


def encoded(text: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of ``text``; null and empty texts have none."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_texts(vocabulary, texts)

    return encode(text)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that piece ids stand for, without the space that encoding puts in front."""
    surface = vocabulary.surface

    @F.arrow_udf(StringType())
    def decode(rows: pa.Array) -> pa.Array:
        texts = (b"".join([surface[i] for i in ids.values.to_numpy()])[1:] for ids in rows)
        return pa.array([t.decode(errors="replace") for t in texts], pa.string())

    return decode(ids)


def tokenized(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``decoded``; input columns of these names are replaced.

    ``model`` is the path of a SentencePiece model on the driver; by default the
    one in the folder that TOKENIZER_DIR names.
    """
    vocabulary = Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    out = docs.withColumn("token_ids", encoded(F.col("text"), vocabulary))
    return out.withColumn("n_tokens", F.size("token_ids").cast("long")).withColumn(
        "decoded", decoded(F.col("token_ids"), vocabulary)
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return tokenized(docs).select(
        "doc_id", "n_tokens", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same_text"), "token_ids"
    )
