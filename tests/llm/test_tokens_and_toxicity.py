"""Tokenizers against exhaustive search and whole encoding; the toxicity model on held-out texts."""

from __future__ import annotations

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from pitchlab.llm.sentencepiece import MODEL_FILE, Vocabulary, best_pieces, tokenized
from pitchlab.llm.token_trees import RANKS_FILE, Counter, TokenTree, edited, with_token_trees
from pitchlab.llm.toxicity import scored, train


def vocabulary() -> Vocabulary:
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def counter() -> Counter:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return Counter(f.read())


def test_pieces_have_the_best_score():
    v = vocabulary()
    automaton = v.automaton()
    score = {number: s for number, s in v.pieces.values()}
    for text in ("▁the", "▁internationalisation", "▁▁▁x", "▁naïveté", "▁unaffable12"):
        best = [0.0] + [-math.inf] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[b] + v.pieces[text[b:end]][1] for b in range(end) if text[b:end] in v.pieces)
        assert math.isclose(sum(score[i] for i in best_pieces(text, automaton, v)), best[-1])


def test_texts_decode_to_themselves(spark):
    texts = [None, "", " ", "  two  spaces ", "a▁b", "line\n\nline\t", "日本語 \U0001f600 é", "x" * 5000, "word " * 3000]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    for r in tokenized(rows).collect():
        assert r.decoded == (texts[r.doc_id] or "") and r.n_tokens == len(r.token_ids)


def test_trees_count_as_whole_encoding_does():
    count, rng = counter(), random.Random(4)
    parts = ["a", "é", " ", "  ", "\n", "'", "'s", "re", "ll", "1", "!", " x", "word", "\t"]
    for size in (0, 1, 30, 900):
        for _ in range(60):
            text = "".join(rng.choices(parts, k=size))
            tree = TokenTree.build(text, count)
            for _ in range(4):
                text, _ = tree.edit(text, rng.randint(0, len(text)), rng.choice([0, 1, 40]), rng.choice(["", "'s", " new "]), count)
                assert tree.tokens == len(count.encoding.encode_ordinary(text))


def test_edits_of_a_table(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None), (3, "same")], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 4, 3, "2"), (1, 0, 0, "So "), (2, 9, 9, "new"), (7, 0, 0, "x")],
                                  "doc_id long, begin int, removed int, inserted string")
    got = {r.doc_id: r for r in edited(with_token_trees(docs), edits).collect()}
    assert {k: r.text for k, r in got.items()} == {1: "So one 2 three", 2: "new", 3: "same"}
    assert all(r.n_tokens == len(counter().encoding.encode_ordinary(r.text)) for r in got.values())


def test_toxic_sentence_is_found(spark):
    """Made-up texts; one invented word marks the toxic ones."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        sentences = [" ".join(f"v{k}" for k in rng.integers(0, 60, 8)) for _ in range(5)]
        if i % 3 == 0:
            sentences[i % 5] += " grumbold"
        rows.append((i, ". ".join(sentences) + ".", int(i % 3 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    weights = train(docs.select("doc_id", "text"), docs.filter("doc_id < 400").select("doc_id", "toxic"))
    got = scored(docs, weights).join(docs, "doc_id").filter("doc_id >= 400").collect()
    held = [r for r in got if r.doc_id < 900]
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in held]) > 0.95
    for r in held:
        if r.toxic and r.score >= 0.5:
            assert "grumbold" in r.text.encode()[r.worst_begin:r.worst_begin + r.worst_bytes].decode()
    assert all(r.score == 0 and r.worst_begin is None for r in got if r.doc_id >= 900)


def test_rare_toxic_documents_are_found_among_many_words(spark):
    """Made-up texts: a tenth are toxic by one of five invented words; some repeat one harmless word many times."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(1600):
        sentences = [" ".join(f"v{k}" for k in rng.zipf(1.3, 10) % 3000) for _ in range(25)]
        if i % 10 == 0:
            sentences[i % 25] += f" grumbold{i // 10 % 5}"
        elif i % 10 == 1:
            sentences[0] = f"v{i % 70} " * 100
        rows.append((i, ". ".join(sentences) + ".", int(i % 10 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = train(docs.select("doc_id", "text"), docs.filter("doc_id < 1000").select("doc_id", "toxic"))
    got = [(r.doc_id % 10 == 0, r.score >= 0.5) for r in scored(docs.filter("doc_id >= 1000"), weights).collect()]
    assert np.mean([found for toxic, found in got if toxic]) > 0.95
    assert np.mean([found for toxic, found in got if not toxic]) < 0.01
