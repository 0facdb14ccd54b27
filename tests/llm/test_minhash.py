"""Near copies by signatures against comparing all pairs, on made-up texts."""

from __future__ import annotations

import re

import numpy as np

from pitchlab.llm.minhash import copy_groups


def family(rng, length, members, changed):
    """Texts copied from one base, each with so many words replaced."""
    base = rng.integers(0, 9999, length).astype(str)
    out = [" ".join(base)]
    for _ in range(members):
        copy = base.copy()
        copy[rng.choice(length, changed, replace=False)] = rng.integers(10_000, 99_999, changed).astype(str)
        out.append(" ".join(copy))
    return out


def groups(texts):
    """Least position reachable by links, comparing all pairs."""
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    component = list(range(len(texts)))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    while True:
        before = list(component)
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
        if component == before:
            return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, component))]


def test_groups_equal_all_pairs(spark):
    """Families around the least similarity, so that many members are linked to some others only."""
    rng = np.random.default_rng(8)
    texts = [None, "", " \n", "one", "One", "a b c d e f g", "a b c d e f", *family(rng, 300, 60, 4), *family(rng, 300, 60, 5),
             *family(rng, 2000, 10, 20), *family(rng, 40, 20, 1)]
    passage = " ".join(rng.integers(0, 999, 60).astype(str))
    texts += [f"{family(rng, 60, 0, 0)[0]} {passage}" for _ in range(30)]
    order = rng.permutation(len(texts))
    texts = [texts[i] for i in order]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(tuple(r) for r in copy_groups(docs).collect())
    assert got == groups(texts)
    assert len({c for _, _, c in got}) < len(texts) - 60


def test_missing_and_repeated_ids(spark):
    text = " ".join(map(str, range(200)))
    near = text + " more"
    rows = [(None, text, 1), (4, near, 2), (4, near, 3), (9, text, 4), (None, "alone here", 5)]
    got = copy_groups(spark.createDataFrame(rows, "doc_id long, text string, key int")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("4", "4"), ("4", "4"), ("9", "4"), ("None", "4"), ("None", "None")]
    assert copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
