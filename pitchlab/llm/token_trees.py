"""Token counts that follow edits without encoding whole documents again.

A document keeps a segment tree over runs of its pre-tokens, the words and marks
that a byte-pair encoder never merges across. Each leaf knows how many
characters and tokens its run has, each inner node the sum of its two children.
An edit encodes only the leaves it touches and as much around them as can change
how the text splits, then corrects the sums above them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pitchlab.llm.tables import packed, small, unpacked

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 64
#: An edit can change the split of so many pre-tokens before it.
CONTEXT = 3
CACHED = 400_000
#: Documents edited before their new texts are passed on.
EDITED_ROWS = 500


class Counter:
    """Token counts of pre-tokens, remembered per worker."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "counts", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def count(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            if len(self.known) >= CACHED:
                self.known.clear()
            n = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return n


class TokenTree:
    """Sums of characters, tokens and pre-tokens; row 1 is the root, leaves fill the second half."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.leaves = len(nodes) // 2

    @classmethod
    def build(cls, text: str, counter: Counter) -> TokenTree:
        pieces = counter.split.findall(text)
        runs = [pieces[i:i + LEAF] for i in range(0, len(pieces), LEAF)]
        leaves = 1 << max(0, len(runs) - 1).bit_length()
        tree = cls(np.zeros((2 * leaves, 3), np.int32))
        for k, run in enumerate(runs):
            tree.nodes[leaves + k] = (sum(map(len, run)), sum(map(counter.count, run)), len(run))
        while leaves > 1:
            tree.nodes[leaves // 2:leaves] = tree.nodes[leaves:2 * leaves:2] + tree.nodes[leaves + 1:2 * leaves:2]
            leaves //= 2
        return tree

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """Leaf that holds a character, and where it begins."""
        node, begin = 1, 0
        while node < self.leaves:
            node *= 2
            if char >= begin + self.nodes[node, 0] and self.nodes[node + 1, 0]:
                begin += int(self.nodes[node, 0])
                node += 1
        return node - self.leaves, begin

    def put(self, leaf: int, values: tuple[int, int, int]) -> None:
        """Set a leaf and correct the sums above it."""
        node = leaf + self.leaves
        change = np.array(values, np.int32) - self.nodes[node]
        while node:
            self.nodes[node] += change
            node //= 2

    def edit(self, text: str, begin: int, removed: int, inserted: str, counter: Counter) -> tuple[str, int]:
        """Replace ``removed`` characters from ``begin``; returns the new text and how much of it was encoded."""
        begin = min(max(begin, 0), len(text))
        removed = min(max(removed, 0), len(text) - begin)
        new = text[:begin] + inserted + text[begin + removed:]
        shift = len(inserted) - removed
        first, at = self.leaf_at(max(begin - 1, 0))
        context = 0
        while first and context < CONTEXT:
            first -= 1
            at -= int(self.nodes[self.leaves + first, 0])
            context += int(self.nodes[self.leaves + first, 2])
        last, last_end = first, at + int(self.nodes[self.leaves + first, 0])
        pieces, end = [], at
        for m in counter.split.finditer(new, at):
            while last_end < begin + removed or last_end + shift < end:
                if last + 1 >= self.leaves:
                    break
                last += 1
                last_end += int(self.nodes[self.leaves + last, 0])
            if pieces and end == last_end + shift and end >= begin + len(inserted) and last_end >= begin + removed and end < len(new):
                break
            pieces.append(m[0])
            end = m.end()
        else:
            last = self.leaves - 1
        slots = last - first + 1
        share = -(-len(pieces) // slots)
        for k in range(slots):
            run = pieces[k * share:(k + 1) * share]
            self.put(first + k, (sum(map(len, run)), sum(map(counter.count, run)), len(run)))
        return new, end - at


def _ranks(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def with_token_trees(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` with ``token_tree``, to be stored beside each text; a column of that name is replaced.

    Null and empty texts have a tree of one empty leaf. ``ranks`` is the path of
    a rank file on the driver; by default the one in the folder TOKENIZER_DIR.
    """
    data = _ranks(ranks)

    @F.pandas_udf(BinaryType())
    def build(texts: pd.Series) -> pd.Series:
        counter = worker_counter(data)
        return pd.Series([TokenTree.build(t or "", counter).nodes.tobytes() for t in texts], dtype=object)

    return docs.withColumn("token_tree", build("text"))


_COUNTERS: dict[int, Counter] = {}


def worker_counter(ranks: bytes) -> Counter:
    """The counter of this Python worker for a rank file."""
    key = hash(ranks)
    if key not in _COUNTERS:
        _COUNTERS[key] = Counter(ranks)
    return _COUNTERS[key]


def edited(docs: DataFrame, edits: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text, token_tree) after ``edits`` (doc_id, begin, removed, inserted).

    Edits of a document apply in the order of ``begin`` from the end of the text
    backwards, so places refer to the old text. Replaces text and token_tree and
    adds ``tokens_before``, ``n_tokens`` and ``encoded_chars``. Documents without
    edits stay as they are; places outside a text are moved to its end.
    """
    data = _ranks(ranks)
    added = ["text", "token_tree", "tokens_before", "n_tokens", "encoded_chars"]
    changes = edits.filter("doc_id is not null").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("begin", F.lit(0)).cast("int").alias("begin"), F.coalesce("removed", F.lit(0)).cast("int").alias("removed"),
        F.coalesce("inserted", F.lit("")).alias("inserted")))).alias("edits"))
    size = edits.agg(F.count("*"), F.sum(F.octet_length("inserted"))).first()

    @F.pandas_udf("text string, token_tree binary, tokens_before long, n_tokens long, encoded_chars long")
    def apply_edits(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        counter = worker_counter(data)
        for batch in batches:
            # New texts leave a part at a time, so that not all of them are held beside the old ones.
            for at in range(0, len(batch[0]), EDITED_ROWS):
                out = []
                for text, nodes, todo in zip(*(column[at:at + EDITED_ROWS] for column in batch)):
                    tree, done = TokenTree(np.frombuffer(nodes, np.int32).reshape(-1, 3).copy()), 0
                    before, text = tree.tokens, text or ""
                    for e in reversed(todo if todo is not None else []):
                        text, n = tree.edit(text, e["begin"], e["removed"], e["inserted"], counter)
                        done += n
                    out.append((text, tree.nodes.tobytes(), before, tree.tokens, done))
                yield pd.DataFrame(out, columns=added)

    rows = packed(docs).withColumn("doc_id", F.col("row.doc_id"))
    out = rows.join(small(changes, 1, 60 * size[0] + (size[1] or 0)), "doc_id", "left").withColumn(
        "new", apply_edits("row.text", "row.token_tree", "edits")).select("row", "new.*")
    return out.select(*unpacked(out, docs.columns, added))
