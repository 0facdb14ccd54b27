"""Removal of byte strings that an earlier document already has.

Every byte covered by a string of 50 bytes that also starts in a document with a
smaller doc_id is cut. Texts are routed so that equal strings meet:

1. Each 50-byte string has an anchor, the 12 bytes in it with the least hash.
   Neighbouring strings mostly share theirs, so a text falls into overlapping
   segments of about 70 bytes, each with all strings of one anchor.
2. Segments are dealt out by anchor. Equal segments collapse to the one of the
   least document; the others are repeats as a whole. A passage that very many
   documents share is thus sent once per block of texts and kept once.
3. Where different segments agree around an anchor, a suffix array built by induced
   sorting and the common prefixes of its neighbours show the equal strings.
4. The covered spans return to their documents and are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from pitchlab.llm.suffix_array import repeated_from, words_at
from pitchlab.llm.tables import packed, small, table, unpacked
from pitchlab.llm.text_blocks import blocks, mix
from pitchlab.session import write_and_reload

LENGTH = 50
ANCHOR = 12
BYTES_PER_SHARD = 4 << 20
BLOCK = 2 << 20

PACKED = "shard int, texts binary, sizes binary, starts binary, docs binary"
SPANS = "doc_id bigint, row_hash bigint, spans binary"


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    words = words_at(np.concatenate([data, np.zeros(4, np.uint8)]), len(data) + 4)
    return mix(words[:-4] * np.uint64(0x9E3779B97F4A7C15) + words[4:])


def _fingerprints(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for each segment, from all its 12-byte strings and their places."""
    plain = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    placed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.arange(1, len(hashes) + 1, dtype=np.uint64))])
    last = ends - ANCHOR + 1
    total = placed[last] - placed[begins] - begins.astype(np.uint64) * (plain[last] - plain[begins])
    return mix(total + (ends - begins).astype(np.uint64))


def _segments(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every segment, and its anchor's hash."""
    least, span, wanted = hashes, 1, LENGTH - ANCHOR + 1
    while 2 * span <= wanted:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:len(least) - (wanted - span)], least[wanted - span:])
    full = np.zeros(len(hashes) + 1, np.int64)
    long = np.diff(offsets) >= LENGTH
    np.add.at(full, offsets[:-1][long], 1)
    np.add.at(full, offsets[1:][long] - LENGTH + 1, -1)
    at = np.flatnonzero(np.cumsum(full[:-1]))
    edge = np.zeros(len(hashes) + 1, bool)
    edge[offsets] = True
    value = least[at]
    first = np.ones(len(at), bool)
    first[1:] = (value[1:] != value[:-1]) | edge[at[1:]] | (np.diff(at) > 1)
    begins = at[first]
    ends = at[np.append(np.flatnonzero(first)[1:], len(at)) - 1] + LENGTH
    return begins, ends, value[first]


def _gather(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    places = np.cumsum(sizes) - sizes
    return data[np.arange(int(sizes.sum())) + np.repeat(begins - places, sizes)]


def _spans(docs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Covered spans, packed per row; ``docs`` has doc_id and hash of each span's row."""
    order = np.lexsort((begins, docs[:, 1], docs[:, 0]))
    docs, pairs = docs[order], np.stack([begins, ends], 1)[order].astype(np.int32)
    first = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]).any(axis=1))) if len(docs) else np.zeros(0, np.int64)
    cuts = np.append(first, len(docs))
    return pa.RecordBatch.from_arrays([
        pa.array(docs[first, 0]), pa.array(docs[first, 1]),
        pa.array([pairs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
    ], ["doc_id", "row_hash", "spans"])


def _contexts(text: np.ndarray, hashes: np.ndarray, anchors: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment number and hash of the bytes left and right of every anchor.

    A 50-byte string around an anchor holds at least the 19 bytes on one side of
    it, so segments with a common string agree in one of these hashes.
    """
    side = (LENGTH - ANCHOR) // 2
    segment = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    at = np.flatnonzero(hashes == anchors[segment])
    at = at[at + ANCHOR <= ends[segment[at]]]
    owner = segment[at]
    words = words_at(np.concatenate([text, np.zeros(side, np.uint8)]), len(text) + side)
    found = []
    for begin, salt in ((at - side, 1), (at + ANCHOR, 2)):
        fits = (begin >= (ends - sizes)[owner]) & (begin + side <= ends[owner])
        b = begin[fits]
        value = mix(mix(mix(words[b]) + words[b + 8]) + words[b + side - 8]) + anchors[owner[fits]] * np.uint64(2) + np.uint64(salt)
        found.append((owner[fits], mix(value)))
    return tuple(map(np.concatenate, zip(*found)))


def _route(n_shards: int):
    """Distinct segments of each block of texts, packed by shard."""

    def run(batches):
        pack = zstandard.ZstdCompressor(level=3).compress
        for rows, data, offsets in blocks(batches, limit=BLOCK):
            if len(data) < LENGTH:
                continue
            hashes = _anchor_hashes(data)
            begins, ends, anchors = _segments(hashes, offsets)
            row = np.searchsorted(offsets, begins, side="right") - 1
            ids = np.stack([rows.column("doc_id").fill_null(0).to_numpy(), rows.column("row_hash").to_numpy()], 1)
            shard = ((anchors >> np.uint64(8)) % np.uint64(n_shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            begins, ends, row, shard = begins[order], ends[order], row[order], shard[order]
            # A segment that occurs again in the block travels once, with a list of its places.
            prints = _fingerprints(hashes, begins, ends)
            _, first, same = np.unique(prints, return_index=True, return_inverse=True)
            kept = np.zeros(len(begins), bool)
            kept[first] = True
            sizes = ends - begins
            text = _gather(data, begins[kept], sizes[kept])
            text_ends = np.append(0, np.cumsum(sizes[kept]))
            number = np.cumsum(kept) - 1
            which = number[first[same]]
            out = {k: [] for k in ("shard", "texts", "sizes", "starts", "docs")}
            cuts = np.searchsorted(shard, np.arange(n_shards + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                a, b = cuts[k], cuts[k + 1]
                x, y = number[a - 1] + 1 if a else 0, number[b - 1] + 1
                used, doc = np.unique(row[a:b], return_inverse=True)
                begin = (begins[a:b] - offsets[row[a:b]]).astype(np.int32)
                out["shard"].append(int(k))
                out["texts"].append(pack(text[text_ends[x]:text_ends[y]].tobytes()))
                out["sizes"].append(pack(sizes[kept][x:y].astype(np.int32).tobytes()))
                out["starts"].append(pack(np.concatenate([begin, (which[a:b] - x).astype(np.int32), doc.astype(np.int32)]).tobytes()))
                out["docs"].append(ids[used].tobytes())
            yield pa.RecordBatch.from_pydict(out, pa.schema(
                [("shard", pa.int32()), *[(c, pa.binary()) for c in ("texts", "sizes", "starts", "docs")]]))

    return run


def _resolve(routed: pa.Table) -> pa.Table:
    """Spans of one shard's segments that are covered by strings of a lesser document."""
    read = zstandard.ZstdDecompressor().decompress
    texts, sizes, contexts, prints, begins, owners, docs = [], [], [], [], [], [], []
    n = 0
    for r in routed.to_pylist():
        text, size = np.frombuffer(read(r["texts"]), np.uint8), np.frombuffer(read(r["sizes"]), np.int32).astype(np.int64)
        begin, which, doc = np.frombuffer(read(r["starts"]), np.int32).reshape(3, -1)
        ends = np.cumsum(size)
        hashes = _anchor_hashes(text)
        bounds = np.stack([ends - size, ends - ANCHOR + 1], 1).ravel()
        segment, context = _contexts(text, hashes, np.minimum.reduceat(hashes, bounds)[::2], size)
        contexts.append(np.stack([(segment + n).astype(np.uint64), context]))
        prints.append(_fingerprints(hashes, ends - size, ends))
        texts.append(text)
        sizes.append(size)
        begins.append(begin)
        owners.append(which + n)
        docs.append(np.frombuffer(r["docs"], np.int64).reshape(-1, 2)[doc])
        n += len(size)
    text, sizes, prints, begins, owners, docs = map(np.concatenate, (texts, sizes, prints, begins, owners, docs))
    _, first, same = np.unique(prints, return_index=True, return_inverse=True)
    segment = same[owners]
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, segment, docs[:, 0])
    whole = docs[:, 0] > least[segment]
    found = [(docs[whole], begins[whole], begins[whole] + sizes[first][segment[whole]])]

    # Only distinct segments that agree beside an anchor can have a common string.
    holder, context = np.concatenate(contexts, axis=1)
    holder = holder.astype(np.int64)
    own = np.zeros(len(sizes), bool)
    own[first] = True
    holder, context = holder[own[holder]], context[own[holder]]
    _, at, counts = np.unique(context, return_inverse=True, return_counts=True)
    open_ = np.unique(same[holder[counts[at] > 1]])
    if len(open_):
        size = sizes[first][open_]
        joined = _gather(text, (np.cumsum(sizes) - sizes)[first][open_], size)
        owner = np.repeat(np.arange(len(open_)), size)
        inside = np.arange(len(joined)) - np.repeat(np.cumsum(size) - size, size)
        starts = np.flatnonzero(inside <= size[owner] - LENGTH)
        classes = repeated_from(joined, LENGTH)[starts]
        doc = least[open_][owner[starts]]
        lowest = np.full(classes.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(lowest, classes, doc)
        starts = starts[lowest[classes] < doc]
        if len(starts):
            new = np.append(True, (np.diff(starts) > 1) | (np.diff(owner[starts]) > 0))
            last = np.append(np.flatnonzero(new)[1:], len(starts)) - 1
            run_owner, run_from, run_to = open_[owner[starts[new]]], inside[starts[new]], inside[starts[last]] + LENGTH
            # The runs hold for every place where the least document has the segment.
            places = np.flatnonzero(~whole)
            places = places[np.argsort(segment[places], kind="stable")]
            a = np.searchsorted(segment[places], run_owner)
            many = np.searchsorted(segment[places], run_owner, side="right") - a
            place = places[np.arange(many.sum()) + np.repeat(a - (np.cumsum(many) - many), many)]
            found.append((docs[place], begins[place] + np.repeat(run_from, many), begins[place] + np.repeat(run_to, many)))
    return pa.Table.from_batches([_spans(*map(np.concatenate, zip(*found)))])


def _merged(batches):
    """One list of maximal spans per row."""
    for batch in batches:
        merged = []
        for parts in batch.column("parts").to_pylist():
            spans = np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2)
            spans = spans[np.argsort(spans[:, 0], kind="stable")]
            reach = np.maximum.accumulate(spans[:, 1])
            new = np.append(True, spans[1:, 0] > reach[:-1])
            merged.append(np.stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(spans)) - 1]], 1).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_hash"), pa.array(merged, pa.binary())], ["doc_id", "row_hash", "spans"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Maximal spans to cut per row of ``docs`` (doc_id, row_hash, text), as pairs of 32-bit byte offsets."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    routed = docs.mapInArrow(_route(max(8, total // BYTES_PER_SHARD)), PACKED)
    found = routed.groupBy("shard").applyInArrow(_resolve, SPANS)
    return found.groupBy("doc_id", "row_hash").agg(F.collect_list("spans").alias("parts")).mapInArrow(_merged, SPANS)


@F.pandas_udf(BinaryType())
def _cut(text, spans):
    """The bytes of each text outside its spans."""
    out = []
    for t, s in zip(text, spans):
        t = (t or "").encode()
        if s is not None:
            s = np.frombuffer(s, np.int32)
            t = b"".join(t[a:b] for a, b in zip([0, *s[1::2]], [*s[::2], len(t)]))
        out.append(t)
    return type(text)(out)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with what is left of each text once strings of earlier documents are cut.

    Adds ``kept`` (binary: a cut can fall inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``; input columns of these names are replaced. A
    text without repeats is kept whole; null texts are empty. Rows that share a
    doc_id are not compared with each other; a null doc_id counts as 0.
    """
    spark = docs.sparkSession
    keyed = packed(docs).withColumns({
        "doc_id": F.coalesce("row.doc_id", F.lit(0)), "text": F.col("row.text"),
        "row_hash": F.xxhash64("row.doc_id", "row.text"),
    })
    spans = write_and_reload(repeated_spans(keyed.select("doc_id", "row_hash", "text")), spark, "repeated-spans")
    size = spans.agg(F.count("*"), F.sum(F.octet_length("spans"))).first()
    out = keyed.join(small(spans, 1, 40 * size[0] + (size[1] or 0)), ["doc_id", "row_hash"], "left")
    out = out.withColumns({
        "kept": _cut("text", "spans"),
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        "n_spans": F.coalesce(F.octet_length("spans") / 8, F.lit(0)).cast("long"),
    }).withColumn("n_removed", F.col("n_bytes") - F.octet_length("kept"))
    return out.select(*unpacked(out, docs.columns, ["kept", "n_bytes", "n_removed", "n_spans"]))


def cut_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


@F.pandas_udf(StringType())
def whole_characters(kept):
    """The text of UTF-8 bytes, without characters that a cut has split."""
    return kept.map(lambda b: None if b is None else bytes(b).decode(errors="ignore"))
