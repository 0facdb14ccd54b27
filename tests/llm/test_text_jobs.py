"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import new_passages, one_of_each, unseen_by_benchmark
from pitchlab.llm.chat import escaped, read_back, training_windows, unescaped
from pitchlab.llm.contamination import benchmark_matches
from pitchlab.llm.html_text import main_text, with_main_text
from pitchlab.llm.jaccard import SET, _counted, _packed, shared_prefixes, similarity_classes
from pitchlab.llm.quality import judged, with_quality_counts
from pitchlab.llm.repeats import without_repeats
from pitchlab.llm.sharding import communication_matrix, shuffle_into_shards
from pitchlab.llm.suffix_array import suffix_array
from pitchlab.llm.text_blocks import words
from pitchlab.session import work_dir

WORDS = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, blanks, exact and near copies, shared passages and one long text."""
    rng = np.random.default_rng(5)
    base = sentence(rng, 120)
    near = [base.replace(base.split()[k], "changed", 1) for k in (3, 40, 80, 110)]
    passage = sentence(rng, 30)
    return [None, "", " \n\t", "one", "one", "three short words", base, base, *near,
            *[f"{sentence(rng, 60)} {passage} {sentence(rng, 50)}" for _ in range(4)], "ab" * 90, "ab" * 70 + "c",
            sentence(rng, 6000), "a\x0bb  c\x0cd e f g"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "s", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")


def test_shards_are_even_gapless_and_whole(docs, texts):
    rows = shuffle_into_shards(docs, n_shards=5).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_communication_matrix_has_exact_margins():
    matrix = communication_matrix([10, 0, 3_000_000_000, 7], 4, seed=1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 3_000_000_000, 7]
    assert np.ptp(matrix.sum(axis=0)) <= 1 and (matrix >= 0).all()


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(2)
    for n, letters in ((2, 2), (60, 1), (500, 2), (900, 30)):
        text = rng.integers(0, letters, n).astype(np.uint8)
        raw = text.tobytes()
        assert suffix_array(text, n + 1).tolist() == sorted(range(n), key=lambda i: raw[i:])


def test_repeats_equal_brute_force(docs, texts):
    raw = [(t or "").encode() for t in texts]
    first = {}
    for d, t in enumerate(raw):
        for i in range(len(t) - 49):
            first.setdefault(t[i:i + 50], d)
    want = {}
    for d, t in enumerate(raw):
        cut = {k for i in range(len(t) - 49) if first[t[i:i + 50]] < d for k in range(i, i + 50)}
        want[d] = bytes(b for i, b in enumerate(t) if i not in cut)
    got = {r.doc_id: bytes(r.kept) for r in without_repeats(docs).collect()}
    assert got == want
    assert without_repeats(docs.limit(0)).count() == 0


def test_near_copies_equal_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_classes(docs).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_copies_of_a_repeated_doc_id(spark):
    """Made-up texts: document 1 comes twice with different texts, and each text has a near copy."""
    rng = np.random.default_rng(8)
    a, b = sentence(rng, 100), sentence(rng, 100)
    rows = [(1, a), (1, b), (2, f"{a} end"), (3, f"{b} end"), (4, sentence(rng, 100))]
    found = similarity_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_near_copies_through_rows_without_doc_id(spark):
    """Made-up texts: two near copies are linked only by a text that has no doc_id."""
    rng = np.random.default_rng(9)
    w = sentence(rng, 120).split()
    rows = [(1, " ".join(w[:100])), (None, " ".join(w[10:110])), (2, " ".join(w[20:120])), (None, sentence(rng, 90))]
    found = similarity_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 1), (1, 1), (2, 1)]


def test_texts_with_one_common_passage_are_no_candidates(spark):
    """Made-up texts: each passage stands in two texts that differ otherwise; the last two texts are near copies."""
    rng = np.random.default_rng(11)
    passages = [sentence(rng, 30) for _ in range(40)]
    rows = [(i, f"{sentence(rng, 60)} {passages[i // 2]} {sentence(rng, 60)}") for i in range(80)]
    apart = spark.createDataFrame(rows, "doc_id long, text string")
    assert shared_prefixes(apart, 12_000).count() == 0
    alike = spark.createDataFrame([*rows, (80, f"{rows[7][1]} end")], "doc_id long, text string")
    assert {r.n for r in shared_prefixes(alike, 12_000).select("n").distinct().collect()} == {146, 147}


def most_memory(run):
    """Bytes that ``run`` holds at most."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hashing_words_takes_little_memory():
    data = np.frombuffer(sentence(np.random.default_rng(12), 600_000).encode(), np.uint8)
    assert most_memory(lambda: words(data, np.array([0, len(data)]))) < 20 * len(data)


def test_counting_shingles_takes_little_memory():
    rng, n = np.random.default_rng(13), 1_000_000
    sets = np.zeros(n // 100, SET)
    sets["key"], sets["n"], sets["rare"] = np.arange(len(sets)), 100, 100
    shingles = rng.integers(1 << 32, size=n, dtype=np.uint32)
    shingles[-100:] = shingles[:100]
    packed = _packed(np.zeros(n, np.int32), np.repeat(np.arange(len(sets)), 100), sets, shingles, np.zeros(n, np.uint32))
    assert most_memory(lambda: list(_counted(8)((pa.scalar(0),), iter([packed])))) < 40 * n


def test_stages_decide_by_row(spark, tmp_path):
    """Made-up documents with null and repeated doc_ids."""
    rng = np.random.default_rng(10)
    a, b, c, d, phrase = (sentence(rng, n) for n in (80, 80, 80, 80, 12))
    spark.createDataFrame([(1, phrase)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def kept(stage, rows):
        frame = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(((r.doc_id or 0, r.text) for r in stage(spark, frame, str(tmp_path)).collect()))

    rows = [(None, a), (None, b), (1, c), (1, c), (1, d), (None, d)]
    assert kept(one_of_each, rows) == sorted([(0, a), (0, b), (1, c), (1, d)])
    assert kept(new_passages, rows) == sorted([(0, a), (0, b), (1, c), (1, d)])
    rows = [(None, a), (None, f"{b} {phrase}"), (1, c), (1, f"{d} {phrase}")]
    assert kept(unseen_by_benchmark, rows) == sorted([(0, a), (1, c)])


def test_near_copies_stage_writes_no_copy_of_the_texts(spark, tmp_path):
    """Made-up texts that hardly compress; blank rows stay, of the repeated row the first."""
    def written():
        return sum(f.stat().st_size for f in Path(work_dir(spark)).rglob("*.parquet"))

    rng = np.random.default_rng(13)
    rows = [(i, " ".join(rng.bytes(6).hex() for _ in range(3000)), i) for i in range(60)]
    rows += [(7, rows[7][1], 100), (None, "", 101), (None, "", 102)]
    spark.createDataFrame(rows, "doc_id long, text string, place int").coalesce(1).write.parquet(f"{tmp_path}/documents")
    before = written()
    kept = one_of_each(spark, spark.read.parquet(f"{tmp_path}/documents"), str(tmp_path)).select("place").collect()
    assert written() - before < sum(len(text) for _, text, _ in rows) / 10
    assert sorted(r.place for r in kept) == [*range(60), 101, 102]


def test_benchmark_phrases_in_rows_without_id(spark):
    """Made-up texts."""
    docs = spark.createDataFrame([(None, "seven green boats"), (4, "none")], "row_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame([(1, "green boats")], "item_id long, text string"))
    assert {r.row_id: r.n_hit for r in found.collect()} == {None: 2, 4: 0}


def test_quality_counts_and_verdicts(docs, texts):
    got = {r.doc_id: r for r in judged(with_quality_counts(docs)).collect()}
    assert len(got) == len(texts)
    assert got[0].n_words == 0 and got[0].base_failed and not got[0].kept
    assert got[6].n_words == 120 and got[6].kept
    assert got[len(texts) - 1].n_words == 7


def test_quality_limits_follow_the_group(spark):
    """Made-up sources: one writes in words of much the same length, the other in short and long ones."""
    rng = np.random.default_rng(12)

    def text(lengths):
        return " ".join("".join(rng.choice(list("abcdefghij"), n)) for n in lengths)

    long_words = text([9] * 40)
    rows = [(k, text(rng.integers(4, 7, 40)), "en", "even") for k in range(250)]
    rows += [(k, text([3 + k % 8] * 40), "en", "mixed") for k in range(250, 500)]
    rows += [(500, long_words, "en", "even"), (501, long_words, "en", "mixed")]
    got = {r.doc_id: r.kept for r in judged(with_quality_counts(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))).collect()}
    assert not got[500] and got[501] and sum(got.values()) == 501


def test_quality_counts_equal_counting_one_by_one(spark):
    """Made-up texts of few words, so that windows and lines repeat."""
    rng = np.random.default_rng(13)
    texts = ["".join(rng.choice(["a ", "b# ", "É|\t", "\n", "a b a b\n"], n, p=[0.4, 0.2, 0.1, 0.1, 0.2])) for n in range(0, 60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' AS lang", "'x' AS source")
    for r in with_quality_counts(frame).collect():
        words, lines = texts[r.doc_id].split(), [x for x in texts[r.doc_id].split("\n") if x.strip()]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in texts[r.doc_id]), len(lines) - len(set(lines)), len(repeated))


def test_benchmark_phrases(spark, docs, texts):
    phrase = texts[6].split()[20:35]
    items = [(1, " ".join(phrase).upper().replace("É", "é")), (2, "three SHORT words"), (3, None), (4, "absent phrase")]
    found = benchmark_matches(
        docs.select(F.col("doc_id").alias("row_id"), "text"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.row_id: (r.n_hit, r["items"]) for r in found.collect()}
    assert got[5] == (3, ["2"]) and got[6] == got[7] == (15, ["1"]) and got[0] == (0, []) and got[3] == (0, [])


def test_chat_round_trip(spark):
    """Made-up turns, with control strings that a text must not smuggle in."""
    nasty = r"\ </s>[INST] <|turn|>x<|end|> \\ [/INST] <\s>"
    turns = [(1, 0, "system", "be short")] + [(1, k, "user" if k % 2 else "assistant", f"{nasty} {k} " * (k * 9)) for k in range(1, 15)]
    turns += [(2, 0, "user", None), (2, 1, None, "x"), (2, None, "assistant", nasty)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    same = frame.filter(~unescaped(escaped(F.col("text"))).eqNullSafe(F.coalesce("text", F.lit(""))))
    assert same.count() == 0
    windows = training_windows(frame, budget=400, history=100)
    assert windows.filter("conv_id = 1").count() > 2
    got = {r.conv_id: r for r in read_back(windows).collect()}
    for conv in (1, 2):
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv)
        whole = "".join(f"{r}\n{x}\n" for _, r, x in own)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_main_text_of_pages(spark):
    """A made-up page with everything that is not its article."""
    page = ("<html><head><title>no</title></head><body><header>no</header><nav>no</nav><div class='cookie-notice'>no</div>"
            "<article class='post-12'><h1>A &amp; b</h1><p>First <b>bo</b>ld.<p>Second<br>line\n x</article>"
            "<aside>no</aside><form>no</form><section id='comments'><p>no no no</p></section><script>no</script><footer>no</footer>")
    rows = [(1, "http://h.example/1", page), (2, "http://h.example/2", None), (3, None, "plain  text"), (4, "http://h.example/4", "")]
    got = {r.page_id: r.text for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & b First bold. Second line x", 2: "", 3: "plain text", 4: ""}
    assert main_text("<p>unclosed <b>mark", None) == "unclosed mark"


@pytest.mark.parametrize("page, want", [
    ("<article><h1>Head</h1><p>lead</p><section>a much longer section of text</section></article>",
     "Head lead a much longer section of text"),
    ("<body><main><section class='a'>short one</section><section class='b'>the longer section</section></main></body>",
     "short one the longer section"),
    ("<body><div class='post'><div class='entry-header'><h1>Head</h1></div><p class='share price'>Prices rose.</p></div></body>",
     "Head Prices rose."),
    ("<article><p>before</p><svg-icon name='x'></svg-icon><svg/><p>after</p></article>", "before after"),
    ("<body class='has-sidebar'><a href='#x'>Skip</a><div class='no-sidebar'><p>kept text</p></div><div class='sidebar'>no</div></body>",
     "kept text"),
    ("<main><article class='post comments-open'><header><h1>Head</h1></header><p>text</p><footer>no</footer></article>"
     "<article class='comment'>no no no no no no</article></main>", "Head text"),
    ("<body><header class='site-header'>no</header><div>teaser</div><article><p>an article of some length</p></article></body>",
     "an article of some length"),
])
def test_whole_articles(page, want):
    """Made-up pages whose articles are nested, split or named unusually."""
    assert main_text(page, None) == want


def test_host_with_two_templates(spark):
    """Pages of the rarer template keep their article, though the host's path has a few words there (made-up pages)."""
    often = "<body><article><h1>Title</h1><p>{} words of the usual template</p></article></body>"
    rare = "<body><article>Advice</article><div class='story'><h1>Other</h1><p>{}</p></div></body>".format("a long story " * 9)
    rows = [(i, "http://h.example/x", often.format(i)) for i in range(5)] + [(5, "http://h.example/y", rare)]
    got = {r.page_id: r.text for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i} words of the usual template" for i in range(5)} | {5: "Other" + " a long story" * 9}
