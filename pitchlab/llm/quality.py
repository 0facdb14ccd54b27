"""Quality rules whose limits adapt to each language and source.

A document is described by rates (symbols, repeated lines, capitals, word
length). For every language and source, mergeable quantile sketches of these
rates give the middle half of the documents; a document far outside that range
is rejected. Groups too small to judge take the merged sketches of their
language, or of the whole corpus. Two fixed base rules come first: too few
words, and too many words in repeated eight-word windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.tables import packed, small, table, unpacked
from pitchlab.session import write_and_reload

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rate -> least distance between quartiles that counts. For capitals and word length it matters only where copies
#: fill a group. Ordinary documents have no symbols or repeated lines: there it is the limit unless a group uses them.
RATES = {"symbol_rate": 0.006, "repeated_line_rate": 0.042, "capital_rate": 0.004, "word_length": 0.15}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_windows(hashes: Column) -> Column:
    """Hash of every eight-word window, or nothing if no window occurs twice."""
    return F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))
    )


def with_quality_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and rates that the rules judge.

    Null and empty texts count zero everywhere. Columns of the added names are
    replaced.
    """
    no_longs = F.array().cast("array<bigint>")
    text = F.coalesce(F.col("text"), F.lit(""))
    out = docs.withColumns({"_words": F.array_remove(F.split(text, SPACE), "")})
    out = out.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    out = out.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    out = out.withColumn(
        "_windows", F.when(F.size("_hashes") >= WINDOW, _repeated_windows(F.col("_hashes"))).otherwise(no_longs)
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    numbered = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    out = out.withColumn("_sorted", F.when(repeats, F.array_sort(numbered)))
    found = F.col("_sorted")
    same = F.transform(
        found,
        lambda x, k: F.when((F.get(found, k - 1)["h"] == x["h"]) | (F.get(found, k + 1)["h"] == x["h"]), x["i"]),
    )
    out = out.withColumn("_starts", F.array_sort(F.array_compact(same)))
    starts = F.col("_starts")
    covered = F.transform(
        starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW)))
    )
    longs = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)),
    }
    out = out.withColumns({k: v.cast("long") for k, v in longs.items()} | {
        "_n_lines": F.size("_lines"), "_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")),
    })
    chars = F.greatest("word_chars", F.lit(1))
    out = out.withColumns({
        "symbol_rate": F.col("n_symbols") / chars,
        "repeated_line_rate": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        "capital_rate": F.col("_capitals") / chars,
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    })
    return out.drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_starts", "_n_lines", "_capitals")


def adaptive_limits(counted: DataFrame, width: float = 10.0, min_docs: int = 200, k: int = 200) -> DataFrame:
    """Lowest and highest accepted rate per ``lang`` and ``source``.

    Sketches of ``k`` entries are built per group and merged upwards. Limits lie
    ``width`` quartile distances from the median. A group of fewer than
    ``min_docs`` documents takes the limits of its language, and a language that
    small those of the corpus.
    """
    sketches = write_and_reload(
        counted.filter("n_words > 0").groupBy("lang", "source").agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(rate, k).alias(rate) for rate in RATES]
        ),
        counted.sparkSession, "quality-sketches",
    )

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(rate).alias(rate) for rate in RATES]
        )

    def limits(level: DataFrame, name: str) -> DataFrame:
        out = {}
        for rate, least in RATES.items():
            low, middle, high = (F.kll_sketch_get_quantile_double(rate, F.lit(q)) for q in (0.25, 0.5, 0.75))
            reach = F.greatest(high - low, F.lit(least)) * width
            out[rate] = F.struct((middle - reach).alias("low"), (middle + reach).alias("high")).alias(rate)
        keys = [c for c in ("lang", "source") if c in level.columns]
        return level.select(*[F.col(c).alias(f"{name}_{c}") for c in keys], F.struct("n", *out.values()).alias(name))

    langs, groups = limits(merged("lang"), "l"), limits(sketches, "g")
    row = limits(sketches.groupBy(F.lit(1)).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(rate).alias(rate) for rate in RATES]
    ), "c").first()
    corpus = F.lit(None).cast(groups.schema["g"].dataType)
    if row:
        spans = [F.struct(F.lit(row["c"][r]["low"]).alias("low"), F.lit(row["c"][r]["high"]).alias("high")) for r in RATES]
        corpus = F.struct(F.lit(row["c"]["n"]).alias("n"), *[s.alias(r) for r, s in zip(RATES, spans)])
    joined = groups.join(langs, F.col("g_lang").eqNullSafe(F.col("l_lang")))
    pick = F.when(F.col("g.n") >= min_docs, F.col("g")).when(F.col("l.n") >= min_docs, F.col("l")).otherwise(corpus)
    return joined.select(F.col("g_lang"), F.col("g_source"), pick.alias("limits"))


def within_limits(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """Counted rows with the verdict ``kept``: no base rule fails and every rate lies within its limits."""
    limits = write_and_reload(limits, counted.sparkSession, "quality-limits")
    row = F.col("row")
    inside = ~row["base_failed"]
    for rate in RATES:
        inside &= row[rate].between(F.col("limits")[rate]["low"], F.col("limits")[rate]["high"])
    on = row["lang"].eqNullSafe(F.col("g_lang")) & row["source"].eqNullSafe(F.col("g_source"))
    out = packed(counted).join(small(limits, limits.count(), 300), on, "left").withColumn("kept", F.coalesce(inside, F.lit(False)))
    return out.select(*unpacked(out, counted.columns, ["kept"]))


def judged(counted: DataFrame) -> DataFrame:
    """The rows of :func:`with_quality_counts` with the verdict ``kept``.

    The counted rows are written once, so texts are read a single time.
    """
    counted = write_and_reload(counted, counted.sparkSession, "quality-counts")
    return within_limits(counted, adaptive_limits(counted))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return judged(with_quality_counts(docs).drop("text")).select("doc_id", *COUNTS, "base_failed", "kept", *RATES)
