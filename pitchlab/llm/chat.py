"""Chat conversations as training windows of bounded length.

Prefix sums over the token counts of the turns cut every conversation into
turn-aligned spans. A window holds one span, preceded by the system turn and by
as many of the latest earlier turns as fit the history allowance. The loss mask
covers the assistant turns of the span only, so a repeated turn is never
trained on twice.

Template: ``<|turn|>role<|text|>text<|end|>`` for each turn. A backslash breaks
every control string inside a role or text and doubles each original backslash,
so texts cannot open or close turns and decode to what they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: First character and rest of every control string that texts must not contain: this template's and common others.
CONTROL = r"(<)(\||/?s>|</?SYS>>)|(\[)(/?INST\])"

#: What a tokenizer would roughly make of a text: word parts, short numbers, single marks.
TOKEN = r"\p{L}{1,5}|\p{N}{1,3}|[^\s\p{L}\p{N}]"
TURN_TOKENS = 4


def escaped(text: Column) -> Column:
    """``text`` with all control strings broken; null is empty."""
    doubled = F.regexp_replace(F.coalesce(text, F.lit("")), r"\\", r"\\\\")
    return F.regexp_replace(doubled, CONTROL, r"$1$3\\$2$4")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def training_windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Formatted windows of all conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``window`` (from 0), ``formatted``, ``tokens`` and
    ``turns``: for each turn in the window whether it is ``repeated``, whether it
    is a ``target``, and ``start`` and ``length`` of its escaped text in
    ``formatted`` (characters, from 1).

    Turns are ordered by ``turn`` (nulls first), then role and text; repeated rows
    are separate turns. Whole turns are never cut: one that exceeds the budget
    gets a window of its own. Null roles and texts are empty. Other columns of
    ``turns`` are ignored.
    """
    role, text = escaped(F.col("role")), escaped(F.col("text"))
    rows = turns.select(
        "conv_id", "turn", F.col("role").alias("raw_role"), role.alias("role"), text.alias("text"),
    ).withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)) + TURN_TOKENS)
    rows = rows.withColumn("chars", F.length("role") + F.length("text") + len(TURN + TEXT + END))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({
        "n": F.row_number().over(order),
        "begin": F.sum("tokens").over(so_far) - F.col("tokens"),
        "char_begin": F.sum("chars").over(so_far) - F.col("chars"),
        "system": F.first(F.when(F.col("raw_role") == "system", F.struct("role", "text", "tokens", "chars"))).over(so_far),
    })
    # A span takes turns that begin in one interval of half the free budget and are no longer
    # than that, so it cannot exceed the free budget; a longer turn ends its interval by itself.
    half = F.greatest((F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0))) / 2, F.lit(1))
    rows = rows.withColumn("span", F.struct(F.floor(F.col("begin") / half).alias("i"), (F.col("tokens") > half).alias("long")))
    by_begin = Window.partitionBy("conv_id").orderBy("begin")
    rows = rows.withColumns({
        "opens": ~F.col("span").eqNullSafe(F.lag("span").over(by_begin)),
        "earlier": F.count("*").over(by_begin.rangeBetween(-history, -1)),
    })
    entry = F.struct("n", "role", "text", "chars", "char_begin", "tokens", "opens", "earlier",
                     (F.col("raw_role") == "assistant").alias("answer"))
    convs = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(entry)).alias("all"), F.first("system", ignorenulls=True).alias("system")
    )
    convs = convs.withColumn("opening", F.filter("all", lambda t: t["opens"]))
    opening = F.col("opening")
    spans = F.transform(opening, lambda t, k: F.struct(
        k.alias("window"), t["n"].alias("first"), (t["n"] - t["earlier"]).cast("int").alias("from"),
        F.coalesce(F.get(opening, k + 1)["n"], F.size("all") + 1).alias("until"),
    ))
    out = convs.select("conv_id", "all", "system", F.explode(spans).alias("s")).select("conv_id", "all", "system", "s.*")
    # The system turn is the first one; it is added where neither span nor history reaches it.
    alone = F.col("system").isNotNull() & (F.col("from") > 1)
    out = out.withColumns({
        "inside": F.slice("all", F.col("from"), F.col("until") - F.col("from")),
        "head": F.when(alone, _turn(F.col("system"))).otherwise(""),
    })
    out = out.withColumn("shift", F.length("head") - F.get("inside", F.lit(0))["char_begin"])
    return out.select(
        "conv_id",
        "window",
        F.concat("head", F.array_join(F.transform("inside", _turn), "")).alias("formatted"),
        (F.aggregate("inside", F.lit(0), lambda a, t: a + t["tokens"])
         + F.when(alone, F.col("system.tokens")).otherwise(0)).alias("tokens"),
        F.transform("inside", lambda t: F.struct(
            (t["n"] < F.col("first")).alias("repeated"),
            (F.coalesce(t["answer"], F.lit(False)) & (t["n"] >= F.col("first"))).alias("target"),
            (F.col("shift") + t["char_begin"] + F.length(t["role"]) + len(TURN + TEXT) + 1).cast("int").alias("start"),
            F.length(t["text"]).alias("length"),
        )).alias("turns"),
    )


def _turn(t: Column) -> Column:
    return F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END))


def read_back(windows: DataFrame) -> DataFrame:
    """What training sees of each conversation, recovered from its formatted windows.

    Turns come from splitting at the template's marks, targets from the offsets
    of the loss mask. Returns conv_id, n_turns, turns_sha256 (role and text of
    each turn, a newline after both), loss_chars, loss_sha256 (all target text in
    order) and formatted_chars.
    """
    marks = F.slice(F.split("formatted", F.lit(r"<\|end\|>")), 1, F.size(F.split("formatted", F.lit(r"<\|end\|>"))) - 1)
    read = windows.withColumn("read", marks)
    extra = F.size("read") - F.size("turns")  # the system turn, where it was put in front
    own = F.filter("read", lambda _, i: (i >= extra) & ~F.get("turns", i - extra)["repeated"])
    lines = F.transform(own, lambda t: F.concat(
        unescaped(F.regexp_replace(F.substring_index(t, TEXT, 1), r"^<\|turn\|>", "")), F.lit("\n"),
        unescaped(F.substring_index(t, TEXT, -1)), F.lit("\n"),
    ))
    targets = F.transform(
        F.filter("turns", lambda t: t["target"]),
        lambda t: unescaped(F.substring(F.col("formatted"), t["start"], t["length"])),
    )
    parts = read.select("conv_id", "window", lines.alias("lines"), F.array_join(targets, "").alias("loss"),
                        F.length("formatted").alias("chars"))
    convs = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "lines", "loss"))).alias("w"), F.sum("chars").alias("formatted_chars")
    )
    turns, loss = F.flatten("w.lines"), F.array_join("w.loss", "")
    return convs.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
