"""Operators over the event tables: card counts, repeated loads and column coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.operators.shots import join_event_details


def card_totals(base: DataFrame, cards: DataFrame) -> DataFrame:
    """Yellow and red cards per (match_id, player_id); rescinded cards count.

    Only the exact types ``yellow`` and ``red`` count; ``yellowRed`` does not.
    """
    joined = join_event_details(
        base.select("event_id", "match_id", "player_id", "event_type"),
        cards.select("event_id", "card_type"),
        "card",
    )
    return (
        joined.filter(F.col("player_id").isNotNull())
        .groupBy("match_id", "player_id")
        .agg(
            F.count_if(F.col("card_type") == "yellow").alias("yellow_cards"),
            F.count_if(F.col("card_type") == "red").alias("red_cards"),
        )
    )


def card_counts(stats: DataFrame, base: DataFrame, cards: DataFrame) -> DataFrame:
    """Player match rows with that player's cards in the match, 0 when none.

    Cards are matched on (match_id, player_id), never by row position.
    """
    totals = card_totals(base, cards)
    return stats.join(totals, ["match_id", "player_id"], "left").withColumns(
        {
            "yellow_cards": F.coalesce(F.col("yellow_cards"), F.lit(0).cast("bigint")),
            "red_cards": F.coalesce(F.col("red_cards"), F.lit(0).cast("bigint")),
        }
    )


#: What makes two events of a match alike, from the event and its details.
ALIKE = {
    "base": ["match_id", "minute", "event_type", "team_id", "player_id"],
    "shot": ["shot_outcome", "xg", "xgot", "player_coord_x", "player_coord_y", "added_time"],
    "card": ["card_type", "reason"],
}


def common_divisor(sizes: Column) -> Column:
    """The greatest whole number that divides every entry of an array of positive numbers."""
    least = F.array_min(sizes)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1).cast("bigint"), F.floor(F.sqrt(least)).cast("bigint")),
        lambda d: F.array(d, F.floor(least / d).cast("bigint")),
    ))
    return F.array_max(F.filter(pairs, lambda d: F.forall(sizes, lambda n: n % d == 0)))


def mark_repeated_events(base: DataFrame, shots: DataFrame, cards: DataFrame) -> DataFrame:
    """Every event with how often its match was loaded, and whether it is a repeat.

    A match that was loaded ``loads`` times holds every group of alike events that many
    times over, so ``loads`` is the greatest common divisor of the groups' sizes: two
    goals in one minute alone are no repeat. Shots and other events come from different
    responses and are judged apart. Of each group the lowest event ids are kept.
    """
    details = [
        rows.groupBy("event_id").agg(F.min(F.struct(*ALIKE[kind])).alias(kind)) for rows, kind in ((shots, "shot"), (cards, "card"))
    ]
    events = base.join(details[0], "event_id", "left").join(details[1], "event_id", "left").select(
        "event_id", *ALIKE["base"], *[F.col(k)[c].alias(c) for k in ("shot", "card") for c in ALIKE[k]],
        (F.col("event_type") == "shot").alias("is_shot"),
    )
    # One number for a group keeps the counts narrow; rows without a detail count as all NULL.
    alike = [c for columns in ALIKE.values() for c in columns]
    events = events.select("event_id", "match_id", "is_shot", F.sha2(F.to_json(F.struct(*alike), {"ignoreNullFields": "false"}), 256).alias("alike"))
    sizes = events.groupBy("match_id", "is_shot", "alike").agg(F.count("*").alias("size"))
    loads = sizes.groupBy("match_id", "is_shot").agg(common_divisor(F.collect_set("size")).alias("loads"))
    events = events.join(loads, ["match_id", "is_shot"])
    # Only matches loaded several times need an order within their groups.
    repeated = events.filter("loads > 1").join(sizes, ["match_id", "is_shot", "alike"])
    place = F.row_number().over(Window.partitionBy("match_id", "is_shot", "alike").orderBy("event_id"))
    repeated = repeated.withColumn("is_repeat", place * F.col("loads") > F.col("size"))
    once = events.filter("loads = 1").withColumn("is_repeat", F.lit(False))
    columns = ["event_id", "match_id", "loads", "is_repeat"]
    return once.select(*columns).union(repeated.select(*columns))


def event_column_counts(base: DataFrame, shots: DataFrame, cards: DataFrame) -> DataFrame:
    """Non-NULL count of every joined event column per (match_id, event_type).

    One aggregation computes every column's count; the wide result is then
    unpivoted into one row per column.
    """
    joined = base.join(shots, "event_id", "left").join(cards, "event_id", "left")
    columns = [c for c in joined.columns if c not in ("match_id", "event_type")]
    agg = joined.groupBy("match_id", "event_type").agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(c)).alias(f"__nn_{c}") for c in columns],
    )
    stacked = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"__nn_{c}").alias("non_null")) for c in columns])
    )
    return agg.select("match_id", "event_type", F.col("__rows").alias("rows"), stacked).select(
        "match_id", "event_type", "column", "rows", "non_null"
    )
