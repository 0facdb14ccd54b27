"""Shot zones, zone conversion rates and the keeper credit built on them.

A shot's value to the keeper is judged against how often on-target shots from
the same pitch zone are scored: a save earns the zone's goal rate, a goal
costs one minus it. Zone statistics are one row per zone (at most 22), so they
are broadcast to the shots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions.zones import PENALTY, shot_zone

ON_TARGET = ("goal", "save")


def join_event_details(base: DataFrame, details: DataFrame, event_type: str) -> DataFrame:
    """Base events of one type with their subtype columns (left join on event_id)."""
    return base.filter(F.col("event_type") == event_type).join(details, "event_id", "left")


def shot_zones(base: DataFrame, shots: DataFrame) -> DataFrame:
    """Each shot with its pitch zone; unzoned penalties are dropped."""
    details = shots.select(
        "event_id", "shooter_player_id", "shot_outcome", "situation", "player_coord_x", "player_coord_y"
    )
    joined = join_event_details(base.select("event_id", "match_id", "team_id", "event_type"), details, "shot")
    zoned = joined.withColumn(
        "shot_zone", shot_zone(F.col("player_coord_x"), F.col("player_coord_y"), F.col("situation"))
    )
    return zoned.filter(F.col("shot_zone") != PENALTY).select(
        "event_id", "match_id", "team_id", "shooter_player_id", "shot_outcome", "situation",
        "player_coord_x", "player_coord_y", "shot_zone",
    )


def zone_stats(zoned: DataFrame) -> DataFrame:
    """Counts and conversion ratios per zone, aggregated by zone key."""
    outcome = F.col("shot_outcome")
    per_zone = zoned.groupBy("shot_zone").agg(
        F.count(F.lit(1)).alias("shots_per_zone"),
        F.count_if(outcome == "goal").alias("goals_per_zone"),
        F.count_if(outcome == "save").alias("shots_saves_per_zone"),
        F.count_if(outcome == "block").alias("blocks_per_zone"),
        F.count_if(outcome.isin(*ON_TARGET)).alias("shots_on_target_per_zone"),
    )
    # The share of all goals needs the grand total: the grouped result has at
    # most 22 rows, so a window over it is a single tiny task.
    all_goals = F.sum("goals_per_zone").over(Window.partitionBy())
    return per_zone.select(
        "shot_zone", "shots_per_zone", "goals_per_zone", "shots_saves_per_zone", "blocks_per_zone",
        "shots_on_target_per_zone",
        F.try_divide(F.col("goals_per_zone").cast("double"), F.col("shots_per_zone")).alias("ratio_goals_shot_per_zone"),
        F.try_divide(F.col("goals_per_zone").cast("double"), all_goals).alias("ratio_goals_zone"),
        F.try_divide(F.col("shots_saves_per_zone").cast("double"), F.col("shots_per_zone")).alias("ratio_saves"),
        F.try_divide(F.col("blocks_per_zone").cast("double"), F.col("shots_per_zone")).alias("ratio_blocks"),
        F.try_divide(F.col("goals_per_zone").cast("double"), F.col("shots_on_target_per_zone")).alias(
            "ratio_goal_shot_on_t_per_zone"
        ),
    )


def shot_zone_rates(zoned: DataFrame, stats: DataFrame) -> DataFrame:
    """On-target shots with their zone's goal rate and the keeper's credit."""
    rates = stats.select("shot_zone", F.col("ratio_goal_shot_on_t_per_zone").alias("zone_rate"))
    on_target = zoned.filter(F.col("shot_outcome").isin(*ON_TARGET))
    was_goal = F.when(F.col("shot_outcome") == "goal", 1).otherwise(0)
    return (
        on_target.join(F.broadcast(rates), "shot_zone", "left")
        .withColumn("was_goal", was_goal)
        .select(
            "event_id", "match_id", "team_id", "shot_zone", "was_goal", "zone_rate",
            (F.col("zone_rate") - F.col("was_goal")).alias("performance_gk"),
        )
    )


def keeper_goals_prevented(rated: DataFrame) -> DataFrame:
    """Keeper credit per match and shooting team: sum, count and per-shot mean."""
    agg = rated.groupBy("match_id", "team_id").agg(
        F.sum("performance_gk").alias("performance_gk"),
        F.count("performance_gk").alias("num_shots_on_target"),
    )
    return agg.withColumn(
        "avg_performance_gk_per_shot",
        F.try_divide(F.col("performance_gk"), F.col("num_shots_on_target").cast("double")),
    )


def corner_goals(base: DataFrame, shots: DataFrame) -> DataFrame:
    """Goals from corners per match and team; teams with none have no row."""
    joined = join_event_details(
        base.select("event_id", "match_id", "team_id", "event_type"),
        shots.select("event_id", "shot_outcome", "situation"),
        "shot",
    )
    return (
        joined.filter((F.col("shot_outcome") == "goal") & (F.col("situation") == "corner"))
        .groupBy("match_id", "team_id")
        .agg(F.count(F.lit(1)).alias("corner_goals"))
    )
