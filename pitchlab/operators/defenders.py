"""Defender rating model.

A defender appearance (rated, more than 25 minutes) is scored from per-90
rates with weights chosen by the player's role: centre-backs (and players
without a role) use one set, full-backs another. Threshold bonuses and a
clean-sheet factor follow, then each role group is clipped to its own bounds
and rescaled onto 30-100 against that group's observed range.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.operators.features import per_90

BASE_SCORE = 5.0
CLEAN_SHEET_FACTOR = 1.05

# Centre-back weights: per-90 rates and raw match counts.
CB_WEIGHTS: dict[str, float] = {
    "tackles_p90": 1.8, "interceptions_p90": 2.0, "clearances_p90": 1.2, "shots_blocked_by_player_p90": 4.0,
    "aerials_won_p90": 2.0, "ground_duels_won_p90": 1.0, "duels_won_p90": 0.5, "long_balls_accurate_p90": 0.6,
    "passes_key_p90": 0.5, "goals_p90": 7.0, "assists_p90": 4.0, "own_goals": -18.0,
    "errors_leading_to_goal": -16.0, "penalty_committed": -14.0, "red_cards": -20.0,
    "errors_leading_to_shot": -4.0, "dribbled_past_p90": -2.0, "fouls_committed_p90": -0.8,
    "possession_lost_p90": -0.4, "dispossessed_p90": -0.6, "duels_lost_p90": -0.2, "aerials_lost_p90": -1.0,
    "ground_duels_lost_p90": -0.4, "yellow_cards": -4.0, "big_chances_missed_p90": -0.5, "offsides_p90": 1.0,
}

# Full-back weights.
LB_WEIGHTS: dict[str, float] = {
    "tackles_p90": 1.5, "interceptions_p90": 1.2, "clearances_p90": 0.6, "shots_blocked_by_player_p90": 2.0,
    "ground_duels_won_p90": 1.2, "aerials_won_p90": 0.8, "duels_won_p90": 0.4, "passes_key_p90": 2.5,
    "crosses_accurate_p90": 2.0, "dribbles_successful_p90": 1.5, "assists_p90": 5.0,
    "big_chances_created_p90": 3.0, "goals_p90": 8.0, "shots_on_target_p90": 0.8, "fouls_suffered_p90": 0.8,
    "penalty_won": 12.0, "own_goals": -18.0, "errors_leading_to_goal": -16.0, "penalty_committed": -10.0,
    "red_cards": -20.0, "errors_leading_to_shot": -3.5, "dribbled_past_p90": -2.5, "fouls_committed_p90": -0.7,
    "possession_lost_p90": -0.8, "dispossessed_p90": -1.0, "duels_lost_p90": -0.2, "ground_duels_lost_p90": -0.6,
    "aerials_lost_p90": -0.5, "yellow_cards": -3.0, "offsides_p90": -0.5, "big_chances_missed_p90": -1.0,
}

# Bonuses for exceeding a threshold (strictly): metric -> (threshold, bonus).
CB_BONUSES: dict[str, tuple[float, float]] = {
    "aerial_won_ratio": (0.70, 0.75), "duels_won_ratio": (0.65, 0.5), "passes_ratio": (0.88, 0.25),
    "long_balls_ratio": (0.60, 0.4),
}
LB_BONUSES: dict[str, tuple[float, float]] = {
    "duels_won_ratio": (0.60, 0.4), "passes_ratio": (0.85, 0.25), "crosses_ratio": (0.30, 0.95),
    "dribbles_successful_p90": (1.0, 0.5),
}

# Clip bounds of the raw score per role group before the 30-100 rescale.
GROUP_CLIPS: dict[str, tuple[float, float]] = {"LB": (-40.5, 47.5), "CB": (-20.0, 65.0), "unassigned": (-20.0, 65.0)}

# Statistics turned into per-90 rates (offsides is the opponent team's figure).
PER90_SOURCES = [
    "tackles", "interceptions", "clearances", "shots_blocked_by_player", "duels_won", "aerials_won",
    "ground_duels_won", "fouls_suffered", "goals", "assists", "passes_key", "big_chances_created",
    "penalty_won", "offsides", "dribbled_past", "fouls_committed", "possession_lost", "dispossessed",
    "duels_lost", "aerials_lost", "ground_duels_lost", "passes_accurate", "long_balls_accurate",
    "crosses_accurate", "dribbles_successful", "shots_total", "shots_on_target", "shots_off_target",
    "shots_blocked_by_opponent", "big_chances_missed",
]

# Opponent full-time figures attached to each defender row.
OPPONENT_CONTEXT = [
    "offsides", "big_chances", "shots_inside_box", "shots_outside_box", "expected_goals", "big_chances_scored",
    "corners",
]


def role_group(roles: Column) -> Column:
    """CB, LB, unassigned (no roles) or other (roles without either)."""
    return (
        F.when(roles.isNull(), F.lit("unassigned"))
        .when(F.array_contains(roles, "CB"), F.lit("CB"))
        .when(F.array_contains(roles, "LB"), F.lit("LB"))
        .otherwise(F.lit("other"))
    )


def defender_cohort(stats_with_cards: DataFrame, matches: DataFrame, min_minutes_exclusive: int = 25) -> DataFrame:
    """Rated defender appearances, zero-filled, of a team that is home or away in the match."""
    rated = stats_with_cards.filter((F.col("played_position") == "D") & F.col("provider_rating").isNotNull())
    numeric = [f.name for f in rated.schema.fields if f.dataType.typeName() in ("integer", "long", "double")]
    filled = rated.fillna(0, subset=numeric).filter(F.col("minutes_played") > min_minutes_exclusive)
    m = matches.select("match_id", "season_id", "home_team_id", "away_team_id", "home_score", "away_score")
    joined = filled.join(m, "match_id").filter(
        (F.col("team_id") == F.col("home_team_id")) | (F.col("team_id") == F.col("away_team_id"))
    )
    home = F.col("team_id") == F.col("home_team_id")
    return joined.withColumns({
        "is_home": home,
        "opp_team_id": F.when(home, F.col("away_team_id")).otherwise(F.col("home_team_id")),
        "clean_sheet": F.coalesce(F.when(home, F.col("away_score") == 0).otherwise(F.col("home_score") == 0), F.lit(False)),
    }).drop("home_team_id", "away_team_id")


def join_defender_context(cohort: DataFrame, team_view: DataFrame, roles: DataFrame) -> DataFrame:
    """Add the opponent's full-time figures and the player's role list."""
    opp = team_view.filter(F.col("period") == "ALL").select(
        "match_id", F.col("team_id").alias("opp_team_id"), *[F.col(c).alias(f"opp_{c}") for c in OPPONENT_CONTEXT]
    )
    out = cohort.join(opp, ["match_id", "opp_team_id"], "left").join(
        roles.select("player_id", "roles"), "player_id", "left"
    )
    return out.withColumn("offsides", F.col("opp_offsides"))


def _weighted(weights: Mapping[str, float], bonuses: Mapping[str, tuple[float, float]]) -> Column:
    total = F.lit(BASE_SCORE)
    for c, w in weights.items():
        total = total + F.col(c) * w
    for c, (threshold, bonus) in bonuses.items():
        total = total + F.when(F.col(c) > threshold, bonus).otherwise(0.0)
    return total


def defender_raw_score(df: DataFrame) -> DataFrame:
    """Role group and raw score of each defender appearance."""

    def rate(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))

    df = df.withColumns({
        "ground_duels_won": F.col("duels_won") - F.col("aerials_won"),
        "ground_duels_lost": F.col("duels_lost") - F.col("aerials_lost"),
    })
    df = df.withColumns({
        "aerial_won_ratio": rate(F.col("aerials_won"), F.col("aerials_won") + F.col("aerials_lost")),
        "duels_won_ratio": rate(F.col("duels_won"), F.col("duels_won") + F.col("duels_lost")),
        "passes_ratio": rate(F.col("passes_accurate"), F.col("passes_total")),
        "long_balls_ratio": rate(F.col("long_balls_accurate"), F.col("long_balls_total")),
        "crosses_ratio": rate(F.col("crosses_accurate"), F.col("crosses_total")),
    })
    df = per_90(df, PER90_SOURCES)
    group = role_group(F.col("roles"))
    raw = (
        F.when(group.isin("CB", "unassigned"), _weighted(CB_WEIGHTS, CB_BONUSES))
        .when(group == "LB", _weighted(LB_WEIGHTS, LB_BONUSES))
        .otherwise(F.lit(BASE_SCORE))
    )
    raw = F.when(F.col("clean_sheet"), raw * CLEAN_SHEET_FACTOR).otherwise(raw)
    return df.withColumns({"role_group": group, "raw_score": raw})


def rescale_by_role(df: DataFrame, col: str = "raw_score", out: str = "defender_score") -> DataFrame:
    """Clip each role group to its bounds and map its observed range onto 30-100.

    Groups without bounds keep the raw score; an undefined result becomes 30.
    The per-group bounds are one row per role group (at most four), broadcast.
    """
    clipped = None
    for group, (lo, hi) in GROUP_CLIPS.items():
        cond = F.col("role_group") == group
        value = F.least(F.greatest(F.col(col), F.lit(lo)), F.lit(hi))
        clipped = F.when(cond, value) if clipped is None else clipped.when(cond, value)
    df = df.withColumn("__clipped", F.when(F.col(col).isNotNull(), clipped))
    bounds = df.groupBy("role_group").agg(F.min("__clipped").alias("__lo"), F.max("__clipped").alias("__hi"))
    joined = df.join(F.broadcast(bounds), "role_group", "left")
    scaled = F.lit(30.0) + (F.col("__clipped") - F.col("__lo")) * 70.0 / F.nullif(F.col("__hi") - F.col("__lo"), F.lit(0.0))
    scaled = F.least(F.greatest(scaled, F.lit(30.0)), F.lit(100.0))
    final = F.when(F.col("role_group").isin(*GROUP_CLIPS), scaled).otherwise(F.col(col))
    return joined.withColumn(out, F.coalesce(final, F.lit(30.0))).drop("__clipped", "__lo", "__hi")
