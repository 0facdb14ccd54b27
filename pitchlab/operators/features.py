"""Player match features: team context, share ratios, per-90 rates, profiles.

The team context of a player row is its own team's and the opponent's
full-time (``ALL``) statistics of the same match. Both are joined on
``(match_id, team_id)`` keys, never by splitting home and away into separate
frames, and only the team columns a feature needs are carried, so the wide
rows stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.schemas import TEAM_STAT_COLUMNS

OWN, OPP = "_own_team", "_opponent_team"

# Numeric team columns that a context row can carry.
TEAM_METRICS = ["average_team_rating", "total_team_market_value_eur", "possession_percentage"] + [
    n for n, _ in TEAM_STAT_COLUMNS
]


def team_match_view(team_stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Team statistics with side, opponent, season, round and kick-off.

    Rows whose match is unknown or whose team is neither side are dropped.
    """
    m = matches.select(
        "match_id", "home_team_id", "away_team_id", "season_id", "round_number", "match_datetime_utc"
    )
    joined = team_stats.join(m, "match_id").filter(
        (F.col("team_id") == F.col("home_team_id")) | (F.col("team_id") == F.col("away_team_id"))
    )
    home = F.col("team_id") == F.col("home_team_id")
    return joined.withColumns(
        {
            "home_away": F.when(home, F.lit("H")).otherwise(F.lit("A")),
            "opp_team_id": F.when(home, F.col("away_team_id")).otherwise(F.col("home_team_id")),
        }
    ).drop("home_team_id", "away_team_id")


def _full_time(team_view: DataFrame) -> DataFrame:
    return team_view.filter(F.col("period") == "ALL")


def match_context(
    stats: DataFrame,
    team_view: DataFrame,
    matches: DataFrame,
    own_cols: Iterable[str],
    opp_cols: Iterable[str],
) -> DataFrame:
    """Player rows with chosen own-team and opponent columns and goals conceded.

    Own columns are suffixed ``_own_team`` and opponent columns
    ``_opponent_team``. Player rows without an own-team ``ALL`` row drop out;
    a missing opponent row leaves its columns NULL.
    """
    ft = _full_time(team_view)
    own = ft.select(
        "match_id", "team_id", "opp_team_id", F.col("home_away").alias("home_away" + OWN),
        *[F.col(c).alias(c + OWN) for c in sorted(set(own_cols))],
    )
    opp = ft.select(
        "match_id", F.col("team_id").alias("opp_team_id"),
        *[F.col(c).alias(c + OPP) for c in sorted(set(opp_cols))],
    )
    scores = matches.select("match_id", "home_score", "away_score")
    ctx = (
        stats.join(own, ["match_id", "team_id"])
        .join(opp, ["match_id", "opp_team_id"], "left")
        .join(scores, "match_id", "left")
    )
    conceded = F.when(F.col("home_away" + OWN) == "H", F.col("away_score")).otherwise(F.col("home_score"))
    return ctx.withColumn("goals_conceded", conceded).drop("home_score", "away_score")


def player_match_context_long(stats: DataFrame, team_view: DataFrame, metrics: Sequence[str] = TEAM_METRICS) -> DataFrame:
    """One row per player row and team metric: own and opponent full-time values.

    The own/opponent pairs are built and unpivoted per team-match first (at most
    two rows per match), then fanned out to that team's players.
    """
    ft = _full_time(team_view)
    own = ft.select("match_id", "team_id", "opp_team_id", *[F.col(c).cast("double").alias(c) for c in metrics])
    opp = ft.select(
        "match_id", F.col("team_id").alias("opp_team_id"),
        *[F.col(c).cast("double").alias(c + OPP) for c in metrics],
    )
    pairs = own.join(opp, ["match_id", "opp_team_id"], "left")
    long = pairs.select(
        "match_id", "team_id",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).alias("own"), F.col(c + OPP).alias("opp"))
            for c in metrics
        ])),
    )
    players = stats.select("match_id", "player_id", "team_id")
    return players.join(long, ["match_id", "team_id"]).select("match_id", "player_id", "team_id", "metric", "own", "opp")


@dataclass(frozen=True)
class Ratio:
    """One share ratio: a player figure over a team figure (or another player figure)."""

    name: str
    num: str
    den: str
    den_scale: float = 1.0


# Player-against-team share ratios. The first thirteen are the profile ratios.
SHARE_RATIOS: list[Ratio] = [
    Ratio("aerials_won_vs_team_ratio", "aerials_won", "aerial_duels_successful" + OWN),
    Ratio("ground_duels_won_vs_team_ratio", "ground_duels_won", "ground_duels_percentage" + OWN),
    Ratio("interceptions_vs_team_ratio", "interceptions", "interceptions" + OWN),
    Ratio("clearances_vs_team_ratio", "clearances", "clearances" + OWN),
    Ratio("tackles_vs_team_ratio", "tackles", "tackles_won_percentage" + OWN),
    Ratio("passes_total_vs_team_ratio", "passes_total", "passes_total" + OWN),
    Ratio("conceded_per_possession", "goals_conceded", "possession_percentage" + OPP),
    Ratio("conceded_per_big_chance", "goals_conceded", "big_chances" + OPP),
    Ratio("possession_lost_vs_team_ratio", "possession_lost", "dispossessed" + OWN),
    Ratio("fouls_committed_vs_team_ratio", "fouls_committed", "fouls" + OWN),
    Ratio("long_balls_acc_vs_team_ratio", "long_balls_accurate", "long_balls_percentage" + OWN, 100.0),
    Ratio("shots_blocked_vs_team_ratio", "shots_blocked_by_player", "blocked_shots" + OPP),
    Ratio("losses_per_touch", "possession_lost", "touches"),
    Ratio("errors_leading_to_shot_vs_team_ratio", "errors_leading_to_shot", "errors_lead_to_shot" + OWN),
    Ratio("errors_leading_to_goal_vs_team_ratio", "errors_leading_to_goal", "errors_lead_to_goal" + OWN),
    Ratio("dribbles_total_vs_team_ratio", "ground_duels_total", "dribbles_total" + OWN),
    Ratio("crosses_succ_vs_team_ratio", "crosses_accurate", "crosses_successful" + OPP),
]
PROFILE_RATIOS = SHARE_RATIOS[:13]

# Base metrics of a player profile: player figures and team context columns.
PROFILE_BASE_METRICS = [
    "aerials_lost", "aerials_won", "aerial_duels_successful" + OWN, "big_chances" + OPP,
    "big_chances_scored" + OPP, "goals", "clearances", "clearances" + OWN, "corners" + OPP,
    "crosses_successful" + OPP, "crosses_total" + OPP, "dribbled_past", "duels_lost", "duels_won",
    "errors_lead_to_goal" + OWN, "errors_lead_to_shot" + OWN, "errors_leading_to_goal",
    "errors_leading_to_shot", "expected_goals" + OWN, "final_third_entries" + OPP, "fouls_committed",
    "fouls" + OPP, "ground_duels_total", "ground_duels_won", "ground_duels_percentage" + OWN,
    "interceptions", "interceptions" + OWN, "long_balls_accurate", "long_balls_total", "minutes_played",
    "offsides" + OPP, "own_goals", "passes_accurate", "passes_total", "passes_total" + OWN,
    "penalty_committed", "possession_lost", "possession_percentage" + OWN, "recoveries" + OWN,
    "shots_blocked_by_player", "shots_on_target" + OPP, "shots_on_target" + OWN, "provider_rating",
    "tackles", "tackles_won_percentage" + OWN, "total_shots" + OPP, "total_shots" + OWN,
    "touches_in_penalty_area" + OPP,
]
# The team-profile metrics leave out own goals.
TEAM_PROFILE_BASE_METRICS = [m for m in PROFILE_BASE_METRICS if m != "own_goals"]


def context_columns(names: Iterable[str]) -> tuple[set[str], set[str]]:
    """Own-team and opponent team columns referenced by suffixed names."""
    own, opp = set(), set()
    for n in names:
        if n.endswith(OWN):
            own.add(n[: -len(OWN)])
        elif n.endswith(OPP):
            opp.add(n[: -len(OPP)])
    return own, opp


def context_for(stats: DataFrame, team_view: DataFrame, matches: DataFrame, metrics: Iterable[str]) -> DataFrame:
    names = list(metrics) + [r.num for r in SHARE_RATIOS] + [r.den for r in SHARE_RATIOS]
    own, opp = context_columns(names)
    return match_context(stats, team_view, matches, own, opp)


def safe_ratio(num: Column, den: Column, undefined: float | None = None) -> Column:
    """num / den; a zero or missing operand gives ``undefined`` (NULL by default)."""
    value = F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))
    return value if undefined is None else F.coalesce(value, F.lit(float(undefined)))


def ratio_columns(ratios: Sequence[Ratio] = SHARE_RATIOS, undefined: float | None = None) -> dict[str, Column]:
    out = {}
    for r in ratios:
        den = F.col(r.den) * F.lit(r.den_scale) if r.den_scale != 1.0 else F.col(r.den)
        out[r.name] = safe_ratio(F.col(r.num), den, undefined)
    return out


def team_share_ratios(ctx: DataFrame, ratios: Sequence[Ratio] = SHARE_RATIOS, undefined: float | None = None) -> DataFrame:
    """Context rows with the share ratios added as columns."""
    return ctx.withColumns(ratio_columns(ratios, undefined))


def ground_duels(stats: DataFrame) -> DataFrame:
    """Ground duels won and lost as all duels minus aerial duels (no floor at 0)."""
    return stats.withColumns(
        {
            "ground_duel_won_match": F.col("duels_won") - F.col("aerials_won"),
            "ground_duel_lost": F.col("duels_lost") - F.col("aerials_lost"),
            "dribble_att": F.col("ground_duels_total"),
        }
    )


def success_ratios(stats: DataFrame) -> DataFrame:
    """Pass, long-ball and cross accuracy, aerial and duel win rates; 0 without attempts."""

    def rate(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))

    return stats.withColumns(
        {
            "passes_ratio": rate(F.col("passes_accurate"), F.col("passes_total")),
            "long_balls_ratio": rate(F.col("long_balls_accurate"), F.col("long_balls_total")),
            "crosses_ratio": rate(F.col("crosses_accurate"), F.col("crosses_total")),
            "aerials_duel_ratio": rate(F.col("aerials_won"), F.col("aerials_won") + F.col("aerials_lost")),
            "duels_ratio": rate(F.col("duels_won"), F.col("duels_won") + F.col("duels_lost")),
        }
    )


def per_90(df: DataFrame, cols: Sequence[str], minutes: str = "minutes_played", suffix: str = "_p90") -> DataFrame:
    """Rate per 90 minutes of each column; an absent column counts as 0."""
    exprs = {}
    for c in cols:
        src = F.col(c) if c in df.columns else F.lit(0)
        exprs[f"{c}{suffix}"] = F.try_divide(src.cast("double"), F.col(minutes).cast("double")) * 90.0
    return df.withColumns(exprs)


def profile_long(
    rows: DataFrame, metrics: Sequence[str], keys: Sequence[str] = ("player_id",), beside: Sequence[str] = ()
) -> DataFrame:
    """Per key and metric: appearances, mean over non-NULL values and sum (0 if none).

    The means of the metrics in ``beside`` also stand in every row, as ``<metric>_mean``.
    """
    aggs = [F.count(F.lit(1)).alias("__matches")]
    for m in metrics:
        aggs += [F.avg(F.col(m).cast("double")).alias(f"__m_{m}"), F.sum(F.col(m).cast("double")).alias(f"__s_{m}")]
    wide = rows.groupBy(*keys).agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"__m_{m}").alias("mean"),
            F.coalesce(F.col(f"__s_{m}"), F.lit(0.0)).alias("sum"),
        )
        for m in metrics
    ]))
    return wide.select(
        *keys, F.col("__matches").alias("matches"), *[F.col(f"__m_{m}").alias(f"{m}_mean") for m in beside], stacked
    )


def mean_wide(rows: DataFrame, metrics: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per key: the mean of every metric, as columns."""
    return rows.groupBy(*keys).agg(*[F.avg(F.col(m).cast("double")).alias(m) for m in metrics])


def wide_to_long(df: DataFrame, keys: Sequence[str], metrics: Sequence[str], value: str = "mean") -> DataFrame:
    stacked = F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(value)) for m in metrics
    ]))
    return df.select(*keys, stacked)
